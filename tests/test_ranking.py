"""Hard negatives, per-query ranking, term weights, tuned models and serving."""

import pytest
from relpairs.operators.pairs import finalize_pairs
from relpairs.operators.quality import label_noise
from relpairs.operators.sampling import train_test_split
from relpairs.plans.dataset import pair_dataset_from
from relpairs.plans.quality import label_noise_report_job
from relpairs.plans.quality_sql import LABEL_NOISE_SQL
from tests.helpers import same_rows

QRELS = "qid string, unused string, docid string, relevance int"


@pytest.mark.parametrize(("job", "sql"), [
                                          (label_noise_report_job, LABEL_NOISE_SQL)])
def test_jobs_match_reference_sql(spark, small_dir, job, sql):
    assert same_rows(job(spark, small_dir), sql, small_dir)


def test_label_noise_counts_pairs_that_disagree(spark):
    rows = [("1", "0", "a", 1), ("1", "0", "a", 1), ("1", "0", "b", 0), ("1", "Q0", "b", 3), ("2", "0", "a", 2),
            ("2", "0", "a", 99), ("2", "0", "a", None), (None, "0", "a", 1), ("3", "0", None, 1)]
    found = {tuple(r) for r in label_noise(spark.createDataFrame(rows, QRELS)).collect()}
    assert found == {("1", 2, 1, 0.5), ("2", 1, 0, 0.0)}


def test_finalised_pairs_are_complete_and_unique(spark):
    rows = [("1", "a", "q", "p2", "q p2", 1), ("1", "a", "q", "p1", "q p1", 0), ("1", "b", "q", None, None, 1),
            ("2", "a", "q", "p", "q p", None)]
    df = spark.createDataFrame(rows, "qid string, docid string, query string, passage string, text string, label int")
    assert [tuple(r) for r in finalize_pairs(df).collect()] == [("1", "a", "q", "p1", "q p1", 0)]

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from relpairs.operators import models as M
from relpairs.operators.features import explode_sparse

WIDTH = 16


def _rows(spark):
    data = [
        ("q1", "a", 1, Vectors.sparse(WIDTH, {0: 2.0, 3: 1.0})),
        ("q1", "b", 0, Vectors.sparse(WIDTH, {1: 1.5, 4: 0.5})),
        ("q2", "c", 1, Vectors.sparse(WIDTH, {0: 1.0, 5: 2.0})),
        ("q2", "d", 0, Vectors.sparse(WIDTH, {1: 2.5, 3: 0.5})),
        ("q3", "e", 1, Vectors.sparse(WIDTH, {0: 3.0})),
        ("q3", "f", 0, Vectors.sparse(WIDTH, {})),
    ]
    return spark.createDataFrame(data, ["qid", "docid", "label", "features"])


def test_one_class_training_fails_clearly(spark):
    df = M.as_training(_rows(spark).where("label = 1"))
    with pytest.raises(M.OneClassError):
        M.require_two_classes(df)


def test_naive_bayes_parameters_match_mllib(spark):
    rows = M.as_training(_rows(spark))
    model = NaiveBayes(modelType="multinomial", smoothing=1.0).fit(rows)
    weights = explode_sparse(rows, "features", "weight", ["label"])
    table = M.naive_bayes_parameters(rows.select("label"), weights, num_features=WIDTH).collect()
    theta = model.theta.toArray()
    pi = model.pi.toArray()
    assert {r.bucket for r in table} == {0, 1, 3, 4, 5}
    for r in table:
        assert abs(r.log_prob - theta[r.class_label, r.bucket]) < 1e-12
        assert abs(r.log_prior - pi[r.class_label]) < 1e-12


def test_compact_fit_scores_like_full_width_fit(spark):
    rows = M.as_training(_rows(spark)).persist()
    full = M.logistic_regression(max_iter=50).fit(rows)
    compact = M.fit_compact(M.logistic_regression(max_iter=50), rows)
    a = np.array([r[0] for r in full.transform(rows).select(M.class1("rawPrediction")).collect()])
    b = np.array([r[0] for r in compact.transform(rows).select(M.class1("rawPrediction")).collect()])
    assert np.max(np.abs(a - b)) < 1e-6
    rows.unpersist()


def test_active_buckets(spark):
    assert M.active_buckets(_rows(spark)) == [0, 1, 3, 4, 5]


def test_sized_for_training_never_adds_partitions(spark):
    df = spark.range(10).repartition(4)
    assert M.sized_for_training(df, 10).rdd.getNumPartitions() == 1
    assert M.sized_for_training(df, 10, min_rows_per_partition=3).rdd.getNumPartitions() == 4
    assert F is not None

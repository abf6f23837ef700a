import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors

from relpairs.operators import models as M
from relpairs.plans import experiments as E
from relpairs.plans.features import features_from


def test_tuning_laws(spark, small_dir, tmp_path):
    features = features_from(spark, small_dir, str(tmp_path / "features"))
    lr = E.tune_logistic_regression(features, str(tmp_path / "tuning"))
    rows = lr.grid.collect()
    assert [(r.reg_param, r.elastic_net) for r in rows] == [
        (0.01, 0.0), (0.01, 0.5), (0.1, 0.0), (0.1, 0.5)]
    best = [r for r in rows if r.is_best]
    assert len(best) == 1
    assert best[0].mean_auc == max(r.mean_auc for r in rows)
    assert best[0].mean_auc == next(r.mean_auc for r in rows if r.mean_auc == best[0].mean_auc)
    # The saved best model scores full-width feature vectors.
    scorer = PipelineModel.load(str(tmp_path / "tuning" / "logistic_regression_best"))
    assert scorer.transform(features.test).count() == features.test.count()
    svc = E.tune_linear_svc(features, str(tmp_path / "tuning"))
    assert [r.reg_param for r in svc.grid.collect()] == [0.01, 0.1]
    summary = {r.model: r for r in E.tuning_summary(lr, svc).collect()}
    assert summary["logistic_regression"].grid_points == 4
    assert summary["linear_svc"].grid_points == 2 and summary["linear_svc"].best_elastic_net is None


def test_search_leaves_memory_to_the_fits(spark, monkeypatch):
    class Seen(Exception):
        pass

    def fit(validator, rows):
        raise Seen(validator.getParallelism(), rows.columns, rows.storageLevel.useMemory)

    monkeypatch.setattr(E.CrossValidator, "fit", fit)
    monkeypatch.setattr(E, "MAX_ROWS_PER_CORE", 6 / spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame(
        [(f"q{i}", "d", float(i % 2), Vectors.sparse(8, {i % 2: 1.0}), i % 3) for i in range(6)],
        ["qid", "docid", "label", "features", "fold"])
    with pytest.raises(Seen) as seen:
        E.cross_validate(M.linear_svc(), [("regParam", (0.01, 0.1))], rows)
    assert seen.value.args == (1, ["label", "fold", "compact_features"], False)


def test_fits_at_once():
    assert E.fits_at_once(300_000, 8, 4) == 4
    assert E.fits_at_once(5_000_000, 12, 4) == 2
    assert E.fits_at_once(16_000_000, 12, 4) == 1
    assert E.fits_at_once(0, 8, 4) == 4

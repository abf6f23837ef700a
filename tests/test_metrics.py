import random

from relpairs.operators import metrics as MET
from tests.helpers import brute_auc


def _counts(spark, tn, fp, fn, tp):
    return spark.createDataFrame([(tn, fp, fn, tp)], "tn long, fp long, fn long, tp long")


def test_weighted_metrics_golden_case(spark):
    row = MET.weighted_metrics_from_counts(_counts(spark, 2400, 0, 2, 2446)).first()
    assert abs(row.accuracy - 0.9995874587458746) < 1e-15
    assert abs(row.recall_w - 0.9995874587458746) < 1e-15
    assert abs(row.f1 - 0.9995874603608618) < 1e-15
    assert abs(row.precision_w - 0.9995878022440046) < 1e-15


def test_class_never_predicted_has_zero_precision(spark):
    row = MET.weighted_metrics_from_counts(_counts(spark, 0, 5, 0, 5)).first()
    assert row.accuracy == 0.5 and row.recall_w == 0.5
    assert abs(row.precision_w - 0.25) < 1e-15


def test_positive_class_metrics_null_when_undefined(spark):
    row = MET.positive_class_from_counts(_counts(spark, 3, 0, 0, 0)).first()
    assert row.precision is None and row.recall is None and row.f1 is None
    row = MET.positive_class_from_counts(_counts(spark, 1, 1, 1, 2)).first()
    assert abs(row.precision - 2 / 3) < 1e-15 and abs(row.f1 - 2 / 3) < 1e-15


def test_confusion_counts_sum_to_rows(spark):
    rows = [(i % 2, (i // 2) % 2) for i in range(37)]
    df = spark.createDataFrame(rows, "label int, prediction int")
    assert sum(r["count"] for r in MET.confusion_counts(df).collect()) == 37


def test_binned_auc_is_close_to_exact(spark):
    random.seed(3)
    rows = [(random.random() + 0.3 * y, y) for y in [int(random.random() < 0.4) for _ in range(3000)]]
    df = spark.createDataFrame(rows, "score double, label int")
    exact = MET.roc_auc(df).first()[0]
    assert abs(exact - brute_auc(rows)) < 1e-12
    assert abs(MET.roc_auc_binned(df).first()[0] - exact) < 0.01
    one = spark.createDataFrame([(0.1, 1)], "score double, label int")
    assert MET.roc_auc_binned(one).first()[0] is None

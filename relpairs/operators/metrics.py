"""Classification metrics as aggregations over scored rows.

Inputs hold a binary ``label`` (0/1), a ``prediction`` (0/1) and, for ROC
areas, a ``score``.  Counts come from one conditional aggregation; ratios use
``try_divide`` so that an empty denominator gives null instead of an error.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relpairs.operators.ordering import exclusive_prefix_sum


def _is(col: str, value: int) -> Column:
    return F.col(col) == F.lit(value)


def _count(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("long")


def confusion_counts(pred: DataFrame, label_col: str = "label",
                     prediction_col: str = "prediction") -> DataFrame:
    """``label, prediction, count`` for every (label, prediction) that occurs."""
    return pred.groupBy(
        F.col(label_col).cast("int").alias("label"),
        F.col(prediction_col).cast("int").alias("prediction"),
    ).agg(F.count(F.lit(1)).alias("count"))


def binary_counts(pred: DataFrame, label_col: str = "label",
                  prediction_col: str = "prediction") -> DataFrame:
    """One row: ``tn, fp, fn, tp`` (one pass)."""
    y, p = label_col, prediction_col
    return pred.agg(
        _count(_is(y, 0) & _is(p, 0)).alias("tn"),
        _count(_is(y, 0) & _is(p, 1)).alias("fp"),
        _count(_is(y, 1) & _is(p, 0)).alias("fn"),
        _count(_is(y, 1) & _is(p, 1)).alias("tp"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _f1(precision: Column, recall: Column) -> Column:
    return F.coalesce(_ratio(F.lit(2.0) * precision * recall, precision + recall), F.lit(0.0))


def weighted_metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Accuracy and class-weighted F1, precision and recall from ``tn, fp, fn, tp``.

    Per class c: precision = correct c / predicted c (0 when c is never
    predicted), recall = correct c / actual c, F1 their harmonic mean (0 when
    both are 0); each is weighted by the share of rows whose label is c.
    Weighted recall therefore equals accuracy.
    """
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    classes = [  # (correct, predicted, actual)
        (tn, tn + fn, tn + fp),
        (tp, tp + fp, tp + fn),
    ]
    f1 = precision = recall = F.lit(0.0)
    for correct, predicted, actual in classes:
        p_c = F.coalesce(_ratio(correct, predicted), F.lit(0.0))
        r_c = F.coalesce(_ratio(correct, actual), F.lit(0.0))
        weight = _ratio(actual, n)
        precision = precision + weight * p_c
        recall = recall + weight * r_c
        f1 = f1 + weight * _f1(p_c, r_c)
    return counts.select(
        _ratio(tn + tp, n).alias("accuracy"),
        f1.alias("f1"),
        precision.alias("precision_w"),
        recall.alias("recall_w"),
    )


def weighted_metrics(pred: DataFrame, label_col: str = "label",
                     prediction_col: str = "prediction") -> DataFrame:
    """Accuracy and class-weighted F1, precision and recall of scored rows (one row)."""
    return weighted_metrics_from_counts(binary_counts(pred, label_col, prediction_col))


def positive_class_from_counts(counts: DataFrame) -> DataFrame:
    """Precision, recall and F1 of class 1 only; each null when undefined."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    f1 = _ratio(F.lit(2.0) * precision * recall, precision + recall)
    return counts.select("tp", "fp", "fn", precision.alias("precision"),
                         recall.alias("recall"), f1.alias("f1"))


def positive_class_metrics(pred: DataFrame, label_col: str = "label",
                           prediction_col: str = "prediction") -> DataFrame:
    """Counts and precision, recall and F1 of class 1 of scored rows (one row)."""
    return positive_class_from_counts(binary_counts(pred, label_col, prediction_col))


def roc_auc(pred: DataFrame, score_col: str = "score", label_col: str = "label",
            out_col: str = "roc_auc") -> DataFrame:
    """Exact area under the ROC curve, ties counting one half (one row).

    Rows are grouped per distinct score, the negatives below each score come
    from a range-partitioned prefix sum, and the area is
    ``sum(pos * (neg_below + neg / 2)) / (P * N)``; null when a class is absent.
    """
    rows = pred.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull())
    per_score = rows.groupBy(F.col(score_col).alias("_s")).agg(
        F.count(F.when(_is(label_col, 1), 1)).alias("_pos"),
        F.count(F.when(_is(label_col, 0), 1)).alias("_neg"),
    )
    ranked = exclusive_prefix_sum(per_score, "_s", "_neg", "_neg_below")
    area = F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / F.lit(2.0)))
    pairs = F.sum("_pos").cast("double") * F.sum("_neg").cast("double")
    return ranked.agg(F.try_divide(area, F.when(pairs > 0, pairs)).alias(out_col))


def roc_auc_binned(pred: DataFrame, score_col: str = "score", label_col: str = "label",
                   num_bins: int = 1000) -> DataFrame:
    """ROC area from about ``num_bins`` bins of consecutive sorted scores (one row).

    Uses Spark's binary evaluator, which sorts scores in parallel and merges
    runs of neighbouring scores into bins of similar row counts.  Null when a
    class is absent.
    """
    spark = pred.sparkSession
    rows = pred.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(score_col).cast("double").alias("_score"), F.col(label_col).cast("double").alias("_y"))
    classes = rows.agg(F.countDistinct("_y")).first()[0]
    value = None
    if classes == 2:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="_score", labelCol="_y",
                                                  metricName="areaUnderROC", numBins=num_bins)
        value = float(evaluator.evaluate(rows))
    return spark.createDataFrame([(value,)], "roc_auc double")

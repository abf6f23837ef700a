"""Linear classifiers on TF-IDF features, from ``pyspark.ml``.

Fitting is distributed by MLlib (tree aggregation of sparse gradients); only
the model coefficients reach the driver.  Inputs are cached before fitting
because every optimiser iteration rescans them.
"""

from __future__ import annotations

import math

import numpy as np

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relpairs.operators.features import NUM_FEATURES, explode_sparse

# Fewest training rows worth a partition.  Every partition sends one dense
# gradient per optimiser step, so tiny partitions cost more in aggregation than
# they save in compute; above this size, inputs spread over every core.
MIN_ROWS_PER_PARTITION = 12_000
# Most rows of a partition, however few cores the session has when training starts.
MAX_ROWS_PER_PARTITION = 200_000


class OneClassError(ValueError):
    """Training rows hold a single label, so no classifier can be fitted."""


def require_two_classes(train: DataFrame, label_col: str = "label") -> int:
    """Raise :class:`OneClassError` unless the rows hold both labels; return the row count.

    One aggregation gives both the labels present and the number of rows.
    """
    per_label = train.groupBy(label_col).count().collect()
    if len(per_label) < 2:
        raise OneClassError(
            f"training rows hold {len(per_label)} distinct label(s); a classifier needs both "
            "0 and 1 (is the negative pool empty?)"
        )
    return sum(r["count"] for r in per_label)


def as_training(df: DataFrame, label_col: str = "label") -> DataFrame:
    """The label as double, as MLlib estimators expect."""
    return df.withColumn(label_col, F.col(label_col).cast("double"))


def sized_for_training(df: DataFrame, rows: int,
                       min_rows_per_partition: int = MIN_ROWS_PER_PARTITION) -> DataFrame:
    """Coalesce (without a shuffle) to one partition per core, but to fewer when that would
    leave under ``min_rows_per_partition`` rows in a partition, and to more when it would
    leave over MAX_ROWS_PER_PARTITION: a cluster may gain executors later."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    wanted = max(1, min(cores, math.ceil(rows / min_rows_per_partition)), math.ceil(rows / MAX_ROWS_PER_PARTITION))
    if df.rdd.getNumPartitions() > wanted:
        return df.coalesce(wanted)
    return df


def active_buckets(rows: DataFrame, features_col: str = "features") -> list[int]:
    """Sorted feature indices holding a non-zero value in some row.

    At most the vector width (2^18) integers reach the driver, whatever the
    number of rows.
    """
    entries = explode_sparse(rows, features_col, "_value", [])
    found = entries.where(F.col("_value") != 0).select("bucket").distinct()
    return sorted(r[0] for r in found.collect())


def idf_active_buckets(idf_model) -> list[int]:
    """Buckets with a non-zero IDF weight in a fitted IDF model (at most its width)."""
    return [int(i) for i in np.flatnonzero(idf_model.idf.toArray())]


def fit_compact(estimator, train: DataFrame, features_col: str = "features",
                indices: list[int] | None = None) -> PipelineModel:
    """Fit a linear model on only the feature columns that can be non-zero in training.

    Columns that are zero in every training row get a zero coefficient anyway,
    so slicing them away leaves the same optimisation problem while each
    optimiser step aggregates far shorter gradients.  ``indices`` may name a
    superset of the active columns (for example the buckets with non-zero
    IDF); without it they are found with one pass over the rows.  The returned
    model (slicer + classifier) scores full-width vectors.
    """
    slicer, compact = compact_input(train, features_col, indices)
    try:
        return fit_sliced(estimator, slicer, compact)
    finally:
        compact.unpersist()


def compact_input(train: DataFrame, features_col: str = "features",
                  indices: list[int] | None = None) -> tuple[VectorSlicer | None, DataFrame]:
    """A slicer to the active columns and the sliced rows, cached and counted.

    Without any active column the rows stay as they are and the slicer is None.
    """
    slicer = active_slicer(train, features_col, indices)
    compact = (train if slicer is None else slicer.transform(train).drop(features_col)).persist()
    compact.count()
    return slicer, compact


def fit_sliced(estimator, slicer: VectorSlicer | None, compact: DataFrame) -> PipelineModel:
    """Fit on rows from :func:`compact_input`; the model takes full-width vectors."""
    if slicer is None:
        return PipelineModel(stages=[estimator.fit(compact)])
    return PipelineModel(stages=[slicer, estimator.copy().setFeaturesCol("compact_features").fit(compact)])


def logistic_regression(max_iter: int = 30, reg: float = 0.1, elastic_net: float = 0.0,
                        standardization: bool = True, tol: float = 1e-6,
                        threshold: float = 0.5) -> LogisticRegression:
    """L2 logistic regression with intercept and standardised features."""
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                              regParam=reg, elasticNetParam=elastic_net, fitIntercept=True,
                              standardization=standardization, tol=tol, threshold=threshold)


def linear_svc(max_iter: int = 30, reg: float = 0.1) -> LinearSVC:
    """L2 hinge-loss linear classifier with intercept and standardised features."""
    return LinearSVC(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg,
                     fitIntercept=True, standardization=True, threshold=0.0)


def naive_bayes(smoothing: float = 1.0) -> NaiveBayes:
    """Multinomial naive Bayes with additive smoothing."""
    return NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial",
                      smoothing=smoothing)


def class1(col: str) -> Column:
    """Entry 1 of a two-element vector column (raw score or probability of class 1)."""
    return vector_to_array(F.col(col))[1]


CLASS_LABELS = (0, 1)


def naive_bayes_parameters(train_rows: DataFrame, train_weights: DataFrame,
                           num_features: int = NUM_FEATURES, smoothing: float = 1.0) -> DataFrame:
    """``class_label, bucket, log_prior, log_prob`` computed with Spark aggregations.

    ``train_rows``: one row per training pair with its ``label`` (token-less
    rows included).  ``train_weights``: ``label, bucket, weight`` per stored
    feature entry.  This is the closed form of MLlib's multinomial model:
    ``log_prior[c] = ln((n[c] + a) / (n + 2a))`` and
    ``log_prob[c, j] = ln((S[c, j] + a) / (sum_j S[c, j] + a * V))`` with the
    full vector width V.  One row per class and per bucket seen in training.
    """
    a = float(smoothing)
    per_class = train_rows.groupBy(F.col("label").cast("int").alias("class_label")).agg(
        F.count(F.lit(1)).alias("_n"))
    total = train_rows.agg(F.count(F.lit(1))).scalar()
    sums = train_weights.groupBy(F.col("label").cast("int").alias("class_label"), "bucket").agg(
        F.sum("weight").alias("_s"))
    totals = sums.groupBy("class_label").agg(F.sum("_s").alias("_total"))
    classes = per_class.join(totals, "class_label", "left").select(
        "class_label",
        F.log((F.col("_n") + F.lit(a)) / (total + F.lit(a * len(CLASS_LABELS)))).alias("log_prior"),
        (F.coalesce(F.col("_total"), F.lit(0.0)) + F.lit(a * num_features)).alias("_denom"),
    )
    grid = train_weights.select("bucket").distinct().withColumn(
        "class_label", F.explode(F.array(*[F.lit(c) for c in CLASS_LABELS])))
    return (
        grid.join(sums, ["class_label", "bucket"], "left")
        .join(classes, "class_label")
        .select(
            "class_label",
            "bucket",
            "log_prior",
            F.log((F.coalesce(F.col("_s"), F.lit(0.0)) + F.lit(a)) / F.col("_denom")).alias(
                "log_prob"),
        )
    )


def active_slicer(rows: DataFrame, features_col: str = "features",
                  indices: list[int] | None = None) -> VectorSlicer | None:
    """A slicer keeping ``indices``, by default the feature columns that are non-zero in ``rows`` (None if none)."""
    if indices is None:
        indices = active_buckets(rows, features_col)
    if not indices:
        return None
    return VectorSlicer(inputCol=features_col, outputCol="compact_features", indices=indices)


def bucket_coefficients(model: PipelineModel) -> list[tuple[int, float]]:
    """The weight of each feature column that a saved linear model uses (at most its width)."""
    *slicers, classifier = model.stages
    weights = classifier.coefficients.toArray().tolist()
    indices = slicers[0].getIndices() if slicers else range(len(weights))
    return list(zip(indices, weights, strict=True))

"""Tuning searches, the text-classifier fit and the scaling experiment."""

from __future__ import annotations

import time
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relpairs.functions.keyed import DEFAULT_SEED
from relpairs.operators import features as X
from relpairs.operators import metrics as MET
from relpairs.operators import models as M
from relpairs.operators.sampling import (
    bernoulli_sample,
    cross_validation_folds,
    subset_by_queries,
    train_test_split,
)
from relpairs.plans.dataset import pair_dataset_from
from relpairs.plans.features import FeatureSet, features_from
from relpairs.plans.training import scored
from relpairs.sources.sinks import export_csv, read_csv_report, save_model
from relpairs.sources.workspace import fresh_dir

LR_REG_PARAMS = (0.01, 0.1)
LR_ELASTIC_NETS = (0.0, 0.5)
SVC_REG_PARAMS = (0.01, 0.1)
TUNING_ITERATIONS = 20
# Rows a core that all fits running at once hold in memory.
MAX_ROWS_PER_CORE = 1_000_000


def exact_auc_evaluator() -> BinaryClassificationEvaluator:
    """ROC area by raw class-1 score with no binning (ties count one half)."""
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                         metricName="areaUnderROC", numBins=0)


def tuning_rows(train: DataFrame, fraction: float = 0.5, folds: int = 3,
                seed: int = DEFAULT_SEED) -> DataFrame:
    """Keyed Bernoulli sample of the training rows with a keyed fold number."""
    rows = bernoulli_sample(train.select("qid", "docid", "label", "features"), fraction, seed)
    return cross_validation_folds(M.as_training(rows), folds, seed)


@dataclass
class SearchResult:
    model: CrossValidatorModel
    scorer: PipelineModel  # the best refit model, scoring full-width vectors
    grid: DataFrame  # one row per grid point
    seconds: float


def cross_validate(classifier, grid_params: list[tuple], rows: DataFrame, folds: int = 3,
                   parallelism: int = 4, seed: int = DEFAULT_SEED
                   ) -> tuple[CrossValidatorModel, PipelineModel, float]:
    """Grid search by mean exact AUC over the keyed folds, refitting the winner on all rows.

    The tuning rows are sliced once to the feature columns active in them, so
    every fit trains on short vectors.  Each fit holds its own copy of its rows in
    memory and rescans it at every step, so the rows themselves wait on disk, and fewer
    than ``parallelism`` fits run at once where their copies would not fit.
    Returns the fitted cross-validator, the best model wrapped with its slicer (it
    scores full-width vectors) and the search time.
    """
    rows = rows.select("label", "features", "fold")
    n = rows.count()
    fit_rows = data = M.sized_for_training(rows, n).persist(StorageLevel.DISK_ONLY)
    try:
        data.count()
        start = time.perf_counter()
        slicer = M.active_slicer(data)
        estimator = classifier.copy()
        if slicer is not None:
            fit_rows = slicer.transform(data).drop("features").persist(StorageLevel.DISK_ONLY)
            fit_rows.count()
            data.unpersist()
            estimator.setFeaturesCol("compact_features")
        builder = ParamGridBuilder()
        for param, values in grid_params:
            builder = builder.addGrid(getattr(estimator, param), list(values))
        validator = CrossValidator(
            estimator=estimator,
            estimatorParamMaps=builder.build(),
            evaluator=exact_auc_evaluator(),
            numFolds=folds,
            foldCol="fold",
            parallelism=fits_at_once(n, rows.sparkSession.sparkContext.defaultParallelism, parallelism),
            seed=seed,
        )
        model = validator.fit(fit_rows)
        seconds = time.perf_counter() - start
    finally:
        data.unpersist()
        fit_rows.unpersist()
    stages = [model.bestModel] if slicer is None else [slicer, model.bestModel]
    return model, PipelineModel(stages=stages), seconds


def fits_at_once(rows: int, cores: int, most: int) -> int:
    """How many fits on ``rows`` rows each, up to ``most``, keep to MAX_ROWS_PER_CORE; at least one."""
    return max(1, min(most, cores * MAX_ROWS_PER_CORE // max(1, rows)))


def _grid_table(spark: SparkSession, model: CrossValidatorModel, params: list[str]) -> DataFrame:
    """``<params...>, mean_auc, is_best`` in grid order; ties go to the earlier point."""
    metrics = list(model.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    rows = []
    for i, pmap in enumerate(model.getEstimatorParamMaps()):
        values = {p.name: v for p, v in pmap.items()}
        rows.append(tuple(float(values[p]) for p in params) + (float(metrics[i]), i == best))
    schema = ", ".join([f"{p} double" for p in params] + ["mean_auc double", "is_best boolean"])
    return spark.createDataFrame(rows, schema)


def _search(features: FeatureSet, out_dir: str, name: str, classifier, grid_params,
            columns: dict[str, str], parallelism: int, fraction: float, seed: int) -> SearchResult:
    spark = features.train.sparkSession
    rows = tuning_rows(features.train, fraction, seed=seed)
    model, scorer, seconds = cross_validate(classifier, grid_params, rows, parallelism=parallelism, seed=seed)
    save_model(model, f"{out_dir}/{name}_cv")
    save_model(scorer, f"{out_dir}/{name}_best")
    grid = _grid_table(spark, model, list(columns)).withColumnsRenamed(columns)
    return SearchResult(model, scorer, grid, seconds)


def tune_logistic_regression(features: FeatureSet, out_dir: str, parallelism: int = 4,
                             fraction: float = 0.5, seed: int = DEFAULT_SEED) -> SearchResult:
    """LR grid (reg_param x elastic_net) by 3-fold mean exact AUC; saves the search and best model.

    The search runs on a keyed sample of ``fraction`` of the training rows.
    """
    return _search(features, out_dir, "logistic_regression",
                   M.logistic_regression(max_iter=TUNING_ITERATIONS),
                   [("regParam", LR_REG_PARAMS), ("elasticNetParam", LR_ELASTIC_NETS)],
                   {"regParam": "reg_param", "elasticNetParam": "elastic_net"}, parallelism, fraction, seed)


def tune_linear_svc(features: FeatureSet, out_dir: str, parallelism: int = 4,
                    fraction: float = 0.5, seed: int = DEFAULT_SEED) -> SearchResult:
    """Linear SVC grid (reg_param) by 3-fold mean exact AUC on a keyed sample; saves the search and best model."""
    return _search(features, out_dir, "linear_svc", M.linear_svc(max_iter=TUNING_ITERATIONS),
                   [("regParam", SVC_REG_PARAMS)], {"regParam": "reg_param"}, parallelism, fraction, seed)


def tuning_summary(lr: SearchResult, svc: SearchResult) -> DataFrame:
    """One row per search: winning parameters, best mean AUC, grid size and time."""
    def best(result: SearchResult, name: str, has_elastic: bool) -> DataFrame:
        win = result.grid.where("is_best")
        return win.select(
            F.lit(name).alias("model"),
            F.col("reg_param").alias("best_reg_param"),
            (F.col("elastic_net") if has_elastic else F.lit(None).cast("double")).alias(
                "best_elastic_net"),
            F.col("mean_auc").alias("best_mean_auc"),
            F.lit(len(result.model.avgMetrics)).alias("grid_points"),
            F.lit(result.seconds).alias("search_time_s"),
        )

    return best(lr, "logistic_regression", True).unionByName(best(svc, "linear_svc", False))


def fit_text_classifier(train: DataFrame, max_iter: int = 20, reg: float = 0.1,
                        num_features: int = X.NUM_FEATURES, min_doc_freq: int = X.MIN_DOC_FREQ) -> PipelineModel:
    """Fit tokens, stop words, hashing, IDF and logistic regression on training text only.

    The logistic regression trains on the feature columns active in the
    training rows; the returned pipeline maps raw text to predictions.
    """
    hashed = X.hashing_stages(num_features).transform(train).select("label", "tf").persist()
    featured = None
    try:
        text_model = X.fit_idf_on_counts(hashed, num_features=num_features, min_doc_freq=min_doc_freq)
        idf_model = text_model.stages[-1]
        featured = idf_model.transform(hashed).select("label", "features").persist()
        # IDF was fitted on these rows: its non-zero buckets are exactly the active columns.
        classifier = M.fit_compact(M.logistic_regression(max_iter=max_iter, reg=reg), featured,
                                   indices=M.idf_active_buckets(idf_model))
    finally:
        hashed.unpersist()
        if featured is not None:
            featured.unpersist()
    return PipelineModel(stages=[*text_model.stages, *classifier.stages])


@contextmanager
def shuffle_partitions(spark: SparkSession, partitions: int):
    """Temporarily set the session's shuffle width."""
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, old)


SCALING_SCHEMA = ("mode string, shuffle_partitions int, max_queries int, train_rows int, "
                  "train_time_s double, auc double")


def scaling_curve(dataset: DataFrame, sizes=(5000, 10000, 20000), partitions=(4, 8, 16),
                  ratio: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    """Text-classifier fit time and test AUC over nested query subsets and partition counts.

    For every partition count p the training rows are spread over p
    partitions and the session shuffles into p partitions.  Only the nine
    report rows reach the driver.
    """
    spark = dataset.sparkSession
    rows = []
    for p in partitions:
        with shuffle_partitions(spark, p):
            for n in sizes:
                subset = train_test_split(X.clean_text(subset_by_queries(dataset, n)), ratio, seed)
                train = M.as_training(subset.where(F.col("split") == "train")).repartition(p).persist()
                test = M.as_training(subset.where(F.col("split") == "test")).persist()
                try:
                    train_rows = M.require_two_classes(train)
                    test.count()
                    start = time.perf_counter()
                    model = fit_text_classifier(train)
                    seconds = time.perf_counter() - start
                    auc = MET.roc_auc(scored(model, test), score_col="raw_1").first()[0]
                finally:
                    train.unpersist()
                    test.unpersist()
                rows.append(("scalability", p, n, train_rows, seconds, auc))
    return spark.createDataFrame(rows, SCALING_SCHEMA)


# ---------------------------------------------------------------- jobs


def _features(spark: SparkSession, data_dir: str, out: str) -> FeatureSet:
    return features_from(spark, data_dir, f"{out}/features")


def tune_logistic_regression_job(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Featurise, then grid-search logistic regression by 3-fold exact AUC; one row per grid point."""
    out = out_dir or fresh_dir(spark, "tune_logistic_regression")
    return tune_logistic_regression(_features(spark, data_dir, out), out).grid


def tune_linear_svc_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Featurise, then grid-search the linear SVM by 3-fold exact AUC; one row per grid point."""
    out = out_dir or fresh_dir(spark, "tune_linear_svc")
    return tune_linear_svc(_features(spark, data_dir, out), out).grid


def tuning_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run both searches and report winning parameters, best mean AUC, grid size and time."""
    out = out_dir or fresh_dir(spark, "tuning_report")
    features = _features(spark, data_dir, out)
    summary = tuning_summary(tune_logistic_regression(features, out), tune_linear_svc(features, out))
    export_csv(summary, f"{out}/tuning_report")
    return read_csv_report(spark, f"{out}/tuning_report",
                           "model string, best_reg_param double, best_elastic_net double, "
                           "best_mean_auc double, grid_points int, search_time_s double")


def train_text_classifier_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              ratio: float = 0.8) -> DataFrame:
    """Fit the text-to-prediction pipeline on training text; score every test pair."""
    out = out_dir or fresh_dir(spark, "train_text_classifier")
    rows = M.as_training(train_test_split(X.clean_text(pair_dataset_from(spark, data_dir)), ratio))
    rows = rows.persist()
    try:
        train = rows.where(F.col("split") == "train")
        model = fit_text_classifier(M.sized_for_training(train, M.require_two_classes(train)))
        save_model(model, f"{out}/text_classifier")
        test = rows.where(F.col("split") == "test")
        scored(model, test).select("qid", "docid", "label", "probability", "prediction").write.mode(
            "overwrite").parquet(f"{out}/scores")
    finally:
        rows.unpersist()
    return spark.read.parquet(f"{out}/scores")


def scaling_curve_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the scaling grid over the pair dataset and write it as one CSV file."""
    out = out_dir or fresh_dir(spark, "scaling_curve")
    dataset = pair_dataset_from(spark, data_dir).select("qid", "docid", "text", "label")
    dataset = dataset.persist()
    try:
        curve = scaling_curve(dataset)
        export_csv(curve, f"{out}/scaling_results")
    finally:
        dataset.unpersist()
    return read_csv_report(spark, f"{out}/scaling_results", SCALING_SCHEMA)

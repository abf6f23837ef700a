"""Training, scoring and evaluation jobs for the three linear classifiers."""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relpairs.operators import metrics as MET
from relpairs.operators import models as M
from relpairs.operators.features import explode_sparse
from relpairs.operators.sampling import sample_n
from relpairs.plans.features import FeatureSet, features_from
from relpairs.sources.sinks import export_csv, read_csv_report, save_model
from relpairs.sources.workspace import fresh_dir

MODEL_NAMES = ("logistic_regression", "linear_svc", "naive_bayes")
# Linear models are saved as slicer + classifier pipelines (see fit_compact).
MODEL_CLASSES = {
    "logistic_regression": PipelineModel,
    "linear_svc": PipelineModel,
    "naive_bayes": NaiveBayesModel,
}
COMPACT_MODELS = {"logistic_regression", "linear_svc"}
METRICS_SCHEMA = (
    "model string, train_time_s double, infer_time_s double, accuracy double, f1 double, "
    "precision_w double, recall_w double, roc_auc double"
)


def estimators() -> dict:
    """The three classifiers with their standard settings."""
    return {
        "logistic_regression": M.logistic_regression(),
        "linear_svc": M.linear_svc(),
        "naive_bayes": M.naive_bayes(),
    }


def training_input(table: DataFrame) -> DataFrame:
    """Feature rows with the label as double, checked for both labels, sized and cached."""
    rows = M.as_training(table.select("qid", "docid", "label", "features"))
    n = M.require_two_classes(rows)
    rows = M.sized_for_training(rows, n).persist()
    rows.count()
    return rows


def scored(model, rows: DataFrame) -> DataFrame:
    """``qid, docid, label, raw_0, raw_1, prediction`` (+ ``probability`` when defined)."""
    out = model.transform(rows)
    cols = [
        "qid", "docid", F.col("label").cast("int").alias("label"),
        M.vector_to_array(F.col("rawPrediction"))[0].alias("raw_0"),
        M.class1("rawPrediction").alias("raw_1"),
        F.col("prediction"),
    ]
    if "probability" in out.columns:
        cols.append(M.class1("probability").alias("probability"))
    return out.select(*cols)


@dataclass
class TrainedModel:
    name: str
    model: object
    train_time_s: float
    infer_time_s: float
    predictions: DataFrame  # cached scored test rows


def fit_and_score(name: str, estimator, train: DataFrame, test: DataFrame, sliced=None) -> TrainedModel:
    """Fit on materialised training rows, then score (and cache) every test row.

    Linear models train on their active feature columns: ``sliced`` is what
    ``compact_input`` gives for the training rows.  ``train_time_s`` covers the fit only;
    ``infer_time_s`` covers scoring and materialising all test predictions.
    """
    start = time.perf_counter()
    model = estimator.fit(train) if sliced is None else M.fit_sliced(estimator, *sliced)
    fitted = time.perf_counter()
    predictions = scored(model, test).persist()
    predictions.count()
    done = time.perf_counter()
    return TrainedModel(name, model, fitted - start, done - fitted, predictions)


def quality_row(predictions: DataFrame) -> DataFrame:
    """One row: accuracy, weighted F1/precision/recall and exact ROC area of scored rows."""
    auc = MET.roc_auc(predictions, score_col="raw_1")
    return MET.weighted_metrics(predictions).select(
        "accuracy", "f1", "precision_w", "recall_w", auc.scalar().alias("roc_auc"))


def metrics_row(trained: TrainedModel) -> DataFrame:
    """One metrics row: the model, its times and its quality."""
    return quality_row(trained.predictions).select(
        F.lit(trained.name).alias("model"),
        F.lit(trained.train_time_s).alias("train_time_s"),
        F.lit(trained.infer_time_s).alias("infer_time_s"), "*")


def train_models(features: FeatureSet, names=MODEL_NAMES) -> tuple[list[TrainedModel], list[DataFrame]]:
    """Fit and score the chosen classifiers; the caller unpersists the returned inputs."""
    train = training_input(features.train)
    test = M.as_training(features.test.select("qid", "docid", "label", "features")).persist()
    all_estimators = estimators()
    # The IDF here may be fitted on more rows than the training side, so its
    # non-zero buckets overstate the active columns; one pass finds them exactly.
    sliced = M.compact_input(train) if COMPACT_MODELS & set(names) else None
    trained = [fit_and_score(n, all_estimators[n], train, test, sliced if n in COMPACT_MODELS else None) for n in names]
    return trained, [train, test, *([sliced[1]] if sliced else [])]


def _release(trained: list[TrainedModel], inputs: list[DataFrame]) -> None:
    for cached in [*(t.predictions for t in trained), *inputs]:
        cached.unpersist()


def compare_models(features: FeatureSet, out_dir: str, names=MODEL_NAMES) -> DataFrame:
    """Fit, score, evaluate and save the named models; write and return the metrics."""
    spark = features.train.sparkSession
    trained, inputs = train_models(features, names)
    try:
        metrics = reduce(DataFrame.unionByName, [metrics_row(t) for t in trained])
        for t in trained:
            save_model(t.model, f"{out_dir}/models/{t.name}")
        confusion = reduce(DataFrame.unionByName, [
            MET.confusion_counts(t.predictions).select(F.lit(t.name).alias("model"), "*") for t in trained])
        export_csv(metrics, f"{out_dir}/metrics")
        confusion.write.mode("overwrite").parquet(f"{out_dir}/confusion")
    finally:
        _release(trained, inputs)
    return read_csv_report(spark, f"{out_dir}/metrics", METRICS_SCHEMA)


def _features(spark: SparkSession, data_dir: str, out: str) -> FeatureSet:
    return features_from(spark, data_dir, f"{out}/features")


# ---------------------------------------------------------------- jobs


def train_and_compare_models_job(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """One metrics row per classifier, written as a CSV report; models are saved."""
    out = out_dir or fresh_dir(spark, "train_and_compare_models")
    return compare_models(_features(spark, data_dir, out), out)


def model_confusion_matrices_job(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Test-split confusion counts of the three classifiers."""
    out = out_dir or fresh_dir(spark, "model_confusion_matrices")
    compare_models(_features(spark, data_dir, out), out)
    return spark.read.parquet(f"{out}/confusion")


def _single_model(spark: SparkSession, data_dir: str, out: str, name: str) -> DataFrame:
    features = _features(spark, data_dir, out)
    trained, inputs = train_models(features, names=(name,))
    try:
        save_model(trained[0].model, f"{out}/models/{name}")
        trained[0].predictions.write.mode("overwrite").parquet(f"{out}/predictions")
    finally:
        _release(trained, inputs)
    return spark.read.parquet(f"{out}/predictions")


def train_logistic_regression_job(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Fit logistic regression on the training features; class-1 probability per test pair."""
    out = out_dir or fresh_dir(spark, "train_logistic_regression")
    pred = _single_model(spark, data_dir, out, "logistic_regression")
    return pred.select("qid", "docid", "label", "probability", "prediction")


def train_linear_svc_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the linear SVM on the training features; margin per test pair."""
    out = out_dir or fresh_dir(spark, "train_linear_svc")
    pred = _single_model(spark, data_dir, out, "linear_svc")
    return pred.select("qid", "docid", "label", F.col("raw_1").alias("margin"), "prediction")


def naive_bayes_scores_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit naive Bayes on the training features; raw class scores per test pair."""
    out = out_dir or fresh_dir(spark, "naive_bayes_scores")
    pred = _single_model(spark, data_dir, out, "naive_bayes")
    return pred.select("qid", "docid", "label", "raw_0", "raw_1", "prediction")


def train_naive_bayes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Class priors and per-bucket log probabilities of multinomial naive Bayes."""
    out = out_dir or fresh_dir(spark, "train_naive_bayes")
    features = _features(spark, data_dir, out)
    weights = explode_sparse(features.train, "features", "weight", ["label"])
    return M.naive_bayes_parameters(features.train.select("label"), weights)


def roc_auc_margin_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Naive Bayes ROC area ranked by raw class-1 score and by the class margin."""
    out = out_dir or fresh_dir(spark, "roc_auc_margin")
    pred = naive_bayes_scores_job(spark, data_dir, out)
    by_margin = pred.withColumn("margin", F.col("raw_1") - F.col("raw_0"))
    raw = MET.roc_auc(pred, score_col="raw_1", out_col="auc_raw")
    margin = MET.roc_auc(by_margin, score_col="margin", out_col="auc_margin")
    return raw.select("auc_raw", margin.scalar().alias("auc_margin"))


def save_and_reload_model_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save each model, reload it and score the test rows with the reloaded copy.

    Raises when a reloaded model's raw score or class differs from the original's.
    """
    out = out_dir or fresh_dir(spark, "save_and_reload_model")
    features = _features(spark, data_dir, out)
    trained, inputs = train_models(features)
    test = M.as_training(features.test.select("qid", "docid", "label", "features"))
    try:
        parts = []
        for t in trained:
            path = f"{out}/models/{t.name}"
            save_model(t.model, path)
            reloaded = scored(MODEL_CLASSES[t.name].load(path), test).select(
                F.lit(t.name).alias("model"), "qid", "docid",
                F.col("raw_1").alias("raw_score"), "prediction")
            parts.append(reloaded)
            original = t.predictions.select("qid", "docid", F.col("raw_1").alias("_r"),
                                            F.col("prediction").alias("_p"))
            mismatched = reloaded.join(original, ["qid", "docid"], "full").where(
                ~F.col("raw_score").eqNullSafe(F.col("_r")) | ~F.col("prediction").eqNullSafe(F.col("_p"))
            ).count()
            if mismatched:
                raise AssertionError(f"reloaded {t.name} differs on {mismatched} test rows")
        result = parts[0].unionByName(parts[1]).unionByName(parts[2])
        result.write.mode("overwrite").parquet(f"{out}/reloaded_scores")
    finally:
        _release(trained, inputs)
    return spark.read.parquet(f"{out}/reloaded_scores")


def score_pairs_with_saved_model_job(spark: SparkSession, data_dir: str,
                                     out_dir: str | None = None) -> DataFrame:
    """Score every kept pair with the saved text-to-feature model and logistic regression."""
    out = out_dir or fresh_dir(spark, "score_pairs_with_saved_model")
    _single_model(spark, data_dir, out, "logistic_regression")
    featurizer = PipelineModel.load(f"{out}/features/tfidf_model")
    classifier = PipelineModel.load(f"{out}/models/logistic_regression")
    from relpairs.operators.features import clean_text
    from relpairs.plans.dataset import pair_dataset_from

    rows = M.as_training(clean_text(pair_dataset_from(spark, data_dir)))
    scores = scored(classifier, featurizer.transform(rows)).select(
        "qid", "docid", "label", "probability", "prediction")
    scores.write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def sampled_logistic_baseline_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  train_n: int = 20_000, test_n: int = 5_000) -> DataFrame:
    """Unstandardised logistic regression on fixed-size keyed samples of both splits.

    Penalty 1 / train_rows, 200 iterations; reports sizes, fit time, class-1
    metrics, exact ROC area by class-1 probability and the confusion counts.
    """
    out = out_dir or fresh_dir(spark, "sampled_logistic_baseline")
    features = _features(spark, data_dir, out)
    cols = ["qid", "docid", "label", "features"]
    train = M.as_training(sample_n(features.train.select(*cols), train_n))
    train_rows = M.require_two_classes(train)
    train = M.sized_for_training(train, train_rows).persist()
    test = M.as_training(sample_n(features.test.select(*cols), test_n, seed=43)).persist()
    try:
        train.count()
        test.count()
        estimator = M.logistic_regression(max_iter=200, reg=1.0 / train_rows, standardization=False)
        sliced = M.compact_input(train)
        trained = fit_and_score("logistic_regression", estimator, train, test, sliced)
        sliced[1].unpersist()
        pred = trained.predictions
        counts = MET.binary_counts(pred)
        cls = MET.positive_class_from_counts(counts)
        auc = MET.roc_auc(pred, score_col="probability")
        result = counts.select(
            F.lit(train_rows).cast("long").alias("train_rows"),
            (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("test_rows"),
            F.lit(trained.train_time_s).alias("train_time_s"),
            MET._ratio(F.col("tn") + F.col("tp"),
                       F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("accuracy"),
            cls.select("precision").scalar().alias("precision"),
            cls.select("recall").scalar().alias("recall"),
            cls.select("f1").scalar().alias("f1"),
            auc.scalar().alias("roc_auc"),
            "tn", "fp", "fn", "tp",
        )
        result.write.mode("overwrite").parquet(f"{out}/baseline")
        pred.unpersist()
    finally:
        train.unpersist()
        test.unpersist()
    return spark.read.parquet(f"{out}/baseline")

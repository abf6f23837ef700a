"""The staged end-to-end run: pairs, features, models, tuning, quality.

Every stage reads what the previous stage wrote under one run folder and
writes its own outputs with overwrite semantics.  A stage counts as complete
only once its marker (a one-row table written after all of its outputs) is
committed; a restart skips complete stages and reruns an interrupted stage
from scratch, replacing whatever partial output it left.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from relpairs.functions.keyed import DEFAULT_SEED
from relpairs.operators import features as X
from relpairs.operators.models import OneClassError
from relpairs.plans.dataset import PairSettings, build_pairs, load_raw, write_pair_dataset
from relpairs.plans.experiments import tune_linear_svc, tune_logistic_regression, tuning_summary
from relpairs.plans.features import FeatureSet, featurize
from relpairs.plans.quality import write_quality_reports
from relpairs.plans.training import MODEL_NAMES, compare_models
from relpairs.sources.sinks import export_csv, read_features
from relpairs.sources.tables import read_dataset
from relpairs.sources.workspace import fresh_dir

STAGES = ("pairs", "features", "models", "tuning", "quality")
MARKER_SCHEMA = "stage string, output_rows long"


@dataclass(frozen=True)
class RunSettings:
    """Parameters of a staged run; the defaults are the standard run.

    ``seed`` drives the train/test split and the tuning sample; the negatives have their own in ``pairs``.
    """

    pairs: PairSettings = PairSettings()
    train_ratio: float = 0.8
    num_features: int = X.NUM_FEATURES
    min_doc_freq: int = X.MIN_DOC_FREQ
    classifiers: tuple[str, ...] = MODEL_NAMES
    tuning_fraction: float = 0.5
    seed: int = DEFAULT_SEED


class OtherSettingsError(ValueError):
    """A run folder was started with other settings."""


def _pairs(spark: SparkSession, data_dir: str, run_dir: str, settings: RunSettings) -> int:
    dataset = build_pairs(*load_raw(spark, data_dir), settings.pairs, materialize_dir=f"{run_dir}/pairs/stages")
    written = write_pair_dataset(spark, dataset, f"{run_dir}/pairs")
    labels = written.groupBy("label").count().collect()
    if len(labels) < 2:
        raise OneClassError(
            f"the pair dataset holds only label(s) {[r['label'] for r in labels]}; "
            "training needs both classes (is the negative pool empty?)")
    return sum(r["count"] for r in labels)


def _dataset(spark: SparkSession, run_dir: str) -> DataFrame:
    return read_dataset(spark, f"{run_dir}/pairs/pairs")


def _features(spark: SparkSession, data_dir: str, run_dir: str, settings: RunSettings) -> int:
    features = featurize(_dataset(spark, run_dir), f"{run_dir}/features", settings.train_ratio, settings.seed,
                         num_features=settings.num_features, min_doc_freq=settings.min_doc_freq)
    return features.train.count() + features.test.count()


def _feature_set(spark: SparkSession, run_dir: str) -> FeatureSet:
    from pyspark.ml import PipelineModel

    train, test = read_features(spark, f"{run_dir}/features/tables")
    return FeatureSet(train, test, PipelineModel.load(f"{run_dir}/features/tfidf_model"),
                      f"{run_dir}/features")


def _models(spark: SparkSession, data_dir: str, run_dir: str, settings: RunSettings) -> int:
    return compare_models(_feature_set(spark, run_dir), f"{run_dir}/models", settings.classifiers).count()


def _tuning(spark: SparkSession, data_dir: str, run_dir: str, settings: RunSettings) -> int:
    features = _feature_set(spark, run_dir)
    out = f"{run_dir}/tuning"
    sample = {"fraction": settings.tuning_fraction, "seed": settings.seed}
    lr = tune_logistic_regression(features, out, **sample)
    svc = tune_linear_svc(features, out, **sample)
    lr.grid.write.mode("overwrite").parquet(f"{out}/logistic_regression_grid")
    svc.grid.write.mode("overwrite").parquet(f"{out}/linear_svc_grid")
    export_csv(tuning_summary(lr, svc), f"{out}/tuning_report")
    return len(lr.model.avgMetrics) + len(svc.model.avgMetrics)


def _quality(spark: SparkSession, data_dir: str, run_dir: str, settings: RunSettings) -> int:
    return write_quality_reports(_dataset(spark, run_dir), f"{run_dir}/quality").count()


STAGE_RUNNERS: dict[str, Callable[[SparkSession, str, str, RunSettings], int]] = {
    "pairs": _pairs,
    "features": _features,
    "models": _models,
    "tuning": _tuning,
    "quality": _quality,
}


def _marker_path(run_dir: str, stage: str) -> str:
    return f"{run_dir}/_stages/{stage}"


def completed_rows(spark: SparkSession, run_dir: str, stage: str) -> int | None:
    """The recorded output rows of a complete stage, or None when it is not complete."""
    try:
        rows = spark.read.schema(MARKER_SCHEMA).json(_marker_path(run_dir, stage)).collect()
    except AnalysisException:
        return None
    return rows[0]["output_rows"] if rows else None


def _mark_complete(spark: SparkSession, run_dir: str, stage: str, rows: int) -> None:
    marker = spark.createDataFrame([(stage, int(rows))], MARKER_SCHEMA)
    marker.coalesce(1).write.mode("overwrite").json(_marker_path(run_dir, stage))


def _claim(spark: SparkSession, run_dir: str, settings: RunSettings) -> None:
    """Note the settings of a new run; refuse to go on with others, which would mix two runs."""
    path = f"{run_dir}/_stages/settings"
    try:
        noted = [r.value for r in spark.read.text(path).collect()]
    except AnalysisException:
        noted = []
    if not noted:  # new, or stopped before the note was whole
        spark.createDataFrame([(repr(settings),)], "value string").coalesce(1).write.mode("overwrite").text(path)
    elif noted != [repr(settings)]:
        raise OtherSettingsError(f"{run_dir} was started with {noted[0]}")


def run_stages(spark: SparkSession, data_dir: str, run_dir: str,
               stop_after: str | None = None, settings: RunSettings = RunSettings()) -> DataFrame:
    """Run (or resume) the staged job in ``run_dir``; ``stage, output_rows`` per stage run.

    ``stop_after`` ends the run after the named stage, leaving the rest for a
    later call on the same folder.  A folder keeps the ``settings`` it was started with.
    """
    _claim(spark, run_dir, settings)
    done = []
    for stage in STAGES:
        rows = completed_rows(spark, run_dir, stage)
        if rows is None:
            rows = STAGE_RUNNERS[stage](spark, data_dir, run_dir, settings)
            _mark_complete(spark, run_dir, stage, rows)
        done.append((stage, int(rows)))
        if stage == stop_after:
            break
    return spark.createDataFrame(done, MARKER_SCHEMA)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh run folder under the shared work folder."""
    return fresh_dir(spark, name)


# ---------------------------------------------------------------- jobs


def run_all_stages_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run every stage in order into one (by default fresh) run folder."""
    return run_stages(spark, data_dir, run_dir or new_run_dir(spark, "run_all_stages"))


def resume_after_stop_job(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                          stop_after: str = "models") -> DataFrame:
    """Stop a run after ``stop_after``, then restart it on the same folder to completion.

    The restart skips the completed stages and returns the rows of all five.
    """
    folder = run_dir or new_run_dir(spark, "resume_after_stop")
    run_stages(spark, data_dir, folder, stop_after=stop_after)
    return run_stages(spark, data_dir, folder)



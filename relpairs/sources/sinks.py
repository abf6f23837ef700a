"""Writers: pair datasets, head samples, feature tables, models and CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAIR_KEYS = ["qid", "docid"]


def write_dataset(df: DataFrame, path: str, partition_cols: tuple[str, ...] = ("label",)) -> None:
    """Overwrite a Parquet dataset partitioned by ``label`` (and any extra columns)."""
    df.write.mode("overwrite").partitionBy(*partition_cols).parquet(path)


def write_head_sample(df: DataFrame, path: str, n: int = 50_000, keys=PAIR_KEYS) -> DataFrame:
    """Write the first ``n`` rows by key as one unpartitioned Parquet dataset.

    A head, not a random sample: ordering by the key before the limit makes it
    reproducible (Spark plans it as one bounded top-n).
    """
    head = df.orderBy(*keys).limit(n)
    head.write.mode("overwrite").parquet(path)
    return head


def write_features(rows: DataFrame, features_dir: str, split_col: str = "split") -> None:
    """Write feature rows as the train and test tables of one folder, in one pass.

    The tables are ``<features_dir>/split=train`` and ``<features_dir>/split=test``.
    """
    rows.write.mode("overwrite").partitionBy(split_col).parquet(features_dir)


def read_features(spark: SparkSession, features_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read back the train and test feature tables."""
    return (
        spark.read.parquet(f"{features_dir}/split=train"),
        spark.read.parquet(f"{features_dir}/split=test"),
    )


def save_model(model, path: str) -> None:
    """Save a fitted pipeline, classifier or cross-validated model, replacing old content."""
    model.write().overwrite().save(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a small report as exactly one CSV part file with a header line.

    Only for report-sized results: one task writes the file.
    """
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report written by :func:`export_csv` with a fixed schema."""
    return spark.read.option("header", True).schema(schema).csv(path)


def count_by_label(df: DataFrame) -> DataFrame:
    """``label, count`` of a dataset."""
    return df.groupBy("label").agg(F.count(F.lit(1)).alias("count"))

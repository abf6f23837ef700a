"""Intermediate tables, written once to the shared work folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from relpairs.sources.workspace import fresh_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and return it reread.

    The written table cuts the lineage: a lost executor repeats tasks of the
    current step only, and rows read twice are the same both times.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

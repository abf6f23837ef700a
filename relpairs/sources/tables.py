"""Scans of the raw inputs and of written datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw, headerless TSV layouts of the three inputs.
QUERIES_SCHEMA = T.StructType(
    [T.StructField("qid", T.StringType()), T.StructField("query", T.StringType())]
)
QRELS_SCHEMA = T.StructType(
    [
        T.StructField("qid", T.StringType()),
        T.StructField("unused", T.StringType()),
        T.StructField("docid", T.StringType()),
        T.StructField("relevance", T.IntegerType()),
    ]
)
COLLECTION_SCHEMA = T.StructType(
    [T.StructField("docid", T.StringType()), T.StructField("passage", T.StringType())]
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _field(value: Column) -> Column:
    """One raw field: a leading double quote is dropped, and with it a closing
    double quote at the very end; an empty result is null."""
    quoted = value.startswith('"')
    inner = (
        F.when(quoted & (F.length(value) >= 2) & value.endswith('"'),
               value.substr(F.lit(2), F.length(value) - 2))
        .when(quoted, value.substr(F.lit(2), F.length(value)))
        .otherwise(value)
    )
    return F.when(inner != "", inner)


def _read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headerless tab-separated lines with a fixed schema, one row per non-empty line.

    Missing fields are null and extra fields are dropped; integer fields that
    are empty or not 32-bit integers read as null.  Lines are split by the
    text source, so files are read in parallel splits and nothing is quoted
    across lines.  Unlike the CSV source, a line made only of tabs and spaces
    still yields its row.
    """
    lines = spark.read.text(path).where(F.col("value") != "")
    parts = F.split(F.col("value"), "\t", -1)
    cols = []
    for i, field in enumerate(schema.fields):
        raw = _field(F.get(parts, i))
        if isinstance(field.dataType, T.StringType):
            cols.append(raw.alias(field.name))
        else:
            cols.append(raw.try_cast(field.dataType).alias(field.name))
    return lines.select(*cols)


def read_queries_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``qid<TAB>query`` files."""
    return _read_tsv(spark, path, QUERIES_SCHEMA)


def read_qrels_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``qid<TAB>unused<TAB>docid<TAB>relevance`` files; bad grades read as null."""
    return _read_tsv(spark, path, QRELS_SCHEMA)


def read_collection_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``docid<TAB>passage`` files."""
    return _read_tsv(spark, path, COLLECTION_SCHEMA)


def read_dataset(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A written pair dataset; ``label`` comes back from the partition folders.

    Only the named columns are scanned.  Helper partition columns other than
    ``label`` are dropped.
    """
    df = spark.read.parquet(path)
    if columns is not None:
        return df.select(*columns)
    keep = [c for c in df.columns if not c.startswith("_")]
    return df.select(*keep)

"""Row checks of the raw tables: pass valid rows on, quarantine the rest with a reason.

Each row gets ``reason`` = null when valid, else the first rule it fails.
Per-key facts (does an id have conflicting texts?) come from one grouped
aggregation joined back on the key, so a heavily repeated key is combined
map-side and its join is split by adaptive execution rather than sorted into
one window task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relpairs.functions.text import is_blank, is_digit_id


def _texts_conflict(col: str) -> Column:
    """Within a key group: do the texts differ, null counting as a value?"""
    two = F.coalesce(F.min(col) != F.max(col), F.lit(False))
    mixed_null = (F.count(col) > 0) & (F.count(col) < F.count(F.lit(1)))
    return two | mixed_null


def _first_failing(rules: list[tuple[Column, str]]) -> Column:
    reason = F.lit(None).cast("string")
    for cond, name in reversed(rules):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def _validate_texts(df: DataFrame, key: str, text: str, prefix: str) -> DataFrame:
    flags = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(_texts_conflict(text).alias("_conflict"))
    )
    joined = df.join(flags, key, "left")
    reason = _first_failing([
        (F.col(key).isNull(), f"null_{key}"),
        (~is_digit_id(F.col(key)), f"bad_{key}"),
        (F.col(text).isNull(), f"null_{text}"),
        (is_blank(F.col(text)), f"blank_{text}"),
        (F.col("_conflict"), f"conflicting_{key}"),
    ])
    return joined.select(key, text, reason.alias("reason"))


def validate_queries(queries: DataFrame) -> DataFrame:
    """``qid, query, reason``: null_qid, bad_qid, null_query, blank_query, conflicting_qid."""
    return _validate_texts(queries, "qid", "query", "query")


def validate_passages(passages: DataFrame) -> DataFrame:
    """``docid, passage, reason``: null_docid, bad_docid, null_passage, blank_passage, conflicting_docid."""
    return _validate_texts(passages, "docid", "passage", "passage")


VALID_GRADES = (0, 3)


def validate_qrels(qrels: DataFrame, queries: DataFrame, passages: DataFrame) -> DataFrame:
    """``qid, unused, docid, relevance, reason`` for every judgment row.

    Rules: null_qid, null_docid, bad_relevance (null or outside 0..3),
    unknown_qid, unknown_docid, conflicting_relevance (another row of the pair
    has a different valid grade).  Exact repeats are valid.
    """
    lo, hi = VALID_GRADES
    valid_grade = F.col("relevance").between(lo, hi)
    known_q = queries.where(F.col("qid").isNotNull()).select("qid").distinct().withColumn(
        "_q_known", F.lit(True))
    known_d = passages.where(F.col("docid").isNotNull()).select("docid").distinct().withColumn(
        "_d_known", F.lit(True))
    grades = (
        qrels.where(F.col("qid").isNotNull() & F.col("docid").isNotNull() & valid_grade)
        .groupBy("qid", "docid")
        .agg((F.min("relevance") != F.max("relevance")).alias("_conflict"))
    )
    joined = (
        qrels.join(known_q, "qid", "left")
        .join(known_d, "docid", "left")
        .join(grades, ["qid", "docid"], "left")
    )
    reason = _first_failing([
        (F.col("qid").isNull(), "null_qid"),
        (F.col("docid").isNull(), "null_docid"),
        (~F.coalesce(valid_grade, F.lit(False)), "bad_relevance"),
        (F.col("_q_known").isNull(), "unknown_qid"),
        (F.col("_d_known").isNull(), "unknown_docid"),
        (F.col("_conflict"), "conflicting_relevance"),
    ])
    return joined.select("qid", "unused", "docid", "relevance", reason.alias("reason"))


def write_checked(checked: DataFrame, out_dir: str) -> None:
    """Write checked rows in one pass: ``outcome=valid`` is the clean table,
    ``outcome=quarantine`` holds rejected rows with their reason."""
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    checked.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(
        out_dir)

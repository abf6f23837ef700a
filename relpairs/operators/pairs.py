"""Labelled query-passage pairs from raw queries, judgments and passages.

The steps, in order: clean the queries, optionally cap them, keep the
judgments of the chosen queries, take the relevant pairs as positives, draw
negatives from a shared pool of judged passages, union both, and attach the
query and passage texts.

Scale notes: every join is an equi-join left to Spark's planner (broadcast when
a side is small by its statistics, sort-merge otherwise, with AQE splitting
skewed keys such as one query judged for a large share of all passages).  No
step collects rows on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relpairs.functions.text import pair_text

PAIR_COLUMNS = ["qid", "docid", "query", "passage", "text", "label"]


def clean_queries(queries: DataFrame) -> DataFrame:
    """Drop null ids; one row per ``qid`` with its smallest non-null text.

    The text is null only when every row of the id has a null text.  ``min``
    aggregates map-side, so repeated ids cost one partial aggregation.
    """
    return (
        queries.where(F.col("qid").isNotNull())
        .groupBy("qid")
        .agg(F.min("query").alias("query"))
    )


def first_n_queries(queries: DataFrame, n: int = 20_000) -> DataFrame:
    """The cleaned queries with the ``n`` smallest ids in string order ("10" < "2")."""
    return clean_queries(queries).orderBy("qid").limit(n)


def restrict_qrels(qrels: DataFrame, chosen_queries: DataFrame) -> DataFrame:
    """Judgments whose ``qid`` is one of the chosen queries; repeats stay."""
    return qrels.join(chosen_queries.select("qid"), "qid", "left_semi").select(
        "qid", "unused", "docid", "relevance"
    )


def positive_pairs(judgments: DataFrame) -> DataFrame:
    """Distinct ``(qid, docid)`` with ``relevance > 0``, labelled 1."""
    return (
        judgments.where(F.col("relevance") > 0)
        .select("qid", "docid")
        .distinct()
        .withColumn("label", F.lit(1))
    )


def judged_documents(judgments: DataFrame) -> DataFrame:
    """Distinct non-null passages judged for the chosen queries, whatever the grade."""
    return judgments.where(F.col("docid").isNotNull()).select("docid").distinct()


def union_pairs(positives: DataFrame, negatives: DataFrame) -> DataFrame:
    """Bag union by name; negative sampling makes the sides disjoint."""
    cols = ["qid", "docid", "label"]
    return positives.select(*cols).unionByName(negatives.select(*cols))


def dedup_passages(passages: DataFrame) -> DataFrame:
    """One row per non-null ``docid`` with its smallest non-null passage."""
    return (
        passages.where(F.col("docid").isNotNull())
        .groupBy("docid")
        .agg(F.min("passage").alias("passage"))
    )


def prune_collection(passages: DataFrame, pairs: DataFrame) -> DataFrame:
    """Passages rows whose ``docid`` some pair needs; repeated ids keep all rows."""
    needed = pairs.where(F.col("docid").isNotNull()).select("docid").distinct()
    return passages.join(needed, "docid", "left_semi").select("docid", "passage")


def attach_text(pairs: DataFrame, chosen_queries: DataFrame, passages: DataFrame) -> DataFrame:
    """Add query and passage text and the combined ``text`` field.

    Pairs without a passage row vanish.  Passages that no pair needs are left out
    first; the rest are reduced to one row per id (map-side first), and the join
    with the pairs reuses that partitioning.
    ``(qid, docid)`` is already unique: positives are distinct, negatives are
    unique per query and disjoint from them, and each id keeps one passage.
    """
    texts = dedup_passages(prune_collection(passages, pairs))
    return (
        pairs.join(texts, "docid")
        .join(chosen_queries.select("qid", "query"), "qid")
        .withColumn("text", pair_text(F.col("query"), F.col("passage")))
        .select(*PAIR_COLUMNS)
    )


def finalize_pairs(df: DataFrame) -> DataFrame:
    """Drop rows without text or label and keep one row per (qid, docid).

    The pair builder already yields unique, non-null rows; this guards pair
    tables from elsewhere.  The kept row is the smallest by (query, passage,
    label), so the result does not depend on row order.
    """
    kept = df.where(F.col("text").isNotNull() & F.col("label").isNotNull())
    best = F.min(F.struct("query", "passage", "text", "label"))
    return kept.groupBy("qid", "docid").agg(best.alias("_r")).select(
        "qid", "docid", "_r.query", "_r.passage", "_r.text", "_r.label")

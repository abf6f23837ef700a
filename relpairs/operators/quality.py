"""Data-quality measures of raw tables and of the pair dataset.

Every measure is an aggregation that Spark combines map-side before any
shuffle.  Exact medians come from a histogram of lengths (one row per distinct
length), never from buffering all values in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relpairs.functions.text import char_length

DECILES = [round(i / 10, 1) for i in range(1, 10)]


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _scalar(df: DataFrame) -> Column:
    """A one-row, one-column DataFrame as a scalar subquery column (null when empty)."""
    return df.scalar()


def row_counts(split: DataFrame, split_col: str = "split") -> DataFrame:
    """Rows of the dataset and of each side of a split, in one pass.

    ``dataset, rows`` for 'pairs', 'train' and 'test'; an empty side gives 0.
    """
    totals = split.agg(
        F.count(F.lit(1)).alias("pairs"),
        _count_if(F.col(split_col) == "train").alias("train"),
        _count_if(F.col(split_col) == "test").alias("test"),
    )
    return totals.select(
        F.expr("stack(3, 'pairs', pairs, 'train', train, 'test', test) AS (dataset, rows)")
    )


def label_distribution(df: DataFrame, label_col: str = "label") -> DataFrame:
    """``label, count`` for each label present."""
    return df.groupBy(label_col).agg(F.count(F.lit(1)).alias("count"))


def missingness(df: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """Null counts per column (empty strings are not missing); nulls on empty input.

    ``columns`` maps output names to input columns.
    """
    columns = columns or {
        "missing_query": "query", "missing_passage": "passage", "missing_label": "label"}
    return df.agg(*[
        F.sum(F.col(src).isNull().cast("long")).alias(name) for name, src in columns.items()
    ])


def _lengths(df: DataFrame) -> DataFrame:
    return df.select(
        char_length(F.col("query")).alias("query_len"),
        char_length(F.col("passage")).alias("passage_len"),
    )


def length_histogram(df: DataFrame, columns=("query", "passage")) -> DataFrame:
    """``column_name, len, n``: rows per character length of each non-null text.

    One pass over the data, combined map-side; the result has one row per
    distinct length, so it is bounded by the longest text, not by the row count.
    """
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), char_length(F.col(c)).alias("len"))
        for c in columns
    ])
    return (
        df.select(F.inline(cells))
        .where(F.col("len").isNotNull())
        .groupBy("column_name", "len")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def length_summary(hist: DataFrame) -> DataFrame:
    """Per column: lower median, mean and maximum length from a length histogram.

    The median is the smallest length with at least half of the lengths at or
    below it, so always an input value (2 for 1, 2, 3, 4).
    """
    upto = Window.partitionBy("column_name").orderBy("len").rowsBetween(
        Window.unboundedPreceding, 0)
    whole = Window.partitionBy("column_name")
    ranked = hist.withColumn("_cum", F.sum("n").over(upto)).withColumn(
        "_total", F.sum("n").over(whole))
    return ranked.groupBy("column_name").agg(
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("len"))).alias("median"),
        (F.sum(F.col("len").cast("long") * F.col("n")) / F.sum("n")).alias("mean"),
        F.max("len").alias("max"),
    )


def _pick(name: str, field: str) -> Column:
    return F.max(F.when(F.col("column_name") == name, F.col(field)))


def text_length_stats(df: DataFrame) -> DataFrame:
    """Median, mean and maximum character lengths of query and passage (one row).

    A column without non-null values gives nulls.
    """
    summary = length_summary(length_histogram(df))
    return summary.agg(
        _pick("query", "median").cast("int").alias("query_len_median"),
        _pick("passage", "median").cast("int").alias("passage_len_median"),
        _pick("query", "mean").cast("double").alias("query_len_mean"),
        _pick("passage", "mean").cast("double").alias("passage_len_mean"),
        _pick("passage", "max").cast("int").alias("passage_len_max"),
    )


def quality_summary(df: DataFrame) -> DataFrame:
    """Missing values, rows per label and text length statistics in one row."""
    counts = df.agg(
        F.sum(F.col("query").isNull().cast("long")).alias("missing_query"),
        F.sum(F.col("passage").isNull().cast("long")).alias("missing_passage"),
        F.sum(F.col("label").isNull().cast("long")).alias("missing_label"),
        _count_if(F.col("label") == 0).cast("long").alias("rows_label_0"),
        _count_if(F.col("label") == 1).cast("long").alias("rows_label_1"),
    )
    stats = text_length_stats(df)
    return counts.select("*", *[_scalar(stats.select(c)).alias(c) for c in stats.columns])


def approx_length_quantiles(df: DataFrame, quantiles=DECILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate length quantiles of query and passage.

    ``percentile_approx`` keeps a mergeable sketch per task; with accuracy
    10,000 a returned value's rank is within n / 10,000 of the target rank.
    One row per (column_name, q); a column without values has no rows.
    """
    lengths = _lengths(df)
    qs = F.array(*[F.lit(q) for q in quantiles])
    sketch = lengths.agg(
        F.percentile_approx("query_len", qs, accuracy).alias("query"),
        F.percentile_approx("passage_len", qs, accuracy).alias("passage"),
    )
    q_list = F.array(*[F.lit(q) for q in quantiles])
    rows = []
    for name in ("query", "passage"):
        rows.append(
            sketch.select(
                F.lit(name).alias("column_name"),
                F.inline(F.arrays_zip(q_list.alias("q"), F.col(name).alias("value"))),
            )
        )
    out = rows[0].unionByName(rows[1])
    return out.where(F.col("value").isNotNull()).select(
        "column_name", F.col("q").cast("double"), F.col("value").cast("int"))


def approx_distinct_counts(qrels: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct judged queries, passages and pairs (one pass)."""
    both = F.col("qid").isNotNull() & F.col("docid").isNotNull()
    est = qrels.agg(
        F.approx_count_distinct("qid", rsd).alias("qids"),
        F.approx_count_distinct("docid", rsd).alias("docids"),
        F.approx_count_distinct(F.when(both, F.struct("qid", "docid")), rsd).alias("pairs"),
    )
    return est.select(
        F.expr("stack(3, 'qids', qids, 'docids', docids, 'pairs', pairs) AS (measure, estimate)")
    )


def relevance_distribution(qrels: DataFrame) -> DataFrame:
    """Rows and distinct (qid, docid) per raw relevance value, null included.

    A pair is a struct, so null ids count as a value.  The distinct count runs
    as two stacked partial aggregations, not one group buffer per grade.
    """
    per_pair = qrels.groupBy("relevance", "qid", "docid").agg(F.count(F.lit(1)).alias("_n"))
    return per_pair.groupBy("relevance").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("pairs"))


def negative_diversity(pool: DataFrame, dataset: DataFrame) -> DataFrame:
    """How varied the sampled negatives are (one row)."""
    per_query = dataset.where(F.col("qid").isNotNull()).groupBy("qid").agg(
        F.max((F.col("label") == 1).cast("int")).alias("_pos"),
        F.max((F.col("label") == 0).cast("int")).alias("_neg"),
    )
    query_counts = per_query.agg(
        _count_if(F.col("_pos") == 1).cast("long").alias("queries_with_positive"),
        _count_if((F.col("_pos") == 1) & (F.col("_neg") == 0)).cast("long").alias(
            "queries_without_negative"),
    )
    negatives = dataset.where(F.col("label") == 0)
    neg_passages = negatives.select("docid").distinct().agg(F.count(F.lit(1)))
    return query_counts.select(
        _scalar(pool.agg(F.count(F.lit(1)))).alias("pool_size"),
        _scalar(negatives.agg(F.count(F.lit(1)))).alias("negatives"),
        _scalar(neg_passages).alias("distinct_negative_passages"),
        "queries_with_positive",
        "queries_without_negative",
    )


def split_leakage(split: DataFrame, split_col: str = "split") -> DataFrame:
    """Queries per side, and queries and passages found on both sides (one row)."""
    def sides(key: str) -> DataFrame:
        return split.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.max((F.col(split_col) == "train").cast("int")).alias("_tr"),
            F.max((F.col(split_col) == "test").cast("int")).alias("_te"),
        )

    q = sides("qid").agg(
        _count_if(F.col("_tr") == 1).cast("long").alias("queries_train"),
        _count_if(F.col("_te") == 1).cast("long").alias("queries_test"),
        _count_if((F.col("_tr") == 1) & (F.col("_te") == 1)).cast("long").alias("queries_both"),
    )
    d = sides("docid").agg(_count_if((F.col("_tr") == 1) & (F.col("_te") == 1)).cast("long"))
    return q.select("*", _scalar(d).alias("passages_both"))


def _differs(col: str) -> Column:
    """Within a group: do the values of ``col`` differ, null counting as a value?"""
    has_two = F.coalesce(F.min(col) != F.max(col), F.lit(False))
    some_null = (F.count(col) > 0) & (F.count(col) < F.count(F.lit(1)))
    return has_two | some_null


def duplicate_keys(df: DataFrame, keys: list[str], payload: list[str], name: str) -> DataFrame:
    """Repeated keys, rows beyond the first per key and keys with conflicting rows."""
    present = F.col(keys[0]).isNotNull()
    for key in keys[1:]:
        present = present & F.col(key).isNotNull()
    keyed = df.where(present)
    conflict = _differs(payload[0])
    for col in payload[1:]:
        conflict = conflict | _differs(col)
    per_key = keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), conflict.alias("_conflict"))
    return per_key.agg(
        _count_if(F.col("_n") > 1).cast("long").alias("repeated_keys"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("extra_rows"),
        _count_if(F.col("_conflict")).cast("long").alias("conflicting_keys"),
    ).select(F.lit(name).alias("table_name"), "*")


def duplicate_key_report(queries: DataFrame, passages: DataFrame, qrels: DataFrame) -> DataFrame:
    """Duplicate-key counts of the three raw tables, one row per table."""
    return (
        duplicate_keys(queries, ["qid"], ["query"], "queries")
        .unionByName(duplicate_keys(passages, ["docid"], ["passage"], "passages"))
        .unionByName(duplicate_keys(qrels, ["qid", "docid"], ["unused", "relevance"], "qrels"))
    )


def _dangling(rows: DataFrame, key: str, others: DataFrame, other_key: str, check: str) -> DataFrame:
    known = others.where(F.col(other_key).isNotNull()).select(F.col(other_key).alias(key)).distinct()
    missing = rows.where(F.col(key).isNotNull()).select(key).join(known, key, "left_anti")
    return missing.agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("distinct_ids")
    ).select(F.lit(check).alias("check"), "rows", "distinct_ids")


def referential_integrity(queries: DataFrame, qrels: DataFrame, passages: DataFrame) -> DataFrame:
    """Judgments pointing at missing rows, and queries or passages never judged."""
    return (
        _dangling(qrels, "qid", queries, "qid", "qrels_qid_not_in_queries")
        .unionByName(_dangling(qrels, "docid", passages, "docid", "qrels_docid_not_in_passages"))
        .unionByName(_dangling(queries, "qid", qrels, "qid", "queries_without_judgment"))
        .unionByName(_dangling(passages, "docid", qrels, "docid", "passages_never_judged"))
    )


def most_judged_queries(qrels: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` queries with the most judgment rows: ``qid, rows, passages, share``.

    ``share`` is the query's fraction of all judgment rows (null ids included
    in the total).  A query holding a large share skews every join on qid.
    The per-query counts aggregate map-side; the top-n keeps ``n`` rows per task.
    """
    total = qrels.agg(F.count(F.lit(1))).scalar()
    per_query = qrels.where(F.col("qid").isNotNull()).groupBy("qid").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("docid").alias("passages"))
    return per_query.select(
        "qid", "rows", "passages", (F.col("rows") / total).alias("share")
    ).orderBy(F.col("rows").desc(), "qid").limit(n)


def passage_fanout(qrels: DataFrame) -> DataFrame:
    """How many passages are judged for exactly q distinct queries: ``queries, passages``."""
    per_passage = qrels.where(F.col("docid").isNotNull() & F.col("qid").isNotNull()).groupBy(
        "docid").agg(F.countDistinct("qid").alias("queries"))
    return per_passage.groupBy("queries").agg(F.count(F.lit(1)).alias("passages"))


def label_noise(qrels: DataFrame) -> DataFrame:
    """Per judged query its pairs, those whose repeated grades disagree, and their share.

    Only complete judgments with a grade from 0 to 3 count; exact repeats change nothing.
    """
    graded = F.col("qid").isNotNull() & F.col("docid").isNotNull() & F.col("relevance").between(0, 3)
    pairs = qrels.where(graded).groupBy("qid", "docid").agg(
        (F.min("relevance") < F.max("relevance")).cast("long").alias("_differs"))
    return pairs.groupBy("qid").agg(F.count(F.lit(1)).alias("pairs"), F.sum("_differs").alias("disagreeing_pairs")).select(
        "qid", "pairs", "disagreeing_pairs", (F.col("disagreeing_pairs") / F.col("pairs")).alias("share"))

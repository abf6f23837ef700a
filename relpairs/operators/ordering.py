"""Global orderings computed in parallel and deterministically.

A window without ``partitionBy`` moves every row into one task.  These helpers
cut the value range into buckets instead: boundaries come from a keyed-hash
sample of the values (about 20 per bucket, the only rows that reach the
driver), each row's bucket is a pure function of its value, rows are numbered
or summed inside their bucket, and a per-bucket offset is added from one small
row per bucket.  Because buckets depend only on values, a recomputed task
(after a lost executor, say) lands every row in the same bucket again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relpairs.functions.keyed import keyed_uniform

SAMPLES_PER_BUCKET = 20


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_boundaries(df: DataFrame, order_col: str, buckets: int, rows: int) -> list:
    """Up to ``buckets - 1`` increasing boundaries splitting ``order_col`` into even ranges."""
    if buckets <= 1 or rows == 0:
        return []
    rate = min(1.0, SAMPLES_PER_BUCKET * buckets / rows)
    sample = df.where(keyed_uniform("range", order_col) < F.lit(rate)).select(order_col)
    values = sorted(r[0] for r in sample.collect() if r[0] is not None)
    if not values:
        return []
    picks = []
    for i in range(1, buckets):
        v = values[min(len(values) - 1, math.floor(i * len(values) / buckets))]
        if not picks or v > picks[-1]:
            picks.append(v)
    return picks


def range_bucket(order_col: str, boundaries: list) -> Column:
    """Number of boundaries at or below the value: 0..len(boundaries), monotone."""
    if not boundaries:
        return F.lit(0)
    bounds = F.array(*[F.lit(b) for b in boundaries])
    return F.size(F.filter(bounds, lambda b: b <= F.col(order_col)))


def _bucketed(df: DataFrame, order_col: str, buckets: int | None) -> DataFrame:
    n = _bucket_count(df, buckets)
    rows = df.count()
    bounds = range_boundaries(df, order_col, n, rows)
    return df.withColumn("_bucket", range_bucket(order_col, bounds))


def _offsets(per_bucket: DataFrame, size_col: str) -> DataFrame:
    # One row per bucket: a bounded, tiny table.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(
        "_bucket", F.coalesce(F.sum(size_col).over(before), F.lit(0)).alias("_offset"))


def dense_index(df: DataFrame, order_col: str, index_col: str = "index",
                buckets: int | None = None) -> DataFrame:
    """Number the rows 0..n-1 in ``order_col`` order (values must be distinct)."""
    bucketed = _bucketed(df, order_col, buckets)
    local = bucketed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col)) - 1)
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    return (
        local.join(F.broadcast(_offsets(sizes, "_size")), "_bucket")
        .withColumn(index_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_bucket", "_local", "_offset")
    )


def exclusive_prefix_sum(df: DataFrame, order_col: str, value_col: str, out_col: str,
                         buckets: int | None = None) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over all rows with a smaller ``order_col``.

    ``order_col`` values must be distinct (aggregate by them first).
    """
    bucketed = _bucketed(df, order_col, buckets)
    below = (
        Window.partitionBy("_bucket").orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = bucketed.withColumn("_local", F.coalesce(F.sum(value_col).over(below), F.lit(0)))
    totals = bucketed.groupBy("_bucket").agg(F.sum(value_col).alias("_total"))
    return (
        local.join(F.broadcast(_offsets(totals, "_total")), "_bucket")
        .withColumn(out_col, F.col("_offset") + F.col("_local"))
        .drop("_bucket", "_local", "_offset")
    )

"""Exact order statistics of a large column from small histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 4096


def kth_largest(df: DataFrame, column: str, k: int) -> float | None:
    """The ``k``-th largest finite value of a double column, or None if there are fewer.

    Each pass counts the values in equal bins between two bounds and goes on inside
    the bin that holds the answer, so at most BINS rows reach the driver at a time.
    """
    values = df.select(F.col(column).alias("v")).where("v is not null")
    low, high, rows = values.agg(F.min("v"), F.max("v"), F.count("*")).first()
    if k < 1 or k > rows:
        return None
    while low < high:
        width = (high - low) / BINS
        place = F.least(F.floor((F.col("v") - F.lit(low)) / F.lit(width)), F.lit(BINS - 1)) if width else F.lit(0)
        inside = values.where(F.col("v").between(low, high)).groupBy(place.alias("bin"))
        counted = inside.agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()
        for row in sorted(counted, reverse=True):
            if k <= row.n:
                break
            k -= row.n
        if (row.lo, row.hi) == (low, high):
            return high if k == 1 else low
        low, high = row.lo, row.hi
    return low

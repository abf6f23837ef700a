"""Connected components of a link table, without gathering links in one place."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relpairs.sources.staging import staged

# Links that one local union-find holds at a time.
FOREST_LINKS = 500_000


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    def links() -> pd.DataFrame:
        pairs = [(x, root(x)) for x in parent]
        return pd.DataFrame([p for p in pairs if p[0] != p[1]], columns=["a", "b"], dtype="int64")

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        if len(parent) > FOREST_LINKS:
            yield links()
            parent.clear()
    yield links()


def components(links: DataFrame) -> DataFrame:
    """``node``, ``component``: the smallest node reachable over ``links`` (longs ``a``, ``b``).

    Each task first reduces its links by union-find to a forest.  Rounds of star
    joins then tie every node to the smallest neighbour of its neighbours until
    nothing changes.  Only nodes with a link to another node are returned.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = staged(pairs.mapInPandas(_forest, "a long, b long").distinct(), "components")
    seen = None
    while True:
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("m", "a").alias("b"))
        large = large.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("p")).select("p.*")
        pairs = staged(small.where("a <> b").distinct(), "components")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now

"""Exact top-k search by inner product with one k-d tree per shard of the vectors.

A tree splits its vectors at the median of the widest dimension and keeps the tight
box of every node.  The box bounds the score of all vectors inside, so a search takes
nodes in order of their bounds and stops below the k-th best score.  Each query first
searches one shard; the k-th score found there goes along to all others.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relpairs.sources.staging import staged

LEAF = 256
SHARD_ROWS = 8192
BLOCK_QUERIES = 8192


class BoxTree:
    """K-d tree over whole-number vectors (float64, exact) with their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order, self.nodes = np.arange(len(ids)), []
        low, high = [], []

        def add(start: int, stop: int) -> int:
            part = vectors[order[start:stop]]
            number = len(self.nodes)
            low.append(part.min(axis=0))
            high.append(part.max(axis=0))
            self.nodes.append((start, stop, -1, -1))
            spread = high[number] - low[number]
            if stop - start > LEAF and spread.max(initial=0) > 0:
                middle = (stop - start) // 2
                order[start:stop] = order[start:stop][np.argpartition(part[:, spread.argmax()], middle)]
                self.nodes[number] = (start, stop, add(start, start + middle), add(start + middle, stop))
            return number

        add(0, len(ids))
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high = np.array(low), np.array(high)

    def search(self, queries: np.ndarray, own: np.ndarray, least: np.ndarray, k: int):
        """Per query: up to k (score, id) of at least ``least``, best first, without its ``own`` id."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        for query, bound, me, floor in zip(queries, bounds.tolist(), own.tolist(), least.tolist(), strict=True):
            best: list[tuple[float, int]] = []
            heap = [(-bound[0], 0)]
            # Nodes at the k-th score itself count: they may hold a smaller id.
            while heap and -heap[0][0] >= floor:
                start, stop, left, right = self.nodes[heapq.heappop(heap)[1]]
                if left >= 0:
                    heapq.heappush(heap, (-bound[left], left))
                    heapq.heappush(heap, (-bound[right], right))
                    continue
                scores, ids = self.vectors[start:stop] @ query, self.ids[start:stop]
                good = np.flatnonzero((scores >= floor) & (ids != me))
                if len(good) > k:  # keep what ties with the k-th
                    good = good[scores[good] >= np.partition(scores[good], -k)[-k]]
                best = sorted(best + [(-s, i) for s, i in zip(scores[good].tolist(), ids[good].tolist(), strict=True)])[:k]
                if len(best) == k:
                    floor = max(floor, -best[-1][0])
            yield [(-s, i) for s, i in best]


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but its own id's.

    Both tables have ``vec_id`` (long) and ``vector``, an array of whole numbers as
    doubles whose products sum to less than 2^53.  Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``; ties go to the smaller id.  Only vectors of the query's
    length are compared.  A query row that repeats is answered once.
    """
    vectors = staged(vectors.select("vec_id", "vector", F.size("vector").alias("width")), "vector_search")
    queries = staged(queries.select("vec_id", "vector", F.size("vector").alias("width")).distinct(), "vector_search")
    shards = vectors.count() // SHARD_ROWS + 1
    blocks = queries.count() // BLOCK_QUERIES + 1
    keys = ["width", "shard", "block"]
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shards))).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    asked = queries.withColumn("block", block).withColumn("home", F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(shards)))

    def search(those: pd.DataFrame, here: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(those) and len(here):
            tree = BoxTree(here["vec_id"].to_numpy(), np.stack(here["vector"].to_numpy()))
            found = tree.search(np.stack(those["vector"].to_numpy()), those["vec_id"].to_numpy(),
                                those["least"].to_numpy(), k)
            rows = [(q, i, s) for q, best in zip(those["vec_id"], found, strict=True) for s, i in best]
        frame = pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])
        return frame.astype({"query_id": "int64", "vec_id": "int64", "score": "int64"})

    def search_all(asked: DataFrame) -> DataFrame:
        return asked.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(
            search, "query_id long, vec_id long, score long")

    first = asked.withColumn("shard", F.col("home")).withColumn("least", F.lit(float("-inf")))
    near = staged(search_all(first), "vector_search")
    least = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("kth"))
    rest = asked.join(least.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").withColumn(
        "least", F.coalesce("kth", F.lit(float("-inf")))).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))).where("shard <> home")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.unionAll(search_all(rest.drop("kth"))).withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Leaves out vectors that are null or hold a null or non-finite component.
    """
    x = F.col("embedding").cast("array<double>")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return embeddings.where(x.isNotNull() & ~odd & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector"))

"""Reproducible sampling: negative pools and draws, splits, folds and samples.

Every draw is a keyed hash (see :mod:`relpairs.functions.keyed`), so results do
not depend on partitioning, row order or cluster size, and a larger fraction
always gives a superset.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relpairs.functions.draws import smallest_draws
from relpairs.functions.keyed import DEFAULT_SEED, keyed_uniform
from relpairs.operators.ordering import dense_index
from relpairs.sources.staging import staged

PAIR_KEYS = ("qid", "docid")

# Most passage ids of the pool that one task ranks at a time, and about how many queries it
# ranks them for.
MAX_POOL_PER_TASK = 1_000
QUERIES_PER_TASK = 32_000


def negative_pool(judged: DataFrame, fraction: float = 0.001, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keyed Bernoulli sample of judged passages: ``docid, u`` with ``u < fraction``."""
    return (
        judged.select("docid")
        .withColumn("u", keyed_uniform("pool", "docid", seed=seed))
        .where(F.col("u") < F.lit(fraction))
    )


def _drawn(k: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                queries, ids = (batch.column(name).slice(i, 1).flatten() for name in ("queries", "pool"))
                qids, own = (pc.struct_field(queries, name) for name in ("qid", "own"))
                item = pc.index_in(own.flatten(), value_set=ids)
                held = np.flatnonzero(item.is_valid())
                item = item.drop_null().to_numpy()
                order = np.argsort(item, kind="stable")
                barred = pc.list_parent_indices(own).to_numpy()[held][order], item[order]
                key, item, draw = smallest_draws("neg", qids.to_pylist(), ids.to_pylist(), k, seed, barred)
                yield pa.record_batch([qids.take(pa.array(key)), pa.array(draw), ids.take(pa.array(item))],
                                      names=["qid", "draw", "docid"])
    return run


def _ranked_pool_draws(queries: DataFrame, pool: DataFrame, k: int, seed: int, max_pool_per_task: int) -> DataFrame:
    """``qid, docid``: for each query the ``k`` pool ids with the smallest draw, ties by id.

    ``queries`` holds one row per ``qid`` with ``own``, the pool ids that it may not draw.  Each
    query needs a hash per pool id, so the work grows with both.  Blocks of queries meet parts of
    the pool, each pair of them is one piece of work of bounded size, and only the ``k`` best of
    each part are shuffled.
    """
    parts, blocks = (max(1, math.ceil(rows.count() / most)) for rows, most in (
        (pool, max_pool_per_task), (queries, QUERIES_PER_TASK)))
    ids = pool.groupBy(F.pmod(F.xxhash64("docid"), F.lit(parts)).alias("part")).agg(
        F.sort_array(F.collect_list("docid")).alias("pool"))
    grouped = queries.groupBy(F.pmod(F.xxhash64("qid"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("qid", "own")).alias("queries"))
    met = grouped.crossJoin(ids).select("queries", "pool").repartition(parts * blocks)
    best = met.mapInArrow(_drawn(k, seed), "qid string, draw long, docid string")
    if parts > 1:
        best = best.groupBy("qid").agg(F.sort_array(F.collect_list(F.struct("draw", "docid"))).alias("best")).select(
            "qid", F.inline(F.slice("best", 1, k)))
    return best.select("qid", "docid")


def exclude_positives(candidates: DataFrame, positives: DataFrame) -> DataFrame:
    """Candidate (qid, docid) pairs that are not positives, once each, labelled 0."""
    return (
        candidates.select("qid", "docid").distinct()
        .join(positives.select("qid", "docid"), ["qid", "docid"], "left_anti")
        .withColumn("label", F.lit(0))
    )


def sample_negatives(positives: DataFrame, pool: DataFrame, k: int = 1, seed: int = DEFAULT_SEED,
                     exact_k: bool = False,
                     max_pool_per_task: int = MAX_POOL_PER_TASK) -> DataFrame:
    """Up to ``k`` negatives per query that has a positive, from the shared pool.

    Each query ranks every pool passage by ``u('neg', qid, docid)`` (ties by
    docid).  By default the ``k`` first are drawn and then the query's own
    positives are dropped, so a query can end with fewer than ``k``.  With
    ``exact_k`` the positives leave the candidate list before the draw, so each
    query gets ``min(k, candidates)``.  Returns ``qid, docid, label`` (label 0).

    The negatives are written to the shared work folder, so that plans that use
    them more than once draw them once.
    """
    pos_keys = positives.where(F.col("qid").isNotNull()).select("qid", "docid")
    pool = staged(pool.select("docid"), "pool")
    if exact_k:
        own = pos_keys.join(pool.withColumnRenamed("docid", "held"), F.col("docid") == F.col("held"), "left")
        queries = own.groupBy("qid").agg(F.collect_set("held").alias("own"))
    else:
        queries = pos_keys.select("qid").distinct().withColumn("own", F.array().cast("array<string>"))
    draws = _ranked_pool_draws(staged(queries, "queries"), pool, k, seed, max_pool_per_task)
    if not exact_k:
        draws = draws.join(pos_keys, ["qid", "docid"], "left_anti")
    return staged(draws.select("qid", "docid", F.lit(0).alias("label")), "negatives")


def sample_negatives_by_slot(positives: DataFrame, pool: DataFrame, k: int = 1,
                             seed: int = DEFAULT_SEED) -> DataFrame:
    """Negatives drawn in time linear in queries x k, for pools of any size.

    The pool ids are numbered 0..P-1 in string order; draw ``d`` of a query is
    the id at slot ``floor(P * u('slot', qid, d))``.  Candidates that are the
    query's positives, and repeated candidates, are dropped.
    """
    pos_keys = positives.select("qid", "docid")
    numbered = dense_index(pool.select("docid"), "docid", "_slot")
    size = numbered.count()
    if size == 0:
        return positives.select("qid", "docid", F.lit(0).alias("label")).where(F.lit(False))
    queries = positives.where(F.col("qid").isNotNull()).select("qid").distinct()
    draws = queries.withColumn("_d", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    draws = draws.withColumn(
        "_slot",
        F.floor(F.lit(size) * keyed_uniform("slot", F.col("qid"), F.col("_d"), seed=seed)).cast("long"),
    )
    return (
        draws.join(numbered, "_slot")
        .select("qid", "docid")
        .distinct()
        .join(pos_keys, ["qid", "docid"], "left_anti")
        .select("qid", "docid", F.lit(0).alias("label"))
    )


def train_test_split(df: DataFrame, ratio: float = 0.8, seed: int = DEFAULT_SEED,
                     keys=PAIR_KEYS, split_col: str = "split") -> DataFrame:
    """Add ``split`` = 'train' when ``u('split', keys...) < ratio``, else 'test'.

    Keyed on ``(qid, docid)`` it is a row-level split; keyed on ``qid`` alone
    all pairs of one query land on the same side.
    """
    u = keyed_uniform("split", *keys, seed=seed)
    return df.withColumn(split_col, F.when(u < F.lit(ratio), "train").otherwise("test"))


def bernoulli_sample(df: DataFrame, fraction: float = 0.5, seed: int = DEFAULT_SEED,
                     keys=PAIR_KEYS, salt: str = "tune") -> DataFrame:
    """Rows with ``u(salt, keys...) < fraction``; a fraction of 1 or more keeps all."""
    if fraction >= 1:
        return df
    return df.where(keyed_uniform(salt, *keys, seed=seed) < F.lit(fraction))


def sample_n(df: DataFrame, n: int = 20_000, seed: int = DEFAULT_SEED, keys=PAIR_KEYS,
             salt: str = "sample") -> DataFrame:
    """The ``n`` rows with the smallest ``u(salt, keys...)``, ties by the keys.

    Planned as one bounded top-n (each task keeps at most ``n`` rows).
    """
    u = keyed_uniform(salt, *keys, seed=seed)
    return df.withColumn("_u", u).orderBy("_u", *keys).limit(n).drop("_u")


def cross_validation_folds(df: DataFrame, folds: int = 3, seed: int = DEFAULT_SEED,
                           keys=PAIR_KEYS, fold_col: str = "fold") -> DataFrame:
    """Add ``fold`` = ``floor(folds * u('fold', keys...))`` in 0..folds-1."""
    u = keyed_uniform("fold", *keys, seed=seed)
    return df.withColumn(fold_col, F.floor(F.lit(folds) * u).cast("int"))


def subset_by_queries(dataset: DataFrame, n: int) -> DataFrame:
    """All rows of the ``n`` smallest distinct qids (string order); nested in ``n``."""
    chosen = dataset.select("qid").distinct().orderBy("qid").limit(n)
    return dataset.join(chosen, "qid", "left_semi")


def hard_negatives(judgments: DataFrame, positives: DataFrame) -> DataFrame:
    """Pairs judged not relevant for a query that also has a positive, labelled 0.

    A pair counts when some judgment of it is 0 and none is above; so no pair is
    both positive and negative, however often assessors disagreed.
    """
    graded = judgments.where(F.col("docid").isNotNull()).groupBy("qid", "docid").agg(F.max("relevance").alias("_top"))
    return graded.where(F.col("_top") == 0).join(
        positives.select("qid").distinct(), "qid", "left_semi").select("qid", "docid", F.lit(0).alias("label"))


def random_top_k(candidates: DataFrame, k: int = 1, seed: int = DEFAULT_SEED, salt: str = "neg",
                 group: str = "qid", item: str = "docid") -> DataFrame:
    """Keep ``k`` candidates per group, chosen by the keyed draw ``u(salt, group, item)``.

    For candidate tables a caller already has.  The filter sits right on the
    ranking window, so Spark plans a map-side group limit: each task ships at
    most ``k`` rows per group, however large a group is.
    """
    u = keyed_uniform(salt, group, item, seed=seed)
    order = Window.partitionBy(group).orderBy("_u", item)
    return (
        candidates.withColumn("_u", u)
        .withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") <= k)
        .drop("_u", "_rn")
    )

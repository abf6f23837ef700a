"""Trie of conversation prefixes: where conversations start alike, and what that saves.

A node stands for a distinct sequence of first turns.  Most prefixes belong to one
conversation alone.  A count-min sketch of prefix digests never counts too few, so an
estimate of one proves that; all longer prefixes of that conversation are then its own
too, and these nodes follow from its number of turns.  Only prefixes that may be shared
are shuffled and grouped exactly.

Sums over subtrees take no walk through the trie.  A node is led by its smallest
conversation.  Going down a conversation's path, it leads every node from some depth on.
So each node below another is counted once, by its leader, among the prefixes of the upper one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relpairs.operators.numbering import numbered
from relpairs.sources.staging import staged

# Turns of one conversation that a task adds up in a row.
RUN = 1024
# Counters in each of the sketch's two rows: at least WIDTH_PER_PREFIX for each prefix, up to
# the limit.  Beyond it more prefixes are grouped exactly, with the same result.
WIDTH_PER_PREFIX = 4
MOST_COUNTERS = 1 << 26
# Counters that travel together, as one row.
STRIPE = 1 << 16
# Ids are joined to strings by ranges of this size before they are hashed in order.
ID_RANGE = 4096


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, digest (``a``, ``b``), ``words`` up to this turn and ``before`` it, per turn."""
    role, text = F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit(""))
    narrow = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role, F.left(text, F.lit(64)).alias("head"),
        F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    placed = numbered(narrow, "conv_id", ["turn", "role", "head", "a", "b"]).select(
        "conv_id", "place", F.floor(F.col("place") / RUN).alias("run"), "words",
        F.xxhash64("a", "place").alias("a"), F.xxhash64("b", "place").alias("b"))
    inside = Window.partitionBy("conv_id", "run").orderBy("place")
    sums = placed.select("conv_id", "place", "run", F.col("words").alias("own"), *(
        f(c).over(inside).alias(c) for f, c in ((F.bit_xor, "a"), (F.bit_xor, "b"), (F.sum, "words"))))
    # Only conversations of several runs have something to carry over.
    long = placed.where(F.col("run") > 0).select("conv_id").distinct()
    runs = placed.join(long, "conv_id", "left_semi").groupBy("conv_id", "run").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("words").alias("words"))
    earlier = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    carried = runs.select("conv_id", "run", *(
        f(c).over(earlier).alias(f"{c}_0") for f, c in ((F.bit_xor, "a"), (F.bit_xor, "b"), (F.sum, "words"))))
    sums = sums.join(carried, ["conv_id", "run"], "left")
    words = F.col("words") + F.coalesce("words_0", F.lit(0))
    return sums.select(
        "conv_id", (F.col("place") + 1).alias("depth"), words.alias("words"), (words - F.col("own")).alias("before"),
        *(F.col(c).bitwiseXOR(F.coalesce(f"{c}_0", F.lit(0))).alias(c) for c in ("a", "b")))


def _counted(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, width), np.uint8)
        for batch in batches:
            for row, column in zip(counts, batch.columns, strict=True):
                at, n = np.unique(column.to_numpy() & (width - 1), return_counts=True)
                row[at] = np.minimum(row[at] + n, 2)
        stripes = counts.reshape(-1, min(width, STRIPE))
        some = np.flatnonzero(stripes.any(axis=1))
        for i in some.tolist():
            yield pa.record_batch([pa.array([i]), pa.array([stripes[i].tobytes()])], names=["stripe", "counts"])
    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = defaultdict(lambda: np.uint8(0))
    for batch in batches:
        for i, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            total[i] = np.minimum(total[i] + np.frombuffer(counts, np.uint8), 2)
    for i, counts in total.items():
        yield pa.record_batch([pa.array([i]), pa.array([np.packbits(counts > 1).tobytes()])], names=["stripe", "bits"])


def _alone(prefixes: DataFrame) -> Column:
    """Whether the sketch proves that a prefix belongs to one conversation."""
    wanted = max(8, WIDTH_PER_PREFIX * prefixes.count())
    width = min(MOST_COUNTERS, 1 << (wanted - 1).bit_length())
    stripes = prefixes.select("a", "b").mapInArrow(_counted(width), "stripe long, counts binary")
    # A bit for each counter: 16 MB at most.
    merged = stripes.repartition("stripe").mapInArrow(_merged, "stripe long, bits binary").collect()
    size = min(width, STRIPE) // 8
    several = np.zeros((2 * width // 8 // size, size), np.uint8)
    for stripe, bits in merged:
        several[stripe] = np.frombuffer(bits, np.uint8)
    shared = prefixes.sparkSession.sparkContext.broadcast(several.reshape(2, -1))

    @F.arrow_udf("boolean")
    def alone(a: pa.Array, b: pa.Array) -> pa.Array:
        one = np.zeros(len(a), bool)
        for row, column in zip(shared.value, (a, b), strict=True):
            at = column.to_numpy() & (width - 1)
            one |= (row[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1) == 0
        return pa.array(one)
    return alone("a", "b")


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    def done():
        return pa.record_batch([pa.array([node[0]]), pa.array([node[1]]), pa.array([state.hexdigest()])],
                               names=["a", "b", "ends_sha256"])
    node, state = None, None
    for batch in batches:
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
            if (a, b) != node:
                if node:
                    yield done()
                node, state = (a, b), hashlib.sha256(ids.encode())
            else:
                state.update(f",{ids}".encode())
    if node:
        yield done()


def _ends(candidates: DataFrame) -> DataFrame:
    """Per node where conversations end, the hash of their ids in order, read as a stream."""
    place = F.floor(F.col("conv_id") / ID_RANGE).alias("place")
    ranges = candidates.where("depth = turns").groupBy("a", "b", place).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    return ranges.repartition("a", "b").sortWithinPartitions("a", "b", "place").mapInArrow(
        _hashed_ids, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie of conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns stand in order of ``turn``, null first; among equal ones by role, then by the first
    64 characters of their text, then by a hash of it.  Null roles and texts count as empty.
    A null ``conv_id`` names no conversation.  ``conversations`` may list ids that have no turns.

    Returns a row per node: ``conv_id`` (its smallest conversation), ``depth`` (turns; the root
    has 0), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children in its subtree), ``saved_tokens`` (words of last turns in its subtree that need no
    second computation) and ``ends_sha256`` (hash of the comma-joined ids that end there).
    No conversation gives no rows.
    """
    prefixes = staged(_prefixes(turns), "prefix_trie")
    alone = _alone(prefixes)
    convs = prefixes.groupBy("conv_id").agg(
        F.max("depth").alias("turns"), (F.min(F.when(alone, F.col("depth"))) - 1).alias("shared"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        convs = convs.join(ids, "conv_id", "full")
    turns_ = F.coalesce("turns", F.lit(0)).cast("long")
    convs = staged(convs.select("conv_id", turns_.alias("turns"), F.coalesce("shared", turns_).alias("shared")), "prefix_trie")

    root = convs.select("conv_id", *(F.lit(0).cast("long").alias(c) for c in ("depth", "words", "before", "a", "b")), "turns")
    candidates = prefixes.where(~alone).join(convs, "conv_id").where("depth <= shared").select(root.columns)
    candidates = staged(root.unionAll(candidates), "prefix_trie")
    nodes = staged(candidates.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("turns").alias("turns")), "prefix_trie")

    # ``leads``: the first depth at which a conversation is its node's smallest.
    led = nodes.groupBy("conv_id").agg(F.min("depth").alias("leads"), F.max(F.expr("turns = depth")).alias("childless"))
    convs = staged(convs.join(led, "conv_id", "left").select(
        "conv_id", "turns", "shared", F.coalesce("leads", F.col("shared") + 1).alias("leads"),
        ((F.col("shared") < F.col("turns")) | F.coalesce("childless", F.lit(False))).alias("leaf")), "prefix_trie")
    joints = candidates.join(convs.select("conv_id", "leads"), "conv_id").where("depth = leads - 1")
    joints = joints.select("conv_id", F.col("words").alias("repeated"), "a", "b")
    parents = joints.join(nodes.select("a", "b", F.col("conv_id").alias("parent")), ["a", "b"])
    convs = staged(convs.join(parents.select("conv_id", "repeated", "parent"), "conv_id", "left"), "prefix_trie")
    parent = F.when(F.col("depth") > F.col("leads"), F.col("conv_id")).otherwise(F.col("parent")).alias("parent_conv_id")

    child = F.expr("depth + 1 between leads and turns").cast("long")
    sums = candidates.join(convs.drop("turns", "shared", "parent"), "conv_id").groupBy("a", "b").agg(
        F.count("*").alias("n_convs"), F.sum(child).alias("n_children"), F.sum(F.col("leaf").cast("long")).alias("n_leaves"),
        F.sum(F.greatest(F.coalesce("repeated", F.lit(0)) - F.col("before"), F.lit(0))).alias("saved_tokens"))
    nothing = F.sha2(F.lit(""), 256)
    grouped = nodes.drop("turns").join(sums, ["a", "b"]).join(_ends(candidates), ["a", "b"], "left").join(
        convs.select("conv_id", "leads", "parent"), "conv_id")
    grouped = grouped.select("conv_id", "depth", parent, "n_convs", "n_children", "n_leaves", "saved_tokens",
                             F.coalesce("ends_sha256", nothing).alias("ends_sha256"))

    # Nodes of one conversation alone, in steps that keep its arrays short.
    tails = convs.where("shared < turns").withColumn("start", F.explode(F.expr(f"sequence(shared + 1, turns, {RUN}L)")))
    tails = tails.withColumn("depth", F.explode(F.expr(f"sequence(start, least(start + {RUN - 1}, turns))")))
    last = F.col("depth") == F.col("turns")
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    return grouped.unionAll(tails.select(
        "conv_id", "depth", parent, one, F.when(last, zero).otherwise(one), one, zero,
        F.when(last, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing)))

"""Near-duplicate documents by SuperMinHash signatures, banding, exact checks and union-find.

SuperMinHash gives every shingle a random order of all signature slots.  At level
j a shingle offers slot p[j] the value j + u, 0 <= u < 1, and each slot keeps its
smallest value.  Since a shingle offers each slot a different level, slots of a
signature are negatively correlated, which lowers the variance of the estimate.
A document stops at the first level that exceeds all values it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relpairs.llm.components import components
from relpairs.llm.members import perhaps_in
from relpairs.llm.textarrays import chunks, distinct_shingles, mix
from relpairs.sources.staging import staged

# A pair at similarity 0.8 shares no band with probability (1 - 0.8**5)**32 = 3e-6.
BANDS, BAND_ROWS = 32, 5
SLOTS = BANDS * BAND_ROWS
# Pairs whose signatures agree in less than the threshold minus this are not similar:
# it is over six standard deviations of the estimate.
MARGIN = 0.2
# Shingles whose slot orders are held at a time.
ELEMENTS = 1 << 14


def super_minhash(rows: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """Signatures (``count`` x SLOTS) of sets given as sorted row numbers and element hashes.

    A slot holds level and fraction in one 64-bit value; empty sets keep the largest value.
    """
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    values = np.full((count, SLOTS), full)
    # A set's own levels end early, so sets are taken in groups of bounded size.
    bounds = np.searchsorted(rows, np.arange(count + 1))
    start = 0
    while start < count:
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + ELEMENTS, "right")) - 1)
        if bounds[stop] - bounds[start] <= ELEMENTS:
            _levels(values, rows[bounds[start]:bounds[stop]], hashes[bounds[start]:bounds[stop]])
        else:  # one large set: parts of it compete for the same slots
            for at in range(bounds[start], bounds[stop], ELEMENTS):
                part = slice(at, min(at + ELEMENTS, bounds[stop]))
                _levels(values, rows[part], hashes[part])
        start = stop
    return values


def _levels(values: np.ndarray, rows: np.ndarray, hashes: np.ndarray) -> None:
    order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(rows), 1))
    for level in range(SLOTS):
        if not len(rows):
            return
        draw = mix(hashes + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        swap = level + ((draw & np.uint64(0xFFFF)) % np.uint64(SLOTS - level)).astype(np.int64)
        each = np.arange(len(rows))
        slot = order[each, swap]
        order[each, swap] = order[:, level]
        offer = (np.uint64(level) << np.uint64(48)) | (draw >> np.uint64(16))
        np.minimum.at(values.reshape(-1), rows * SLOTS + slot, offer)
        if level + 1 < SLOTS:
            highest = np.zeros(len(values), np.uint64)
            some = np.unique(rows)
            highest[some] = values[some].max(axis=1)
            open_ = highest[rows] >= np.uint64(level + 1) << np.uint64(48)
            if not open_.all():
                rows, hashes, order = rows[open_], hashes[open_], order[open_]


_SIGNED = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                     ("set_b", pa.int64()), ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            n = batch.num_rows
            rows, hashes = distinct_shingles(batch.column("text"), width)
            sizes = np.bincount(rows, minlength=n)
            edges = np.concatenate([[0], np.cumsum(sizes)])

            def total(x, edges=edges):  # sums in any order, so they identify a set
                sums = np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)])
                return (sums[edges[1:]] - sums[edges[:-1]]).view(np.int64)

            values = super_minhash(rows, hashes, n)
            bands = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (n, 1))
            for i in range(BAND_ROWS):
                bands = mix(bands * np.uint64(0xD6E8FEB86659FD95) + values[:, i::BAND_ROWS])
            sketch = (mix(values) & np.uint64(0xFFFF)).astype("<u2")
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(sizes.astype(np.int64)),
                pa.array(total(hashes)), pa.array(total(mix(hashes ^ np.uint64(0x5BD1E995)))),
                pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32),
                                         bands.view(np.int64).reshape(-1)),
                pa.array([row.tobytes() for row in sketch], pa.binary())], schema=_SIGNED)
    return run


def _agreeing(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, SLOTS)
                    for c in ("sketch_a", "sketch_b"))
            keep = pa.array((a == b).mean(axis=1) >= least)
            yield batch.select(["a", "b"]).filter(keep)
    return run


def _similar(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(chunks(batches, "text_a"), "text_b"):
            (ra, ha), (rb, hb) = (distinct_shingles(batch.column(c), width) for c in ("text_a", "text_b"))
            rows, hashes = np.concatenate([ra, rb]), np.concatenate([ha, hb])
            order = np.lexsort((hashes, rows))
            rows, hashes = rows[order], hashes[order]
            twice = (rows[1:] == rows[:-1]) & (hashes[1:] == hashes[:-1])
            common = np.bincount(rows[1:][twice], minlength=batch.num_rows)
            union = np.bincount(rows, minlength=batch.num_rows) - common
            yield batch.select(["a", "b"]).filter(pa.array(100 * common >= percent * union))
    return run


_SHINGLED = pa.schema([("node", pa.int64()), ("text_key", pa.int64()), ("size", pa.int64()), ("shingle", pa.int64())])


def _shingled(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            rows, hashes = distinct_shingles(batch.column("text"), width)
            sizes = np.bincount(rows, minlength=batch.num_rows)
            keys = np.zeros(batch.num_rows, np.uint64)
            np.add.at(keys, rows, hashes)
            yield pa.record_batch([
                batch.column("node").take(pa.array(rows)), pa.array(keys.view(np.int64)[rows]),
                pa.array(sizes[rows].astype(np.int64)), pa.array(hashes.view(np.int64))], schema=_SHINGLED)
    return run


def _rare_meetings(nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of ``nodes`` of different components that may still be similar, as ``a``, ``b``.

    Every text's shingles are put in one order, rarest first.  The first shingle that
    two texts share leaves room for at most the shingles after it, so similar texts
    share one early in both.  The smaller text has to share more of its own than the
    larger one, so it is looked up by fewer of its shingles.  An edited copy starts with
    its own edits: it meets those with the same edits, and not the whole group that it was
    copied from.  Texts made from one template meet only if they are about alike enough.
    """
    shingled = staged(nodes.select("node", "text").mapInArrow(
        _shingled(width), "node long, text_key long, size long, shingle long"), "near_duplicates")
    shared = shingled.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    # Room is the number of shingles from this one on.  Counted from the end, it needs no
    # row for shingles of one text alone, which come first.  Equal rows of one document take the same place.
    order = Window.partitionBy("node", "text_key").orderBy(F.desc("texts"), F.desc("shingle"))
    early = shingled.join(shared, "shingle").withColumn("room", F.dense_rank().over(order).cast("long")).where(
        F.col("room") * 100 >= F.col("size") * percent)
    owners = nodes.select("node", "component").distinct()
    early = staged(early.select("shingle", "node", "size", "room").join(owners, "node"), "near_duplicates")
    other = early.select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("node", "component", "size", "room")))
    # Of two equally long texts, the one with the smaller number counts as the smaller.
    smaller = early.where(F.col("room") * (100 + percent) >= F.col("size") * (2 * percent))
    pairs = smaller.join(other, "shingle").where(
        (F.struct("size", "node") < F.struct("size_b", "node_b")) & (F.col("component") != F.col("component_b"))
        & (F.least("room", "room_b") * (100 + percent) >= (F.col("size") + F.col("size_b")) * percent))
    return pairs.select(F.col("node").alias("a"), F.col("node_b").alias("b"))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``percent`` % alike.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored.  Returns one row
    per row of ``documents``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id reachable over links) and ``kept`` (whether it is that document).

    Texts without words, and null ones, have no shingles and no links.  Rows that
    repeat an id count as one document with the links of each.  A null id has no
    links and a null component, and is kept.

    Equal sets are first reduced to one node, so copies cost nothing further.  In
    each band's buckets, documents are compared with the one that meets the most
    others, which joins most of a large group in linear work.  Documents whose buckets still hold
    several groups are then compared where they share a rare enough shingle, which
    all similar pairs do, so that no link is lost.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = staged(texts.mapInArrow(
        _signatures(width), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"),
        "near_duplicates")
    same = ["set_a", "set_b", "n_shingles"]
    linked = signed.where("n_shingles > 0 and doc_id is not null")
    nodes = linked.groupBy(*same).agg(F.min("doc_id").alias("node"))
    members = staged(linked.select("doc_id", *same).join(nodes, same).select("doc_id", "node").distinct(),
                     "near_duplicates")
    firsts = linked.join(nodes.withColumnRenamed("node", "doc_id"), [*same, "doc_id"]).select(
        F.col("doc_id").alias("node"), "bands")
    firsts = staged(firsts, "near_duplicates")

    keys = firsts.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("met")).where("met > 1")
    buckets = staged(keys.join(shared, "key"), "near_duplicates")
    # The text that a group was copied from meets the most others.
    central = buckets.groupBy("node").agg(F.sum("met").alias("met"))
    buckets = staged(buckets.drop("met").join(central, "node"), "near_duplicates")
    wanted = buckets.select(F.col("node").alias("doc_id")).distinct()
    # Texts are long, so those of documents that meet no other are left out before the join.
    perhaps = perhaps_in(wanted, "doc_id")
    sketches = staged(linked.select("doc_id", "sketch").where(perhaps).join(wanted, "doc_id", "left_semi")
                      .withColumnRenamed("doc_id", "node"), "near_duplicates")

    def candidates(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        pairs = pairs.distinct()
        for side in ("a", "b"):
            pairs = pairs.join(sketches.select(F.col("node").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
        return pairs.mapInArrow(_agreeing(percent / 100 - MARGIN), "a long, b long").distinct()

    def links(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(bodies.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
        return pairs.mapInArrow(_similar(width, percent), "a long, b long").distinct()

    # Ids repeat where rows do, hence one link per text that an id has.
    bodies = staged(texts.where("doc_id is not null").where(perhaps).join(wanted, "doc_id", "left_semi"), "near_duplicates")
    rank = F.struct((-F.col("met")).alias("met"), F.col("node"))
    hubs = buckets.groupBy("key").agg(F.min(rank).alias("hub")).select("key", F.col("hub.node").alias("b"))
    found = staged(links(candidates(buckets.join(hubs, "key").select(F.col("node").alias("a"), "b"))), "near_duplicates")
    groups = staged(components(found), "near_duplicates")

    grouped = buckets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = grouped.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    left = grouped.join(mixed.where("lo < hi").select("key"), "key").select("node", "component").distinct()
    left = left.join(bodies.withColumnRenamed("doc_id", "node"), "node")
    found = staged(found.unionAll(links(candidates(_rare_meetings(left, width, percent)))), "near_duplicates")
    groups = staged(components(found), "near_duplicates")

    # An id may belong to several sets when its rows differ; that ties those sets together.
    several = members.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b")
    if several.limit(1).count():
        ties = members.join(several.select("doc_id"), "doc_id").select(
            F.col("node").alias("a"), F.min("node").over(Window.partitionBy("doc_id")).alias("b"))
        groups = components(found.unionAll(ties))
    groups = members.join(groups, "node", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component", "node")).alias("component_id"))
    return signed.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"))

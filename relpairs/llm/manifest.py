"""Merkle manifest of a dataset: digests that prove which rows it held, down to each row.

Rows of a group are the leaves of a tree in which three neighbours share a parent.
A block of neighbouring leaves keeps each level of its part of the tree as one string of
hexadecimal digests.  As digests have a fixed width, substrings of a level are all that
its parents are hashed from, and what stands beside a node in its substring proves it.
The tops of blocks are the leaves of the next round, until one root is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relpairs.operators.numbering import numbered
from relpairs.sources.staging import staged

FANOUT = 3
DIGEST = 64
# Levels inside a block, which then has up to 3**5 leaves: longer strings take longer to cut.
LEVELS = 5
BLOCK = FANOUT ** LEVELS

_PATH = "array<struct<left: string, right: string>>"


def record_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its value, or ``-`` if null."""
    values = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values)), 256)


def proof_digest(path: Column) -> Column:
    """Digest of the siblings on a leaf's way to the root, left to right and bottom up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings; it differs from the tree's if the leaf does."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _parents(level: Column) -> Column:
    width = FANOUT * DIGEST
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / width).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * width + 1, F.lit(width)), 256)), "")


def _siblings(levels: Column, place: Column) -> Column:
    """Both segments beside a leaf's ancestors on all levels but the top."""
    def beside(level: Column, height: Column) -> Column:
        at = F.floor(place / F.element_at(F.array(*(F.lit(FANOUT ** i) for i in range(LEVELS))), height + 1)).cast("int")
        before = at % FANOUT
        return F.struct(
            F.substring(level, (at - before) * DIGEST + 1, before * DIGEST).alias("left"),
            F.substring(level, (at + 1) * DIGEST + 1, (FANOUT - 1 - before) * DIGEST).alias("right"))
    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of neighbouring nodes of a tree with all ``levels`` above them, from ``tree``, ``place``, ``node``."""
    block = F.floor(F.col("place") / BLOCK).alias("block")
    members = F.array_sort(F.collect_list(F.struct("place", *(c for c in nodes.columns if c not in ("tree", "place")))))
    blocks = nodes.groupBy("tree", block).agg(members.alias("members"))
    # Only a tree that fits into one block can end below the block's top.
    steps = [F.lit(FANOUT ** i) for i in range(LEVELS)]
    steps = F.when(F.col("block") > 0, F.array(*steps)).otherwise(
        F.filter(F.array(*steps), lambda step: step < F.size("members")))
    levels = F.aggregate(
        steps, F.array(F.array_join("members.node", "")),
        lambda known, _: F.concat(known, F.array(_parents(F.element_at(known, -1)))))
    return staged(blocks.withColumn("levels", levels), "manifest")


def _tops(blocks: DataFrame) -> DataFrame:
    return blocks.select("tree", F.col("block").alias("place"), F.element_at("levels", -1).alias("node"))


def _unfolded(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Every node of the blocks with its whole path; ``above`` has the paths of the blocks' tops."""
    above = above.withColumnRenamed("place", "block").withColumnRenamed("path", "above").drop("node")
    joined = blocks.join(above, ["tree", "block"])
    others = [c for c in above.columns if c not in ("tree", "block", "above")]
    joined = joined.select("tree", *others, F.explode(F.transform("members", lambda member, i: F.struct(
        member.alias("member"), F.concat(_siblings(F.col("levels"), i), F.col("above")).alias("path")))).alias("leaf"))
    return joined.select("tree", "leaf.member.*", "leaf.path", *others)


def _climbed(nodes: DataFrame) -> DataFrame:
    """``nodes`` (``tree``, ``place``, ``node``) with their ``path`` and the ``root`` of their tree."""
    blocks = _blocks(nodes)
    tops = _tops(blocks)
    if tops.where("place > 0").limit(1).count():
        return _unfolded(blocks, _climbed(tops))
    return _unfolded(blocks, tops.select("tree", "place", F.array().cast(_PATH).alias("path"), F.col("node").alias("root")))


def manifest(leaves: DataFrame) -> DataFrame:
    """The place of every row in a tree over all groups, from ``doc_id``, ``source`` and ``leaf``, its digest.

    Leaves of a ``source`` stand in order of ``doc_id``, nulls first and rows with the same id
    by their digests.  Their tree's top is ``subroot``.  Subroots in order of their source, null
    first, are the leaves of the tree with top ``root``.  A null source is a group of its own.

    Returns the given columns, so others may be carried along, with ``path``, ``subroot`` and
    ``root``, which replace given ones of these names.  ``path`` has the siblings ``left`` and ``right`` of the leaf and of each node
    above it.  An empty table gives no rows.
    """
    own = F.struct(*(c for c in leaves.columns if c not in ("path", "subroot", "root"))).alias("row")
    # '=' keeps null and empty apart and the order as it is.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    read = leaves.select(tree, "doc_id", F.col("leaf").alias("node"), own)
    blocks = _blocks(numbered(read, "tree", ["doc_id", "node"]).drop("doc_id"))
    above = staged(_climbed(_tops(blocks)), "manifest")
    subroots = above.where("place = 0").select(F.lit("").alias("all"), F.col("tree").alias("source"), F.col("root").alias("node"))
    top = _climbed(numbered(subroots, "all", ["source"]).withColumnRenamed("all", "tree"))
    top = top.select(F.col("source").alias("tree"), F.col("path").alias("further"), F.col("root").alias("whole"))
    above = above.join(top, "tree").select(
        "tree", "place", F.concat("path", "further").alias("path"), F.col("root").alias("subroot"), F.col("whole").alias("root"))
    return _unfolded(blocks, above).select("row.*", "path", "subroot", "root")

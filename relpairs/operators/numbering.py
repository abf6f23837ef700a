"""Positions of rows inside groups of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from relpairs.sources.staging import staged


def _places(group: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, reached = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            groups = batch.column(group)
            starts = np.ones(n, bool)
            starts[1:] = pc.not_equal(groups[1:], groups[:-1]).to_numpy(zero_copy_only=False)
            rows = np.arange(n)
            first = np.maximum.accumulate(np.where(starts, rows, 0))
            place = rows - first
            if groups[0].as_py() == before:
                place += np.where(first == 0, reached, 0)
            before, reached = groups[n - 1].as_py(), int(place[-1]) + 1
            yield pa.record_batch([*batch.columns, pa.array(place), pa.array(np.full(n, part))],
                                  names=[*batch.schema.names, "place", "part"])
    return run


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place``: the number of rows of the same group that come before, by ``order``.

    ``group`` holds no nulls.  Rows are dealt to tasks by ranges of group and order, so a
    group of any size is spread over many.  What a group has in earlier tasks is then added
    to its rows; that takes one small row per task.  Rows equal in ``order`` follow each
    other in any order, so give enough columns to tell rows apart that differ.
    The rows are written first, as finding even ranges takes a pass of its own.
    """
    keys = [group, *order]
    schema = StructType([*rows.schema.fields]).add("place", LongType()).add("part", LongType())
    ranged = staged(rows, "numbered").repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = staged(ranged.mapInArrow(_places(group), schema), "numbered")
    edges = ranged.groupBy("part").agg(
        F.min(group).alias("first"), F.max(group).alias("last"),
        F.max_by("place", F.struct(group, "place")).alias("place")).orderBy("part").collect()
    ahead, before, reached = [], None, 0
    for edge in edges:
        offset = reached if edge["first"] == before else 0
        if offset:
            ahead.append((edge["part"], edge["first"], offset))
        before = edge["last"]
        reached = edge["place"] + 1 + (offset if edge["first"] == before else 0)
    if not ahead:
        return ranged.drop("part")
    kind = rows.schema[group].dataType.simpleString()
    offsets = rows.sparkSession.createDataFrame(ahead, f"part long, `{group}` {kind}, ahead long")
    return ranged.join(F.broadcast(offsets), ["part", group], "left").select(
        *rows.columns, (F.col("place") + F.coalesce("ahead", F.lit(0))).alias("place"))

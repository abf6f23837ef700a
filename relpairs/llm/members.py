"""A filter of bounded size that leaves out most rows a semi-join would drop, before they are shuffled."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits for each id, and most bits in all (32 MB): beyond, the filter lets more rows through.
BITS_PER_ID, MOST_BITS = 16, 1 << 28


def perhaps_in(ids: DataFrame, column: str) -> Column:
    """Whether ``column`` may be among its values in ``ids``: never false for one that is."""
    wanted = max(64, BITS_PER_ID * ids.count())
    bits = min(MOST_BITS, 1 << (wanted - 1).bit_length())
    place = F.xxhash64(column).bitwiseAND(bits - 1)
    words = ids.select(place.alias("place")).groupBy(F.expr("shiftright(place, 6)").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow()
    held = np.zeros(bits // 64, np.int64)
    held[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    shared = ids.sparkSession.sparkContext.broadcast(held)

    @F.arrow_udf("boolean")
    def found(places: pa.Array) -> pa.Array:
        at = places.to_numpy()
        return pa.array((shared.value[at >> 6] >> (at & 63) & 1).astype(bool))
    return found(place)

"""Keyed pseudo-random numbers.

Spark's ``rand(seed)`` and ``sample`` depend on how rows happen to be
partitioned, so a rerun on another cluster size draws different rows.  Here a
draw is a pure function of its key instead: ``u`` is the first 8 hex digits of
``md5("<seed>:<salt>:<key1>:<key2>...")`` read as an unsigned integer and
divided by 2^32, which lies in [0, 1).  Each use of randomness takes its own
salt (pool, neg, slot, split, tune, fold, sample) so that draws are independent.
The same value can be computed in any SQL engine with an MD5 function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^32: the number of values of an 8-hex-digit prefix.
HASH_SPACE = 4294967296.0

DEFAULT_SEED = 42


def _key_column(key) -> Column:
    if isinstance(key, Column):
        return key.cast("string")
    return F.col(key).cast("string")


def keyed_uniform(salt: str, *keys, seed: int = DEFAULT_SEED) -> Column:
    """Uniform number in [0, 1) determined by ``seed``, ``salt`` and the keys.

    ``keys`` are column names or Columns; they are joined with ``:`` after the
    seed and salt.  A null key gives a null result.
    """
    parts: list[Column] = [F.lit(f"{seed}:{salt}")]
    for key in keys:
        parts.append(F.lit(":"))
        parts.append(_key_column(key))
    digest = F.md5(F.concat(*parts))
    prefix = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return prefix / F.lit(HASH_SPACE)


def keyed_uniform_sql(salt: str, *key_sql: str, seed: int = DEFAULT_SEED) -> str:
    """The same draw as a DuckDB SQL expression over the given key expressions."""
    text = " || ':' || ".join([f"'{seed}:{salt}'", *key_sql])
    return f"(('0x' || substr(md5({text}), 1, 8))::UBIGINT / 4294967296.0)"

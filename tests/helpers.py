"""Shared test helpers: DuckDB comparison and brute-force reference functions."""

from __future__ import annotations

import hashlib
import math

import duckdb

TABLES = ("queries", "qrels", "passages", "qrel_updates")


def duck(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def same_rows(df, sql: str, data_dir: str) -> bool:
    return normalise([tuple(r) for r in df.collect()]) == normalise(duck(sql, data_dir))


def keyed_u(salt: str, *keys, seed: int = 42) -> float:
    text = ":".join([str(seed), salt, *[str(k) for k in keys]])
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16) / 2**32


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, as a signed int."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & mask

    h = seed & mask
    n = len(data)
    blocks = n // 4
    for i in range(blocks):
        k = int.from_bytes(data[4 * i: 4 * i + 4], "little")
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    k = 0
    for i, b in enumerate(data[4 * blocks:]):
        k ^= b << (8 * i)
    if n % 4:
        h ^= rotl((k * c1) & mask, 15) * c2 & mask
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket_of(token: str, width: int = 1 << 18) -> int:
    return murmur3_32(token.encode("utf-8")) % width


def brute_auc(rows) -> float | None:
    """rows: (score, label).  Ties count one half."""
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    total = 0.0
    for p in pos:
        for q in neg:
            total += 1.0 if q < p else (0.5 if q == p else 0.0)
    return total / (len(pos) * len(neg))

"""Vectorised text handling inside Arrow batches.

Functions here work on the UTF-8 bytes of a whole column at once, so that a task
spends its time in numpy rather than in a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at a time; temporary arrays take about 40 times as much.
CHUNK_BYTES = 1 << 19

SPACES = bytes([0x20, *range(0x09, 0x0E)])

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD95)
_INVERSE = pow(int(_BASE), -1, 1 << 64)
# Bytes whose powers of _BASE are held.
BLOCK = 1 << 16


def chunks(batches: Iterable[pa.RecordBatch], column: str,
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``limit`` bytes, or one row, in each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(column: pa.Array, function: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply ``function`` to parts of the column of bounded size and join the results."""
    if not len(column):
        return function(column)
    parts = chunks([pa.record_batch([column], names=["text"])], "text")
    return pa.concat_arrays([function(part.column("text")) for part in parts])


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes as one array and the n + 1 offsets of its rows; null counts as empty."""
    return binary_bytes(pc.fill_null(column.cast(pa.large_string()), ""))


def binary_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The same for a column of texts or byte strings without nulls."""
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and leave every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def token_spans(data: np.ndarray, offsets: np.ndarray,
                classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each token: a longest run of bytes of one class above 0.

    ``classes`` gives each of the 256 byte values its class; class 0 separates.
    """
    if not len(data):
        return (np.empty(0, np.int64),) * 3
    kind = classes[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = kind[1:] != kind[:-1]
    cut[offsets] = True
    at = np.flatnonzero(cut)
    starts, ends = at[:-1], at[1:]
    keep = kind[starts] > 0
    starts, ends = starts[keep], ends[keep]
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def word_classes(separators: bytes) -> np.ndarray:
    """Byte classes for words: everything but ``separators``."""
    table = np.ones(256, np.uint8)
    table[list(separators)] = 0
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def _powers(base: int, size: int) -> np.ndarray:
    """Powers 0 to ``size`` - 1 of ``base``, modulo 2**64."""
    powers = np.full(size, base % (1 << 64), np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


@lru_cache(maxsize=1)
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(int(_BASE), BLOCK), _powers(_INVERSE, BLOCK)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal spans have equal hashes wherever they stand.

    Sums are built block by block, so that a very long text takes 8 bytes for each of its own.
    """
    up, down = _block_powers()
    blocks = len(data) // BLOCK + 1
    block_up = _powers(pow(int(_BASE), BLOCK, 1 << 64), blocks)
    block_down = _powers(pow(_INVERSE, BLOCK, 1 << 64), blocks)
    sums = np.zeros(len(data) + 1, np.uint64)
    for i, at in enumerate(range(0, len(data), BLOCK)):
        part = _byte_values()[data[at:at + BLOCK]]
        part *= up[:len(part)]
        part *= block_up[i]
        part[:1] += sums[at]
        np.cumsum(part, out=sums[at + 1:at + 1 + len(part)])
    scale = down[starts % BLOCK] * block_down[starts // BLOCK]
    return mix((sums[ends] - sums[starts]) * scale + (ends - starts).astype(np.uint64))


def distinct_shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text, as row numbers and hashes ordered by both.

    Words are runs of anything but white space, A-Z lower-cased.  A text of fewer
    than ``width`` words has its whole word sequence as its only shingle.
    """
    data, offsets = utf8_bytes(column)
    data = lower_ascii(data)
    starts, ends, rows = token_spans(data, offsets, word_classes(SPACES))
    if not len(rows):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    words = span_hashes(data, starts, ends)
    first = np.searchsorted(rows, rows, "left")
    count = np.searchsorted(rows, rows, "right") - first
    place = np.arange(len(rows)) - first
    size = np.minimum(width, count)
    heads = np.flatnonzero(place + size <= count)
    hashes = np.zeros(len(heads), np.uint64)
    for i in range(width):
        inside = i < size[heads]
        step = words[np.minimum(heads + i, len(words) - 1)]
        hashes = np.where(inside, mix(hashes * _BASE + step), hashes)
    rows = rows[heads]
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]

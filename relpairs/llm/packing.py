"""Pack tokenised documents into fixed-length sequences by column generation.

Documents are cut into pieces of at most one sequence.  How many pieces there are
of each length is all that the planning needs: a linear program over patterns (sets
of lengths that fit into one sequence) finds how often to use each pattern, and a
knapsack dynamic program finds the pattern worth adding next.  Rounded patterns are
then filled with the pieces, which are numbered within each length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from relpairs.llm.textarrays import chunks
from relpairs.sources.staging import staged

CAPACITY = 2048
# Lengths are planned in steps of this many tokens.
STEP = 16
# The program ends when it is within this share of the fewest possible sequences.
EXCESS = 0.002
SEPARATOR = 1
# Pieces of one length that are numbered in one task.
NUMBERED = 200_000

# How the vocabulary's pre-tokeniser splits a text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a tokenizers file, for the faster of two equal encoders."""
    tokenizer = Tokenizer.from_file(path)
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    # In these files a byte stands as its own character if that is printable, else as one from 256 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    value = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(value[c] for c in token): i for token, i in tokenizer.get_vocab().items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _pieces(path: str):
    schema = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in (
        "start", "length", "ids_crc32", "doc_tokens"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(path)
        for batch in chunks(batches, "text"):
            out = []
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                ids = np.array(encoding.encode(text or "", allowed_special="all") + [SEPARATOR], "<u4")
                for start in range(0, len(ids), CAPACITY):
                    part = ids[start:start + CAPACITY]
                    out.append((doc_id, start, len(part), zlib.crc32(part.tobytes()), len(ids)))
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], schema=schema)
    return run


def _best_pattern(worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable set of sizes 1, 2, ... that fits, by unbounded knapsack."""
    best = np.zeros(capacity + 1)
    taken = np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        size = min(room, len(worth))
        value = best[room - size:room][::-1] + worth[:size]
        taken[room] = value.argmax() + 1
        best[room] = value[taken[room] - 1]
    pattern, room = np.zeros(len(worth), int), capacity
    while room and best[room] > 0:
        pattern[taken[room] - 1] += 1
        room -= taken[room]
    return best[capacity], np.where(worth > 0, pattern, 0)


def plan_patterns(demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """How often to use which pattern so that ``demand[s - 1]`` pieces of each size s are packed.

    Simplex steps start from patterns of equal sizes; each step adds the pattern that
    the current prices value most, until none is worth more than one sequence.
    """
    sizes = np.flatnonzero(demand) + 1
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(basis))
    amounts = inverse @ demand[sizes - 1]
    for _ in range(40 * len(sizes)):
        prices = np.zeros(capacity)
        prices[sizes - 1] = np.maximum(inverse.sum(axis=0), 0)
        value, pattern = _best_pattern(prices, capacity)
        if value <= 1 + EXCESS:  # the optimum is no less than the present number / value
            break
        pattern = pattern[sizes - 1]
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        basis[:, out] = pattern
        amounts = np.maximum(amounts - ratio[out] * change, 0)
        amounts[out] = ratio[out]
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    left = demand[sizes - 1].copy()
    plan = []

    def use(times: int, counts: np.ndarray) -> None:
        times = min([times, *(left[counts > 0] // counts[counts > 0])])
        if times > 0:
            left[:] -= times * counts
            whole = np.zeros(capacity, int)
            whole[sizes - 1] = counts
            plan.append((int(times), whole))

    for column in np.argsort(-amounts):
        use(int(amounts[column] + 1e-6), np.round(basis[:, column]).astype(int))
    while left.any():  # what rounding leaves: the largest first
        counts, room = np.zeros(len(sizes), int), capacity
        for i in range(len(sizes) - 1, -1, -1):
            counts[i] = min(left[i], room // sizes[i])
            room -= counts[i] * sizes[i]
        use(int(left.sum()), counts)
    return plan


def _places(plan: list[tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """For each size: rows of first rank, pieces per sequence, first sequence and first place in it."""
    found: dict[int, list] = {}
    used: dict[int, int] = {}
    sequence = 0
    for times, pattern in plan:
        place = 0
        for i in np.flatnonzero(pattern)[::-1].tolist():
            found.setdefault(i + 1, []).append((used.get(i + 1, 0), pattern[i], sequence, place))
            used[i + 1] = used.get(i + 1, 0) + times * int(pattern[i])
            place += int(pattern[i])
        sequence += times
    return {size: np.array(rows, np.int64) for size, rows in found.items()}


def pack(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Pack the tokens of every document, and a separator after each, into sequences.

    Takes ``doc_id`` (long) and ``text``; null text is empty, and so is just its
    separator.  Returns a row per piece: ``doc_id``, ``start`` (its first token in the
    document), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its first token in the sequence).
    Repeated rows are packed as often as they stand in the table.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library; by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = staged(texts.mapInArrow(
        _pieces(path), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"), "packing")
    pieces = pieces.withColumn("size", F.ceil(F.col("length") / STEP).cast("int"))

    demand = np.zeros(CAPACITY // STEP, np.int64)
    for size, count in pieces.groupBy("size").count().collect():
        demand[size - 1] = count
    places = _places(plan_patterns(demand, len(demand)))

    # A length may have any number of pieces, so they are numbered in shares.
    shares = int(demand.max() // NUMBERED) + 1
    order = ["doc_id", "start", "ids_crc32"]
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64(*order), F.lit(shares)))
    before = Window.partitionBy("size").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.groupBy("size", "share").count().select(
        "size", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("size", "share").orderBy(*order)) - 1)
    ranked = ranked.join(starts, ["size", "share"]).withColumn("rank", F.col("rank") + F.col("first"))

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["sequence_id"] = frame["place"] = np.int64(0)
            for size, at in frame.groupby("size").indices.items():
                table, rank = places[int(size)], frame["rank"].to_numpy()[at]
                first, per, sequence, place = table[np.searchsorted(table[:, 0], rank, "right") - 1].T
                frame.iloc[at, frame.columns.get_loc("sequence_id")] = sequence + (rank - first) // per
                frame.iloc[at, frame.columns.get_loc("place")] = place + (rank - first) % per
            yield frame.drop(columns=["size", "rank"])

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    placed = ranked.select(*columns, "size", "rank").mapInPandas(
        assign, ", ".join(f"{c} long" for c in [*columns, "sequence_id", "place"]))
    earlier = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).drop("place")

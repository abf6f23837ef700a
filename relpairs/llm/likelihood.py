"""Probabilities of texts: learned words, and spellings out of the pieces of a vocabulary.

A word is drawn from the counts of a training corpus or spelled with pieces.  The scores
of an existing unigram vocabulary weight every segmentation of the word, and a forward
recursion over its bytes adds them all up in logarithms.  What the segmentations of the
training words make of each piece then adjusts its share to the corpus.  Single bytes are
pieces too, so every word can be spelled, and the shares of all words add up to one.

Words are counted and looked up by joins, whatever their number.  Only words that make up
at least one in HEAD of the corpus, HEAD at most, travel to all tasks, so that no frequent
word gathers its rows in one place.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from copy import copy
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relpairs.llm.segmentation import load_pieces
from relpairs.llm.textarrays import SPACES, binary_bytes, chunks, lower_ascii, span_hashes, token_spans, utf8_bytes, word_classes
from relpairs.sources.staging import staged

HEAD = 1_000_000
# Share of spellings that single bytes have, and of texts' ends among words never counted.
BYTES_SHARE = 0.001
END_SHARE = 0.001
# Bytes of text in which equal words are spelled once, and of words that share their arrays.
PART_BYTES = 1 << 21
SPELLED_BYTES = 1 << 18
# Words up to this length are spelled together, longer ones singly.
SHORT = 64
# Rounds of adjustment, and how many pieces of a corpus the vocabulary's own scores are worth.
ROUNDS = 3
TRUST = 1000


def _added(terms: np.ndarray) -> np.ndarray:
    """Logarithms of the sums of numbers given by their logarithms, down the first axis."""
    top = np.maximum(terms.max(axis=0), -1e300)
    with np.errstate(divide="ignore"):
        return top + np.log(np.exp(terms - top).sum(axis=0))


class Spelling:
    """Shares of words, each given with a space before it, as sums over all segmentations."""

    def __init__(self, path: str):
        # Words hold neither white space nor capitals from A to Z.
        scores = {name.encode(): score for name, (score, _) in load_pieces(path).scores.items()
                  if not re.search(r"[A-Z\x09-\x0D]", name) and " " not in name[1:]}
        singles = [bytes([b]) for b in range(256) if b not in SPACES and not 65 <= b <= 90]
        total = math.log(sum(map(math.exp, scores.values()))) - math.log1p(-BYTES_SHARE)
        scores = {name: score - total for name, score in scores.items()}
        for name in singles:
            scores[name] = math.log(math.exp(scores.get(name, -math.inf)) + BYTES_SHARE / len(singles))
        ends = np.cumsum([len(name) for name in scores])
        starts = ends - [len(name) for name in scores]
        hashes = span_hashes(np.frombuffer(b"".join(scores), np.uint8), starts, ends)
        order = np.argsort(hashes)
        self.hashes, self.scores = hashes[order], np.array(list(scores.values()))[order]
        self.sizes = np.unique(ends - starts).tolist()
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes >> np.uint64(44)] = True

    def adjusted(self, scores: np.ndarray | None) -> Spelling:
        """The same pieces with other scores."""
        other = copy(self)
        other.scores = self.scores if scores is None else scores
        return other

    def _arcs(self, data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Which of the spans of ``size`` bytes from ``starts`` are pieces, and their numbers."""
        hashes = span_hashes(data, starts, starts + size)
        some = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[some]), len(self.hashes) - 1)
        hit = self.hashes[place] == hashes[some]
        return some[hit], place[hit]

    def _groups(self, lengths: np.ndarray) -> Iterator[np.ndarray]:
        """Short words in groups of bounded size, in descending order of length."""
        short = np.flatnonzero(lengths <= SHORT)
        short = short[np.argsort(-lengths[short], kind="stable")]
        step = SPELLED_BYTES // SHORT
        return (short[i:i + step] for i in range(0, len(short), step))

    def log_shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Natural logarithm of the share of each word in ``data``."""
        lengths = np.diff(offsets)
        found = np.zeros(len(lengths))
        for part in self._groups(lengths):
            *_, ahead = self._lattices(data, offsets[part], lengths[part])
            found[part] = ahead[lengths[part], np.arange(len(part))]
        for i in np.flatnonzero(lengths > SHORT).tolist():
            found[i] = self._long(data[offsets[i]:offsets[i + 1]])
        return found

    def expected(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words' segmentations."""
        lengths = np.diff(offsets)
        total = np.zeros(len(self.scores))
        for part in self._groups(lengths):
            sizes, pieces, scores, ahead = self._lattices(data, offsets[part], lengths[part])
            size, n = lengths[part], len(part)
            behind = np.full(ahead.shape, -np.inf)
            behind[size, np.arange(n)] = -ahead[size, np.arange(n)]
            for start in range(int(size[0]) - 1, -1, -1):
                k = int(np.searchsorted(-size, -start, "left"))
                use = [i for i, width in enumerate(sizes) if start + width <= size[0]]
                terms = np.stack([scores[i, :k, start + sizes[i] - 1] + behind[start + sizes[i], :k] for i in use])
                behind[start, :k] = _added(terms)
                shares = np.exp(terms + ahead[start, :k])
                own = np.stack([pieces[i, :k, start + sizes[i] - 1] for i in use])
                total += np.bincount(own.reshape(-1), shares.reshape(-1), len(total))
        for i in np.flatnonzero(lengths > SHORT).tolist():
            self._add_long(data[offsets[i]:offsets[i + 1]], total)
        return total

    def _lattices(self, data: np.ndarray, at: np.ndarray, lengths: np.ndarray):
        """Sizes, pieces and scores of all arcs by the place where they end, and sums up to each place.

        Words come in descending order of length and take each step of the recursion together.
        """
        longest, n = int(lengths[0]), len(at)
        sizes = [size for size in self.sizes if size <= longest]
        grid = data[np.minimum(at[:, None] + np.arange(longest), len(data) - 1)].reshape(-1)
        rows = np.arange(n)[:, None] * longest
        scores = np.full((len(sizes), n * longest), -np.inf)
        pieces = np.zeros((len(sizes), n * longest), np.int32)
        for k, size in enumerate(sizes):
            inside = np.arange(longest - size + 1) + size <= lengths[:, None]
            starts = (rows + np.arange(longest - size + 1))[inside]
            hit, found = self._arcs(grid, starts, size)
            pieces[k, starts[hit] + size - 1] = found
            scores[k, starts[hit] + size - 1] = self.scores[found]
        scores, pieces = (x.reshape(len(sizes), n, longest) for x in (scores, pieces))
        ahead = np.full((longest + 1, n), -np.inf)
        ahead[0] = 0
        for end in range(1, longest + 1):
            k = int(np.searchsorted(-lengths, -end, "right"))
            use = [i for i, size in enumerate(sizes) if size <= end]
            ahead[end, :k] = _added(scores[use, :k, end - 1] + ahead[[end - sizes[i] for i in use], :k])
        return sizes, pieces, scores, ahead

    def _ends(self, word: np.ndarray, block: int) -> list[list[tuple[int, int]]]:
        """Size and number of the pieces that end at each of the next SPELLED_BYTES places of a word."""
        base = max(0, block - self.sizes[-1])
        data = word[base:block + SPELLED_BYTES]
        arcs: list[list[tuple[int, int]]] = [[] for _ in range(len(data) - (block - base))]
        for size in self.sizes:
            starts = np.arange(max(0, block - base - size + 1), len(data) - size + 1)
            if len(starts):
                hit, found = self._arcs(data, starts, size)
                for start, piece in zip(starts[hit].tolist(), found.tolist(), strict=True):
                    arcs[start + size - 1 - (block - base)].append((size, piece))
        return arcs

    def _ahead(self, word: np.ndarray) -> Iterator[float]:
        """The recursion's sum up to each place of one word of any length; only its last steps are kept."""
        reach = self.sizes[-1]
        ahead = [-math.inf] * (reach - 1) + [0.0]  # of the last ``reach`` places
        for block in range(0, len(word), SPELLED_BYTES):
            for own in self._ends(word, block):
                ahead.append(_sum_of([ahead[-size] + float(self.scores[piece]) for size, piece in own]))
                yield ahead[-1]
            ahead = ahead[-reach:]

    def _long(self, word: np.ndarray) -> float:
        """Natural logarithm of the share of one word of any length."""
        total = 0.0
        for total in self._ahead(word):
            pass
        return total

    def _add_long(self, word: np.ndarray, times: np.ndarray) -> None:
        """Add how often each piece is expected in one word of any length; keeps two numbers per byte."""
        ahead = np.zeros(len(word) + 1)
        ahead[1:] = np.fromiter(self._ahead(word), float, len(word))
        behind = np.full(len(word) + 1, -np.inf)
        behind[-1] = -ahead[-1]
        for block in range((len(word) - 1) // SPELLED_BYTES * SPELLED_BYTES, -1, -SPELLED_BYTES):
            ends = self._ends(word, block)
            for end in range(block + len(ends), block, -1):
                for size, piece in ends[end - block - 1]:
                    term = float(self.scores[piece] + behind[end])
                    times[piece] += math.exp(ahead[end - size] + term)
                    behind[end - size] = _sum_of([float(behind[end - size]), term])


def _sum_of(terms: list[float]) -> float:
    """Logarithm of the sum of a few numbers given by their logarithms."""
    top = max(terms)
    return top + math.log(sum(math.exp(term - top) for term in terms))


@lru_cache(maxsize=2)
def load_spelling(path: str) -> Spelling:
    return Spelling(path)


def _words(column: pa.Array):
    data, offsets = utf8_bytes(column)
    data = lower_ascii(data)
    starts, ends, rows = token_spans(data, offsets, word_classes(SPACES))
    return data, starts, ends, rows, span_hashes(data, starts, ends).view(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text", PART_BYTES):
        data, starts, ends, rows, hashes = _words(batch.column("text"))
        learned = batch.column("learned").to_numpy(zero_copy_only=False).astype(bool)
        words, first, number = np.unique(hashes, return_index=True, return_inverse=True)
        counts = np.bincount(number, learned[rows], len(words)).astype(np.int64)
        starts, lengths = starts[first], (ends - starts)[first]
        # The distinct words in a row, each with a space before it.
        offsets = np.concatenate([[0], np.cumsum(lengths + 1)])
        own = np.full(offsets[-1], 32, np.uint8)
        inside = np.ones(len(own), bool)
        inside[offsets[:-1]] = False
        own[inside] = data[np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]
        written = pa.Array.from_buffers(pa.binary(), len(words), [
            None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(own)])
        yield pa.record_batch([pa.array(words), written, pa.array(counts)], names=["word", "written", "n"])


def _expected(path: str, scores: np.ndarray | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = load_spelling(path).adjusted(scores)
        total = sum((spelling.expected(*binary_bytes(batch.column("written"))) for batch in chunks(batches, "written")),
                    np.zeros(len(spelling.scores)))
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], names=["piece", "times"])
    return run


def _spelled(path: str, scores: np.ndarray | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = load_spelling(path).adjusted(scores)
        for batch in chunks(batches, "written"):
            shares = spelling.log_shares(*binary_bytes(batch.column("written"))) / math.log(10) + math.log10(1 - END_SHARE)
            yield pa.record_batch([batch.column("word"), batch.column("n"), pa.array(shares)], names=["word", "n", "spelled"])
    return run


def _adjusted_scores(words: DataFrame, path: str) -> np.ndarray | None:
    """Scores of pieces after what they do in the distinct training words; one row per piece is collected."""
    own, scores = np.exp(load_spelling(path).scores), None
    for _ in range(ROUNDS):
        times = words.where("n > 0").select("written").mapInArrow(_expected(path, scores), "piece long, times double")
        times = times.groupBy("piece").agg(F.sum("times").alias("times")).toArrow()
        total = own * TRUST
        total[times.column("piece").to_numpy()] += times.column("times").to_numpy()
        scores = np.log(total / total.sum())
    return scores


def _looked_up(head):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = head.value
        for batch in chunks(batches, "text", PART_BYTES):
            n = batch.num_rows
            _, _, _, rows, hashes = _words(batch.column("text"))
            place = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
            hit = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
            sums = [np.bincount(rows[hit], column[place[hit]], n).astype(float) for column in values]
            rows_left, hashes = rows[~hit], hashes[~hit]
            order = np.lexsort((hashes, rows_left))
            rows_left, hashes = rows_left[order], hashes[order]
            new = np.ones(len(order), bool)
            new[1:] = (rows_left[1:] != rows_left[:-1]) | (hashes[1:] != hashes[:-1])
            at = np.flatnonzero(new)
            rest = pa.StructArray.from_arrays(
                [pa.array(hashes[at]), pa.array(np.diff(np.append(at, len(order))).astype(np.int32))], ["word", "n"])
            edges = np.searchsorted(rows_left[at], np.arange(n + 1)).astype(np.int32)
            yield pa.record_batch([
                batch.column("row"), batch.column("doc_id"), batch.column("learned"), pa.array(np.bincount(rows, minlength=n)),
                pa.array(np.bincount(rows[hit], minlength=n)), *map(pa.array, sums), pa.ListArray.from_arrays(edges, rest)],
                names=["row", "doc_id", "learned", "n_tokens", "n_known", "base_score", "score", "rest"])
    return run


def text_likelihood(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """Logarithm to base 10 of each text's probability, learned from rows where ``learned`` is true.

    Takes ``doc_id`` (long), ``text`` and ``learned`` (boolean, null counting as false).  A text
    is a sequence of words, A-Z lower-cased and split at white space, and one end.  A word counted
    c times among N tokens with V distinct ones has probability (c - d) / N + d V / N s, where s is
    its share by spelling.  The discount d follows from the numbers of words seen once and twice.
    ``base_score`` is the plain unigram score with one added to each count.

    Returns a row per row: ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens that were
    counted), ``train_tokens`` (N), ``base_score`` and ``score``.  Null and empty texts have only
    an end.  Without any text to learn from, words are scored by spelling alone.

    ``model_file`` is a SentencePiece model; by default ``piece_bpe_32k.model`` in the folder
    that TOKENIZER_DIR names.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                             F.coalesce("learned", F.lit(False)).alias("learned"))
    words = texts.select("text", "learned").mapInArrow(_counted, "word long, written binary, n long")
    words = staged(words.groupBy("word").agg(F.sum("n").alias("n"), F.first("written").alias("written")), "likelihood")
    words = staged(words.mapInArrow(_spelled(path, _adjusted_scores(words, path)), "word long, n long, spelled double"),
                   "likelihood")
    ends = texts.where("learned").count()
    tokens, distinct, once, twice = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), *(F.count_if(condition) for condition in (F.col("n") > 0, F.col("n") == 1, F.col("n") == 2))).first()
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    discount = (once + 1) / (once + 2 * twice + 2)
    spare = discount * distinct / tokens if tokens else 1.0

    def values(n, spelled):
        counted = F.greatest(n - F.lit(discount), F.lit(0)) / F.lit(float(max(tokens, 1)))
        return [F.log10((n + 1) / F.lit(float(tokens + distinct + 1))).alias("base_score"),
                F.when(n == 0, spelled + math.log10(spare)).otherwise(
                    F.log10(counted + spare * F.pow(F.lit(10.0), spelled))).alias("score")]

    known = (F.col("n") > 0).cast("long").alias("n_known")
    scored = words.select("word", "n", known, *values(F.col("n"), F.col("spelled")))
    frequent = (F.col("n") > 0) & (F.col("n") * HEAD >= tokens)
    head = scored.where(frequent).select("word", "base_score", "score").toArrow().combine_chunks().sort_by("word")
    columns = [head.column(c).to_numpy() for c in ("word", "base_score", "score")]
    found = texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _looked_up(spark.sparkContext.broadcast((columns[0], columns[1:]))),
        "row long, doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double, "
        "rest array<struct<word: long, n: int>>")
    found = staged(found, "likelihood")

    sums = ["n_known", "base_score", "score"]
    rest = found.select("row", F.explode("rest").alias("rest")).select("row", "rest.word", F.col("rest.n").alias("times"))
    rest = rest.join(scored.where(~frequent).drop("n"), "word").groupBy("row").agg(
        *(F.sum(F.col(c) * F.col("times")).alias(c) for c in sums))
    end_base, end_score = spark.range(1).select(*values(F.lit(ends), F.lit(math.log10(END_SHARE)))).first()
    of_end = {"n_known": int(ends > 0), "base_score": end_base, "score": end_score}
    whole = found.drop("rest").unionByName(rest, allowMissingColumns=True).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("learned").alias("learned"), (F.max("n_tokens") + 1).alias("n_tokens"),
        *((F.sum(c) + F.lit(of_end[c])).alias(c) for c in sums))
    return whole.select("doc_id", "learned", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                        "base_score", "score")

"""The N best segmentations of texts into the pieces of a SentencePiece vocabulary.

Texts are cut into words where no piece of the vocabulary can cross, so a text's lattice
falls into one lattice per word.
A forward Viterbi pass runs over all new words of a batch at once and gives the best
and second-best score of each.  The N best segmentations of a text differ from the
best one only in the N - 1 words whose two scores lie closest.  For these words, an A*
search runs backward from the end, with the forward scores as exact heuristic.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relpairs.llm.textarrays import chunks, mix

BEST = 4
# Words whose segmentation a task remembers.
REMEMBERED = 400_000
# A character without a piece costs this much for each of its bytes.
BYTE_SCORE = -25.0
# Words this many times longer than there are words of their length are taken one by one.
LONG = 8

_GAPS = " \t\r\n"
_BASE = np.uint64(0xD6E8FEB86659FD95)


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Matches the words of a text: cuts lie beside white space, where no piece has these neighbours."""
    joined = {(a if a in _GAPS else "", b if b in _GAPS else "")
              for piece in pieces if any(c in _GAPS for c in piece) for a, b in pairwise(piece)}
    further = []
    for char in ("", *_GAPS):
        before = "".join(a for a in _GAPS if (a, char) in joined)
        behind = [f"(?<=[{before}])"] * bool(before) + [f"(?<=[^{_GAPS}])"] * (("", char) in joined and char != "")
        if behind:
            further.append(f"(?:{'|'.join(behind)}){f'[{char}]' if char else f'[^{_GAPS}]++'}")
    return re.compile(f"(?:[^{_GAPS}]++|[{_GAPS}])" + (f"(?:{'|'.join(further)})*+" if further else ""))


class Pieces:
    """A vocabulary with additive scores.

    Byte-pair vocabularies rank their pieces instead of scoring them.  A piece of rank
    r then gets the logarithm of its share under Zipf's law, 1 / (r + 1) over all ranks.
    In pieces and words here, a space stands for the vocabulary's space sign.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.names = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(n[3:5], 16): i for i, n in enumerate(self.names) if model.is_byte(i)}
        byte_of = {i: bytes([b]) for b, i in self.bytes.items()}
        self.spelling = pa.array([byte_of.get(i, n.replace("▁", " ").encode()) for i, n in enumerate(self.names)])
        usable = [i for i, n in enumerate(self.names) if not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        raw = np.array([model.get_score(i) for i in usable])
        if np.all(raw == np.round(raw)):
            raw = -np.log(1 - raw) - np.log(np.sum(1 / (1 - raw)))
        self.scores = {self.names[i].replace("▁", " "): (float(s), i) for i, s in zip(usable, raw, strict=True)}
        self.word = word_pattern(self.scores)
        self.longest = max(map(len, self.scores))
        hashes = np.array([self._hash(name) for name in self.scores], np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.values = np.array([s for s, _ in self.scores.values()])[order]
        self.ids = np.array([i for _, i in self.scores.values()], np.int32)[order]
        # The first bits of the pieces' hashes tell most other strings apart without a search.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

        self.searched: dict[tuple[str, int], list[tuple[float, list[int]]]] = {}

    @staticmethod
    def _hash(text: str) -> int:
        total = 0
        for char in text:
            total = (total * int(_BASE) + ord(char) + 1) % (1 << 64)
        return total

    def viterbi(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best score and lead over the second-best of each word; all best ids, and each word's start and number there."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        best, lead = np.zeros(len(words)), np.zeros(len(words))
        starts, sizes, ids, total = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [], 0
        order = np.argsort(lengths, kind="stable")
        start = 0
        while start < len(order):  # words of equal length share their arrays
            length = int(lengths[order[start]])
            stop = min(int(np.searchsorted(lengths[order], length, "right")), start + max(1, (1 << 20) // length))
            part = order[start:stop]
            start = stop
            if length > LONG * len(part):  # steps over so few words do not pay
                alone = [self._viterbi_alone(words[i]) for i in part.tolist()]
                best[part], lead[part] = [x[0] for x in alone], [x[1] for x in alone]
                found, own = np.concatenate([x[2] for x in alone]), np.array([len(x[2]) for x in alone])
            else:
                best[part], lead[part], found, own = self._viterbi([words[i] for i in part], length)
            ids.append(found)
            sizes[part] = own
            starts[part] = total + np.cumsum(own) - own
            total += len(found)
        return best, lead, np.concatenate(ids), starts, sizes

    def _viterbi_alone(self, word: str) -> tuple[float, float, np.ndarray]:
        """The same for one word, piece by piece."""
        first, second, back = [0.0], [-np.inf], [(0, 0)]
        for end in range(1, len(word) + 1):
            best, next_best, taken = -np.inf, -np.inf, (0, 0)
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                arc = self.scores.get(word[start:end])
                if arc is None:
                    if start < end - 1:
                        continue
                    arc = BYTE_SCORE * len(word[start].encode()), -1 - ord(word[start])
                offer = first[start] + arc[0]
                next_best = max(next_best, second[start] + arc[0], min(best, offer))
                if offer > best:
                    best, taken = offer, (start, arc[1])
            first.append(best)
            second.append(next_best)
            back.append(taken)
        ids, at = [], len(word)
        while at:
            at, piece = back[at]
            ids.append(piece)
        return first[-1], first[-1] - second[-1], np.array(self._spelled(ids[::-1]), np.int32)

    def _viterbi(self, words: list[str], length: int):
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(-1, length)
        n = len(words)
        first = np.full((length + 1, n), -np.inf)
        second = np.full((length + 1, n), -np.inf)
        back = np.zeros((length + 1, n), np.int32)
        steps = np.zeros((length + 1, n), np.int32)
        each = np.arange(n)
        factors = np.ascontiguousarray(points.T).astype(np.uint64) + np.uint64(1)
        first[0] = 0
        for end in range(1, length + 1):
            char = points[:, end - 1]
            cost = BYTE_SCORE * (1 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF))
            hashed, power = np.zeros(n, np.uint64), np.uint64(1)
            for size in range(1, min(end, self.longest) + 1):
                hashed = hashed + factors[end - size] * power
                power = np.uint64(int(power) * int(_BASE) % (1 << 64))
                some = each if size == 1 else np.flatnonzero(self.maybe[hashed >> np.uint64(44)])
                place = np.minimum(np.searchsorted(self.hashes, hashed[some]), len(self.hashes) - 1)
                hit = self.hashes[place] == hashed[some]
                if size == 1:  # bytes stand in for a character without a piece
                    score, piece = np.where(hit, self.values[place], cost), np.where(hit, self.ids[place], -1)
                else:
                    some, place = some[hit], place[hit]
                    score, piece = self.values[place], self.ids[place]
                offer, next_offer, known = first[end - size, some] + score, second[end - size, some] + score, first[end, some]
                better = offer > known
                second[end, some] = np.maximum(np.maximum(second[end, some], next_offer), np.minimum(known, offer))
                first[end, some] = np.maximum(known, offer)
                back[end, some[better]] = piece[better]
                steps[end, some[better]] = size
        at, columns = np.full(n, length), []
        none = np.iinfo(np.int64).max
        while at.any():  # the word's start leads to itself, with 0 steps
            piece = np.where(back[at, each] < 0, -1 - points[each, at - 1].astype(np.int64), back[at, each])
            columns.append(np.where(at > 0, piece, none))
            at = at - steps[at, each]
        grid = np.array(columns[::-1]).T
        used = grid != none
        found, sizes = grid[used].astype(np.int32), used.sum(axis=1)
        if (found < 0).any():
            edges = np.cumsum(sizes)[:-1]
            split = [np.array(self._spelled(own.tolist()), np.int32) if (own < 0).any() else own
                     for own in np.split(found, edges)]
            found, sizes = np.concatenate(split), np.array([len(own) for own in split])
        return first[length], first[length] - second[length], found, sizes

    def _spelled(self, ids: list[int]) -> list[int]:
        return [j for i in ids for j in ([i] if i >= 0 else [self.bytes[b] for b in chr(-1 - i).encode()])]

    def n_best(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """Up to ``n`` segmentations of a word with their scores, best first."""
        if (word, n) in self.searched:
            return self.searched[word, n]
        arcs: list[list[tuple[int, float, int]]] = [[] for _ in range(len(word) + 1)]
        ahead = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                arc = self.scores.get(word[start:end])
                if arc is None and start == end - 1:
                    arc = BYTE_SCORE * len(word[start].encode()), -1 - ord(word[start])
                if arc:
                    arcs[end].append((start, *arc))
                    ahead[end] = max(ahead[end], ahead[start] + arc[0])
        found, heap = [], [(-ahead[-1], len(word), 0.0, ())]
        while heap and len(found) < n:
            _, end, behind, path = heapq.heappop(heap)
            if end == 0:
                found.append((behind, self._spelled(list(path))))
            for start, score, piece in arcs[end]:
                heapq.heappush(heap, (-(ahead[start] + behind + score), start, behind + score, (piece, *path)))
        if len(self.searched) >= REMEMBERED // 10:
            self.searched.clear()
        self.searched[word, n] = found
        return found

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` stand for, without the space put before it."""
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0].as_py()

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """The texts of a column of ids; null stays null."""
        parts = self.spelling.take(ids.flatten())
        _, edges, data = parts.buffers()
        # The bytes of the pieces already stand in a row, so a text only needs its own edges.
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        edges = np.frombuffer(edges, np.int32)[:len(parts) + 1] if len(parts) else np.zeros(1, np.int32)
        edges = edges[np.concatenate([[0], np.cumsum(sizes)])]
        joined = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(edges), data or pa.py_buffer(b"")])
        return pc.if_else(ids.is_null(), None, pc.utf8_slice_codeunits(joined.cast(pa.string()), 1))


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def _alternatives(pieces: Pieces, words: list[str], places: list[int], starts: np.ndarray, ids: np.ndarray,
                  total: float, n: int):
    """The second to ``n``-th best segmentation, as changes to the best one."""
    choices = []
    for i in places:
        options, own = pieces.n_best(words[i], n), ids[starts[i]:starts[i + 1]].tolist()
        # Among equal scores, the one that the text has comes first.
        choices.append([(options[0][0], own), *(o for o in options if o[1] != own)][:n])
    heap, seen, found = [(-total, (0,) * len(places))], set(), []
    while heap and len(found) < n:
        score, taken = heapq.heappop(heap)
        found.append({"score": -score, "changes": [
            {"start": int(starts[i]), "length": int(starts[i + 1] - starts[i]), "ids": options[t][1]}
            for i, t, options in zip(places, taken, choices, strict=True) if t]})
        for i, options in enumerate(choices):
            t = taken[i] + 1
            step = (*taken[:i], t, *taken[i + 1:])
            if t < len(options) and step not in seen:
                seen.add(step)
                heapq.heappush(heap, (score + options[t - 1][0] - options[t][0], step))
    return found[1:]


_CHANGE = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])
_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("text_hash", pa.int64()), ("score", pa.float64()), ("ids", pa.list_(pa.int32())),
    ("others", pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(_CHANGE))])))])


def _model_path(model_file: str | None) -> str:
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def decode(segmented: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add ``text``, which the ``ids`` of each row stand for; null ids give null."""
    path = _model_path(model_file)

    @F.arrow_udf("string")
    def texts(ids: pa.Array) -> pa.Array:
        return load_pieces(path).decode_all(ids)
    return segmented.withColumn("text", texts("ids"))


def segment(documents: DataFrame, n: int = BEST, model_file: str | None = None) -> DataFrame:
    """The ``n`` best segmentations of every row of ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``text_hash`` (``xxhash64`` of the text, null counting as empty), ``score``, ``ids`` (the best segmentation) and ``others``, the next
    ones in order: each has its ``score`` and the ``changes`` that turn the best one into
    it, as replacements of ``length`` ids from ``start``.  Null and empty texts have no
    ids and score 0.  Decoding any segmentation gives the whole text back.

    ``model_file`` is a SentencePiece model with byte pieces; by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = _model_path(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(path)
        number: dict[str, int] = {}
        for batch in chunks(batches, "text"):
            texts = [pieces.word.findall(" " + t) if t else [] for t in pc.fill_null(batch.column("text"), "").to_pylist()]
            new = list({w for words in texts for w in words} - number.keys())
            if not number or len(number) + len(new) > REMEMBERED:
                new = list({w for words in texts for w in words})
                number, best, lead = {}, np.empty(0), np.empty(0)
                flat, begins, counts = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
            if new:
                more_best, more_lead, more, more_begins, more_counts = pieces.viterbi(new)
                number.update(zip(new, range(len(number), len(number) + len(new)), strict=True))
                best, lead = np.concatenate([best, more_best]), np.concatenate([lead, more_lead])
                begins, counts = np.concatenate([begins, more_begins + len(flat)]), np.concatenate([counts, more_counts])
                flat = np.concatenate([flat, more])
            rows, ids = [], []
            for words in texts:
                at = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
                sizes = counts[at]
                starts = np.concatenate([[0], np.cumsum(sizes)])
                ids.append(flat[np.repeat(begins[at] - starts[:-1], sizes) + np.arange(starts[-1])])
                total = float(best[at].sum())
                close = np.argpartition(lead[at], n - 2)[:n - 1] if len(at) >= n > 1 else np.arange(len(at) * (n > 1))
                others = _alternatives(pieces, words, close.tolist(), starts, ids[-1], total, n) if len(close) else []
                rows.append((total, others))
            ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            yield pa.record_batch([
                batch.column("doc_id"), batch.column("text_hash"), pa.array([r[0] for r in rows], pa.float64()),
                pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32)),
                pa.array([r[1] for r in rows], _SCHEMA.field("others").type)], schema=_SCHEMA)

    text_hash = F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash, "text").mapInArrow(
        run, "doc_id long, text_hash long, score double, ids array<int>, "
             "others array<struct<score: double, changes: array<struct<start: int, length: int, ids: array<int>>>>>")

"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams.  The filters are stored
side by side: one table entry holds the same bit of all languages, so that looking
up an n-gram gives the set of languages that contain it.  A text is in the language
that contains most of its n-grams, less the share that its filter claims wrongly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relpairs.llm.textarrays import chunks, map_texts, mix

LENGTH = 4
# An n-gram is frequent if it makes up this share of a language, so there are 20,000 at most.
LEAST_SHARE = 5e-5
SLOTS, PROBES = 1 << 18, 4
UNKNOWN = "und"
# The part of a language's median share that its texts must reach.
LEAST_OF_MEDIAN = 0.25


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's lower-case form if it is a letter, else a space."""
    table = np.full(0x110000, 32, np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = char.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def character_ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row number and 64-bit hash of each text's n-grams of letters and single spaces."""
    gap = " " * (LENGTH - 1)
    texts = pc.fill_null(column, "").to_pylist()
    points = _letters()[np.frombuffer((gap + gap.join(texts) + gap).encode("utf-32-le"), "<u4")]
    ends = np.cumsum([len(t) + LENGTH - 1 for t in texts]) + LENGTH - 1
    hashes = np.zeros(len(points) - LENGTH + 1, np.uint64)
    spaces = np.zeros(len(hashes), np.uint8)
    for i in range(LENGTH):
        part = points[i:len(hashes) + i]
        hashes = hashes * np.uint64(0x100000001B3) + part
        spaces += part == 32
    # N-grams of a single letter and gaps say little, and those without letters nothing.
    at = np.flatnonzero(spaces <= LENGTH - 2)
    return np.searchsorted(ends, at + LENGTH - 1, "right"), mix(hashes[at])


def _has_letter(column: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class LanguageFilters:
    """Filters of all languages.  ``table`` has a row of SLOTS bit masks per 64 languages."""

    languages: list[str]
    table: np.ndarray
    false_rates: np.ndarray

    def hits(self, rows: np.ndarray, ngrams: np.ndarray, count: int) -> np.ndarray:
        """How many of each text's n-grams each language has, corrected for false positives."""
        found = np.zeros((count, len(self.languages)))
        total = np.bincount(rows, minlength=count)
        for plane, masks in enumerate(self.table):
            have = masks[_slots(ngrams, 0)]
            for probe in range(1, PROBES):
                have = have & masks[_slots(ngrams, probe)]
            for bit in range(min(64, len(self.languages) - 64 * plane)):
                yes = rows[(have >> masks.dtype.type(bit)) & masks.dtype.type(1) > 0]
                found[:, 64 * plane + bit] = np.bincount(yes, minlength=count)
        return np.maximum(0, (found - self.false_rates * total[:, None]) / (1 - self.false_rates))


def _slots(ngrams: np.ndarray, probe: int) -> np.ndarray:
    return (ngrams >> np.uint64(probe * 15)) & np.uint64(SLOTS - 1)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        rows, ngrams = character_ngrams(batch.column("text"))
        names = batch.column("lang").dictionary_encode()
        codes = names.indices.to_numpy()[rows]
        for code, name in enumerate(names.dictionary.to_pylist()):
            values, counts = np.unique(ngrams[codes == code], return_counts=True)
            yield pa.record_batch([pa.array([name] * len(values), pa.string()),
                                   pa.array(values.view(np.int64)), pa.array(counts)],
                                  names=["lang", "ngram", "n"])


def learn_languages(labelled: DataFrame) -> LanguageFilters:
    """Build the filters from ``text`` and ``lang`` of all rows that have both."""
    labelled = labelled.select("text", F.col("lang").cast("string").alias("lang")).where(
        "text is not null and lang is not null")
    counts = labelled.mapInArrow(_counted, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(
        F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= LEAST_SHARE * F.col("total"))
    frequent = frequent.select("lang", "ngram").toPandas()
    languages = sorted(frequent["lang"].unique())
    kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64)
                if np.iinfo(t).bits >= min(64, len(languages)))
    table = np.zeros((-(-len(languages) // 64), SLOTS), kind)
    rates = np.zeros(len(languages))
    for i, name in enumerate(languages):
        ngrams = frequent.loc[frequent["lang"] == name, "ngram"].to_numpy().view(np.uint64)
        for probe in range(PROBES):
            table[i // 64][_slots(ngrams, probe)] |= kind(1 << i % 64)
        rates[i] = np.mean(table[i // 64] >> kind(i % 64) & kind(1)) ** PROBES
    return LanguageFilters(languages, table, rates)


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``share`` to ``documents``, in place of columns of these names.

    ``score`` is the language's part of the corrected hits of all languages, 0 to 1, and
    ``share`` the part of the text's own n-grams that the language contains: it is low for
    texts in none of the languages.  Null texts and texts without letters are ``und`` with
    score and share 0, and so is every text if no language was learned.  Equal hits go to the first language by name.
    """
    known = np.array(filters.languages or [UNKNOWN], object)

    def find(texts: pa.Array) -> pa.Array:
        n = len(texts)
        rows, ngrams = character_ngrams(texts)
        hits = filters.hits(rows, ngrams, n) if filters.languages else np.zeros((n, 1))
        share = hits.max(axis=1) / np.maximum(np.bincount(rows, minlength=n), 1)
        score = hits.max(axis=1) / np.maximum(hits.sum(axis=1), 1e-9)
        named = _has_letter(texts)
        return pa.StructArray.from_arrays([
            pa.array(np.where(named, known[hits.argmax(axis=1)], UNKNOWN), pa.string()),
            pa.array(np.where(named, score, 0.0)), pa.array(np.where(named, share, 0.0))],
            ["lang_pred", "score", "share"])

    @F.arrow_udf("lang_pred string, score double, share double")
    def language(texts: pa.Array) -> pa.Array:
        return map_texts(texts, find)

    return documents.withColumn("_language", language("text")).withColumns({
        name: F.col(f"_language.{name}") for name in ("lang_pred", "score", "share")}).drop("_language")


def least_shares(labelled: DataFrame, filters: LanguageFilters) -> dict[str, float]:
    """The ``share`` that a text in each language has at least, by all labelled texts.

    Short texts and such with names or numbers have less than the median, but texts in
    other languages and strings of random letters have far less.  Shares are taken to four
    decimals, so a median needs few distinct values, however many texts there are.
    """
    labelled = labelled.where("text is not null and lang is not null")
    found = identify_languages(labelled, filters)
    # A filter on the prediction would be pushed below it and predict every text twice, in two Python workers.
    share = F.when(F.col("lang") == F.col("lang_pred"), F.round("share", 4))
    medians = dict(found.groupBy("lang").agg(F.median(share)).collect())
    return {name: LEAST_OF_MEDIAN * (medians.get(name) or 0.0) for name in filters.languages}

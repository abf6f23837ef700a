"""Select texts that resemble a trusted sample, by importance resampling.

Two generative models give the probability of a text's hashed words and word
pairs: one of the trusted texts, one of all texts.  The ratio of the two is the
text's importance weight, taken at the same length for all texts.  Adding Gumbel
noise to the logarithms and taking the largest sums draws texts without
replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relpairs.functions.keyed import keyed_uniform
from relpairs.llm.selection import kth_largest
from relpairs.sources.staging import staged
from relpairs.llm.textarrays import (
    SPACES,
    chunks,
    lower_ascii,
    map_texts,
    mix,
    span_hashes,
    token_spans,
    utf8_bytes,
)

BUCKETS = 1 << 14
# Expected count that a bucket's evidence is weighed against, so that rare n-grams say little.
PRIOR = 5.0
# N-grams that a text's weight stands for, so that long and short texts compare.
WEIGHED_LENGTH = 100
# Mean log ratio per n-gram down to which texts count as alike when no size is given.
LEAST_RATIO = -0.2
# Most trusted texts that the target model is fitted on.
TARGET_TEXTS = 50_000


def _token_classes() -> np.ndarray:
    """Letters, digits and bytes of non-ASCII characters are 1, punctuation 2, white space 0."""
    table = np.full(256, 2, np.uint8)
    for first, last in ((48, 58), (65, 91), (97, 123), (128, 256)):
        table[first:last] = 1
    table[list(SPACES)] = 0
    return table


def hashed_ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row number and bucket of every token and every pair of neighbouring tokens.

    Pairs of twice the same token share one bucket, whatever the token.
    """
    data, offsets = utf8_bytes(column)
    data = lower_ascii(data)
    starts, ends, rows = token_spans(data, offsets, _token_classes())
    words = span_hashes(data, starts, ends)
    pair = rows[1:] == rows[:-1]
    pairs = mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])
    pairs = np.where(words[1:] == words[:-1], np.uint64(0), pairs)[pair]
    size = np.uint64(BUCKETS)
    return (np.concatenate([rows, rows[1:][pair]]),
            np.concatenate([words % size, pairs % size]).astype(np.int64))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, BUCKETS), np.int64)
    for batch in chunks(batches, "text"):
        rows, buckets = hashed_ngrams(batch.column("text"))
        trusted = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
        totals[0] += np.bincount(buckets, minlength=BUCKETS)
        totals[1] += np.bincount(buckets[trusted[rows]], minlength=BUCKETS)
    some = np.flatnonzero(totals[0])
    yield pa.record_batch([pa.array(some), pa.array(totals[0][some]), pa.array(totals[1][some])],
                          names=["bucket", "n_all", "n_trusted"])


def fit_ratio(documents: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of each n-gram bucket's probability in trusted texts to that in all texts.

    ``trusted`` holds ``doc_id``; a keyed sample of at most about TARGET_TEXTS of them
    is used.  All ``documents`` are counted.  Without trusted texts every ratio is 0.
    """
    ids = trusted.select("doc_id").where("doc_id is not null").distinct()
    share = TARGET_TEXTS / max(1, ids.count())
    ids = ids.where(keyed_uniform("target", "doc_id") < share).withColumn("trusted", F.lit(True))
    marked = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left").select(
        "text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    counts = marked.mapInArrow(_counted, "bucket long, n_all long, n_trusted long")
    counts = counts.groupBy("bucket").agg(F.sum("n_all").alias("a"), F.sum("n_trusted").alias("t")).toPandas()
    ratio = np.zeros(BUCKETS)
    if counts["t"].sum():
        expected = counts["a"] * (counts["t"].sum() / counts["a"].sum())
        ratio[counts["bucket"]] = np.log((counts["t"] + PRIOR) / (expected + PRIOR))
    return ratio


def importance(text: Column, ratio: np.ndarray) -> Column:
    """``n_ngrams`` and ``log_weight`` (the mean ratio of a text's n-grams x WEIGHED_LENGTH)."""
    ratio = ratio.astype(np.float32)

    def weigh(texts: pa.Array) -> pa.Array:
        rows, buckets = hashed_ngrams(texts)
        size = np.bincount(rows, minlength=len(texts))
        mean = np.bincount(rows, ratio[buckets], len(texts)) / np.maximum(size, 1)
        return pa.StructArray.from_arrays([size, WEIGHED_LENGTH * mean], ["n_ngrams", "log_weight"])

    @F.arrow_udf("n_ngrams long, log_weight double")
    def weights(texts: pa.Array) -> pa.Array:
        return map_texts(texts, weigh)

    return weights(text)


def resample(documents: DataFrame, trusted: DataFrame, size: int | None = None,
             seed: int = 42) -> DataFrame:
    """Draw ``size`` documents in proportion to how much likelier trusted texts make them.

    Returns ``documents`` with three more columns, which replace any of the same name:
    ``log_weight``, ``gumbel_key`` and ``selected``.  Without ``size``, as many are
    drawn as there are texts whose mean log ratio is LEAST_RATIO or more.

    Texts without tokens, and null ones, are never selected.  The noise depends on the
    id and the seed alone; rows that tie with the last one drawn are drawn too.
    """
    draw = keyed_uniform("gumbel", F.coalesce("doc_id", F.lit(-1)), seed=seed) + F.lit(2.0 ** -33)
    weight = importance(F.col("text"), fit_ratio(documents, trusted))
    # Binds the weight once for the columns made from it.
    made = F.transform(F.array(F.col("_weight")), lambda w: F.struct(
        w["log_weight"].alias("log_weight"),
        F.when(w["n_ngrams"] > 0, w["log_weight"] - F.log(-F.log(draw))).alias("gumbel_key")))[0]
    weighed = documents.withColumn("_weight", weight).withColumn("_weight", made)
    # A filter before writing would be pushed below the weights and compute them twice.
    keys = staged(weighed.select("_weight.*"), "quality").where("gumbel_key is not null")
    if size is None:
        size = keys.where(F.col("log_weight") >= LEAST_RATIO * WEIGHED_LENGTH).count()
    last = kth_largest(keys, "gumbel_key", min(size, keys.count()))
    chosen = F.lit(False) if last is None else F.coalesce(F.col("_weight.gumbel_key") >= F.lit(last), F.lit(False))
    return weighed.withColumns({
        "log_weight": F.col("_weight.log_weight"), "gumbel_key": F.col("_weight.gumbel_key"),
        "selected": chosen}).drop("_weight")

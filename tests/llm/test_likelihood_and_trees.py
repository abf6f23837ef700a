"""Text likelihood, manifests and prefix tries against brute force."""

import hashlib
import math
import os
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from relpairs.llm import likelihood
from relpairs.llm.likelihood import SHORT, load_spelling, text_likelihood
from relpairs.llm.manifest import BLOCK, folded_root, manifest, record_digest
from relpairs.llm.prefix_trie import RUN, prefix_trie


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def spelling():
    return load_spelling(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def log_shares(spelling, words):
    data = [b" " + word.encode() for word in words]
    return spelling.log_shares(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))


def test_shares_add_up_all_segmentations(spelling, monkeypatch):
    # Pieces that the model shares with a search over every way to cut a word.
    words = ["a", "the", "hello", "größe", "東京", "x" * (SHORT + 5), "ab" * 300, "\x00"]
    monkeypatch.setattr(likelihood, "SPELLED_BYTES", 1 << 8)  # so that long words take several blocks
    for word, found in zip(words, log_shares(spelling, words), strict=True):
        data = b" " + word.encode()
        total = [1.0] + [0.0] * len(data)
        for end in range(1, len(data) + 1):
            for start in range(end):
                hit, piece = spelling._arcs(np.frombuffer(data, np.uint8), np.array([start]), end - start)
                if len(hit):
                    total[end] += total[start] * math.exp(spelling.scores[piece[0]])
        assert found == pytest.approx(math.log(total[-1]) if total[-1] else found)


def test_expected_pieces_of_a_word_cover_it(spelling):
    word = np.frombuffer(b" the there", np.uint8)
    times = spelling.expected(word, np.array([0, 4, 10]))
    one = spelling.expected(word[:4], np.array([0, 4]))
    two = spelling.expected(word[4:], np.array([0, 6]))
    assert times == pytest.approx(one + two)
    assert 1 <= one.sum() <= 4 and 1 <= two.sum() <= 6


def test_long_words_adjust_pieces_as_short_ones_do(spelling, monkeypatch):
    word = np.frombuffer(b" unbelievable-internationalisation", np.uint8)
    together = spelling.expected(word, np.array([0, len(word)]))
    monkeypatch.setattr(likelihood, "SHORT", 8)
    monkeypatch.setattr(likelihood, "SPELLED_BYTES", 16)  # so that the word takes several blocks
    alone = spelling.expected(word, np.array([0, len(word)]))
    assert alone.sum() > 0
    np.testing.assert_allclose(alone, together, atol=1e-9)


def test_likelihood_counts_and_prefers_known_texts(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(likelihood, "HEAD", 300)  # so that some words are frequent and some are not
    learned = F.col("doc_id") < 8
    rows = text_likelihood(documents.withColumn("learned", learned)).collect()
    assert len(rows) == len(texts)
    lower = {i: [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())] + [None] for i, t in texts}
    counts = Counter(w for i, words in lower.items() if i is not None and i < 8 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    for row in rows:
        words = lower[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert row.train_tokens == total and row.score < 0
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
    scores = {row.doc_id: row.score for row in rows}
    assert scores[1] == scores[2] and scores[5] == scores[6]


def test_likelihood_without_training_or_texts(documents):
    rows = text_likelihood(documents.withColumn("learned", F.lit(None).cast("boolean"))).collect()
    assert all(row.n_known == row.train_tokens == 0 and math.isfinite(row.score) for row in rows)
    assert text_likelihood(documents.where("false").withColumn("learned", F.lit(True))).count() == 0


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.mark.parametrize("size", [1, 3, 4, BLOCK, BLOCK + 1, 3 * BLOCK + 10])
def test_manifest_roots_and_proofs(spark, size):
    rows = [(i, "big", f"text {i}", 0) for i in range(size)]
    rows += [(-1, None, None, 0), (-2, "", "é\n", 0), (None, "", "x", 0), (-2, "", "é\n", 0)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, root long")
    fields = [F.col(c) for c in ("doc_id", "source", "text")]
    found = manifest(df.withColumns({"leaf": record_digest(*fields), "other": record_digest(*fields, F.lit("!"))}))
    found = found.withColumns({"folded": folded_root(F.col("leaf"), F.col("path")),
                               "wrong": folded_root(F.col("other"), F.col("path"))}).collect()

    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))
    groups = [[r for r in rows if r[1] == source] for source in (None, "", "big")]
    subroots = [root_of([leaf(r) for r in sorted(g, key=lambda r: (r[0] is not None, r[0] or 0))]) for g in groups]
    assert len(found) == len(rows)
    assert {(r.source, r.subroot) for r in found} == set(zip((None, "", "big"), subroots, strict=True))
    assert all(r.leaf == leaf((r.doc_id, r.source, r.text)) for r in found)
    assert all(r.root == root_of(subroots) == r.folded != r.wrong for r in found)


def test_manifest_of_nothing(spark):
    assert manifest(spark.createDataFrame([], "doc_id long, source string, leaf string")).count() == 0


def brute_trie(conversations):
    members = {}
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(i)
    rows = set()
    for node, own in members.items():
        below = [other for other in members if other[:len(node)] == node]
        parents = {other[:-1] for other in below if other}
        ends = ",".join(str(i) for i in sorted(own) if len(conversations[i]) == len(node))
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                  sum(len(other) == len(node) + 1 for other in below), sum(other not in parents for other in below),
                  sum((len(members[other]) - 1) * len((other[-1][1] or "").split()) for other in below if other), digest(ends)))
    return rows


@pytest.mark.parametrize("counters", [8, 1 << 12])
def test_trie_of_branching_conversations(spark, monkeypatch, counters):
    from relpairs.llm import prefix_trie as module
    monkeypatch.setattr(module, "MOST_COUNTERS", counters)  # few counters prove nothing, and change nothing
    # Made-up turns: all sequences of two texts, some repeated, and a chain beyond one run.
    turns = {i: [("user" if k % 2 else "", t) for k, t in enumerate(c)]
             for i, c in enumerate([*product(["a b", "c"], repeat=3), ("a b", "c"), ("a b", "c"), ("c",), ("new one",)], 5)}
    turns[3], turns[2] = [], [("user", "go on")] * (RUN + 3)
    turns[1] = turns[2][:-1]
    rows = [(i, k, role, text) for i, c in turns.items() for k, (role, text) in enumerate(c)]
    df = spark.createDataFrame([*rows, (None, 0, "user", "x")], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(i,) for i in turns], "conv_id long")
    short = df.where("conv_id > 2 or conv_id is null")
    found = prefix_trie(short, ids.where("conv_id > 2")).collect()
    assert {tuple(r) for r in found} == brute_trie({i: c for i, c in turns.items() if i > 2})
    deep = prefix_trie(df, ids).where("conv_id < 3 and depth > 0").collect()
    assert {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs) for r in deep} == {
        (1 if d < RUN + 3 else 2, d, 1, 2 if d < RUN + 3 else 1) for d in range(1, RUN + 4)}
    assert max(r.saved_tokens for r in deep) == 2 * (RUN + 2)


def test_trie_takes_null_turns_first_and_null_texts_as_empty(spark):
    rows = [(1, 0, None, "b"), (1, None, "", "a"), (2, 5, "", "a"), (2, 6, "", "b"), (2, 7, None, None), (3, 1, "", "a"),
            (3, 2, "", "b"), (3, 3, "", "")]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {(r.depth, r.conv_id, r.n_convs) for r in found.collect()} == {(0, 1, 3), (1, 1, 3), (2, 1, 3), (3, 2, 2)}
    assert prefix_trie(found.select("conv_id", F.lit(1).alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
                       .where("false")).count() == 0

"""Operators on documents against brute force, round trips and held-out rows."""

import hashlib
import os
import re
import string
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import select_language
from relpairs.llm.components import components
from relpairs.llm.fingerprints import fingerprint_edits
from relpairs.llm.language import LEAST_OF_MEDIAN, LanguageFilters, identify_languages, learn_languages, least_shares
from relpairs.llm.licenses import PHRASES, scan_licenses
from relpairs.llm.members import perhaps_in
from relpairs.llm.near_duplicates import _rare_meetings, near_duplicates
from relpairs.llm.packing import CAPACITY, pack, plan_patterns
from relpairs.llm.quality import resample
from relpairs.llm.queries import segmentation_job
from relpairs.llm.segmentation import BYTE_SCORE, decode, load_pieces, segment
from relpairs.llm.selection import kth_largest
from relpairs.llm.textarrays import BLOCK, span_hashes

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = [w for w in re.split("[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if w]
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_finds_every_link(spark, documents, texts, width):
    sets = {i: shingles(t, width) for i, t in texts if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[b]:
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates(documents, width).collect()
    assert len(rows) == len(texts)
    for row in rows:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])
            assert row.kept == (group[row.doc_id] == row.doc_id)


def test_near_duplicates_in_a_group_of_uneven_copies(spark):
    # Made-up copies of one text with 0 to 11 words replaced: some links run through other copies only.
    draw = np.random.default_rng(3)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(150):
        words = list(base if i % 5 or not i else texts[i // 2].split())
        for place in draw.choice(60, i % 12, replace=False):
            words[place] = f"x{draw.integers(40)}"
        texts.append(" ".join(words))
    sets = [shingles(text, 2) for text in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2).collect()
    assert len(set(group)) > 10
    assert {row.doc_id: row.component_id for row in rows} == dict(enumerate(group))


def test_texts_of_one_template_hardly_meet(spark):
    # Made-up pages: 85 % of each comes from a template, so that two of them are 74 % alike; every tenth has a close copy.
    template = [f"t{i}" for i in range(171)]
    texts = [" ".join([*template, *(f"own{i}x{j}" for j in range(30))]) for i in range(200)]
    texts += [f"{text} more" for text in texts[::10]]
    nodes = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "node long, text string, component long")
    met = {tuple(sorted(r)) for r in _rare_meetings(nodes, 2, 80).collect()}
    sets = [shingles(text, 2) for text in texts]
    similar = {(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert len(similar) == 20
    assert similar <= met and len(met) < 100


def test_member_filter_keeps_all_members_and_few_others(spark):
    ids = spark.range(0, 20000, 10)
    left = {r.id for r in spark.range(-50, 20000).where(perhaps_in(ids, "id")).collect()}
    assert set(range(0, 20000, 10)) <= left and len(left) < 4000
    assert spark.range(10).where(perhaps_in(ids.where("false"), "id")).count() == 0


def test_near_duplicates_of_nothing(documents):
    assert near_duplicates(documents.where("false")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 150)}


def test_packing_places_every_token_once(documents, texts):
    rows = pack(documents).toPandas()
    assert len(rows.drop_duplicates(["doc_id"])) == len(texts)
    for _, pieces in rows.groupby("doc_id", dropna=False):
        pieces = pieces.sort_values("start")
        assert (pieces["length"].cumsum() - pieces["length"] == pieces["start"]).all()
        assert pieces["length"].sum() == pieces["doc_tokens"].iloc[0]
    for _, pieces in rows.groupby("sequence_id"):
        pieces = pieces.sort_values("offset")
        assert (pieces["length"].cumsum() - pieces["length"] == pieces["offset"]).all()
        assert pieces["length"].sum() <= CAPACITY
    assert pack(documents.where("false")).count() == 0


def test_patterns_meet_the_demand_closely():
    demand = np.random.default_rng(5).integers(0, 300, 60)
    plan = plan_patterns(demand, 100)
    sizes = np.arange(1, 101)
    assert all(pattern @ sizes <= 100 for _, pattern in plan)
    assert (sum(n * pattern for n, pattern in plan)[:60] == demand).all()
    assert sum(n for n, _ in plan) <= 1.02 * (demand @ sizes[:60]) / 100 + 60


def test_license_phrases_and_notices(spark):
    texts = ["x\nReleased under the MIT License. mit license", "Licensed under CC BY-NC 4.0.", None, "mit\nlicense é",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU", "the"]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row.doc_id] or "").translate(LOWER))
        starts = [i for p in PHRASES for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        assert (row.n_words, row.n_base) == (len(words), len(starts))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))
    assert {r.doc_id: r.labels for r in rows} == {0: "mit", 1: "cc", 2: "", 3: "mit", 4: "gpl", 5: ""}


@pytest.mark.parametrize("width", [20, 50, 78])
def test_license_notices_wrapped_over_lines(spark, width):
    notice = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
              "that the following conditions are met:")
    wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(notice, width))
    far = "Redistribution and use in source and binary" + "\nword" * 60 + "\nforms with or without modification"
    texts = [(1, f"/*\n * Copyright\n{wrapped}\n */\n" + "x = 1\n" * 50), (2, far)]
    rows = scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in rows} == {1: "bsd", 2: ""}


def test_fingerprints_follow_resemblance(spark, documents, texts):
    named = sorted(((i, t or "") for i, t in texts if i is not None), reverse=True)
    rows = {r.doc_id: r for r in fingerprint_edits(documents.where("doc_id is not null")).collect()}
    for (i, text), (_, after) in zip(named, named[1:] + named[:1], strict=True):
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = shingles(text, 5), shingles(edited, 5)
        if len(a) > 100:  # few shingles give a coarse estimate
            assert abs(rows[i].near_edited - len(a & b) / len(a | b)) < 0.2
    assert rows[1].fingerprint == rows[2].fingerprint != rows[4].fingerprint


def test_segmentation_is_lossless_and_best(documents, texts):
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def scores(word):
        if not word:
            return [0.0]
        found = []
        for size in range(1, min(len(word), pieces.longest) + 1):
            piece = pieces.scores.get(word[:size]) or ((BYTE_SCORE * len(word[0].encode()),) if size == 1 else None)
            found += [piece[0] + rest for rest in scores(word[size:])] if piece else []
        return found

    for row in segment(documents).collect():
        text = dict(texts)[row.doc_id] or ""
        assert pieces.decode(row.ids) == text
        for other in row.others:
            ids = list(row.ids)
            for change in sorted(other.changes, reverse=True):
                ids[change["start"]:change["start"] + change["length"]] = change["ids"]
            assert pieces.decode(ids) == text and ids != row.ids
        if text and len(text) < 20:
            want = sorted(scores(" " + text), reverse=True)[:4]
            assert [row.score, *(o.score for o in row.others)] == pytest.approx(want)


def test_segmentation_uses_pieces_of_spaces_and_carriage_returns(spark):
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["if x:\r\n        y();\r\n", "a    b", "\r\r\n \r", "\t  \t", "   ", "x" + " " * 40 + "y  "]
    for row in segment(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        text = " " + texts[row.doc_id]
        best = [[0.0]]  # the four best scores up to each place of the whole text
        for end in range(1, len(text) + 1):
            offers = []
            for start in range(max(0, end - pieces.longest), end):
                score = pieces.scores.get(text[start:end], (BYTE_SCORE,) if start == end - 1 else None)
                offers += [score[0] + rest for rest in best[start]] if score else []
            best.append(sorted(offers, reverse=True)[:4])
        assert pieces.decode(row.ids) == texts[row.doc_id]
        assert [row.score, *(o.score for o in row.others)] == pytest.approx(best[-1])


def test_decoding_a_table_gives_the_texts_back(spark, documents, texts, small_dir):
    rows = decode(segment(documents)).select("doc_id", "text").collect()
    assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in texts}
    assert segmentation_job(spark, small_dir).where("restored is distinct from true").count() == 0


def test_quality_keeps_what_resembles_the_trusted(spark):
    good = [(i, " ".join(f"the word{i * k % 50} is" for k in range(1, 30))) for i in range(200)]
    bad = [(1000 + i, " ".join(f"$$ junk{i * k % 50} %%" for k in range(1, 30))) for i in range(50)]
    documents = spark.createDataFrame([*good, *bad, (5000, None), (None, "")], "doc_id long, text string")
    trusted = documents.where("doc_id < 100").select("doc_id")
    chosen = {r.doc_id for r in resample(documents, trusted).where("selected").collect()}
    assert chosen == {i for i, _ in good}
    assert resample(documents, trusted, size=20).where("selected").count() == 20
    assert resample(documents.where("false"), trusted).count() == 0


def test_languages_of_held_out_documents(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 0
    filters = learn_languages(documents.where(~held_out))
    found = identify_languages(documents.where(held_out), filters)
    right, rows = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 20 and right >= 0.95
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {r.lang_pred for r in identify_languages(odd, filters).collect()} == {"und"}
    assert {r.lang_pred for r in identify_languages(odd, learn_languages(documents.where("false"))).collect()} == {"und"}


def test_texts_in_no_learned_language_are_dropped(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    letters = np.random.default_rng(1).choice(list(string.ascii_lowercase + "  "), 900)
    # Made up for the test: random letters, and a Finnish sentence without a label.
    odd = [(-1, "".join(letters), None), (-2, "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan.", None)]
    mixed = documents.unionAll(spark.createDataFrame(odd, documents.schema))
    kept = {r.doc_id for r in select_language(spark, mixed, small_dir).collect()}
    clean = {r.doc_id for r in documents.where("length(text) > 20").collect()}
    assert clean <= kept and not {-1, -2} & kept


def test_kth_largest(spark):
    values = [float(i % 7) for i in range(100)] + [1e9, -1e9, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    order = sorted((v for v in values if v is not None), reverse=True)
    assert [kth_largest(df, "v", k) for k in (1, 2, 40, 102)] == [order[k - 1] for k in (1, 2, 40, 102)]
    assert kth_largest(df, "v", 103) is None


def test_equal_words_hash_alike_wherever_they_stand():
    word, places = b"harbour", np.array([0, 9, BLOCK - 3, BLOCK, 3 * BLOCK - 7])
    data = np.full(3 * BLOCK, 32, np.uint8)
    for at in (0, 9, BLOCK - 3, 3 * BLOCK - 7):
        data[at:at + len(word)] = list(word)
    hashes = span_hashes(data, places, places + len(word))
    assert len(set(hashes[[0, 1, 2, 4]].tolist())) == 1
    assert hashes[3] != hashes[0]


def test_least_shares_count_every_labelled_text(spark):
    # Made up: one sentence per language with a different string of letters in each text.
    number = F.translate(F.xxhash64("id").cast("string"), "0123456789-", "qwxzjkvbgpf")
    rows = spark.range(6000).select(
        F.when(F.col("id") % 2 == 0, "en").otherwise("de").alias("lang"),
        F.concat(F.when(F.col("id") % 2 == 0, "the weather was fine and we went home ").otherwise(
            "das Wetter war gut und wir gingen heim "), F.substring(number, F.lit(1), F.col("id") % 17)).alias("text"))
    filters = learn_languages(rows)
    found = identify_languages(rows, filters).where("lang = lang_pred").select("lang", "share").toPandas()
    assert len(found) == 6000
    medians = found.groupby("lang")["share"].median()
    assert least_shares(rows, filters) == pytest.approx(
        {name: LEAST_OF_MEDIAN * medians[name] for name in ("de", "en")}, abs=LEAST_OF_MEDIAN * 1e-4)


def test_least_shares_predict_every_text_once(spark):
    predicted = spark.sparkContext.accumulator(0)

    class Counting(LanguageFilters):
        def hits(self, rows, ngrams, count):
            predicted.add(count)
            return LanguageFilters.hits(self, rows, ngrams, count)

    texts = [("the cat and the dog", "en"), ("der Hund und die Katze", "de")]
    rows = spark.createDataFrame(texts * 10, "text string, lang string")
    filters = learn_languages(rows)
    least_shares(rows, Counting(filters.languages, filters.table, filters.false_rates))
    assert predicted.value == 20

"""Find license notices in texts: exact phrases, and lines that contain most of a known notice.

A notice may be wrapped, so the words around each line break count as a line too.

The second part is a set-similarity join.  Words of the notices are ordered from
the rarest to the most frequent in all documents.  A line that holds enough of a
notice must hold one of the notice's first words in that order (prefix filter), have
enough words (length filter) and have enough left after the first common word
(positional filter); what passes is compared in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relpairs.sources.staging import staged

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label and text of customary notices.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("cc", "licensed under cc by nc 4 0"),
    ("cc", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
]
# Share of a notice's words that a line must hold.
CONTAINED = 0.8

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _phrase_starts(words: Column, phrase: str, label: str) -> Column:
    parts = phrase.split()

    def here(i: Column) -> Column:
        match = F.get(words, i) == parts[0]
        for offset, part in enumerate(parts[1:], 1):
            match = match & F.coalesce(F.get(words, i + offset) == part, F.lit(False))
        return match

    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)
    found = F.transform(starts, lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))
    return F.when(F.array_contains(words, parts[-1]), found).otherwise(
        F.array().cast("array<struct<start:bigint,label:string>>"))


def scan_licenses(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES,
                  contained: float = CONTAINED) -> DataFrame:
    """License labels of every row of ``documents`` (``doc_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.
    Returns ``doc_id``, ``n_words``, ``n_base`` (places of PHRASES), ``first_word`` and
    ``last_word`` (smallest and largest start of one, counted in words from 0, else
    null), ``base_labels``, ``labels`` (also of lines, or words around a line break, that
    hold at least ``contained`` of a notice) and ``score`` (1 for a phrase, else the largest share held).

    Null and empty texts have no words and no labels.  Repeated rows stay as they are.
    """
    longest = max(len(text.split()) for _, text in notices)
    notices = [(label, sorted(set(text.split()))) for label, text in notices]
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for _, words in notices for w in words})])
    fewest = min(math.ceil(contained * len(words)) for _, words in notices)

    lower = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    lines = F.transform(F.split(lower, "\n"), lambda line: F.array_remove(F.split(line, _BETWEEN_WORDS), ""))

    def around_breaks(lines: Column) -> Column:
        """As many words before and after each line break as the longest notice has; breaks count as words."""
        words = F.flatten(F.transform(lines, lambda line: F.concat(line, F.array(F.lit("\n")))))

        def windows(words: Column) -> Column:
            breaks = F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: F.element_at(words, i) == "\n")
            return F.transform(breaks, lambda i: F.slice(
                words, F.greatest(F.lit(1), i - longest), F.lit(2 * longest + 1)))
        return F.transform(F.array(words), windows)[0]

    def may_hold_notice(seen: Column) -> Column:
        enough = F.lit(False)
        for _, words in notices:
            held = F.size(F.array_intersect(seen, F.array(*map(F.lit, words))))
            enough |= held >= math.ceil(contained * len(words))
        return enough

    def read(lines: Column) -> Column:
        def facts(words: Column) -> Column:
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.concat(*[_phrase_starts(words, p, label) for p, label in PHRASES.items()]).alias("base"),
                F.array_intersect(vocabulary, words).alias("seen"))
        def blocks(facts: Column) -> Column:
            # Only a text that holds enough of a notice somewhere can have it in a line or around a break.
            found = F.when(may_hold_notice(facts["seen"]), F.concat(lines, around_breaks(lines))).otherwise(
                F.array().cast("array<array<string>>"))
            found = F.filter(F.transform(found, lambda line: F.array_intersect(line, vocabulary)),
                             lambda block: F.size(block) >= fewest)
            return F.struct(facts.alias("facts"), F.array_distinct(found).alias("blocks"))
        # One-element arrays bind a value that several expressions use.
        return F.transform(F.transform(F.array(F.flatten(lines)), facts), blocks)[0]

    scanned = documents.select("doc_id", F.transform(F.array(lines), read)[0].alias("read"))
    scanned = staged(scanned.select("doc_id", F.monotonically_increasing_id().alias("row"), "read.facts.*",
                                    "read.blocks"), "licenses")

    # One row per word of the notices: a fixed number.
    counts = dict(scanned.select(F.explode("seen").alias("w")).groupBy("w").count().collect())
    index = []
    for number, (label, words) in enumerate(notices):
        words.sort(key=lambda w: (counts.get(w, 0), w))
        need = math.ceil(contained * len(words))
        index += [(w, number, label, words, need, place) for place, w in enumerate(words[:len(words) - need + 1])]
    index = documents.sparkSession.createDataFrame(
        index, "word string, notice int, label string, notice_words array<string>, need int, notice_place int")
    ranks = F.create_map(*[F.lit(x) for w in {w for _, words in notices for w in words}
                           for x in (w, counts.get(w, 0))])

    ordered = F.transform(F.array_sort(F.transform("block", lambda w: F.struct(ranks[w].alias("n"), w.alias("w")))),
                          lambda x: x["w"])
    blocks = scanned.select("row", F.posexplode("blocks").alias("line", "block"))
    blocks = blocks.select("row", "line", ordered.alias("block"))
    pairs = blocks.select("row", "line", "block", F.posexplode("block").alias("place", "word")).join(
        F.broadcast(index), "word")
    left = F.least(F.size("block") - F.col("place"), F.size("notice_words") - F.col("notice_place"))
    first = F.size(F.array_intersect(F.slice("block", F.lit(1), F.col("place")), F.col("notice_words"))) == 0
    pairs = pairs.where((F.size("block") >= F.col("need")) & first & (left >= F.col("need")))
    common = F.size(F.array_intersect("block", "notice_words"))
    found = pairs.withColumn("common", common).where("common >= need").groupBy("row").agg(
        F.collect_set("label").alias("similar"), F.max(F.col("common") / F.size("notice_words")).alias("held"))

    base = F.array_distinct(F.transform("base", lambda b: b["label"]))
    starts = F.transform("base", lambda b: b["start"])
    similar = F.coalesce("similar", F.array().cast("array<string>"))
    return scanned.join(found, "row", "left").select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, similar)), ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("held", F.lit(0.0))).alias("score"))

"""Document fingerprints that keep every shingle hash below a fixed threshold.

Whether a shingle is kept depends on the shingle alone.  So the fingerprint of two
texts together is the union of theirs, and the overlap of two fingerprints estimates
resemblance and containment even for texts of very different length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relpairs.operators.ordering import range_boundaries, range_bucket

WIDTH = 5
# One shingle hash in so many is kept.
SCALE = 4
# Hashes have 40 bits and are written as 10 hexadecimal digits.
BITS = 40


def sketch(text: Column, width: int = WIDTH, scale: int = SCALE) -> Column:
    """Sorted distinct hashes of the text's word shingles below 2^40 / ``scale``.

    Words are parted by white space, A-Z lower-cased.  Fewer than ``width`` words are
    one shingle.  The smallest hash is kept in any case, so only a text without words
    has an empty sketch.
    """
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.array_remove(F.split(lower, r"[\x20\x09-\x0D]+"), "")
    limit = F.lit((1 << BITS) // scale)

    def hashes(w: Column) -> Column:
        def at(i: Column) -> Column:
            return F.shiftrightunsigned(F.xxhash64(*[F.get(w, i + j) for j in range(width)]), 64 - BITS)
        return F.when(F.size(w) > 0, F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(w) - width, F.lit(0))), at)).otherwise(
            F.array().cast("array<bigint>"))

    def kept(h: Column) -> Column:
        low = F.sort_array(F.array_distinct(F.filter(h, lambda x: x < limit)))
        return F.when((F.size(low) > 0) | (F.size(h) == 0), low).otherwise(F.array(F.array_min(h)))

    # One-element arrays bind a value that several expressions use.
    return F.transform(F.transform(F.array(words), hashes), kept)[0]


def fingerprint_text(hashes: Column) -> Column:
    """A sketch as one string."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), BITS // 4, "0")), "")


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two texts have in common; 1 for two empty sketches."""
    common = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - common
    return F.when(union == 0, 1.0).otherwise(common / union)


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row that follows in descending ``doc_id``; the first follows the last.

    Rows are dealt by ranges of ids and ordered inside them.  The last row of a range
    takes the first of the next one.  Null ids come last; equal ids are ordered by text.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = documents.select("doc_id").where("doc_id is not null")
    bounds = range_boundaries(ids, "doc_id", parts, ids.count())
    part = F.when(F.col("doc_id").isNull(), -1).otherwise(range_bucket("doc_id", bounds))
    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    inside = Window.partitionBy("part").orderBy(*order)
    row = F.struct(*columns)
    dealt = documents.withColumn("part", part)
    dealt = dealt.withColumn("next", F.lead(row).over(inside))

    # One row per range; its number is that of the range before it.
    tops = documents.withColumn("part", part).groupBy("part").agg(
        F.min_by(row, F.struct(-F.coalesce("doc_id", F.lit(0)), F.xxhash64("text"))).alias("top"))
    numbers = tops.select("part")
    around = Window.orderBy(F.col("part").desc())
    before = F.coalesce(F.lag("part").over(around), F.min("part").over(Window.partitionBy(F.lit(0))))
    numbers = numbers.select("part", before.alias("before"))
    tops = tops.join(numbers, "part").select(F.col("before").alias("part"), "top")
    joined = dealt.join(tops, "part", "left").withColumn("next", F.coalesce("next", "top"))
    return joined.select(*documents.columns, *[F.col(f"next.{c}").alias(f"next_{c}") for c in columns])


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the text with its last third replaced.

    The last floor(n / 3) of a text's n characters give way to the first as many (or
    all) of the next document in descending ``doc_id``; after the last comes the first.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and ``near_edited`` and ``near_next``: the resemblance to the
    edited text and to the next document.  Null texts count as empty.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = with_next(texts.withColumn("sketch", sketch(F.col("text"))), ["text", "sketch"])
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third),
                      F.substring("next_text", F.lit(1), third))
    rows = texts.select("doc_id", F.length("text").cast("long").alias("n_chars"), "sketch", "next_sketch",
                        F.transform(F.array(edited), lambda e: F.struct(
                            F.sha2(e, 256).alias("sha"), sketch(e).alias("sketch")))[0].alias("edited"))
    return rows.select(
        "doc_id", "n_chars", F.col("edited.sha").alias("edited_sha256"),
        fingerprint_text(F.col("sketch")).alias("fingerprint"),
        fingerprint_text(F.col("edited.sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited.sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))

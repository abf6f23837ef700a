"""Each operator applied to its whole table: functions of a session and a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relpairs.llm.archives import archived_pages
from relpairs.llm.fingerprints import fingerprint_edits
from relpairs.llm.language import identify_languages, learn_languages
from relpairs.llm.licenses import scan_licenses
from relpairs.llm.likelihood import text_likelihood
from relpairs.llm.main_text import extract_main_text
from relpairs.llm.near_duplicates import near_duplicates
from relpairs.llm.packing import pack
from relpairs.llm.quality import resample
from relpairs.llm.segmentation import decode, segment
from relpairs.llm.vector_search import top_k, whole_vectors
from relpairs.sources.workspace import fresh_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def fingerprint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it."""
    return fingerprint_edits(_table(spark, data_dir, "documents"))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack(_table(spark, data_dir, "documents"))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that people labelled as good and not toxic."""
    return _table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document, and whether it is drawn."""
    drawn = resample(_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))
    return drawn.select("doc_id", "log_weight", "gumbel_key", "selected")


def vector_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = whole_vectors(_table(spark, data_dir, "embeddings"))
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(documents, learn_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with at least 80 % of their word pairs in common."""
    return near_duplicates(_table(spark, data_dir, "documents"), width=2, percent=80)


def archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back."""
    return archived_pages(_table(spark, data_dir, "pages"), fresh_dir(spark, "archives"))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four best segmentations of every document, and whether decoding the best gives its text back."""
    decoded = decode(segment(_table(spark, data_dir, "documents")))
    return decoded.withColumn("restored", F.xxhash64("text") == F.col("text_hash")).drop("text", "text_hash")


def likelihood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model learned from six sevenths of them."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = text_likelihood(documents.select("doc_id", "text", (~held_out).alias("learned")))
    return scored.withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")

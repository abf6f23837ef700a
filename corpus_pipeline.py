"""From raw documents to packed training sequences.

Stages run in order.  Each takes the documents that the one before kept and is
written as a table, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relpairs.llm.language import UNKNOWN, identify_languages, learn_languages, least_shares
from relpairs.llm.near_duplicates import near_duplicates
from relpairs.llm.packing import pack
from relpairs.llm.quality import resample
from relpairs.llm.queries import trusted_documents
from relpairs.sources.staging import staged


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that resemble those labelled as good."""
    drawn = resample(docs, trusted_documents(spark, data_dir))
    return drawn.where("selected").select(docs.columns)


def select_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose text is in one of the labelled languages."""
    filters = learn_languages(docs)
    known = F.lit(False)
    for name, least in least_shares(docs, filters).items():
        known |= (F.col("lang_pred") == name) & (F.col("share") >= least)
    found = identify_languages(docs, filters)
    return found.where(known & (F.col("lang_pred") != UNKNOWN) & (F.col("score") > 0)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and every one without an id."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    rest = docs.join(copies, "doc_id", "left_anti").withColumn("_own", F.when(F.col("doc_id").isNull(), F.uuid()))
    return rest.dropDuplicates(["doc_id", "_own"]).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack(docs)


STAGES = [
    ("quality", select_quality),
    ("language", select_language),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs

"""Judged pairs scored while their revisions stream in."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relpairs.operators import pairs as P
from relpairs.operators.features import clean_text
from relpairs.plans.retraining import score_texts
from relpairs.sources.versioned import VersionedTable
from relpairs.streaming.feed import upsert_stream, winning_judgments

SCORE_SCHEMA = "qid string, docid string, relevance int, probability double, prediction double, disagrees boolean"


def score_judgments_stream(spark: SparkSession, feed: DataFrame, queries: DataFrame, passages: DataFrame,
                           models: tuple[PipelineModel, PipelineModel], out_dir: str):
    """Start maintaining the scores of currently judged pairs, and whether the grade disagrees.

    Every batch scores only the pairs it touches.  Withdrawn pairs lose their score, and
    pairs without a known query or passage get none.
    """
    table = VersionedTable(spark, f"{out_dir}/scores", SCORE_SCHEMA)
    P.clean_queries(queries).write.mode("overwrite").parquet(f"{out_dir}/clean_queries")
    known = spark.read.parquet(f"{out_dir}/clean_queries")

    def score(batch: DataFrame) -> DataFrame:
        judged = batch.where(F.col("relevance").isNotNull())
        # The label only passes through; grades are compared with the prediction afterwards.
        rows = clean_text(P.attach_text(judged.withColumn("label", F.lit(0)), known, passages))
        scores = score_texts(models, rows).select("qid", "docid", "probability", "prediction")
        relevant, predicted = F.col("relevance") > 0, F.col("prediction") == 1
        return batch.join(scores, ["qid", "docid"], "left").select(
            "qid", "docid", "relevance", "probability", "prediction", (relevant != predicted).alias("disagrees"))

    query = upsert_stream(winning_judgments(feed), table, ["qid", "docid"], f"{out_dir}/_checkpoint",
                          keep=F.col("probability").isNotNull(), transform=score)
    return query, table

"""Quality, integrity and validation jobs over the raw tables and the pair dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relpairs.operators import quality as Q
from relpairs.operators import validation as V
from relpairs.operators.sampling import train_test_split
from relpairs.plans.dataset import load_raw, pair_dataset_from, stages_from
from relpairs.sources.sinks import export_csv, read_csv_report
from relpairs.sources.tables import read_table
from relpairs.sources.workspace import fresh_dir


def row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the pair dataset and of each split side."""
    dataset = pair_dataset_from(spark, data_dir).select("qid", "docid")
    return Q.row_counts(train_test_split(dataset))


def label_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label of the pair dataset."""
    return Q.label_distribution(pair_dataset_from(spark, data_dir))


def missingness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of query, passage and label in the pair dataset."""
    return Q.missingness(pair_dataset_from(spark, data_dir))


def text_length_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, mean and maximum character lengths of queries and passages."""
    return Q.text_length_stats(pair_dataset_from(spark, data_dir))


def write_quality_reports(dataset: DataFrame, out_dir: str) -> DataFrame:
    """Write missingness, label distribution and length statistics as single-file CSVs.

    The dataset is cached for the four passes.  Returns the combined one-row
    summary as written to ``<out_dir>/summary``.
    """
    spark = dataset.sparkSession
    rows = dataset.select("query", "passage", "label").persist()
    try:
        export_csv(Q.missingness(rows), f"{out_dir}/missingness")
        export_csv(Q.label_distribution(rows).orderBy("label"), f"{out_dir}/label_distribution")
        export_csv(Q.text_length_stats(rows), f"{out_dir}/text_length_stats")
        Q.quality_summary(rows).write.mode("overwrite").parquet(f"{out_dir}/summary")
    finally:
        rows.unpersist()
    return spark.read.parquet(f"{out_dir}/summary")


def data_quality_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the three quality reports of the pair dataset; return them as one row."""
    out = out_dir or fresh_dir(spark, "data_quality_report")
    return write_quality_reports(pair_dataset_from(spark, data_dir), out)


def export_report_csv_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the label distribution as one CSV file with header and read it back."""
    out = out_dir or fresh_dir(spark, "export_report_csv")
    export_csv(Q.label_distribution(pair_dataset_from(spark, data_dir)), out)
    return read_csv_report(spark, out, "label int, count long")


def relevance_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct pairs per raw relevance grade, null included."""
    return Q.relevance_distribution(read_table(spark, data_dir, "qrels"))


def approx_text_length_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate length deciles of queries and passages."""
    return Q.approx_length_quantiles(pair_dataset_from(spark, data_dir))


def approx_distinct_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct judged queries, passages and pairs."""
    return Q.approx_distinct_counts(read_table(spark, data_dir, "qrels"))


def negative_diversity_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool size and how varied the sampled negatives are."""
    stages = stages_from(spark, data_dir)
    return Q.negative_diversity(stages.pool, stages.dataset)


def split_leakage_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries and passages found on both sides of the row-level split."""
    dataset = pair_dataset_from(spark, data_dir).select("qid", "docid")
    return Q.split_leakage(train_test_split(dataset))


def duplicate_key_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and conflicting keys of the raw queries, passages and judgments."""
    queries, qrels, passages = load_raw(spark, data_dir)
    return Q.duplicate_key_report(queries, passages, qrels)


def referential_integrity_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dangling judgment references and never-judged queries and passages."""
    queries, qrels, passages = load_raw(spark, data_dir)
    return Q.referential_integrity(queries, qrels, passages)


def _checked(spark: SparkSession, checked: DataFrame, out: str, columns: list[str]) -> DataFrame:
    V.write_checked(checked, out)
    return spark.read.parquet(out).select(*columns)


def validate_queries_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every query row; write clean and quarantined rows; return all with reasons."""
    out = out_dir or fresh_dir(spark, "validate_queries")
    checked = V.validate_queries(read_table(spark, data_dir, "queries"))
    return _checked(spark, checked, out, ["qid", "query", "reason"])


def validate_passages_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every passage row; write clean and quarantined rows; return all with reasons."""
    out = out_dir or fresh_dir(spark, "validate_passages")
    checked = V.validate_passages(read_table(spark, data_dir, "passages"))
    return _checked(spark, checked, out, ["docid", "passage", "reason"])


def validate_qrels_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every judgment row; write clean and quarantined rows; return all with reasons."""
    out = out_dir or fresh_dir(spark, "validate_qrels")
    queries, qrels, passages = load_raw(spark, data_dir)
    checked = V.validate_qrels(qrels, queries, passages)
    return _checked(spark, checked, out, ["qid", "unused", "docid", "relevance", "reason"])


def most_judged_queries_job(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Top queries by judgment rows, with their share of all rows."""
    return Q.most_judged_queries(read_table(spark, data_dir, "qrels"), n)


def passage_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the number of distinct queries judging each passage."""
    return Q.passage_fanout(read_table(spark, data_dir, "qrels"))


def label_noise_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disagreement between repeated judgments, per query."""
    return Q.label_noise(read_table(spark, data_dir, "qrels"))

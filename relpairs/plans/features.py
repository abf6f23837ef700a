"""Featurisation jobs: clean text, tokens, hashed term counts, IDF and feature tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relpairs.functions.keyed import DEFAULT_SEED
from relpairs.operators import features as X
from relpairs.operators.sampling import train_test_split
from relpairs.plans.dataset import pair_dataset_from
from relpairs.sources.sinks import read_features, save_model, write_features
from relpairs.sources.workspace import fresh_dir

KEYS = ["qid", "docid"]
FEATURE_COLUMNS = ["qid", "docid", "label", "tf", "features"]
EXPLODED_COLUMNS = ["qid", "docid", "label", "split", "bucket", "tf", "weight"]


@dataclass
class FeatureSet:
    """Written feature tables and the fitted text-to-feature model."""

    train: DataFrame
    test: DataFrame
    model: PipelineModel
    path: str


def featurize(dataset: DataFrame, out_dir: str, ratio: float = 0.8, seed: int = DEFAULT_SEED,
              idf_scope: str = "all", num_features: int = X.NUM_FEATURES,
              min_doc_freq: int = X.MIN_DOC_FREQ) -> FeatureSet:
    """Clean, featurise and split the pair dataset; write both splits and the model.

    ``idf_scope`` is "all" (document frequencies over every kept row) or
    "train" (training rows only).  The split is keyed on (qid, docid).  Text is
    tokenised and hashed once; the cached term counts feed both the IDF fit and
    the written feature tables.  Words share ``num_features`` buckets, and buckets in
    fewer than ``min_doc_freq`` rows weigh nothing.
    """
    spark = dataset.sparkSession
    rows = train_test_split(X.clean_text(dataset), ratio, seed)
    hashed = X.hashing_stages(num_features).transform(rows).drop("tokens", "filtered").persist()
    try:
        fit_filter = F.col("split") == "train" if idf_scope == "train" else None
        model = X.fit_idf_on_counts(hashed, fit_filter, num_features, min_doc_freq)
        transformed = model.stages[-1].transform(hashed)
        write_features(transformed.select(*FEATURE_COLUMNS, "split"), f"{out_dir}/tables")
        save_model(model, f"{out_dir}/tfidf_model")
    finally:
        hashed.unpersist()
    train, test = read_features(spark, f"{out_dir}/tables")
    return FeatureSet(train, test, model, out_dir)


def explode_features(features: FeatureSet) -> DataFrame:
    """One row per (qid, docid, bucket) of both splits with ``tf`` and ``weight``."""
    parts = []
    for name, table in (("train", features.train), ("test", features.test)):
        parts.append(X.explode_sparse(
            table.withColumn("split", F.lit(name)), "tf", "tf",
            ["qid", "docid", "label", "split"], extra_vector=("features", "weight")))
    return parts[0].unionByName(parts[1]).select(*EXPLODED_COLUMNS)


def features_from(spark: SparkSession, data_dir: str, out_dir: str, idf_scope: str = "all") -> FeatureSet:
    """Featurise the pair dataset of a data folder into ``out_dir``."""
    return featurize(pair_dataset_from(spark, data_dir), out_dir, idf_scope=idf_scope)


# ---------------------------------------------------------------- jobs


def clean_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair text trimmed of spaces, rows without text or label dropped."""
    return X.clean_text(pair_dataset_from(spark, data_dir))


def tokenize_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of each cleaned pair text."""
    return X.tokenize(clean_text_job(spark, data_dir)).select(*KEYS, "tokens")


def remove_stopwords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each cleaned pair text without English stop words."""
    return X.remove_stopwords(clean_text_job(spark, data_dir)).select(*KEYS, "filtered")


def hashing_tf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts per (qid, docid, hash bucket)."""
    hashed = X.hash_terms(clean_text_job(spark, data_dir))
    return X.explode_sparse(hashed, "tf", "tf", KEYS)


def fit_idf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and IDF per bucket over all kept pair rows."""
    rows = clean_text_job(spark, data_dir)
    tf_rows = X.explode_sparse(X.hash_terms(rows), "tf", "tf", KEYS)
    m = rows.agg(F.count(F.lit(1))).scalar()
    return X.document_frequencies(tf_rows, m)


def tfidf_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnormalised TF-IDF weights per (qid, docid, bucket), IDF fitted on all rows."""
    rows = clean_text_job(spark, data_dir)
    _, transformed = X.fit_features(rows)
    return X.explode_sparse(transformed, "tf", "tf", KEYS, extra_vector=("features", "weight"))


def tfidf_train_scope_job(spark: SparkSession, data_dir: str, ratio: float = 0.8) -> DataFrame:
    """TF-IDF with document frequencies learnt from the training side only."""
    rows = train_test_split(clean_text_job(spark, data_dir), ratio)
    _, transformed = X.fit_features(rows, rows.where(F.col("split") == "train"))
    return X.explode_sparse(transformed, "tf", "tf", [*KEYS, "split"],
                            extra_vector=("features", "weight"))


def featurize_pairs_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the train and test feature tables and the fitted model; return exploded rows."""
    out = out_dir or fresh_dir(spark, "featurize_pairs")
    return explode_features(features_from(spark, data_dir, out))


def write_and_read_features_job(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Round-trip both splits through one features folder and explode what was read."""
    out = out_dir or fresh_dir(spark, "write_and_read_features")
    features_from(spark, data_dir, out)
    train, test = read_features(spark, f"{out}/tables")
    model = PipelineModel.load(f"{out}/tfidf_model")
    return explode_features(FeatureSet(train, test, model, out))

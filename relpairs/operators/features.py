"""Hashed TF-IDF features of the pair text, built from ``pyspark.ml`` stages.

The stages run inside the JVM: lower-case and split at every character that is
not an ASCII letter, digit or underscore (``\\W+``), drop Spark's 181-word
English stop list ignoring case, hash each token with MurmurHash3 (x86 32-bit,
seed 42, UTF-8 bytes) into 2^18 buckets and weight the counts by
``idf = ln((m + 1) / (df + 1))``, or 0 for buckets in fewer than 2 rows.
Vectors stay sparse end to end.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relpairs.functions.text import trim_spaces

NUM_FEATURES = 1 << 18
MIN_DOC_FREQ = 2
TOKEN_PATTERN = r"\W+"


def clean_text(dataset: DataFrame) -> DataFrame:
    """``qid, docid, text, label`` with U+0020 spaces trimmed; rows without text or label dropped.

    An empty text stays (it yields no tokens).
    """
    return (
        dataset.select("qid", "docid", trim_spaces(F.col("text")).alias("text"), "label")
        .where(F.col("text").isNotNull() & F.col("label").isNotNull())
    )


def tokenizer(input_col: str = "text", output_col: str = "tokens") -> RegexTokenizer:
    """Lower-case, then split at every character that is not an ASCII letter, digit or underscore."""
    return RegexTokenizer(inputCol=input_col, outputCol=output_col, pattern=TOKEN_PATTERN,
                          gaps=True, toLowercase=True, minTokenLength=1)


def stopword_remover(input_col: str = "tokens", output_col: str = "filtered") -> StopWordsRemover:
    """Drop Spark's English stop words, ignoring case; order and repeats stay."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, caseSensitive=False)


def hasher(input_col: str = "filtered", output_col: str = "tf",
           num_features: int = NUM_FEATURES) -> HashingTF:
    """Count tokens per MurmurHash3 bucket of a fixed width; colliding tokens add up."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def idf(input_col: str = "tf", output_col: str = "features",
        min_doc_freq: int = MIN_DOC_FREQ) -> IDF:
    """Inverse document frequency weights; buckets in fewer than ``min_doc_freq`` rows weigh 0."""
    return IDF(inputCol=input_col, outputCol=output_col, minDocFreq=min_doc_freq)


def text_stages(num_features: int = NUM_FEATURES, min_doc_freq: int = MIN_DOC_FREQ) -> list:
    """The four text stages in order: tokens, stop words, hashing, IDF."""
    return [tokenizer(), stopword_remover(), hasher(num_features=num_features),
            idf(min_doc_freq=min_doc_freq)]


def tfidf_pipeline(num_features: int = NUM_FEATURES, min_doc_freq: int = MIN_DOC_FREQ) -> Pipeline:
    """Text to ``tokens``, ``filtered``, ``tf`` and ``features`` (TF-IDF)."""
    return Pipeline(stages=text_stages(num_features, min_doc_freq))


def tokenize(df: DataFrame) -> DataFrame:
    """Add ``tokens`` to rows holding ``text``."""
    return tokenizer().transform(df)


def remove_stopwords(df: DataFrame) -> DataFrame:
    """Add ``tokens`` and ``filtered`` to rows holding ``text``."""
    return stopword_remover().transform(tokenize(df))


def hash_terms(df: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``tokens``, ``filtered`` and the sparse term-count vector ``tf``."""
    return hasher(num_features=num_features).transform(remove_stopwords(df))


def _vector(col: str) -> Column:
    return F.unwrap_udt(F.col(col))


def explode_sparse(df: DataFrame, vector_col: str, value_name: str, keep: list[str],
                   extra_vector: tuple[str, str] | None = None) -> DataFrame:
    """One row per stored entry of a sparse vector: ``keep..., bucket, value``.

    ``extra_vector`` = (column, name) adds the value at the same position of a
    second vector with identical indices (TF and its TF-IDF weights).
    """
    v = _vector(vector_col)
    if extra_vector is None:
        entries = F.zip_with(v.indices, v.values,
                             lambda i, x: F.struct(i.alias("bucket"), x.alias(value_name)))
    else:
        other_col, other_name = extra_vector
        w = _vector(other_col)
        entries = F.transform(
            v.indices,
            lambda i, pos: F.struct(i.alias("bucket"), v.values[pos].alias(value_name),
                                    w.values[pos].alias(other_name)),
        )
    return df.select(*keep, F.inline(entries))


def document_frequencies(tf_rows: DataFrame, rows: Column | int,
                         min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """``bucket, doc_freq, idf`` from exploded term counts (one row per row and bucket).

    ``rows`` is m, the number of rows fitted (token-less rows included).
    """
    m = F.lit(rows) if isinstance(rows, int) else rows
    df_counts = tf_rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    weight = F.when(
        F.col("doc_freq") >= min_doc_freq,
        F.log((m + F.lit(1)).cast("double") / (F.col("doc_freq") + F.lit(1)).cast("double")),
    ).otherwise(F.lit(0.0))
    return df_counts.select("bucket", "doc_freq", weight.alias("idf"))


def hashing_stages(num_features: int = NUM_FEATURES) -> PipelineModel:
    """Tokens, stop words and hashing: transformers only, nothing to fit."""
    return PipelineModel(stages=[tokenizer(), stopword_remover(), hasher(num_features=num_features)])


def fit_idf_on_counts(hashed: DataFrame, fit_filter: Column | None = None,
                      num_features: int = NUM_FEATURES,
                      min_doc_freq: int = MIN_DOC_FREQ) -> PipelineModel:
    """Fit IDF on already hashed rows (optionally only those matching ``fit_filter``).

    Returns the full text-to-feature model.  Hashing once and fitting on the
    cached counts avoids tokenising the text a second time for the transform.
    """
    fit_rows = hashed if fit_filter is None else hashed.where(fit_filter)
    idf_model = idf(min_doc_freq=min_doc_freq).fit(fit_rows)
    return PipelineModel(stages=[*hashing_stages(num_features).stages, idf_model])


def fit_features(rows: DataFrame, fit_rows: DataFrame | None = None,
                 num_features: int = NUM_FEATURES,
                 min_doc_freq: int = MIN_DOC_FREQ) -> tuple[PipelineModel, DataFrame]:
    """Fit the TF-IDF pipeline on ``fit_rows`` (default: all rows) and transform ``rows``."""
    model = tfidf_pipeline(num_features, min_doc_freq).fit(fit_rows if fit_rows is not None else rows)
    return model, model.transform(rows)

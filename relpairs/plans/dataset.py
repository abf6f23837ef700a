"""Building the labelled pair dataset and its samples and splits."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relpairs.functions.keyed import DEFAULT_SEED
from relpairs.operators import pairs as P
from relpairs.operators import sampling as S
from relpairs.sources.sinks import count_by_label, export_csv, write_dataset, write_head_sample
from relpairs.sources.tables import read_dataset, read_table
from relpairs.sources.workspace import fresh_dir


@dataclass(frozen=True)
class PairSettings:
    """Parameters of the pair dataset; the defaults are the standard run."""

    max_queries: int | None = None
    k: int = 1
    pool_fraction: float = 0.001
    seed: int = DEFAULT_SEED
    exact_k: bool = False
    negatives_by_slot: bool = False


class PairStages:
    """The intermediate tables from raw tables to the pair dataset, each planned when first asked for.

    With ``materialize_dir`` the clean queries, the positives and the pool are
    written there and read back, so each raw table is scanned at most twice
    however often later steps use them, and lineage is cut at those tables.
    """

    def __init__(self, queries: DataFrame, qrels: DataFrame, passages: DataFrame,
                 settings: PairSettings = PairSettings(), materialize_dir: str | None = None):
        self._raw = queries, qrels, passages
        self._settings = settings
        self._dir = materialize_dir

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        if self._dir is None:
            return df
        path = f"{self._dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)

    @cached_property
    def queries(self) -> DataFrame:
        if self._settings.max_queries is None:
            chosen = P.clean_queries(self._raw[0])
        else:
            chosen = P.first_n_queries(self._raw[0], self._settings.max_queries)
        return self._keep(chosen, "clean_queries")

    @cached_property
    def judgments(self) -> DataFrame:
        return P.restrict_qrels(self._raw[1], self.queries)

    @cached_property
    def positives(self) -> DataFrame:
        return self._keep(P.positive_pairs(self.judgments), "positives")

    @cached_property
    def judged(self) -> DataFrame:
        return P.judged_documents(self.judgments)

    @cached_property
    def pool(self) -> DataFrame:
        return self._keep(S.negative_pool(self.judged, self._settings.pool_fraction, self._settings.seed), "pool")

    @cached_property
    def negatives(self) -> DataFrame:
        settings = self._settings
        if settings.negatives_by_slot:
            return S.sample_negatives_by_slot(self.positives, self.pool, settings.k, settings.seed)
        return S.sample_negatives(self.positives, self.pool, settings.k, settings.seed, exact_k=settings.exact_k)

    @cached_property
    def pairs(self) -> DataFrame:
        return P.union_pairs(self.positives, self.negatives)

    @cached_property
    def dataset(self) -> DataFrame:
        return P.attach_text(self.pairs, self.queries, self._raw[2])


def build_pairs(queries: DataFrame, qrels: DataFrame, passages: DataFrame,
                settings: PairSettings = PairSettings(),
                materialize_dir: str | None = None) -> DataFrame:
    """The labelled pair dataset ``qid, docid, query, passage, text, label``."""
    return PairStages(queries, qrels, passages, settings, materialize_dir).dataset


def load_raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The raw ``queries``, ``qrels`` and ``passages`` tables of a folder."""
    return (
        read_table(spark, data_dir, "queries"),
        read_table(spark, data_dir, "qrels"),
        read_table(spark, data_dir, "passages"),
    )


def stages_from(spark: SparkSession, data_dir: str,
                settings: PairSettings = PairSettings()) -> PairStages:
    """Every intermediate table of the pair dataset, planned over a data folder."""
    return PairStages(*load_raw(spark, data_dir), settings)


def pair_dataset_from(spark: SparkSession, data_dir: str,
                      settings: PairSettings = PairSettings()) -> DataFrame:
    """The pair dataset planned over a data folder; only its negatives are drawn already."""
    return stages_from(spark, data_dir, settings).dataset


def write_pair_dataset(spark: SparkSession, dataset: DataFrame, out_dir: str,
                       sample_rows: int | None = 50_000) -> DataFrame:
    """Write the dataset (partitioned by label), its head sample and a label report.

    Returns the dataset as read back from the written files, so later steps
    read the stored result instead of recomputing the plan.
    """
    write_dataset(dataset, f"{out_dir}/pairs")
    written = read_dataset(spark, f"{out_dir}/pairs")
    if sample_rows:
        write_head_sample(written, f"{out_dir}/sample", sample_rows)
    report = count_by_label(written).select(
        F.col("label").cast("string").alias("measure"), F.col("count").alias("rows")
    )
    total = written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("total").alias("measure"), "rows")
    export_csv(total.unionByName(report), f"{out_dir}/report")
    return written


# ---------------------------------------------------------------- jobs


def build_pair_dataset_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           settings: PairSettings = PairSettings()) -> DataFrame:
    """Build, write and report the labelled pair dataset over all clean queries."""
    out = out_dir or fresh_dir(spark, "build_pair_dataset")
    dataset = build_pairs(*load_raw(spark, data_dir), settings, materialize_dir=f"{out}/stages")
    return write_pair_dataset(spark, dataset, out)


def build_pair_dataset_capped_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  max_queries: int = 20_000) -> DataFrame:
    """The dataset built from only the first ``max_queries`` query ids in string order."""
    out = out_dir or fresh_dir(spark, "build_pair_dataset_capped")
    dataset = build_pairs(*load_raw(spark, data_dir), PairSettings(max_queries=max_queries),
                          materialize_dir=f"{out}/stages")
    return write_pair_dataset(spark, dataset, out, sample_rows=None)


def clean_queries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries with an id, one row per id with its smallest non-null text."""
    return P.clean_queries(read_table(spark, data_dir, "queries"))


def first_n_queries_job(spark: SparkSession, data_dir: str, n: int = 20_000) -> DataFrame:
    """The cleaned queries with the ``n`` smallest ids in string order."""
    return P.first_n_queries(read_table(spark, data_dir, "queries"), n)


def restrict_qrels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judgment rows of the cleaned queries, repeats kept."""
    return stages_from(spark, data_dir).judgments


def positive_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct relevant (qid, docid) pairs of the cleaned queries, labelled 1."""
    return stages_from(spark, data_dir).positives


def judged_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct passages judged for the cleaned queries, whatever the grade."""
    return stages_from(spark, data_dir).judged


def negative_pool_job(spark: SparkSession, data_dir: str, fraction: float = 0.001) -> DataFrame:
    """The keyed Bernoulli sample of judged passages shared by all queries as negatives."""
    return stages_from(spark, data_dir, PairSettings(pool_fraction=fraction)).pool


def sample_negatives_job(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Up to ``k`` negatives per query with a positive: draw from the pool, then drop own positives."""
    return stages_from(spark, data_dir, PairSettings(k=k)).negatives


def sample_negatives_exact_k_job(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """``min(k, candidates)`` negatives per query: own positives leave the pool before the draw."""
    return stages_from(spark, data_dir, PairSettings(k=k, exact_k=True)).negatives


def sample_negatives_by_slot_job(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Negatives drawn by hashing each (query, draw) to a slot of the numbered pool."""
    return stages_from(spark, data_dir, PairSettings(k=k, negatives_by_slot=True)).negatives


def labelled_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and sampled negative pairs: ``qid, docid, label``."""
    return stages_from(spark, data_dir).pairs


def prune_collection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passage rows that some labelled pair needs, both columns unchanged."""
    stages = stages_from(spark, data_dir)
    return P.prune_collection(read_table(spark, data_dir, "passages"), stages.pairs)


def attach_pair_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled pairs with query text, passage text and the combined text."""
    return stages_from(spark, data_dir).dataset


def pair_dataset_head_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          n: int = 50_000) -> DataFrame:
    """Write the first ``n`` pairs by (qid, docid) as one unpartitioned dataset."""
    out = out_dir or fresh_dir(spark, "pair_dataset_head")
    write_head_sample(pair_dataset_from(spark, data_dir), out, n)
    return spark.read.parquet(out)


def subset_by_queries_job(spark: SparkSession, data_dir: str, n: int = 5_000) -> DataFrame:
    """Pairs of the ``n`` smallest qids of the dataset; subsets nest as ``n`` grows."""
    return S.subset_by_queries(pair_dataset_from(spark, data_dir), n)


def train_test_split_job(spark: SparkSession, data_dir: str, ratio: float = 0.8) -> DataFrame:
    """Each pair with its keyed row-level split side, 'train' or 'test'."""
    dataset = pair_dataset_from(spark, data_dir).select("qid", "docid", "label")
    return S.train_test_split(dataset, ratio)


def grouped_split_by_query_job(spark: SparkSession, data_dir: str, ratio: float = 0.8) -> DataFrame:
    """Each pair with a split side keyed on its query, so no query straddles both sides."""
    dataset = pair_dataset_from(spark, data_dir).select("qid", "docid", "label")
    return S.train_test_split(dataset, ratio, keys=("qid",))


def tuning_rows(split: DataFrame, fraction: float = 0.5) -> DataFrame:
    """Training rows kept for tuning: a keyed Bernoulli sample of the train side."""
    train = split.where(F.col("split") == "train").drop("split")
    return S.bernoulli_sample(train, fraction)


def bernoulli_sample_job(spark: SparkSession, data_dir: str, fraction: float = 0.5) -> DataFrame:
    """The keyed Bernoulli sample of training pairs used for tuning."""
    return tuning_rows(train_test_split_job(spark, data_dir), fraction).select("qid", "docid", "label")


def sample_n_job(spark: SparkSession, data_dir: str, n: int = 20_000) -> DataFrame:
    """The ``n`` pairs with the smallest keyed draw (a reproducible fixed-size sample)."""
    dataset = pair_dataset_from(spark, data_dir).select("qid", "docid", "label")
    return S.sample_n(dataset, n)


def cross_validation_folds_job(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Tuning pairs with their keyed cross-validation fold."""
    return S.cross_validation_folds(bernoulli_sample_job(spark, data_dir), folds)

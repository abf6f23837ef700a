"""Scans and sinks: raw TSV files, Parquet datasets, feature tables, models and CSV reports."""

from relpairs.sources.sinks import (
    export_csv,
    read_features,
    save_model,
    write_dataset,
    write_features,
    write_head_sample,
)
from relpairs.sources.tables import (
    COLLECTION_SCHEMA,
    QRELS_SCHEMA,
    QUERIES_SCHEMA,
    read_collection_tsv,
    read_dataset,
    read_qrels_tsv,
    read_queries_tsv,
    read_table,
)
from relpairs.sources.workspace import work_dir

__all__ = [
    "COLLECTION_SCHEMA",
    "QRELS_SCHEMA",
    "QUERIES_SCHEMA",
    "export_csv",
    "read_collection_tsv",
    "read_dataset",
    "read_features",
    "read_qrels_tsv",
    "read_queries_tsv",
    "read_table",
    "save_model",
    "work_dir",
    "write_dataset",
    "write_features",
    "write_head_sample",
]

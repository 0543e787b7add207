"""Schemas and helpers for the tables in a corpus directory, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.columns import columns_except
from airshed.operators.joins import broadcast_if_small
from airshed.sources.tables import read_typed

TABLE_TYPES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "string", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string"},
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared column types, validating its columns first."""
    return read_typed(spark, data_dir, table_name, TABLE_TYPES[table_name])


def split_by_label(
    docs: DataFrame, labels: DataFrame, label_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into labelled documents, with ``label_column`` joined on ``doc_id``, and unlabelled documents."""
    labels = labels.select("doc_id", label_column).filter(
        F.col(label_column).isNotNull()
    )
    labels = broadcast_if_small(labels, labels.count())
    docs = docs.select(*columns_except(docs, [label_column]))
    return docs.join(labels, "doc_id"), docs.join(labels, "doc_id", "left_anti")

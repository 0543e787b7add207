"""Corpus preprocessing pipeline: quality filtering, near-deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes all of ``docs``.
Every stage except the last returns exactly the ``documents`` columns; extra input columns are dropped. All stages
accept empty input. Each stage's output is materialized to shared storage before the next stage reads it.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.cli import main
from airshed.llm.co_training import fit_quality_model
from airshed.llm.columns import sanitize_text
from airshed.llm.decontamination import remove_leaks
from airshed.llm.quality_rules import fit_line_model
from airshed.llm.sentence_pieces import round_trip
from airshed.llm.simhash import drop_near_duplicates
from airshed.llm.tables import TABLE_TYPES, read_corpus_table, split_by_label
from airshed.workspace import materialize

DOCUMENT_COLUMNS = list(TABLE_TYPES["documents"])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short (including null or empty), repetitive or mostly boilerplate documents. Does not deduplicate."""
    return fit_line_model(docs).judge(docs).filter("kept").select(DOCUMENT_COLUMNS)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier scores below 0.5.

    Does not deduplicate, and keeps every document if there are no labels. Labelled examples come from the raw corpus
    because the rule-based filter leaves too few negative examples to train on.
    """
    labels_df = read_corpus_table(spark, sf_dir, "labels")
    labelled_df, _ = split_by_label(
        read_corpus_table(spark, sf_dir, "documents"), labels_df, "quality"
    )
    _, unlabelled_df = split_by_label(docs, labels_df, "quality")
    return (
        fit_quality_model(labelled_df, unlabelled_df)
        .score(docs)
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash near-duplicate cluster. Blank texts form one cluster."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove leaked benchmark passages and drop mostly contaminated documents. Other rows are unchanged."""
    return remove_leaks(
        docs.select(DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``is_lossless`` (whether the tokens decode back to the text).

    Null text is treated as empty.
    """
    tokenized_df = round_trip(docs.select(DOCUMENT_COLUMNS))
    return tokenized_df.withColumn(
        "is_lossless", F.col("decoded") == sanitize_text()
    ).drop("decoded")


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    sys.exit(main(jobs=[run]))

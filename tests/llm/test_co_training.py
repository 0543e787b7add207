"""Tests for the co-trained quality classifier: held-out accuracy and pseudo-label exchange between views."""

import random

import pytest
from pyspark.sql import functions as F

from airshed.llm.co_training import fit_quality_model
from airshed.llm.queries import quality_scores
from airshed.llm.tables import TABLE_TYPES
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents_df,
    random_prose,
    with_conflicting_columns,
    random_word,
)


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "labels", "quality")
    rows = quality_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_id(sample_dir, "documents", "lang")
    )
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_text_view_learns_unlabelled_junk_pattern_from_page_view_pseudo_labels(spark):
    rng = random.Random(6)

    def make_rows(
        source: str, text_factory, n: int, quality: int | None = None
    ) -> list[tuple]:
        return [
            (rng.getrandbits(60), text_factory(), "en", source, 700, quality)
            for _ in range(n)
        ]

    def to_df(rows: list[tuple]):
        return make_df(spark, rows, **TABLE_TYPES["documents"], quality="int")

    def make_clean_text() -> str:
        return random_prose(rng)

    def make_symbol_junk() -> str:
        return random_prose(rng).replace("u", "$")

    def make_digit_junk() -> str:
        return random_prose(rng).replace("u", "0")

    labelled_df = to_df(
        make_rows("library", make_clean_text, 200, 1)
        + make_rows("farm", make_symbol_junk, 200, 0)
    )
    unlabelled_df = to_df(
        make_rows("library", make_clean_text, 200)
        + make_rows("farm", make_digit_junk, 200)
    )
    eval_df = to_df(make_rows("library", make_digit_junk, 30))
    baseline, co_trained = (
        fit_quality_model(
            labelled_df, unlabelled_df, n_exchanges=n, labels_per_exchange=150
        )
        for n in (0, 2)
    )
    baseline_score, co_trained_score = (
        model.score(eval_df).agg(F.avg("text_score")).first()[0]
        for model in (baseline, co_trained)
    )
    assert baseline_score > 0.5 > co_trained_score
    assert (
        baseline.n_taught == {"text": 0, "page": 0}
        and 0 < min(co_trained.n_taught.values()) <= 300
    )


def test_positive_only_model_scores_and_keeps_edge_case_rows(spark):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_word(rng) for _ in range(100_000)),
        "same",
        "same",
    ]
    null_string = F.lit(None).cast("string")
    docs = make_documents_df(spark, texts, [None] * len(texts)).withColumns(
        {"lang": null_string, "source": null_string}
    )
    docs = with_conflicting_columns(docs, "score", "kept", "key", "label", "text_view")
    positives_df = make_documents_df(
        spark, [random_prose(rng) for _ in range(40)]
    ).withColumn("quality", F.lit(1))
    rows = fit_quality_model(positives_df, docs, n_exchanges=1).score(docs).collect()
    assert [row.text for row in rows] == texts and rows[-1] == rows[-2]
    assert all(row.kept and 0.5 < row.score <= 1 and row.key == "mine" for row in rows)


def test_model_without_labels_keeps_documents_with_neutral_score(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_quality_model(
        make_documents_df(spark, ["text"]).withColumn(
            "quality", F.lit(None).cast("int")
        ),
        empty_df,
    )
    row = model.score(make_documents_df(spark, ["text"])).first()
    assert row.score == pytest.approx(0.5) and row.kept
    assert model.score(empty_df).collect() == []

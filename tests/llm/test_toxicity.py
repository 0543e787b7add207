"""Test toxicity predictions against held-out labels and check span offsets. The insults are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from airshed.llm.queries import toxicity_scores
from airshed.llm.toxic_cues import SPANS, label_toxic_spans
from airshed.llm.toxicity import fit_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents_df,
    random_prose,
    with_conflicting_columns,
)

INSULTS = ("snarfwit", "grobnoggin", "zwerpling")


def random_toxic_text(rng: random.Random) -> str:
    words = random_prose(rng, 4).split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def extract_span_texts(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.spans]


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(18)
    docs = make_documents_df(
        spark,
        [
            None,
            *(
                random_prose(rng, 4) if i % 5 else random_toxic_text(rng)
                for i in range(1, 400)
            ),
        ],
    )
    return docs.withColumn(
        "toxic", F.when(F.col("doc_id") != 1, (F.col("doc_id") % 5 == 0).cast("int"))
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity_model(examples)


def test_predictions_match_held_out_labels(spark, large_sample_dir):
    labels = read_column_by_id(large_sample_dir, "labels", "toxic")
    rows = toxicity_scores(spark, large_sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_id(large_sample_dir, "documents", "lang")
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    # Junk generated from toxic text keeps the toxic label but often loses all its insults, which limits recall.
    quality = read_column_by_id(large_sample_dir, "labels", "quality")
    for label, quality_values, min_recall in (
        (1, {1}, 0.98),
        (1, {0, 1}, 0.9),
        (0, {0, 1}, 0.995),
    ):
        class_rows = [
            row
            for row in rows
            if labels.get(row.doc_id) == label and quality[row.doc_id] in quality_values
        ]
        correct = [row.predicted == label for row in class_rows if row.held_out]
        assert sum(correct) >= min_recall * len(correct) > 0


def test_spans_inferred_from_document_labels_contain_only_insults(examples):
    rows = label_toxic_spans(examples).collect()
    assert {
        word
        for row in rows
        for span_text in extract_span_texts(row)
        for word in span_text.split()
    } == set(INSULTS)
    assert all(
        bool(row.spans) == (row.toxic == 1 and row.text is not None) for row in rows
    )


def test_span_offsets_use_code_points_and_cover_end_of_long_text(spark, model):
    rng = random.Random(19)
    texts = [
        "Ünï 🙂 you SNARFWIT, grobnoggin! And a zwerpling.",
        random_prose(rng, 9_000) + " snarfwit of a zwerpling",
    ]
    rows = model.score(make_documents_df(spark, texts)).collect()
    assert [extract_span_texts(row) for row in rows] == [
        ["SNARFWIT, grobnoggin", "zwerpling"],
        ["snarfwit", "zwerpling"],
    ]
    assert all(row.score > 0.5 for row in rows)


def test_clean_edge_case_long_and_duplicate_rows_are_not_flagged(spark, model):
    texts = [*EDGE_CASE_TEXTS, random_prose(random.Random(20), 9_000), "same", "same"]
    rows = model.score(
        with_conflicting_columns(
            make_documents_df(spark, texts, [None] * len(texts)),
            "score",
            "SPANS",
            "toxic",
        )
    ).collect()
    assert [row.text for row in rows] == texts
    assert all(
        0 <= row.score < 0.2 and row.spans == [] and row.toxic == "mine" for row in rows
    )


def test_model_learns_whole_phrases_from_manually_labelled_spans(spark):
    rng, phrase = random.Random(21), "go wobble off"
    prefixes = [random_prose(rng, i % 3) + " " for i in range(40)]
    rows = [
        (
            i,
            f"{prefix}{phrase} {random_prose(rng, 2)}",
            1,
            [(len(prefix), len(prefix + phrase))],
        )
        for i, prefix in enumerate(prefixes)
    ]
    rows += [
        (i, f"we go {random_prose(rng, 2)} and off", 0, None) for i in range(40, 120)
    ]
    labelled_df = spark.createDataFrame(
        rows, f"doc_id bigint, text string, toxic int, by_hand {SPANS}"
    )
    model = fit_toxicity_model(labelled_df, spans="by_hand")
    result = model.score(
        make_documents_df(
            spark, ["the dorka go wobble off the bafi", "the dorka go and the bafi off"]
        )
    )
    assert [extract_span_texts(row) for row in result.collect()] == [[phrase], []]


def test_many_toxic_near_duplicates_do_not_make_benign_words_toxic(spark, examples):
    rng = random.Random(27)
    body = random_prose(rng)
    near_duplicates_df = make_documents_df(
        spark,
        [f"{body} snarfwit grobnoggin {i}" for i in range(2_000)],
        range(1_000, 3_000),
    )
    model = fit_toxicity_model(
        examples.union(near_duplicates_df.withColumn("toxic", F.lit(1)))
    )
    assert [
        row.score > 0.5
        for row in model.score(
            make_documents_df(spark, [body, random_toxic_text(rng)])
        ).collect()
    ] == [0, 1]


def test_untrained_model_scores_one_half(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_toxicity_model(
        label_toxic_spans(empty_df.withColumn("toxic", F.lit(1)))
    )
    assert [
        (row.score, row.spans)
        for row in model.score(make_documents_df(spark, ["any text"])).collect()
    ] == [(0.5, [])]
    assert model.score(empty_df).collect() == []

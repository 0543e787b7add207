"""Test text statistics against a pure-Python reference, and line classification on synthetic texts."""

import random
import re
from collections import Counter

import pytest

from airshed.llm.quality_rules import content_text, fit_line_model
from airshed.llm.queries import quality_verdicts
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    tokenize_whitespace,
    read_column_by_id,
    make_documents_df,
    random_junk_text,
    random_prose,
    with_conflicting_columns,
)

STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def figures(text: str | None) -> tuple:
    words = tokenize_whitespace(text)
    lines = [line for line in (text or "").split("\n") if tokenize_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(14)
    pages = [
        f"Home\nNews\nSign in\n{random_prose(rng)}\n{random_junk_text(rng, n % 4)}\nAll rights reserved."
        for n in range(150)
    ]
    return fit_line_model(
        make_documents_df(spark, pages + [random_prose(rng) for _ in range(50)])
    )


def test_corpus_stats_match_reference_and_verdicts_match_unseen_labels(
    spark, sample_dir
):
    rows = quality_verdicts(spark, sample_dir).collect()
    texts = read_column_by_id(sample_dir, "documents", "text")
    labels = read_column_by_id(sample_dir, "labels", "quality")
    assert_rows_equal(
        [row[:7] for row in rows],
        [(doc_id, *figures(text)) for doc_id, text in texts.items()],
    )
    assert not any(row.kept for row in rows if row.base_failed)
    correct = [
        row.kept == labels[row.doc_id]
        for row in rows
        if not row.base_failed and row.doc_id in labels
    ]
    assert sum(correct) >= 0.99 * len(correct)


def test_stats_match_reference_for_edge_case_long_and_duplicate_rows(spark, model):
    rng = random.Random(15)
    texts = [
        *EDGE_CASE_TEXTS,
        random_prose(rng, 9_000),
        "x" * 500_000,
        "a b",
        "c a b",
        "c",
        "same",
        "same",
    ]
    texts += [
        "".join(rng.choices(["a", "b", "<", "é", " ", " ", "\n", "\r"], k=60))
        for _ in range(200)
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [None] * len(texts)),
        "kept",
        "N_WORDS",
        "features",
    )
    rows = model.judge(docs).collect()
    assert [tuple(row[name] for name in STAT_COLUMNS) for row in rows] == [
        figures(text) for text in texts
    ]
    assert all(row.features == "mine" and 0 <= row.content_share <= 1 for row in rows)
    assert [row.kept for row in rows] == [
        i == len(EDGE_CASE_TEXTS) for i in range(len(texts))
    ]


def test_base_rules_fail_one_word_past_thresholds(spark, model):
    def make_text(n_distinct: int, n_repeated: int) -> str:
        return " ".join([f"w{i}" for i in range(n_distinct)] + ["again"] * n_repeated)

    result = model.judge(
        make_documents_df(
            spark,
            [make_text(49, 0), make_text(50, 0), make_text(25, 25), make_text(25, 26)],
        )
    )
    assert [row.base_failed for row in result.collect()] == [True, False, False, True]


def test_detects_boilerplate_and_filters_by_content_share(spark, model):
    rng = random.Random(16)
    article = random_prose(rng) + "\n\n" + random_prose(rng)
    menu = "\n".join(f"Shop {i} | Deals {i} | Help {i}" for i in range(30))
    pages = [
        f"Start\nContact\n{article}\nRead our privacy policy.",
        f"{menu}\n{random_prose(rng, 2)}",
    ]
    article_row, menu_row = (
        model.judge(make_documents_df(spark, pages))
        .withColumn("content", content_text())
        .collect()
    )
    assert article_row.content == article and article_row.kept
    assert (
        not menu_row.base_failed
        and 0 < menu_row.content_share < 0.5
        and not menu_row.kept
    )


def test_ambiguous_line_inherits_label_from_adjacent_lines(spark, model):
    rng = random.Random(17)
    line = "Prices and sizes vary"
    pages = [
        f"{random_prose(rng, 2)}\n{line}\n{random_prose(rng, 2)}",
        f"Home\nNews\n{line}\nShop\nHelp",
    ]
    assert [
        row.is_boilerplate[2]
        for row in model.judge(make_documents_df(spark, pages)).collect()
    ] == [False, True]


def test_untrained_model_classifies_every_line_as_content(spark):
    for texts in ([], [None, ""]):
        model = fit_line_model(make_documents_df(spark, texts))
        assert (
            model.judge(make_documents_df(spark, ["a | b"])).first().content_share == 1
        )
        assert [
            row.kept for row in model.judge(make_documents_df(spark, texts)).collect()
        ] == [False] * len(texts)

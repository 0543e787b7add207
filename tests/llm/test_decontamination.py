"""Tests for suffix automaton leak detection against brute-force n-gram matching, and for leak removal."""

import math
import random

import pytest

from airshed.errors import InvalidRequestError
from airshed.llm.decontamination import LeakLimits, find_leaks, remove_leaks
from airshed.llm.queries import benchmark_leaks
from airshed.sql_text import load_reference_sql
from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    tokenize_alphanumeric,
    document_row,
    make_documents_df,
    random_prose,
    with_conflicting_columns,
)

# Synthetic benchmark question written for these tests.
QUESTION = "Which of the following twelve rivers flows through the old city of Zürich?"


def make_items_df(spark, items):
    return make_df(spark, items, item_id="bigint", text="string")


def expected_contamination(text: str | None, items, limits: LeakLimits) -> tuple:
    words = tokenize_alphanumeric(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_alphanumeric(item)
        ngram_size = min(limits.window, math.ceil(limits.item_coverage * len(item)))
        ngrams = (
            {tuple(item[i : i + ngram_size]) for i in range(len(item) - ngram_size + 1)}
            if item
            else set()
        )
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        sorted(matched_positions),
    )


def test_benchmark_leaks_matches_reference_sql_without_shuffle(spark, sample_dir):
    result_df = benchmark_leaks(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, load_reference_sql(benchmark_leaks))
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and not result_df.filter("contaminated").isEmpty()
    )


@pytest.mark.parametrize(
    "limits", [LeakLimits(5), LeakLimits(6, 0.7), LeakLimits(5, automaton_bytes=150)]
)
def test_find_leaks_matches_brute_force_for_overlapping_and_short_items(spark, limits):
    rng = random.Random(22)

    def random_text(n_words: int) -> str:
        return "".join(
            word + rng.choice([" ", ", ", "\n"])
            for word in rng.choices("aAbcé", k=n_words)
        )

    items = [(i, random_text(rng.randint(3, 14))) for i in range(14)]
    items += [
        items[0],
        (20, None),
        (21, "?!"),
        (None, "one"),
        (22, "ha " * 20),
        (23, "two words"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng.randint(1, 40)) + "x " + random_text(9) for _ in range(200)),
        "ha " * 20_000,
    ]
    texts += ["two", "words", texts[-2]]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [None] * len(texts)),
        "n_hit",
        "SPANS",
        "row",
        "digest",
        "hits",
    )
    rows = find_leaks(docs, make_items_df(spark, items), limits).collect()
    assert len(rows) == len(texts) and all(
        row.row == row.digest == row.hits == "mine" for row in rows
    )
    for row in rows:
        matched_positions = [
            i for span in row.spans for i in range(span.first_word, span.last_word + 1)
        ]
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            matched_positions,
        ) == expected_contamination(row.text, items, limits)
        for span in row.spans:
            assert (
                tokenize_alphanumeric(row.text[span.start : span.end])
                == tokenize_alphanumeric(row.text)[span[0] : span[1] + 1]
            )


@pytest.mark.parametrize("limits", [LeakLimits(), LeakLimits(automaton_bytes=50)])
def test_removes_leaks_and_preserves_clean_rows(spark, limits):
    filler = random_prose(random.Random(23))
    clean_texts = [
        *EDGE_CASE_TEXTS,
        filler,
        filler,
        " ".join(QUESTION.split()[:9]) + " " + filler,
    ]
    contaminated_texts = [
        f"🙂 {filler} {QUESTION.title()} {filler}",
        f"Quiz: {QUESTION}",
        f"{filler} open {QUESTION} sesame",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, clean_texts + contaminated_texts),
        "doc",
        "kept",
        "spans",
    )
    result_df = remove_leaks(
        docs, make_items_df(spark, [(1, QUESTION), (2, "Open sesame")]), limits
    )
    assert result_df.dtypes == docs.dtypes
    expected = [
        document_row(*pair)
        for pair in enumerate([*clean_texts, f"🙂 {filler} \n? {filler}"])
    ]
    assert_rows_equal(result_df, [(*row, *["mine"] * 4) for row in expected])


def test_handles_empty_inputs_and_rejects_invalid_limits(spark):
    assert (
        find_leaks(
            make_documents_df(spark, []), make_items_df(spark, [(1, QUESTION)])
        ).collect()
        == []
    )
    assert_rows_equal(
        remove_leaks(make_documents_df(spark, [QUESTION]), make_items_df(spark, [])),
        [document_row(0, QUESTION)],
    )
    with pytest.raises(InvalidRequestError):
        LeakLimits(window=0)

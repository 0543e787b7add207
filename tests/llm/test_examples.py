"""Tests for size-limited sampling of training examples."""

import random

from airshed.llm.examples import sample_examples, collect_sample
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    random_prose,
    with_conflicting_columns,
    random_word,
)


def test_sample_respects_size_limit_and_is_independent_of_partitioning(spark):
    rng = random.Random(28)
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [random_prose(rng, 2) for _ in range(600)], [None] * 600
        ),
        "doc",
        "key",
        "lot",
    )
    sample_df, repartitioned_sample_df = (
        sample_examples(df, 100) for df in (docs, docs.repartition(7))
    )
    assert sample_df.columns == docs.columns and 70 <= sample_df.count() <= 100
    assert_rows_equal(repartitioned_sample_df, sample_df.collect())
    assert (
        collect_sample(sample_df.select("n_chars"), 30)
        == collect_sample(repartitioned_sample_df.select("n_chars"), 50)[:30]
    )


def test_sample_removes_exact_and_near_duplicates(spark):
    rng = random.Random(29)
    duplicate_text = random_prose(rng, 40)
    unique_texts = [random_prose(rng) for _ in range(20)]
    texts = [
        *unique_texts,
        *[duplicate_text] * 300,
        *(f"{random_word(rng)} {duplicate_text}" for _ in range(300)),
    ]
    sampled_texts = [
        row.text
        for row in sample_examples(
            make_documents_df(spark, texts, [1] * len(texts)), 1_000
        ).collect()
    ]
    assert len(sampled_texts) == len(unique_texts) + 1 and set(unique_texts) < set(
        sampled_texts
    )

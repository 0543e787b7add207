"""End-to-end tests for the corpus pipeline and edge-case tests for each stage."""

import random

import pytest

import corpus_pipeline
from airshed.llm.sentence_pieces import decode_ids
from airshed.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_row,
    make_documents_df,
    random_junk_text,
    random_prose,
    with_conflicting_columns,
    write_corpus,
)

STAGES = dict(corpus_pipeline.STAGES)


def random_advert(rng: random.Random) -> str:
    """Generate spam with well-formed lines, so only the labels identify it as low quality."""
    text = random_prose(rng).replace(".", "!")
    return (
        text.replace(" the ", " buy ")
        .replace(" of ", " cheap ")
        .replace(" and ", " deal ")
    )


@pytest.fixture(scope="module")
def made_up(tmp_path_factory) -> tuple[str, dict[int, str]]:
    """Write a synthetic corpus that exercises every stage; return its directory and the expected output texts."""
    rng = random.Random(25)
    texts = {i: random_prose(rng) for i in range(120)}
    question = random_prose(rng, 1)
    expected = dict(texts)
    texts |= {i: random_junk_text(rng) for i in range(200, 240)} | {
        i: random_advert(rng) for i in range(300, 360)
    }
    texts |= {
        400: texts[1],
        401: texts[2].replace(" ", "  "),
        402: None,
        403: "Too short.",
    }
    expected[404] = random_prose(rng) + "\n\n."
    texts[404] = expected[404].removesuffix("\n.") + question
    tables = {
        "documents": [document_row(*pair) for pair in texts.items()],
        "labels": [(i, int(i < 200), 0) for i in texts if i % 3 and i < 400],
        "benchmark": [("q1", question)],
    }
    return write_corpus(tmp_path_factory.mktemp("corpus"), tables), expected


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, made_up):
    corpus_dir, expected = made_up
    rows = decode_ids(corpus_pipeline.run(spark, corpus_dir)).collect()
    assert (
        len(rows) == len(expected)
        and {row.doc_id: row.decoded for row in rows} == expected
    )
    assert all(
        row.n_chars == len(row.text)
        and row.n_tokens == len(row.token_ids)
        and row.is_lossless
        for row in rows
    )


@pytest.mark.parametrize("name", STAGES)
def test_each_stage_handles_edge_case_long_and_duplicate_rows_with_extra_columns(
    spark, made_up, name
):
    corpus_dir, rng = made_up[0], random.Random(26)
    duplicate_text = random_prose(rng)
    long_text = random_prose(rng, 3_000)
    texts = [*EDGE_CASE_TEXTS, duplicate_text, duplicate_text, long_text]
    docs = make_documents_df(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 77, 77, None])
    docs = docs.replace(["en", "web"], None, ["lang", "source"])
    result = STAGES[name](
        spark,
        with_conflicting_columns(
            docs, "kept", "score", "quality", "fingerprint", "token_ids"
        ),
        corpus_dir,
    )
    assert result.dtypes[:5] == read_corpus_table(spark, corpus_dir, "documents").dtypes
    assert len(result.columns) == (8 if name == "tokenize" else 5)
    output_texts = [row.text for row in result.collect()]
    assert (
        output_texts.count(duplicate_text) == (1 if name == "near_dedup" else 2)
        and long_text in output_texts
    )
    assert (None in output_texts) == (
        name != "quality_rules"
    ) or name == "quality_classifier"


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {})).collect() == []

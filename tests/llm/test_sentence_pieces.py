"""Test the prefix-table tokenizer against the ``sentencepiece`` library."""

import os
import random
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from airshed.errors import InvalidRequestError, MissingInputError
from airshed.llm.piece_model import SPACE_MARK, PieceModel
from airshed.llm.queries import piece_round_trip
from airshed.llm.sentence_pieces import DEFAULT_MODEL, decode_ids, encode_texts
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def content() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(content) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module")
def model(content) -> PieceModel:
    return PieceModel(content)


def test_corpus_token_ids_and_decoded_text_match_sentencepiece(
    spark, sample_dir, library
):
    def hash_text(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    encoded = {
        doc_id: library.encode(text)
        for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            hash_text(",".join(map(str, ids))),
            hash_text(library.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    ]
    result = piece_round_trip(spark, sample_dir)
    assert_rows_equal(result, expected)
    assert "Exchange" not in get_physical_plan(result)


@settings(max_examples=400, deadline=None, database=None)
@given(
    text=strategies.text(" \r\n=-.*aeinrstéя日🙂", min_size=1)
    | strategies.text(min_size=1)
)
def test_encoding_arbitrary_text_matches_sentencepiece(model, library, text):
    assert model.encode(" " + text.replace(SPACE_MARK, " ")) == library.encode(text)


def test_tied_scores_and_merges_outranking_their_parts_match_sentencepiece(content):
    rng = random.Random(1)
    model_proto = ModelProto.FromString(content)
    for piece in model_proto.pieces:
        piece.score = -rng.randrange(6)
    rescored = model_proto.SerializeToString()
    model = PieceModel(rescored)
    library = SentencePieceProcessor(model_proto=rescored)
    for _ in range(3_000):
        text = "".join(rng.choices("  aeinrst==", k=rng.randint(1, 30)))
        assert model.encode(" " + text) == library.encode(text)


def test_round_trip_preserves_columns_for_edge_case_long_and_duplicate_rows(
    spark, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{SPACE_MARK}x {SPACE_MARK}",
        "<s></s><unk><0x41>",
        "a" * 200_001,
        "word " * 100_000,
        "same",
    ]
    texts += [" " * length + "x" for length in range(70)] + ["same"]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [None] * len(texts)),
        "token_ids",
        "DECODED",
        "input_0",
    )
    rows = decode_ids(encode_texts(docs)).collect()
    assert [row.text for row in rows] == texts and all(
        row.input_0 == row["odd.`name"] == "mine" for row in rows
    )
    for row in rows:
        ids = library.encode(row.text or "")
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            library.decode(ids),
        )


def test_invalid_utf8_bytes_become_replacement_characters(spark, library):
    docs = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert encode_texts(docs).select("token_ids").first()[0] == library.encode(
        "a\N{REPLACEMENT CHARACTER}b"
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(2)
    special_ids = [
        0,
        1,
        2,
        *(
            library.piece_to_id(piece)
            for piece in (SPACE_MARK, "<0x20>", "<0xC3>", "<0xA4>", "<0xE2>")
        ),
    ]
    sequences = [
        rng.choices([*special_ids, *rng.sample(range(32_000), 4)], k=n % 7)
        for n in range(700)
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in (*sequences, None, [None, 272])], "token_ids array<int>"
    )
    assert [row.decoded for row in decode_ids(df).collect()] == [
        *map(library.decode, sequences),
        "",
        "the",
    ]


def test_empty_input_returns_no_rows(spark):
    assert decode_ids(encode_texts(make_documents_df(spark, []))).collect() == []


def test_missing_or_unsupported_model_fails_fast(spark, content, tmp_path):
    with pytest.raises(MissingInputError):
        encode_texts(make_documents_df(spark, []), str(tmp_path / "other.model"))
    unsupported_model = ModelProto.FromString(content)
    unsupported_model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(unsupported_model.SerializeToString())
    with pytest.raises(InvalidRequestError, match="normalises text"):
        encode_texts(make_documents_df(spark, []), str(tmp_path / "other.model"))

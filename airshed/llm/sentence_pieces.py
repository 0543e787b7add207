"""SentencePiece encoding and decoding of a corpus, with token ids identical to the ``sentencepiece`` library's.

Each batch of texts is split at boundaries that no piece can span. Each distinct segment is encoded once using the prefix
table in ``piece_model``, and the ids are gathered into arrays. No shuffle is required.
"""

import os
import re
from array import array
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.errors import MissingInputError
from airshed.llm.batches import with_batch_columns, to_list_array
from airshed.llm.columns import sanitize_text
from airshed.llm.piece_model import SPACE_MARK, BoundedCache, PieceModel
from airshed.llm.words import lengths_to_bounds, from_utf8_buffer, to_utf8_buffer
from airshed.sources import storage

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

_ENCODED = "token_ids array<int>, n_tokens bigint"
_DECODED = "decoded string"
_MAX_CACHED_LENGTH = 32
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_texts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``token_ids`` and their count ``n_tokens`` for each ``text``, without truncation or BOS/EOS tokens.

    ``model_path`` can be any URI and defaults to ``DEFAULT_MODEL`` in the local ``TOKENIZER_DIR`` directory. Executors
    do not need access to it. Encoding takes linear time, and a null or empty text has no ids. Merge ties resolve to the
    leftmost pair. All rows are preserved, including duplicates, and empty input gives empty output. Existing columns
    with the same names are overwritten.
    """
    kernel = partial(_encode_batch, _read_model(docs.sparkSession, model_path))
    return with_batch_columns(docs, kernel, [sanitize_text()], _ENCODED)


def decode_ids(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` column, overwriting any existing one.

    Control ids and nulls produce no text, and each invalid UTF-8 byte becomes U+FFFD. An out-of-vocabulary id raises
    an error. The round trip is lossless, except that U+2581 decodes as a space.
    """
    kernel = partial(_decode_batch, _read_model(df.sparkSession, model_path))
    return with_batch_columns(
        df, kernel, [F.coalesce("token_ids", F.array())], _DECODED
    )


def round_trip(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Run the equivalent of ``encode_texts`` followed by ``decode_ids`` in one Python worker instead of two."""
    kernel = partial(_round_trip_batch, _read_model(docs.sparkSession, model_path))
    return with_batch_columns(
        docs, kernel, [sanitize_text()], f"{_ENCODED}, {_DECODED}"
    )


def _read_model(spark: SparkSession, model_path: str | None) -> bytes:
    if model_path is None and TOKENIZER_DIR_ENV_VAR in os.environ:
        model_path = storage.child(
            "file:" + os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR]), DEFAULT_MODEL
        )
    if model_path is None or not storage.exists(spark, model_path):
        raise MissingInputError(
            f"there is no tokenizer at {model_path}; name a model file or set {TOKENIZER_DIR_ENV_VAR}"
        )
    content = storage.read_bytes(spark, model_path)
    # Parse on the driver to reject an unsupported model before any task starts.
    _parse_model(content)
    return content


@lru_cache(maxsize=1)
def _parse_model(content: bytes) -> PieceModel:
    return PieceModel(content)


@lru_cache(maxsize=1)
def _get_encoding_cache(model: PieceModel) -> BoundedCache:
    """Return a lookup from text segment to packed 32-bit token ids. Short segments are cached across batches."""
    return BoundedCache(
        lambda segment: array("i", model.encode(segment)).tobytes(),
        worth_keeping=lambda segment: len(segment) <= _MAX_CACHED_LENGTH,
    )


def _round_trip_batch(content: bytes, texts: pa.Array) -> dict:
    encoded = _encode_batch(content, texts)
    return encoded | _decode_batch(content, encoded["token_ids"])


def _encode_batch(content: bytes, texts: pa.Array) -> dict:
    model = _parse_model(content)
    texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
    if model.adds_space:
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
    raw, text_bounds = to_utf8_buffer(texts)
    data = np.frombuffer(raw, np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.joinable[data[:-1], data[1:]]
    is_boundary[text_bounds] = True
    segment_bounds = np.flatnonzero(is_boundary)

    segments = from_utf8_buffer(raw, segment_bounds).dictionary_encode()
    cache = _get_encoding_cache(model)
    packed = [
        cache[segment] for segment in segments.dictionary.to_numpy(zero_copy_only=False)
    ]
    ids = np.frombuffer(b"".join(packed), np.int32)
    distinct_encodings = to_list_array(
        lengths_to_bounds(np.fromiter(map(len, packed), np.int64)) // ids.itemsize, ids
    )
    encoded_segments = distinct_encodings.take(segments.indices)
    bounds = encoded_segments.offsets.to_numpy()[
        np.searchsorted(segment_bounds, text_bounds)
    ]
    return {
        "token_ids": to_list_array(bounds, encoded_segments.values),
        "n_tokens": np.diff(bounds),
    }


def _decode_batch(content: bytes, sequences: pa.Array) -> dict:
    model = _parse_model(content)
    ids = sequences.flatten()
    bounds = lengths_to_bounds(sequences.value_lengths().to_numpy())
    filled_ids = ids.fill_null(0).to_numpy()
    surfaces = model.surfaces.take(ids).fill_null(b"")
    # A UTF-8 character cannot span a control token, so decode each segment separately.
    segment_bounds = np.union1d(bounds, np.flatnonzero(model.is_control[filled_ids]))
    segments = pa.array(
        map(
            _decode_utf8,
            pc.binary_join(to_list_array(segment_bounds, surfaces), b"").to_pylist(),
        ),
        pa.string(),
    )
    texts = pc.binary_join(
        to_list_array(np.searchsorted(segment_bounds, bounds), segments), ""
    ).to_pylist()
    if model.adds_space:
        # Strip the dummy prefix space only if the first non-null, non-control token is a text piece, not a byte.
        emitted = np.flatnonzero(
            ids.is_valid().to_numpy(zero_copy_only=False)
            & ~model.is_control[filled_ids]
        )
        starts_with_text = np.append(model.is_text[filled_ids[emitted]], False)[
            np.searchsorted(emitted, bounds[:-1])
        ]
        texts = [
            text.removeprefix(" ") if strip else text
            for text, strip in zip(texts, starts_with_text, strict=True)
        ]
    return {"decoded": texts}


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", content.decode(errors="surrogateescape")
        )

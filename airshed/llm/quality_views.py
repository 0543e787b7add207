"""Dense feature vectors for the two document views used in co-training.

The *text* view uses lexical features. The *page* view uses only metadata that a crawl index would hold: source,
language, size and layout. Every feature ranges from 0 to about 1.
"""

import string
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.llm.columns import sanitize_text
from airshed.llm.words import NON_BLANK, Words, bounds_to_group_ids, reduce_groups

_WORD_BUCKETS = 128
_SOURCE_BUCKETS = 64
_LANGUAGE_BUCKETS = 16

# Lowercase letters and all non-ASCII characters fall into an implicit final class.
_CHAR_CLASSES = (
    string.whitespace,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"-()",
    "!?",
    "|<>[]{}=_/\\",
    "#*$%&@+^~`",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (i for i, chars in enumerate(_CHAR_CLASSES) if chr(b) in chars),
        len(_CHAR_CLASSES),
    )
    for b in range(256)
)

# Each page metric is expanded into a spline basis with evenly spaced knots, so a linear model can fit non-linear effects.
_KNOTS, _N_MEASURES = 10, 5

VIEW_DIMS = {
    "text": _WORD_BUCKETS + _N_CHAR_CLASSES**2 + 3,
    "page": _SOURCE_BUCKETS + _LANGUAGE_BUCKETS + _N_MEASURES * _KNOTS,
}


def view_inputs() -> list[Column]:
    """Return the input columns for ``extract_views``, all guaranteed to be non-null."""
    return [
        sanitize_text(),
        F.pmod(F.xxhash64("source"), F.lit(_SOURCE_BUCKETS)),
        F.pmod(F.xxhash64("lang"), F.lit(_LANGUAGE_BUCKETS)),
        F.greatest(
            F.coalesce(F.col("n_chars").cast("bigint"), F.length("text")), F.lit(0)
        ),
    ]


def extract_views(
    texts: pa.Array, sources: pa.Array, languages: pa.Array, n_chars: pa.Array
) -> dict[str, np.ndarray]:
    """Return each view's feature matrix, with one row per document and ``VIEW_DIMS[view]`` columns."""
    words = Words(texts, NON_BLANK)
    one_hot = (
        np.eye(_SOURCE_BUCKETS)[sources.to_numpy()],
        np.eye(_LANGUAGE_BUCKETS)[languages.to_numpy()],
    )
    return {
        "text": np.column_stack(_text_features(words)).astype(np.float32),
        "page": np.column_stack(
            [
                *one_hot,
                *map(_linear_spline_basis, _layout_features(words, n_chars.to_numpy())),
            ]
        ).astype(np.float32),
    }


def _text_features(words: Words) -> list[np.ndarray]:
    """Compute hashed word frequencies, character-class bigram frequencies and word repetition metrics."""
    signatures = words.signatures()
    n_words = np.maximum(words.counts, 1)
    char_classes = np.frombuffer(words.raw.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    term_keys, term_counts = np.unique(
        words.owners << 32 | signatures.astype(np.uint32), return_counts=True
    )
    term_bounds = np.searchsorted(term_keys >> 32, np.arange(len(words.bounds)))
    repeats_previous = (np.diff(signatures, prepend=np.uint64(0)) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    return [
        _sqrt_frequencies(
            (signatures % _WORD_BUCKETS).astype(np.int64), words.bounds, _WORD_BUCKETS
        ),
        _sqrt_frequencies(
            np.roll(char_classes, 1) * _N_CHAR_CLASSES + char_classes,
            words.byte_bounds,
            _N_CHAR_CLASSES**2,
        ),
        np.log1p(np.diff(term_bounds)) / np.log1p(n_words),
        reduce_groups(term_counts - 1, term_bounds, np.maximum) / n_words,
        reduce_groups(repeats_previous, words.bounds) / n_words,
    ]


def _layout_features(words: Words, n_chars: np.ndarray) -> list[np.ndarray]:
    """Compute size, line count, mean line length, word density and compression ratio, each scaled to roughly [0, 1]."""
    n_bytes = np.diff(words.byte_bounds)
    n_lines = np.diff(
        np.searchsorted(np.flatnonzero(words.data == ord("\n")), words.byte_bounds)
    )
    compressed_sizes = [
        len(zlib.compress(page, 1))
        for page in np.split(words.data, words.byte_bounds[1:-1])
    ]
    return [
        np.log10(n_chars + 1.0) / 6,
        np.log10(n_lines) / 4,
        np.log10(n_bytes / n_lines) / 4,
        3 * words.counts / n_bytes,
        compressed_sizes / n_bytes,
    ]


def _sqrt_frequencies(
    values: np.ndarray, bounds: np.ndarray, n_values: int
) -> np.ndarray:
    counts = np.bincount(
        bounds_to_group_ids(bounds) * n_values + values,
        minlength=(len(bounds) - 1) * n_values,
    )
    return np.sqrt(
        counts.reshape(-1, n_values) / np.maximum(np.diff(bounds), 1)[:, None]
    )


def _linear_spline_basis(measure: np.ndarray) -> np.ndarray:
    return np.maximum(
        1 - np.abs(np.clip(measure, 0, 1)[:, None] * (_KNOTS - 1) - np.arange(_KNOTS)),
        0,
    )

"""Line-level feature extraction for a batch of texts, and heuristic rules that label the unambiguous lines."""

import string
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from airshed.llm.chain_crf import UNLABELLED
from airshed.llm.words import (
    NON_BLANK,
    Words,
    byte_class,
    bounds_to_group_ids,
    reduce_groups,
    from_utf8_buffer,
)

CONTENT, BOILERPLATE = 0, 1

SYMBOLS = byte_class(b"#*$%&|<>")

# Common boilerplate phrases from consent banners, legal footers and calls to action.
STOCK_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "read more",
    "sign in",
    "skip to content",
    "subscribe to our",
    "terms of use",
    "uses cookies",
)

FEATURES = (
    "constant",
    "log_words",
    "is_short",
    "ends_sentence",
    "symbols_per_word",
    "capital_share",
    "digit_share",
    "stutter_share",
    "repeat_share",
    "is_duplicate",
    "is_stock",
    "is_outermost",
)

_CAPITALS = byte_class(string.ascii_uppercase.encode())
_DIGITS = byte_class(string.digits.encode())
_SENTENCE_ENDS = np.frombuffer(b".?!\"')", np.uint8)
_SHORT_LINE_WORDS, _STOCK_LINE_WORDS = 4, 20


class Lines:
    """The non-blank lines of a batch of texts. Text ``t`` spans lines ``bounds[t]:bounds[t + 1]``.

    ``filled`` holds their indices among all lines, including blank ones. ``all_bounds`` holds each text's offsets into
    that full list of lines.
    """

    def __init__(self, texts: pa.Array):
        self.words = Words(texts, NON_BLANK)
        self._all_starts = np.append(
            0, np.flatnonzero(self.words.data == ord("\n")) + 1
        )
        self.all_bounds = np.searchsorted(self._all_starts, self.words.byte_bounds)
        first_words = np.searchsorted(self.words.starts, self._all_starts)
        self.filled = np.flatnonzero(np.diff(first_words))
        self.bounds = np.searchsorted(self.filled, self.all_bounds)
        # Blank lines add nothing to any count, so they can be merged into the preceding line.
        self._word_bounds = np.append(first_words[self.filled], len(self.words))
        self._byte_bounds = np.append(
            self._all_starts[self.filled], len(self.words.raw)
        )
        self.n_words = np.diff(self._word_bounds)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text."""
        return reduce_groups(values, self.bounds)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of code points in each line's words."""
        return reduce_groups(
            self.words.in_word & ((self.words.data & 0xC0) != 0x80), self._byte_bounds
        )

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """Number of ``SYMBOLS`` characters in each line."""
        return self._count(SYMBOLS)

    @cached_property
    def is_duplicate(self) -> np.ndarray:
        """Whether each line duplicates an earlier line of the same text."""
        line_codes = self._strings.dictionary_encode().indices.to_numpy()[self.filled]
        return pd.Index(
            bounds_to_group_ids(self.bounds) << 32 | line_codes
        ).duplicated()

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words in each line that belong to a trigram repeated within the same text."""
        text_ids = self.words.owners
        ids, uniques = pd.factorize(
            text_ids * len(self.words.vocabulary) + self.words.ids
        )
        recurs = np.bincount(ids)[ids] > 1
        starts = np.flatnonzero(
            recurs[:-2] & recurs[1:-1] & recurs[2:] & (text_ids[:-2] == text_ids[2:])
        )
        ngram_ids = ids[starts]
        for shift in (1, 2):
            ngram_ids, _ = pd.factorize(ngram_ids * len(uniques) + ids[starts + shift])
        in_repeated_trigram = np.zeros(len(ids), bool)
        in_repeated_trigram[
            starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(3)
        ] = True
        return reduce_groups(in_repeated_trigram, self._word_bounds)

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per line and columns in ``FEATURES`` order."""
        repeats_previous = np.diff(self.words.ids, prepend=-1) == 0
        repeats_previous[self._word_bounds[:-1]] = False
        candidates = np.flatnonzero(self.n_words <= _STOCK_LINE_WORDS)
        has_phrase = np.zeros(len(self.filled), bool)
        pattern = rf"\b({'|'.join(STOCK_PHRASES)})\b"
        has_phrase[candidates] = pc.match_substring_regex(
            self._strings.take(self.filled[candidates]), pattern, ignore_case=True
        )
        line_indices = np.arange(len(self.filled))
        columns = {
            "constant": np.ones(len(self.filled)),
            "log_words": np.log10(np.minimum(self.n_words, 100)),
            "is_short": self.n_words < _SHORT_LINE_WORDS,
            "ends_sentence": np.isin(
                self.words.data[self.words.ends[self._word_bounds[1:] - 1] - 1],
                _SENTENCE_ENDS,
            ),
            "symbols_per_word": np.minimum(self.n_symbols / self.n_words, 1),
            "capital_share": self._count(_CAPITALS) / self.word_chars,
            "digit_share": self._count(_DIGITS) / self.word_chars,
            "stutter_share": reduce_groups(repeats_previous, self._word_bounds)
            / self.n_words,
            "repeat_share": self.n_repeat_words / self.n_words,
            "is_duplicate": self.is_duplicate,
            "is_stock": has_phrase,
            "is_outermost": np.isin(line_indices, self.bounds)
            | np.isin(line_indices + 1, self.bounds),
        }
        return np.column_stack([columns[name] for name in FEATURES])

    def _count(self, char_class: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(self.words.bytes_in(char_class)), self._byte_bounds
            )
        )

    @cached_property
    def _strings(self) -> pa.StringArray:
        return from_utf8_buffer(self.words.raw, self._all_starts)


def label_by_rules(features: np.ndarray) -> np.ndarray:
    """Label clear boilerplate or noise as ``BOILERPLATE``, clear prose as ``CONTENT`` and the rest as ``UNLABELLED``."""
    cols = dict(zip(FEATURES, features.T, strict=True))
    is_short = cols["is_short"] == 1
    is_fragment = cols["ends_sentence"] == 0
    noise_signals = (
        2 * cols["symbols_per_word"],
        cols["capital_share"],
        cols["digit_share"],
        cols["stutter_share"],
    )
    noise_score = np.max(noise_signals, axis=0)
    boilerplate = (
        (cols["is_duplicate"] == 1) | (cols["is_stock"] == 1) | (is_short & is_fragment)
    )
    noise = ~is_short & (noise_score >= 0.6)
    prose = ~is_short & (noise_score <= 0.2) & (~is_fragment | (cols["log_words"] > 1))
    return np.select([boilerplate | noise, prose], [BOILERPLATE, CONTENT], UNLABELLED)

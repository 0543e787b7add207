"""Quality filtering by labelling each line of a text as content or boilerplate.

Heuristic rules label the unambiguous lines of a sample. A linear-chain conditional random field (CRF) learns feature
and transition weights from these partial labels. Viterbi decoding then labels every line of every text, including lines
that no rule covers. A text is kept if its content share is high enough. Applying the model requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import with_batch_columns, to_list_array
from airshed.llm.chain_crf import LinearFeatures, fit_crf, viterbi
from airshed.llm.columns import sanitize_text
from airshed.llm.examples import sample_examples, collect_sample
from airshed.llm.learning import dot, to_matrix
from airshed.llm.line_features import FEATURES, Lines, label_by_rules
from airshed.llm.words import lengths_to_bounds, split_groups
from airshed.operators.batches import map_batches

_PASSAGE_LINES = 32
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "content_share double, is_boilerplate array<boolean>"
)


@dataclass(frozen=True)
class LineModel:
    """CRF weights for ``line_features.FEATURES`` and for transitions between content (0) and boilerplate (1)."""

    weights: np.ndarray
    transitions: np.ndarray

    def judge(
        self,
        docs: DataFrame,
        min_content_share: float = 0.5,
        min_words: int = 50,
        max_repeat_percent: int = 50,
    ) -> DataFrame:
        """Add quality metrics and a ``kept`` flag for each ``text``, overwriting columns with the same names.

        Words are delimited by ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in words),
        ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in
        repeated trigrams). ``base_failed`` flags texts with too few words or too many repeated words.
        ``is_boilerplate`` has one flag per line, false for blank lines, and ``content_share`` is the fraction of
        ``word_chars`` outside boilerplate. A text is ``kept`` if it passes the base checks and meets ``min_content_share``.

        Texts are never truncated. A null or empty text has zero counts and content share, and fails. Ties between
        labellings resolve to content. All rows are preserved, including duplicates, and empty input gives empty output.
        """
        n_words = F.col("n_words")
        base_failed = (n_words < min_words) | (
            100 * F.col("n_repeat_words") > max_repeat_percent * n_words
        )
        return (
            with_batch_columns(
                docs, self._label_batch, [sanitize_text()], _METRICS_SCHEMA
            )
            .withColumn("base_failed", base_failed)
            .withColumn(
                "kept",
                ~F.col("base_failed") & (F.col("content_share") >= min_content_share),
            )
        )

    def _label_batch(self, texts: pa.Array) -> dict:
        lines = Lines(texts)
        is_boilerplate = viterbi(
            dot(lines.features(), self.weights), self.transitions, lines.bounds
        )
        all_line_flags = np.zeros(lines.all_bounds[-1], bool)
        all_line_flags[lines.filled] = is_boilerplate
        word_chars = lines.per_text(lines.word_chars)
        return {
            "n_words": lines.words.counts,
            "word_chars": word_chars,
            "n_symbols": lines.per_text(lines.n_symbols),
            "n_dup_lines": lines.per_text(lines.is_duplicate),
            "n_repeat_words": lines.per_text(lines.n_repeat_words),
            "content_share": lines.per_text(lines.word_chars * ~is_boilerplate)
            / np.maximum(word_chars, 1),
            "is_boilerplate": to_list_array(lines.all_bounds, all_line_flags),
        }


def fit_line_model(
    docs: DataFrame, max_passages: int = 4_000, penalty: float = 0.3
) -> LineModel:
    """Fit the line model on rule-labelled passages of up to 32 lines.

    Uses at most ``max_passages`` passages, drawn from a sample of that many texts. Without training data, the model
    labels every line as content.
    """
    sampled_docs = sample_examples(docs.select("doc_id", "text"), max_passages)
    passages = map_batches(
        sampled_docs,
        _extract_passages_batch,
        [sanitize_text()],
        "features array<double>",
    )
    return _fit_from_passages(
        collect_sample(passages, max_passages)["features"], penalty
    )


def content_text() -> Column:
    """Return the text with boilerplate lines removed. Requires ``is_boilerplate`` from ``LineModel.judge``."""
    lines = F.filter(
        F.split(sanitize_text(), "\n"), lambda _, index: ~F.col("is_boilerplate")[index]
    )
    return F.array_join(lines, "\n")


def _fit_from_passages(passages: pa.ListArray, penalty: float) -> LineModel:
    features = to_matrix(passages, len(FEATURES))
    bounds = lengths_to_bounds(passages.value_lengths().to_numpy() // len(FEATURES))
    # Scale features by their RMS so that regularisation does not suppress rare but highly predictive ones.
    scales = np.sqrt((np.sum(features**2, axis=0) + 1) / (len(features) + 1))
    weights, transitions = fit_crf(
        LinearFeatures.dense(features / scales),
        label_by_rules(features),
        bounds,
        penalty,
    )
    return LineModel(weights / scales, transitions)


def _extract_passages_batch(texts: pa.Array) -> dict:
    lines = Lines(texts)
    return {
        "features": to_list_array(
            split_groups(lines.bounds, _PASSAGE_LINES) * len(FEATURES),
            lines.features().ravel(),
        )
    }

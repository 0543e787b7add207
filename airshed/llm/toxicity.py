"""Toxic span detection and document scoring with a word-level linear-chain conditional random field (CRF).

Words are ASCII-lowercased runs of letters and digits. The CRF is trained on texts whose toxic spans are labelled
manually or by ``toxic_cues``. Its features are each word, its stems and the previous and next words. The
forward-backward algorithm computes each word's marginal probability of being toxic. Runs of likely toxic words form
the spans, and the probabilities are pooled and calibrated into a document score. Scoring needs no shuffle and depends
only on the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import with_batch_columns, to_list_array
from airshed.llm.chain_crf import LinearFeatures, fit_crf, compute_marginals
from airshed.llm.columns import sanitize_text
from airshed.llm.examples import sample_examples, collect_sample
from airshed.llm.learning import Logistic, to_matrix, sigmoid
from airshed.llm.toxic_cues import N_FORMS, SPANS, hash_word_forms, label_toxic_spans
from airshed.llm.words import (
    ALPHANUMERIC,
    Words,
    lengths_to_bounds,
    bounds_to_group_ids,
    reduce_groups,
    split_groups,
)
from airshed.operators.batches import map_batches
from airshed.workspace import materialize

_PASSAGE_WORDS = 8
# The word's forms, the previous and next words, and a bias term.
_N_FEATURES = N_FORMS + 3
_N_POOLED_FEATURES = 3
_CALIBRATION_PENALTY = 0.002


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF: one weight per feature in ``keys``, a trailing 0 for unknown features, and transition weights."""

    keys: pd.Index
    weights: np.ndarray
    transitions: np.ndarray

    def probabilities(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability of being in a toxic span."""
        emission_scores = sum(
            self.weights[self.keys.get_indexer(keys)][indices]
            for keys, indices in _extract_features(words)
        )
        return compute_marginals(emission_scores, self.transitions, words.bounds)


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the logistic regression that converts its word probabilities to a document score."""

    tagger: SpanTagger
    calibration: Logistic

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 and toxic ``spans`` for each ``text``, replacing columns with the same names.

        A span is a run of words whose probabilities are strictly above 0.5, given as the code point range from
        ``start`` up to ``end``. Texts are never truncated. A null or empty text has no spans and scores like any text
        without toxic words. All rows are preserved, including duplicates, and empty input gives empty output.
        """
        # Safe to broadcast: the model size is bounded by the number of training passages.
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = f"score double, spans {SPANS}"
        return with_batch_columns(
            docs,
            lambda texts: broadcast_model.value.score_batch(texts),
            [sanitize_text()],
            schema,
        )

    def score_batch(self, texts: pa.Array) -> dict:
        """Compute the output columns of ``score`` for one Arrow batch of texts."""
        words = Words(texts, ALPHANUMERIC, lower=True)
        probabilities = self.tagger.probabilities(words)
        first, last = words.runs_of(probabilities > 0.5)
        return {
            "score": sigmoid(
                self.calibration.log_odds(
                    _pool_probabilities(probabilities, words.bounds)
                )
            ),
            "spans": to_list_array(
                np.searchsorted(first, words.bounds), words.character_spans(first, last)
            ),
        }


def fit_toxicity_model(
    labelled: DataFrame,
    spans: str | None = None,
    max_texts: int = 10_000,
    max_passages: int = 16_000,
    penalty: float = 0.1,
) -> ToxicityModel:
    """Fit a model on at most ``max_texts`` rows of ``doc_id``, ``text`` and ``toxic`` (0 or 1; others are skipped).

    ``spans`` names a column of manually labelled spans, where null means no spans. If omitted, spans are inferred from
    the document labels. The CRF is trained on at most ``max_passages`` eight-word passages, half of which contain a
    toxic word. Without training data, every text scores 0.5.
    """
    manual_spans = (F.col(spans) if spans else F.lit(None)).cast(SPANS).alias("spans")
    labelled = labelled.where(F.col("toxic").isin(0, 1)).select(
        "doc_id", sanitize_text().alias("text"), "toxic", manual_spans
    )
    examples = sample_examples(labelled, max_texts)
    tagger = _fit_tagger(
        examples if spans else label_toxic_spans(examples), max_passages, penalty
    )

    def compute_pooled_features(texts: pa.Array) -> dict:
        words = Words(texts, ALPHANUMERIC, lower=True)
        return {
            "summaries": list(
                _pool_probabilities(tagger.probabilities(words), words.bounds)
            )
        }

    pooled_examples = with_batch_columns(
        examples, compute_pooled_features, ["text"], "summaries array<double>"
    )
    pooled_features, toxic = collect_sample(
        pooled_examples.select("summaries", "toxic"), max_texts
    ).columns
    calibration = Logistic.fit(
        to_matrix(pooled_features, _N_POOLED_FEATURES),
        toxic.to_numpy(),
        _CALIBRATION_PENALTY,
    )
    return ToxicityModel(tagger, calibration)


def _fit_tagger(examples: DataFrame, max_passages: int, penalty: float) -> SpanTagger:
    # Materialize so that each task needs only one Python worker at a time.
    annotated = materialize(
        examples.select("text", F.coalesce("spans", F.array()).alias("spans")),
        "toxic-spans",
    )
    schema = "keys array<bigint>, labels array<boolean>"
    has_toxic_word = F.array_contains("labels", True)
    toxic = map_batches(
        annotated.where(F.size("spans") > 0),
        _extract_passages_batch,
        annotated.columns,
        schema,
    ).where(has_toxic_word)
    non_toxic = map_batches(
        annotated, _extract_passages_batch, annotated.columns, schema
    ).where(~has_toxic_word)
    passages = pa.concat_batches(
        [collect_sample(df, max_passages // 2) for df in (toxic, non_toxic)]
    )
    return _fit_tagger_from_passages(*passages.columns, penalty)


def _fit_tagger_from_passages(
    keys: pa.ListArray, labels: pa.ListArray, penalty: float
) -> SpanTagger:
    """Fit the CRF, learning weights only for the bias and for features seen on at least one toxic word."""
    bounds = lengths_to_bounds(labels.value_lengths().to_numpy())
    keys = to_matrix(keys, _N_FEATURES)
    is_toxic = to_matrix(labels, 1).ravel()
    feature_index = pd.Index(np.union1d(keys[is_toxic], [0]))
    features = LinearFeatures.indicators(
        feature_index.get_indexer(keys.ravel()).reshape(keys.shape), len(feature_index)
    )
    weights, transitions = fit_crf(features, is_toxic.astype(int), bounds, penalty)
    return SpanTagger(feature_index, np.append(weights, 0.0), transitions)


def _extract_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the keys of each feature type and each word's index into them. The bias term has key 0."""
    forms = hash_word_forms(words)
    for keys in forms:
        yield keys, words.ids
    positions = np.arange(len(words))
    word_keys = np.append(forms[0], 0)
    for offset, boundaries in ((-1, words.bounds[:-1]), (1, words.bounds[1:] - 1)):
        # Neighbours beyond a text boundary map to the padding entry at the end of ``word_keys``.
        yield word_keys + offset, np.where(
            positions == boundaries[words.owners], -1, np.roll(words.ids, -offset)
        )
    yield np.zeros(1, np.int64), np.zeros_like(positions)


def _extract_passages_batch(texts: pa.Array, spans: pa.Array) -> dict:
    words = Words(texts, ALPHANUMERIC, lower=True)
    text_starts = words.characters_before(words.byte_bounds)
    text_indices = bounds_to_group_ids(
        lengths_to_bounds(spans.value_lengths().to_numpy())
    )
    starts, ends = (
        np.sort(
            np.minimum(
                text_starts[text_indices] + offsets.to_numpy(),
                text_starts[text_indices + 1],
            )
        )
        for offsets in spans.flatten().flatten()
    )
    # A word overlaps a span if more spans start before its end than end at or before its start.
    n_started = np.searchsorted(starts, words.characters_before(words.ends))
    n_ended = np.searchsorted(ends, words.characters_before(words.starts), side="right")
    keys = np.column_stack(
        [keys[indices] for keys, indices in _extract_features(words)]
    )
    bounds = split_groups(words.bounds, _PASSAGE_WORDS)
    return {
        "keys": to_list_array(bounds * _N_FEATURES, keys.ravel()),
        "labels": to_list_array(bounds, n_started > n_ended),
    }


def _pool_probabilities(probabilities: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Pool word probabilities per text into their maximum and their log-scaled sum and density of squares.

    Squaring downweights the many low-probability words. Density has the smallest scale, so text length dilutes
    toxicity only as far as the training labels support it.
    """
    sum_of_squares = reduce_groups(probabilities**2, bounds)
    density = np.log1p(
        1_000 * sum_of_squares / np.maximum(np.diff(bounds), 1)
    ) / np.log1p(1_000)
    return np.column_stack(
        [
            reduce_groups(probabilities, bounds, np.maximum),
            np.log1p(sum_of_squares),
            density,
        ]
    )

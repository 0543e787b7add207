"""A document quality classifier trained by co-training (Blum and Mitchell, 1998).

One logistic regression uses text features and another uses page metadata (``quality_views``). Both are first fitted on
the labelled documents. In each exchange, each view scores every unlabelled document and passes its most confident
predictions to the other as pseudo-labels. A held-out set of labelled documents is used to calibrate each view and to
fit the weights that combine the two into one score.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import (
    with_batch_columns,
    create_local_dataframe,
    to_list_array,
)
from airshed.llm.examples import sample_examples, collect_sample
from airshed.llm.learning import Logistic, to_matrix, sigmoid
from airshed.llm.quality_views import VIEW_DIMS, view_inputs, extract_views
from airshed.operators.joins import broadcast_if_small
from airshed.workspace import materialize

VIEWS = tuple(VIEW_DIMS)

_CALIBRATION_FRACTION = 0.25
_EXAMPLE_COLUMNS = ["label", *(f"{view}_view" for view in VIEWS)]


@dataclass(frozen=True)
class CalibratedView:
    """A single-view classifier with Platt scaling for probability calibration."""

    classifier: Logistic
    scaling: Logistic

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log odds that each document is high quality."""
        return self.scaling.log_odds(self.classifier.log_odds(features)[:, None])


@dataclass(frozen=True)
class QualityModel:
    """An ensemble of the two calibrated views. ``n_taught`` is the number of pseudo-labels each view received."""

    views: dict[str, CalibratedView]
    combination: Logistic
    n_taught: dict[str, int]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add or replace the columns ``text_score``, ``page_score``, the combined ``score`` and ``kept``.

        Scores are probabilities of high quality, and ``kept`` is true when ``score >= threshold``. Text is never
        truncated, and null text is treated as empty. A null ``source`` or ``lang`` is its own category, and a null
        ``n_chars`` is computed from the text. All rows are returned, including duplicates; empty input gives empty
        output.
        """
        scored_df = with_batch_columns(
            docs,
            self._score_batch,
            view_inputs(),
            "text_score double, page_score double, score double",
        )
        return scored_df.withColumn("kept", F.col("score") >= threshold)

    def _score_batch(self, *inputs: pa.Array) -> dict:
        log_odds = _log_odds(self.views, extract_views(*inputs))
        scores = {
            f"{view}_score": sigmoid(column)
            for view, column in zip(VIEWS, log_odds.T, strict=True)
        }
        return scores | {"score": sigmoid(self.combination.log_odds(log_odds))}


def fit_quality_model(
    labelled_df: DataFrame,
    unlabelled_df: DataFrame,
    max_labelled: int = 20_000,
    n_exchanges: int = 3,
    labels_per_exchange: int = 1_000,
    min_confidence: float = 0.9,
) -> QualityModel:
    """Co-train a quality model on documents (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``).

    Uses at most ``max_labelled`` rows of ``labelled_df`` whose ``quality`` is 0 or 1. Every exchange scores the full
    unlabelled pool. Each view contributes at most ``labels_per_exchange`` pseudo-labels that meet ``min_confidence``,
    with class quotas that follow the true label distribution. With a single class or no labels, the model cannot
    discriminate, and all documents score near that class or 0.5, respectively.
    """
    labelled_df = labelled_df.filter(F.col("quality").isin(0, 1)).withColumn(
        "label", F.col("quality").cast("int")
    )
    sample_df = sample_examples(
        labelled_df.select("doc_id", "text", "lang", "source", "n_chars", "label"),
        max_labelled,
    )
    examples = collect_sample(
        _with_views(sample_df).select(_EXAMPLE_COLUMNS), max_labelled
    )
    n_calibration = int(_CALIBRATION_FRACTION * len(examples))
    calibration = examples[:n_calibration]
    training = examples[n_calibration:]
    positive_rate = pc.mean(examples["label"]).as_py() or 0.0
    quotas = {
        1: round(positive_rate * labels_per_exchange),
        0: round((1 - positive_rate) * labels_per_exchange),
    }

    pool_df = _with_views(unlabelled_df).select(
        F.xxhash64("doc_id", "text").alias("key"), "text_view", "page_view"
    )
    pool_df = materialize(pool_df, "unlabelled-views")
    pseudo_labelled = {view: [] for view in VIEWS}
    views = {view: _fit_view(view, [training], calibration) for view in VIEWS}
    for _ in range(n_exchanges):
        selected = _select_most_confident(pool_df, views, quotas, min_confidence)
        if not len(selected):
            break
        for view in VIEWS:
            pseudo_labelled[view].append(
                selected.filter(pc.not_equal(selected["teacher"], view))
            )
            views[view] = _fit_view(
                view, [training, *pseudo_labelled[view]], calibration
            )
        selected_keys = create_local_dataframe(
            pool_df.sparkSession, zip(selected["key"].to_pylist()), "key bigint"
        )
        pool_df = pool_df.join(
            broadcast_if_small(selected_keys, len(selected)), "key", "left_anti"
        )

    log_odds = _log_odds(
        views, {view: _feature_matrix(calibration, view) for view in VIEWS}
    )
    combination = Logistic.fit(log_odds, calibration["label"].to_numpy())
    return QualityModel(
        views,
        combination,
        {view: sum(map(len, pseudo_labelled[view])) for view in VIEWS},
    )


def _with_views(docs: DataFrame) -> DataFrame:
    return with_batch_columns(
        docs,
        _extract_views_batch,
        view_inputs(),
        "text_view array<float>, page_view array<float>",
    )


def _extract_views_batch(*inputs: pa.Array) -> dict:
    row_offsets = np.arange(len(inputs[0]) + 1)
    return {
        f"{view}_view": to_list_array(row_offsets * VIEW_DIMS[view], values.ravel())
        for view, values in extract_views(*inputs).items()
    }


def _feature_matrix(examples: pa.RecordBatch, view: str) -> np.ndarray:
    return to_matrix(examples[f"{view}_view"], VIEW_DIMS[view])


def _log_odds(
    views: dict[str, CalibratedView], features: dict[str, np.ndarray]
) -> np.ndarray:
    return np.column_stack([views[view].log_odds(features[view]) for view in VIEWS])


def _fit_view(
    view: str, training_batches: list[pa.RecordBatch], calibration: pa.RecordBatch
) -> CalibratedView:
    features = np.vstack(
        [_feature_matrix(batch, view) for batch in training_batches], dtype=float
    )
    classifier = Logistic.fit(
        features,
        np.concatenate([batch["label"].to_numpy() for batch in training_batches]),
    )
    raw_log_odds = classifier.log_odds(_feature_matrix(calibration, view))[:, None]
    return CalibratedView(
        classifier, Logistic.fit(raw_log_odds, calibration["label"].to_numpy())
    )


def _select_most_confident(
    pool_df: DataFrame,
    views: dict[str, CalibratedView],
    quotas: dict[int, int],
    min_confidence: float,
) -> pa.RecordBatch:
    """Select the highest-confidence documents in the whole pool for each ``teacher`` view and ``label``."""

    def predict_batch(*vectors: pa.Array) -> dict:
        features = {
            view: to_matrix(column, VIEW_DIMS[view])
            for view, column in zip(VIEWS, vectors, strict=True)
        }
        return dict(zip(VIEWS, _log_odds(views, features).T, strict=True))

    predictions = with_batch_columns(
        pool_df, predict_batch, ["text_view", "page_view"], "text double, page double"
    )
    predictions = materialize(predictions.select("key", *VIEWS), "view-opinions")
    top_k_dfs = (
        predictions.select(
            "key",
            F.lit(view).alias("teacher"),
            F.lit(label).alias("label"),
            label_log_odds.alias("sureness"),
        )
        .filter(F.col("sureness") >= np.log(min_confidence / (1 - min_confidence)))
        .orderBy(F.desc("sureness"), "key")
        .limit(quotas[label])
        for view in VIEWS
        for label, label_log_odds in ((0, -F.col(view)), (1, F.col(view)))
    )
    max_selected = len(VIEWS) * sum(quotas.values())
    selected_df = pool_df.join(
        broadcast_if_small(reduce(DataFrame.union, top_k_dfs), max_selected), "key"
    )
    return collect_sample(
        selected_df.dropDuplicates(["key", "teacher"]).select(
            "key", "teacher", *_EXAMPLE_COLUMNS
        ),
        max_selected,
    )

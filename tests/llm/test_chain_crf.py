"""Tests for the linear-chain CRF against brute-force enumeration of all label sequences."""

from itertools import pairwise, product

import numpy as np
import pytest

from airshed.llm.chain_crf import (
    UNLABELLED,
    LinearFeatures,
    fit_crf,
    compute_marginals,
    viterbi,
)
from airshed.llm.words import lengths_to_bounds


def score_all_label_sequences(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    paths = np.array(list(product((0, 1), repeat=len(emissions))), int)[:, ::-1]
    return paths, paths @ emissions + transitions[paths[:, :-1], paths[:, 1:]].sum(
        axis=1
    )


@pytest.mark.parametrize("seed", range(25))
def test_marginals_and_viterbi_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    bounds = lengths_to_bounds(rng.integers(0, 8, 9))
    # Integer scores produce many ties, which are broken in favour of the first enumerated path.
    emissions, transitions = (
        rng.integers(-3, 4, shape).astype(float) for shape in (bounds[-1], (2, 2))
    )
    marginals = compute_marginals(emissions, transitions, bounds)
    labels = viterbi(emissions, transitions, bounds)
    for start, end in pairwise(bounds):
        paths, scores = score_all_label_sequences(emissions[start:end], transitions)
        assert marginals[start:end] == pytest.approx(
            np.exp(scores) @ paths / np.exp(scores).sum()
        )
        assert labels[start:end].tolist() == paths[scores.argmax()].tolist()


def test_marginals_are_numerically_stable_on_long_chain_with_large_emissions():
    emissions = np.tile([800.0, -800.0, 0.0], 100_000)
    marginals = compute_marginals(
        emissions, np.zeros((2, 2)), lengths_to_bounds([len(emissions)])
    )
    assert np.allclose(marginals.reshape(-1, 3), [1, 0, 0.5])


@pytest.mark.parametrize("hidden_share", [0, 0.4])
def test_fit_crf_minimizes_brute_force_loss(hidden_share):
    rng = np.random.default_rng(1)
    bounds = lengths_to_bounds([5] * 30)
    features = rng.normal(size=(bounds[-1], 2))
    labels = (features[:, 0] + rng.normal(size=bounds[-1]) > 0).astype(int)
    labels[rng.random(bounds[-1]) < hidden_share] = UNLABELLED

    def loss(parameters: np.ndarray) -> float:
        total = parameters @ parameters / 2
        for start, end in pairwise(bounds):
            paths, scores = score_all_label_sequences(
                features[start:end] @ parameters[:2], parameters[2:].reshape(2, 2)
            )
            matches_labels = (
                (paths == labels[start:end]) | (labels[start:end] == UNLABELLED)
            ).all(axis=1)
            total -= np.log(np.exp(scores[matches_labels]).sum() / np.exp(scores).sum())
        return total

    fitted_params = np.concatenate(
        fit_crf(LinearFeatures.dense(features), labels, bounds, penalty=1.0), axis=None
    )
    assert all(
        loss(fitted_params) < loss(fitted_params + delta)
        for delta in np.vstack([np.eye(6), -np.eye(6)]) / 8
    )

"""Inference and training for binary linear-chain conditional random fields (Lafferty et al., 2001).

The score of a label sequence is the sum of ``emissions`` at positions labelled 1, plus ``transitions[i, j]`` wherever
label ``j`` follows label ``i``. Sequences in a batch are concatenated and delimited by ``offsets``. Message passing
uses a parallel prefix scan over the whole batch, so one sequence of a million positions takes no more array operations
than many short ones.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

from airshed.llm.learning import dot, minimise, sigmoid

UNLABELLED = -1

# An emission score large enough to dominate any weight, clamping a position to its observed label.
_CLAMP_SCORE = 1e3


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute the marginal probability of label 1 at each position using the forward-backward algorithm."""
    forward, backward = _forward_backward(
        emissions, transitions, *_boundary_masks(offsets)
    )
    return sigmoid(forward + backward - emissions)


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring labels for each sequence. Ties resolve to label 0, from the last position backwards."""
    is_first, is_last = _boundary_masks(offsets)
    margin = _forward_messages(emissions, transitions, is_first, np.maximum)
    backpointer_0, backpointer_1 = (
        margin + transitions[1, next_label] > transitions[0, next_label]
        for next_label in (0, 1)
    )
    # A backpointer either fixes a label or copies the next one, possibly inverted. Each label is therefore the parity
    # of the flips from its position up to the next fixed label.
    fixed_positions = np.flatnonzero(is_last | (backpointer_0 == backpointer_1))
    flips = np.where(is_last, margin > 0, backpointer_0)
    parity = np.append(np.logical_xor.accumulate(flips[::-1])[::-1], False)
    return parity[:-1] ^ np.repeat(
        parity[fixed_positions + 1], np.diff(fixed_positions, prepend=-1)
    )


@dataclass(frozen=True)
class LinearFeatures:
    """A feature matrix of shape (positions, ``n_weights``), represented by its left and right vector products."""

    n_weights: int
    evidence: Callable[[np.ndarray], np.ndarray]
    totals: Callable[[np.ndarray], np.ndarray]

    @classmethod
    def dense(cls, values: np.ndarray) -> "LinearFeatures":
        """Build from a dense matrix with one row per position."""
        return cls(values.shape[1], partial(dot, values), partial(dot, values.T))

    @classmethod
    def indicators(cls, feature_ids: np.ndarray, n_weights: int) -> "LinearFeatures":
        """Build from one row of active feature IDs per position, where -1 means no feature."""
        positions = np.nonzero(feature_ids >= 0)[0]
        active_ids = feature_ids[feature_ids >= 0]
        return cls(
            n_weights,
            lambda weights: np.bincount(
                positions, weights[active_ids], len(feature_ids)
            ),
            lambda position_weights: np.bincount(
                active_ids, position_weights[positions], n_weights
            ),
        )


def fit_crf(
    features: LinearFeatures, labels: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the feature weights and transitions to ``labels`` by maximum likelihood with an L2 ``penalty``.

    ``UNLABELLED`` positions are marginalized out (Tsuboi et al., 2008).
    """
    is_first, is_last = _boundary_masks(offsets)
    clamp_scores = np.select([labels == 1, labels == 0], [_CLAMP_SCORE, -_CLAMP_SCORE])
    is_positive = (labels == 1).astype(float)
    successors = np.flatnonzero(~is_first)
    observed_counts = np.bincount(
        2 * (labels[successors - 1] == 1) + (labels[successors] == 1), minlength=4
    )
    is_fully_labelled = UNLABELLED not in labels

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = features.evidence(parameters[:-4])
        transitions = parameters[-4:].reshape(2, 2)
        log_partition, marginals, expected_counts = _compute_expectations(
            emissions, transitions, is_first, is_last
        )
        if is_fully_labelled:
            gold_score = dot(emissions, is_positive) + parameters[-4:] @ observed_counts
            gold_marginals = is_positive
            gold_counts = observed_counts
        else:
            gold_score, gold_marginals, gold_counts = _compute_expectations(
                emissions + clamp_scores, transitions, is_first, is_last
            )
            gold_score -= _CLAMP_SCORE * is_positive.sum()
        gradient = (
            np.concatenate(
                [
                    features.totals(marginals - gold_marginals),
                    expected_counts - gold_counts,
                ]
            )
            + penalty * parameters
        )
        return (
            log_partition - gold_score + penalty / 2 * dot(parameters, parameters),
            gradient,
        )

    fitted = minimise(objective, features.n_weights + 4, tolerance=1e-4)
    return fitted[:-4], fitted[-4:].reshape(2, 2)


def _compute_expectations(
    emissions: np.ndarray,
    transitions: np.ndarray,
    is_first: np.ndarray,
    is_last: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, the marginals, and the expected counts of the four transitions."""
    forward, backward = _forward_backward(emissions, transitions, is_first, is_last)
    marginals = sigmoid(forward + backward - emissions)
    prev_forward = forward[~is_last]
    log_partition = (
        _log_add_exp(transitions[0, 0], prev_forward + transitions[1, 0]).sum()
        + _log_add_exp(0, forward[is_last]).sum()
    )
    next_marginals = np.stack([1 - marginals[~is_first], marginals[~is_first]])
    counts_from_one = (
        next_marginals
        * sigmoid(prev_forward + (transitions[1] - transitions[0])[:, None])
    ).sum(axis=1)
    return (
        log_partition,
        marginals,
        np.concatenate([next_marginals.sum(axis=1) - counts_from_one, counts_from_one]),
    )


def _boundary_masks(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for the first and last position of each sequence."""
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[offsets] = True
    return is_boundary[:-1], is_boundary[1:]


def _forward_backward(
    emissions: np.ndarray,
    transitions: np.ndarray,
    is_first: np.ndarray,
    is_last: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    backward = _forward_messages(
        emissions[::-1], transitions.T, is_last[::-1], _log_add_exp
    )[::-1]
    return _forward_messages(emissions, transitions, is_first, _log_add_exp), backward


def _forward_messages(
    emissions: np.ndarray,
    transitions: np.ndarray,
    is_first: np.ndarray,
    combine: Callable,
) -> np.ndarray:
    """Return the score margin of label 1 over label 0 at each position, given the sequence up to and including it."""
    potentials = transitions[:, :, None] * ~is_first
    potentials[:, 1] += emissions
    return _scan(potentials, combine)


def _scan(potentials: np.ndarray, combine: Callable) -> np.ndarray:
    """Run a prefix scan: merge adjacent potentials, recurse on the half-length sequence, then fill in the rest."""
    length = potentials.shape[2]
    margin = np.empty(length)
    margin[:1] = potentials[0, 1, :1] - potentials[0, 0, :1]
    if length > 1:
        left = potentials[..., :-1:2]
        right = potentials[..., 1::2]
        remaining = potentials[..., 2::2]
        merged = combine(left[:, :1] + right[:1], left[:, 1:] + right[1:])
        margin[1::2] = _scan(merged - merged[0, 0], combine)
        scores = combine(remaining[0], margin[1:-1:2] + remaining[1])
        margin[2::2] = scores[1] - scores[0]
    return margin


def _log_add_exp(a: np.ndarray | float, b: np.ndarray) -> np.ndarray:
    return np.maximum(a, b) + np.log1p(np.exp(-np.abs(a - b)))

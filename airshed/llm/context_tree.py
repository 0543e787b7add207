"""Task-local data structures for building and scoring a distributed suffix tree.

A context is the sequence of token ids preceding a position, most recent first. ``END_TOKEN_ID`` marks the start of the
text and terminates the context. The few contexts that are too frequent for a single task form the *trunk*. Each subtree
below the trunk is a *branch*, which can be built and traversed independently. A *window* holds the tokens at a set of
positions, followed by the tokens at lag 1, lag 2, and so on. A *key* packs a node id and a token id into one integer.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from airshed.llm.key_counts import lookup_counts
from airshed.llm.token_blocks import END_TOKEN_ID, Frequencies
from airshed.llm.words import expand_ranges

ROOT = 0

Window = Sequence[np.ndarray]
Steps = Iterable[Sequence[np.ndarray]]


@dataclass(frozen=True)
class TreeParams:
    """Pruning and smoothing parameters for the context tree. All logarithms are natural."""

    max_depth: int
    min_count: int
    min_divergence: float
    discount: float

    def smoothed(
        self,
        n: np.ndarray,
        totals: np.ndarray,
        types: np.ndarray,
        parent_scores: np.ndarray,
    ) -> np.ndarray:
        """Return the log probability of a token seen ``n`` times after a context, interpolated with the parent's."""
        scores = np.log(self.discount * types / totals) + parent_scores
        seen = np.flatnonzero(n > 0)
        scores[seen] = np.log(
            (n[seen] - self.discount) / totals[seen] + np.exp(scores[seen])
        )
        return scores

    def gain(
        self,
        n: np.ndarray,
        totals: np.ndarray,
        types: np.ndarray,
        parent_n: np.ndarray,
        parent_totals: np.ndarray,
    ) -> np.ndarray:
        """Return the log-likelihood ratio of an occurrence under its context versus the parent context.

        A context's divergence is its mean gain. Both estimates are leave-one-out; otherwise any context could pass the
        divergence test by memorising rare words.
        """
        p_parent = np.maximum(parent_n - 1, self.discount) / (parent_totals - 1)
        p_node = (
            np.maximum(n - 1 - self.discount, 0)
            + self.discount * (types - (n == 1)) * p_parent
        ) / (totals - 1)
        return np.log(p_node / p_parent)

    def testable(self, totals: np.ndarray, types: np.ndarray) -> np.ndarray:
        """Return whether each context, or any extension of it, could pass the divergence test."""
        # If no next token repeats, the divergence is exactly log(discount) for this context and all its extensions.
        return (totals >= self.min_count) & (
            (types < totals) | (self.min_divergence <= math.log(self.discount))
        )

    def passes(
        self, gains: np.ndarray, totals: np.ndarray, types: np.ndarray
    ) -> np.ndarray:
        """Return whether each context passes the divergence test, given its summed ``gains``."""
        return self.testable(totals, types) & (gains >= self.min_divergence * totals)


class Level(NamedTuple):
    """The contexts at one depth of a set of branches, stored as sorted keys.

    ``edges`` pack a parent id and a preceding token; parent ids enumerate the trunk first, then the previous level.
    ``pairs`` pack an index into ``edges`` and a next token, and ``counts`` holds the frequency of each pair.
    """

    edges: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray


class Trunk:
    """The top of the tree: the root plus the contexts in ``paths``, which must include their parents.

    A node id is an index into ``self.paths``. For each node, ``totals`` is the number of next tokens, ``types`` is the
    number of distinct next tokens, and ``retained`` is whether it survives pruning.
    """

    def __init__(
        self,
        paths: Iterable[tuple[int, ...]],
        frequencies: Frequencies,
        params: TreeParams,
    ):
        self.paths = [(), *sorted(paths)]
        self.frequencies = frequencies
        self.rules = params
        self.bits = frequencies.unknown.bit_length()
        node_ids = {path: node for node, path in enumerate(self.paths)}
        self.parents = np.array([node_ids[path[:-1]] for path in self.paths])
        self.depths = np.array([len(path) for path in self.paths])
        self.totals, self.types = (np.zeros(len(self), np.int64) for _ in range(2))
        self.totals[ROOT], self.types[ROOT] = frequencies.n_tokens, frequencies.n_types
        self.retained = np.ones(len(self), bool)
        self._open = np.array(
            [
                len(path) < params.max_depth and END_TOKEN_ID not in path
                for path in self.paths
            ]
        )
        self._edges = pd.Index(
            [-1, *(self.key(node_ids[path[:-1]], path[-1]) for path in self.paths[1:])]
        )
        # Frequent tokens have low ids, so comparing against the maximum id per depth filters out most positions.
        self._highest = np.full(params.max_depth + 1, -1)
        np.maximum.at(
            self._highest,
            self.depths,
            [path[-1] if path else -1 for path in self.paths],
        )

    def __len__(self) -> int:
        return len(self.paths)

    def key(self, nodes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Pack each (node, token) pair into an integer key."""
        return nodes << self.bits | tokens

    def split(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unpack ``keys`` into node ids and token ids."""
        return keys >> self.bits, keys & (1 << self.bits) - 1

    def retain_only(self, nodes: Iterable[int]) -> None:
        """Retain the given nodes and their ancestors (suffixes), and mark the rest as pruned."""
        self.retained = np.isin(np.arange(len(self)), [ROOT, *nodes])
        for _ in range(self.rules.max_depth):
            self.retained[self.parents[self.retained]] = True

    def walk(self, window: Window) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth from 1, yield the positions whose context is still in the trunk and their node ids."""
        positions, nodes = None, ROOT
        for depth in range(1, self.depths.max() + 1):
            prev_tokens = (
                window[depth] if positions is None else window[depth][positions]
            )
            candidates = np.flatnonzero(prev_tokens <= self._highest[depth])
            positions, nodes = (
                (candidates, ROOT)
                if positions is None
                else (positions[candidates], nodes[candidates])
            )
            nodes = self._edges.get_indexer(self.key(nodes, prev_tokens[candidates]))
            positions = positions[nodes >= 0]
            nodes = nodes[nodes >= 0]
            yield positions, nodes

    def exits(self, window: Window) -> np.ndarray:
        """Return the deepest matching trunk node for each position."""
        exit_nodes = np.full(len(window[0]), ROOT)
        for positions, nodes in self.walk(window):
            exit_nodes[positions] = nodes
        return exit_nodes

    def branches(self, window: Window, steps: Steps) -> tuple[np.ndarray, np.ndarray]:
        """Return the edge at which each position leaves the trunk, and a mask of the edges that can start a branch."""
        unknown = self.frequencies.unknown
        extendable = self._open & self.retained
        prev_tokens = [*window[1:], np.broadcast_to(unknown, len(window[0]))]
        edges = prev_tokens[0].copy()
        for depth, (positions, nodes, *_) in enumerate(steps, 1):
            tokens = prev_tokens[depth][positions]
            edges[positions] = np.where(
                extendable[nodes] & (tokens != unknown),
                self.key(nodes, tokens),
                unknown,
            )
        return edges, edges != unknown

    def pairs(self, ids: np.ndarray) -> np.ndarray:
        """Return a block's (node, next token) keys in traversal order."""
        steps = self.walk(build_context_window(ids, self.rules.max_depth))
        return np.concatenate(
            [ids[:0], *(self.key(nodes, ids[positions]) for positions, nodes in steps)]
        )

    def counted_walk(self, window: Window, counts: np.ndarray) -> Steps:
        """Yield each step of ``walk`` with its slice of ``counts``, which is aligned with the block's ``pairs``."""
        for positions, nodes in self.walk(window):
            yield positions, nodes, counts[: len(nodes)]
            counts = counts[len(nodes) :]

    def last_counts(self, ids: np.ndarray, steps: Steps) -> np.ndarray:
        """Return each token's count at its deepest trunk node, given the ``steps`` of ``counted_walk``."""
        deepest_counts = np.zeros(len(ids))
        for positions, _, n in steps:
            deepest_counts[positions] = n
        return deepest_counts

    def gains(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum the gains per node over a block of training texts."""
        gain_sums = np.zeros(len(self))
        parent_n = self.frequencies.of(ids)
        for positions, nodes, n in self.counted_walk(
            build_context_window(ids, self.rules.max_depth), counts
        ):
            parent_totals = self.totals[self.parents[nodes]]
            gains = self.rules.gain(
                n,
                self.totals[nodes],
                self.types[nodes],
                parent_n[positions],
                parent_totals,
            )
            gain_sums += np.bincount(nodes, gains, len(self))
            parent_n[positions] = n
        return gain_sums

    def root_scores(self, ids: np.ndarray) -> np.ndarray:
        """Return the unigram log probability of each token."""
        total, types = self.totals[ROOT], self.types[ROOT]
        if not total:
            return np.zeros(len(ids))
        counts = self.frequencies.counts
        scores = self.rules.smoothed(
            counts, np.full(len(counts), total), types, -math.log(types + 1)
        )
        return Frequencies(self.frequencies.bounds, scores).of(ids)

    def last_scores(self, ids: np.ndarray, steps: Steps) -> np.ndarray:
        """Return each token's log probability at its deepest trunk node, or NaN if ``counted_walk`` never visits it."""
        scores = np.full(len(ids), np.nan)
        for depth, (positions, nodes, n) in enumerate(steps):
            parent_scores = (
                scores[positions] if depth else self.root_scores(ids[positions])
            )
            node_scores = self.rules.smoothed(
                n, self.totals[nodes], self.types[nodes], parent_scores
            )
            scores[positions] = np.where(
                self.retained[nodes], node_scores, parent_scores
            )
        return scores


def build_context_window(ids: np.ndarray, depth: int) -> Window:
    """Build the window for every position in a block, with lags from 0 to ``depth``."""
    padded = np.concatenate([np.full(depth, END_TOKEN_ID, ids.dtype), ids])
    return [padded[depth - lag : len(padded) - lag] for lag in range(depth + 1)]


def grow_branches(
    trunk: Trunk, window: Window, trunk_counts: np.ndarray
) -> Iterator[Level]:
    """Build and prune branches, yielding the retained contexts for each depth from 1.

    ``window`` must contain every position that belongs to these branches. ``trunk_counts`` holds the ``last_counts``
    of the positions that match a non-root trunk node.
    """
    params = trunk.rules
    exit_nodes = trunk.exits(window)
    exit_counts = trunk.frequencies.of(window[0])
    exit_counts[exit_nodes != ROOT] = trunk_counts
    # All later sorts are stable, so positions stay sorted by next token within each context.
    token_order = _sort_with_indices(window[0])[1]
    exit_depths = trunk.depths[exit_nodes[token_order]]
    active = nodes = parent_n = np.arange(0)
    node_totals, candidate_levels = trunk.totals, []
    for depth, prev_tokens in enumerate(window[1:]):
        entering = token_order[np.flatnonzero(exit_depths == depth)]
        active = np.append(active, entering)
        parent_n = np.append(parent_n, exit_counts[entering])
        keys, order = _sort_with_indices(
            trunk.key(np.append(nodes, exit_nodes[entering]), prev_tokens[active])
        )
        active = active[order]
        tokens = window[0][active]

        is_new_context = _run_boundary_mask(keys)
        pair_bounds = np.flatnonzero(is_new_context | _run_boundary_mask(tokens))
        first_pairs = np.flatnonzero(is_new_context[pair_bounds])
        bounds = pair_bounds[first_pairs]
        totals = np.diff(bounds)
        types = np.diff(first_pairs)
        testable = np.flatnonzero(params.testable(totals, types))
        starts = bounds[testable]
        totals = totals[testable]
        types = types[testable]
        edges, (edge_idx, pairs) = keys[starts], expand_ranges(
            first_pairs[testable], types
        )

        offsets, (parents, last_tokens) = pair_bounds[pairs], trunk.split(edges)
        n = pair_bounds[1:][pairs] - offsets
        parent_totals = node_totals[parents]
        gains = n * params.gain(
            n,
            totals[edge_idx],
            types[edge_idx],
            parent_n[order[offsets]],
            parent_totals[edge_idx],
        )
        passes = params.passes(np.bincount(edge_idx, gains, len(edges)), totals, types)
        candidate_levels.append(
            (Level(edges, trunk.key(edge_idx, tokens[offsets]), n), passes)
        )

        pairs, extendable = expand_ranges(
            offsets, n * (last_tokens != END_TOKEN_ID)[edge_idx]
        )
        active = active[extendable]
        nodes = len(trunk) + edge_idx[pairs]
        parent_n = n[pairs]
        node_totals = np.append(trunk.totals, totals)

    for (level, retained), (_, parent_retained) in pairwise(reversed(candidate_levels)):
        parents = (level.edges[retained] >> trunk.bits) - len(trunk)
        parent_retained[parents[parents >= 0]] = True
    id_map = np.arange(len(trunk))
    for level, retained in candidate_levels:
        (parents, prev_tokens), (edge_idx, tokens) = trunk.split(
            level.edges[retained]
        ), trunk.split(level.pairs)
        idx = np.cumsum(retained) - 1
        mask = retained[edge_idx]
        yield Level(
            trunk.key(id_map[parents], prev_tokens),
            trunk.key(idx[edge_idx], tokens)[mask],
            level.counts[mask],
        )
        id_map = np.concatenate([id_map[: len(trunk)], len(trunk) + idx])


def compute_branch_gains(
    trunk: Trunk, levels: Iterable[Level], window: Window, trunk_scores: np.ndarray
) -> np.ndarray:
    """Return the change in each position's log probability contributed by the branches in ``levels``.

    ``trunk_scores`` holds the ``last_scores`` of the positions that match a non-root trunk node.
    """
    nodes = trunk.exits(window)
    base_scores = trunk.root_scores(window[0])
    base_scores[nodes != ROOT] = trunk_scores
    exit_depths = trunk.depths[nodes]
    scores = base_scores.copy()
    active = np.arange(0)
    for depth, (edges, pairs, counts) in enumerate(levels):
        active = np.concatenate([active, np.flatnonzero(exit_depths == depth)])
        context = pd.Index(edges).get_indexer(
            trunk.key(nodes[active], window[depth + 1][active])
        )
        matched = np.flatnonzero(context >= 0)
        edge_idx = pairs >> trunk.bits
        active = active[matched]
        context = context[matched]
        totals = np.bincount(edge_idx, counts)
        types = np.bincount(edge_idx)
        n = lookup_counts(trunk.key(context, window[0][active]), pairs, counts)
        scores[active] = trunk.rules.smoothed(
            n, totals[context], types[context], scores[active]
        )
        nodes[active] = len(trunk) + context
    return scores - base_scores


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted ``keys`` and their original indices."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 64:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Packing the index into the low bits and sorting directly is several times faster than argsort.
    packed = (keys << bits | np.arange(len(keys))).view(np.uint64)
    packed.sort()
    order = packed.view(np.int64) & (1 << bits) - 1
    packed >>= bits
    return packed.view(np.int64), order


def _run_boundary_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(values) + 1`` that marks the boundaries of runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return is_boundary

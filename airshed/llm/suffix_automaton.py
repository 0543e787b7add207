"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1985 and 1987).

It accepts exactly the word sequences that occur inside some item, with at most two states per item word.
"""

from array import array
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from airshed.llm.lexicon import Lexicon
from airshed.llm.words import ALPHANUMERIC, Words

ROOT = 0

_NONE = -1


class SuffixAutomaton:
    """A substring index over the added sequences. Each state stores a suffix link and its longest substring's length.

    Most states have a single transition, so the first is stored in flat arrays and only the rest need a dictionary.
    """

    def __init__(self):
        self.links = array("i", [_NONE])
        self.lengths = array("i", [0])
        self._symbols = array("i", [_NONE])
        self._targets = array("i", [_NONE])
        self._no_moves: dict[int, int] = {}
        self._further = [self._no_moves]

    def add(self, sequence: list[int]) -> None:
        """Extend the automaton to accept all substrings of ``sequence``."""
        state = ROOT
        for symbol in sequence:
            state = self._extend(state, symbol)

    def substring_states(self, sequence: list[int], length: int) -> set[int]:
        """Return the states for all substrings of the given ``length`` in a previously added sequence.

        Adding another sequence invalidates the result.
        """
        state, states = ROOT, set()
        for n_read, symbol in enumerate(sequence, 1):
            state = self._move(state, symbol)
            if n_read >= length:
                while self.lengths[self.links[state]] >= length:
                    state = self.links[state]
                states.add(state)
        return states

    def longest_matches(
        self, sequence: list[int], restarts: list[bool]
    ) -> tuple[list[int], list[int]]:
        """Return the state and length of the longest match ending at each symbol.

        Matching resets wherever ``restarts`` is true. Every symbol must occur in a previously added sequence.
        """
        symbols = self._symbols
        targets = self._targets
        extra_transitions = self._further
        links, lengths = self.links, self.lengths
        states, match_lengths = [], []
        state = length = 0
        for symbol, restart in zip(sequence, restarts, strict=True):
            if restart:
                state = length = 0
            while (target := extra_transitions[state].get(symbol)) is None:
                if symbols[state] == symbol:
                    target = targets[state]
                    break
                state = links[state]
                length = lengths[state]
            state, length = target, length + 1
            states.append(state)
            match_lengths.append(length)
        return states, match_lengths

    def _extend(self, last: int, symbol: int) -> int:
        if self._move(last, symbol) != _NONE:
            return self._exact_successor(last, symbol)
        new_state = self._add_state(self.lengths[last] + 1, ROOT)
        while last != _NONE and self._move(last, symbol) == _NONE:
            self._set_move(last, symbol, new_state)
            last = self.links[last]
        if last != _NONE:
            self.links[new_state] = self._exact_successor(last, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``symbol``, cloning one if needed."""
        target = self._move(state, symbol)
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(self.lengths[state] + 1, self.links[target])
        self._symbols[clone], self._targets[clone] = (
            self._symbols[target],
            self._targets[target],
        )
        self._further[clone] = dict(self._further[target]) or self._no_moves
        self.links[target] = clone
        while state != _NONE and self._move(state, symbol) == target:
            self._set_move(state, symbol, clone)
            state = self.links[state]
        return clone

    def _add_state(self, length: int, link: int) -> int:
        self.links.append(link)
        self.lengths.append(length)
        self._symbols.append(_NONE)
        self._targets.append(_NONE)
        self._further.append(self._no_moves)
        return len(self.links) - 1

    def _move(self, state: int, symbol: int) -> int:
        return (
            self._targets[state]
            if self._symbols[state] == symbol
            else self._further[state].get(symbol, _NONE)
        )

    def _set_move(self, state: int, symbol: int, target: int) -> None:
        if self._symbols[state] in (symbol, _NONE):
            self._symbols[state], self._targets[state] = symbol, target
        elif self._further[state] is self._no_moves:
            self._further[state] = {symbol: target}
        else:
            self._further[state][symbol] = target


class ItemAutomaton:
    """A suffix automaton over all items that tracks *windows*: matches long enough to count as contamination.

    An item's window size is ``window`` words, or the ``item_coverage`` fraction of its length if that is smaller.
    """

    def __init__(
        self,
        item_ids: Sequence[str],
        texts: pa.Array,
        window: int,
        item_coverage: float,
    ):
        words = Words(texts, ALPHANUMERIC, lower=True)
        self._vocabulary = Lexicon(words.vocabulary)
        self._automaton = SuffixAutomaton()
        items = [words.ids[start:end] for start, end in pairwise(words.bounds)]
        for item in items:
            self._automaton.add(item.tolist())

        window_lengths = np.minimum(
            window, np.ceil(item_coverage * words.counts)
        ).astype(np.int64)
        state_item_pairs = (
            (state, item_index)
            for item_index, length in enumerate(window_lengths.tolist())
            for state in self._automaton.substring_states(
                items[item_index].tolist(), length
            )
        )
        states, item_indices = np.fromiter(state_item_pairs, (np.int64, 2)).T
        # (state, length) uniquely identifies a window. Number windows in key order and map each to its items.
        keys = states << 32 | window_lengths[item_indices]
        order = np.argsort(keys)
        window_keys, starts = np.unique(keys[order], return_index=True)
        self._holders = np.array(item_ids, object)[item_indices[order]]
        self._holder_bounds = np.append(starts, len(keys)).astype(np.int32)
        self._window_lengths = window_keys.astype(np.int32)
        self._longest_windows, self._shorter_windows = _build_window_links(
            window_keys >> 32, np.array(self._automaton.links)
        )

    def stream(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest item substring ending at each word."""
        symbols = self._vocabulary.places(words.vocabulary)[words.ids]
        # Matching restarts after an out-of-vocabulary word and at each text boundary.
        known_positions = np.flatnonzero(symbols >= 0)
        restarts = (
            np.diff(known_positions + words.owners[known_positions], prepend=-2) > 1
        )
        states, match_lengths = np.zeros((2, len(words)), np.int64)
        states[known_positions], match_lengths[known_positions] = (
            self._automaton.longest_matches(
                symbols[known_positions].tolist(), restarts.tolist()
            )
        )
        return states, match_lengths

    def windows_in(
        self, states: np.ndarray, match_lengths: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (last word position, length, item ids) for each window matched in the output of ``stream``."""
        longest_windows = self._longest_windows[states]
        for position in np.flatnonzero(longest_windows != _NONE).tolist():
            window = longest_windows[position]
            while window != _NONE:
                if (length := int(self._window_lengths[window])) <= match_lengths[
                    position
                ]:
                    yield position, length, self._holders[
                        self._holder_bounds[window] : self._holder_bounds[window + 1]
                    ]
                window = self._shorter_windows[window]


def _build_window_links(
    window_states: np.ndarray, links: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Follow suffix links to find each state's longest window and each window's next shorter window.

    ``window_states`` holds the state of each window. Windows must be sorted by state, then by length.
    """
    window_ids = np.arange(len(window_states), dtype=np.int32)
    window_by_state = np.full(len(links), _NONE, np.int32)
    np.maximum.at(window_by_state, window_states, window_ids)
    ancestors = np.where(
        (window_by_state != _NONE) | (links == _NONE), np.arange(len(links)), links
    )
    while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
        ancestors = next_ancestors
    longest_windows = window_by_state[ancestors]
    return longest_windows, np.where(
        np.diff(window_states, prepend=_NONE) == 0,
        window_ids - 1,
        longest_windows[links[window_states]],
    )

"""Test the suffix automaton against a brute-force substring search and check its memory usage."""

import pickle
import random
import tracemalloc

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm.suffix_automaton import ItemAutomaton
from airshed.llm.words import ALPHANUMERIC, Words
from tests.llm.corpus import random_prose


def make_automaton(items: list[str], window: int) -> ItemAutomaton:
    return ItemAutomaton(
        [str(i) for i in range(len(items))], pa.array(items, pa.string()), window, 1.0
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    items=st.lists(st.text("abc", max_size=12), max_size=6),
    text=st.text("abcd"),
    window=st.integers(1, 5),
)
def test_match_lengths_and_windows_agree_with_brute_force(items, text, window):
    """Treat each generated letter as a separate word."""
    automaton = make_automaton([" ".join(item) for item in items], window)
    states, match_lengths = automaton.stream(
        Words(pa.array([" ".join(text)]), ALPHANUMERIC)
    )
    substring_matches = [
        (last, last + 1 - first, item_index)
        for last in range(len(text))
        for first in range(last + 1)
        for item_index, item in enumerate(items)
        if text[first : last + 1] in item
    ]
    assert match_lengths.tolist() == [
        max((n for last, n, _ in substring_matches if last == i), default=0)
        for i in range(len(text))
    ]
    actual = [
        (last, n, int(i))
        for last, n, item_indices in automaton.windows_in(states, match_lengths)
        for i in item_indices
    ]
    assert sorted(actual) == sorted(
        (last, n, i)
        for last, n, i in substring_matches
        if n == min(window, len(items[i]))
    )


def test_deserialized_automaton_memory_is_under_30x_text_size():
    rng = random.Random(27)
    items = [random_prose(rng, 4) for _ in range(400)]
    serialized = pickle.dumps(make_automaton(items, 10))
    tracemalloc.start()
    try:
        automaton = pickle.loads(serialized)
        allocated_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert isinstance(automaton, ItemAutomaton) and allocated_bytes < 30 * sum(
        map(len, items)
    )

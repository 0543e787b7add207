"""Tests for lexicon lookups against a pure-Python reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm.lexicon import Lexicon

# The long words share the same length, prefix and suffix, so their signatures collide.
WORDS = st.text("aé \x00", max_size=3) | st.integers(10, 30).map(
    "beginning{}and-the-end".format
)


@settings(deadline=None, database=None, max_examples=300)
@given(
    known=st.lists(WORDS, unique=True, max_size=40), sought=st.lists(WORDS, max_size=12)
)
def test_lookup_returns_correct_indices_despite_signature_collisions(known, sought):
    indices = Lexicon(pa.array(known, pa.string())).places(
        pa.array(sought, pa.string())
    )
    assert indices.tolist() == [
        known.index(word) if word in known else -1 for word in sought
    ]

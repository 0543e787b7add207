"""Tests for varint packing of integer lists."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from airshed.llm.packing import pack, unpack
from airshed.llm.words import lengths_to_bounds


@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1))))
def test_pack_round_trips_per_row_and_in_bulk(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    packed = pack(values, lengths_to_bounds([len(row) for row in rows]))
    assert [unpack(packed[i : i + 1]).tolist() for i in range(len(rows))] == rows
    assert unpack(packed).tolist() == values.tolist()


def test_smaller_values_use_fewer_bytes():
    packed = pack(np.array([0, 127, 128, 2**14 - 1, 2**14]), np.arange(6))
    assert [len(row) for row in packed.to_pylist()] == [1, 1, 2, 2, 3]

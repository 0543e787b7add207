"""Exact lookups in a large, static vocabulary that is reused across batches."""

import numpy as np
import pyarrow as pa

from airshed.llm.words import (
    NON_BLANK,
    Words,
    lengths_to_bounds,
    lookup_indices,
    reduce_groups,
)


class Lexicon:
    """An index of distinct ``known`` strings, sorted once by hash signature so lookup cost scales with query size.

    Signatures only select candidates, which are then compared as strings, so hash collisions never affect results.
    """

    def __init__(self, known: pa.Array):
        signatures = _signatures(known)
        self._known = known
        self._order = np.argsort(signatures).astype(np.int32)
        self._signatures = signatures[self._order]

    def places(self, values: pa.Array) -> np.ndarray:
        """Return the index of each value in ``known``, or -1 if absent. ``values`` must not contain nulls."""
        if len(self._known) <= len(values):
            return lookup_indices(values, self._known)
        query_signatures = np.sort(_signatures(values))
        starts, ends = (
            np.searchsorted(self._signatures, query_signatures, side)
            for side in ("left", "right")
        )
        # Deduplicate the ranges so a repeated signature contributes its candidates only once.
        starts[1:] = np.maximum(starts[1:], ends[:-1])
        bounds = lengths_to_bounds(ends - starts)
        candidates = self._order[
            np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)
        ]
        return np.append(candidates.astype(np.int64), -1)[
            lookup_indices(values, self._known.take(candidates))
        ]


def _signatures(strings: pa.Array) -> np.ndarray:
    words = Words(strings, NON_BLANK)
    return reduce_groups(words.signatures().view(np.int64), words.bounds).astype(
        np.int32
    )

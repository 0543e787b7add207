"""Vectorized tokenization of a batch of texts into flat arrays, without creating a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_class(members: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps ``members`` to 1 and all other bytes to 0."""
    return bytes(value in members for value in range(256))


# Byte classes for the two tokenization modes. Non-ASCII characters always count as word characters.
NON_BLANK = byte_class(
    bytes(value for value in range(256) if not bytes([value]).isspace())
)
ALPHANUMERIC = byte_class(
    bytes(value for value in range(256) if value > 127 or bytes([value]).isalnum())
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """Non-null ``texts`` tokenized into maximal runs of ``word_bytes``. ``lower`` lowercases ASCII letters only.

    ``raw`` concatenates the texts, each followed by a newline, and ``byte_bounds`` holds their offsets. Word ``i`` is
    ``raw[starts[i]:ends[i]]``, and text ``t`` contains words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes, lower: bool = False):
        raw, self.byte_bounds = to_utf8_buffer(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        self.raw = raw.lower() if lower else raw
        self.data = np.frombuffer(self.raw, np.uint8)
        self.in_word = self.bytes_in(word_bytes)
        edges = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return bounds_to_group_ids(self.bounds)

    @cached_property
    def strings(self) -> pa.StringArray:
        """The words as an Arrow string array, in order."""
        return from_utf8_buffer(
            self.data[self.in_word], lengths_to_bounds(self.ends - self.starts)
        )

    @property
    def vocabulary(self) -> pa.Array:
        """The batch's distinct words."""
        return self._encoded.dictionary

    @cached_property
    def ids(self) -> np.ndarray:
        """The index of each word in ``vocabulary``."""
        return self._encoded.indices.to_numpy().astype(np.int64)

    def bytes_in(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to the given ``byte_class``."""
        return np.frombuffer(self.raw.translate(class_table), bool)

    def runs_of(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word index of each maximal run selected by ``mask`` within a single text."""
        indices = np.flatnonzero(mask)
        gapped_indices = indices + self.owners[indices]
        return (
            indices[np.diff(gapped_indices, prepend=-2) != 1],
            indices[np.diff(gapped_indices, append=-2) != 1],
        )

    def characters_before(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``raw`` to code point offsets."""
        return offsets - np.searchsorted(self._continuation_bytes, offsets)

    def character_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Convert word ranges to zero-based code point offsets ``start`` and exclusive ``end`` within their texts."""
        text_starts = self.characters_before(self.byte_bounds[self.owners[first]])
        return {
            "start": self.characters_before(self.starts[first]) - text_starts,
            "end": self.characters_before(self.ends[last]) - text_starts,
        }

    def prefixes(self, n_bytes: int) -> np.ndarray:
        """Pack the first ``n_bytes`` (at most eight) of each word into an integer."""
        return self._packed(self.starts, np.minimum(self.ends - self.starts, n_bytes))

    def suffixes(self, n_bytes: int) -> np.ndarray:
        """Pack the last ``n_bytes`` (at most eight) of each word into an integer."""
        lengths = np.minimum(self.ends - self.starts, n_bytes)
        return self._packed(self.ends - lengths, lengths)

    def signatures(self) -> np.ndarray:
        """Hash each word's length, prefix and suffix. Stable across batches; collisions are tolerable for features."""
        lengths = (self.ends - self.starts).astype(np.uint64)
        return mix64(mix64(mix64(self.prefixes(8)) + self.suffixes(8)) + lengths)

    def _packed(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.raw), "<u8", self.raw + bytes(8), strides=1)
        return uint64_view[offsets] << (64 - 8 * lengths).astype(np.uint64)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.strings.dictionary_encode()

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero((self.data & 0xC0) == 0x80)


def to_utf8_buffer(texts: pa.StringArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their boundary offsets."""
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return content[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def from_utf8_buffer(content: bytes | np.ndarray, bounds: np.ndarray) -> pa.StringArray:
    """Build a zero-copy string array from the slices of ``content`` between consecutive ``bounds``."""
    return pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(content)
    )


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return (
        pc.index_in(values, value_set=value_set)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert the ``lengths`` of consecutive groups to boundary offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element in the groups delimited by ``bounds``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten integer ranges into two arrays: the range index and the value of each element."""
    bounds = lengths_to_bounds(lengths)
    range_ids = bounds_to_group_ids(bounds)
    return range_ids, (starts - bounds[:-1])[range_ids] + np.arange(len(range_ids))


def split_groups(bounds: np.ndarray, max_length: int) -> np.ndarray:
    """Return bounds that split each group into chunks of 1 to ``max_length`` elements."""
    index_in_group = np.arange(bounds[-1]) - bounds[bounds_to_group_ids(bounds)]
    return np.append(np.flatnonzero(index_in_group % max_length == 0), bounds[-1])


def reduce_groups(
    values: np.ndarray, bounds: np.ndarray, reducer: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each group of ``values`` with ``reducer`` (sum by default). Empty groups yield 0."""
    result = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(bounds))
    result[non_empty] = reducer.reduceat(values, bounds[non_empty], dtype=result.dtype)
    return result


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to distribute unsigned 64-bit integers uniformly."""
    values = (values ^ (values >> np.uint64(32))) * _GOLDEN_RATIO
    return values ^ (values >> np.uint64(29))

"""Variable-length (varint) encoding of lists of non-negative integers as binary values.

Each integer is stored as seven bits per byte, least significant first, with the high bit set on its first byte. This
lets a whole column be packed or unpacked with vectorised operations, regardless of its row count.
"""

import numpy as np
import pyarrow as pa

from airshed.llm.words import lengths_to_bounds, from_utf8_buffer, to_utf8_buffer


def pack(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.BinaryArray:
    """Encode ``values`` as one row per pair of consecutive ``bounds``, or as a single row if ``bounds`` is omitted."""
    width = (int(values.max(initial=1)).bit_length() + 6) // 7
    values = values.astype(_dtype_for_width(width), copy=False)
    lengths = np.ones(len(values), np.uint8)
    for byte_index in range(1, width):
        lengths += values >= 128**byte_index
    offsets = lengths_to_bounds(lengths)
    buffer = np.empty(offsets[-1] + width, np.uint8)
    # Write the most significant bytes first, so writes past the end of a short value are overwritten by later values.
    for byte_index in range(width - 1, 0, -1):
        buffer[byte_index:][offsets[:-1]] = (values >> 7 * byte_index).astype(
            np.uint8
        ) & 127
    buffer[offsets[:-1]] = values.astype(np.uint8) | 128
    return from_utf8_buffer(
        buffer, offsets[[0, -1] if bounds is None else bounds]
    ).view(pa.binary())


def unpack(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode all rows into one flat integer array."""
    packed = packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    buffer = np.frombuffer(to_utf8_buffer(packed.cast(pa.binary()))[0], np.uint8)
    starts = np.flatnonzero(buffer > 127)
    lengths = np.diff(starts, append=len(buffer)).astype(np.uint8)
    width = lengths.max(initial=0)
    values = np.zeros(len(starts), _dtype_for_width(width))
    for byte_index in reversed(range(width)):
        values <<= 7
        values |= (buffer[byte_index:].take(starts, mode="clip") & 127) * (
            lengths > byte_index
        )
    return values.astype(np.int64, copy=False)


def _dtype_for_width(width: int) -> type:
    return np.int32 if width <= 4 else np.int64

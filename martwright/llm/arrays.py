"""NumPy helpers for ragged arrays, hashing and bit packing."""

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the golden-ratio increment and the two mixing multipliers.
GOLDEN, MIX_FIRST, MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so any subset of the output bits can be used as a hash."""
    values = (values ^ (values >> 30)) * MIX_FIRST
    values = (values ^ (values >> 27)) * MIX_SECOND
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_bits(values: np.ndarray, width: int) -> bytes:
    """Pack the low `width` bits of each unsigned value contiguously, least significant bit first."""
    raw_bytes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    return np.packbits(
        np.unpackbits(raw_bytes, axis=1, count=width, bitorder="little"),
        bitorder="little",
    ).tobytes()


def unpack_bits_at(packed: np.ndarray, width: int, indices: np.ndarray) -> np.ndarray:
    """Read the values at `indices` from `pack_bits` output. Requires `width` <= 56 and 8 bytes of trailing padding."""
    windows = np.ndarray(len(packed) - 7, "<u8", packed, strides=(1,))
    bit_offsets = indices * width
    return (
        windows[bit_offsets >> 3] >> (bit_offsets & 7).astype(np.uint8)
    ) & np.uint64((1 << width) - 1)

"""Golomb coding of sorted hashes, with a power of two as the divisor (Rice coding).

The deltas between `n` sorted `b`-bit hashes are roughly geometrically distributed, so this code is nearly optimal: it
takes about `b - log2(n) + 1.5` bits per hash. All remainders are stored first, followed by all unary quotients, so
that both encoding and decoding can be vectorised.
"""

import struct

import numpy as np

from martwright.llm.arrays import pack_bits, unpack_bits_at

# Value count and remainder width in bits.
_HEADER = struct.Struct("<IB")


def encode_sorted(values: np.ndarray) -> bytes:
    """Compress ascending integers from 0 to 2**56, preserving duplicates."""
    deltas = np.diff(values, prepend=0)
    width = max(int(deltas.sum() * np.log(2) / max(len(deltas), 1)).bit_length() - 1, 1)
    stop_positions = np.cumsum((deltas >> width) + 1) - 1
    quotients = np.zeros(stop_positions.max(initial=0) + 1, bool)
    quotients[stop_positions] = True
    return (
        _HEADER.pack(len(deltas), width)
        + pack_bits(deltas, width)
        + np.packbits(quotients).tobytes()
    )


def decode_sorted(encoded: bytes) -> np.ndarray:
    """Decode the integers compressed by `encode_sorted`."""
    count, width = _HEADER.unpack_from(encoded)
    body = np.frombuffer(encoded + bytes(8), np.uint8, offset=_HEADER.size)
    stop_positions = np.flatnonzero(np.unpackbits(body[-(-count * width // 8) :]))
    remainders = unpack_bits_at(body, width, np.arange(count)).astype(np.int64)
    return np.cumsum((np.diff(stop_positions, prepend=-1) - 1) << width | remainders)

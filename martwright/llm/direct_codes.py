"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Each value is split into chunks, least significant bits first. Level 0 stores the first chunk of every value, level 1
the second chunk of those that need one, and so on. Each level has a bitmap of continuation bits. A value's rank, the
number of set bits before it, is the index of its next chunk. A directory of cumulative counts reduces a rank query to
one lookup and one cache line, so any value can be read in a few steps without decoding its neighbours.

The layout is little-endian, and every section is padded to a multiple of eight bytes:

    uint32 number of levels, then per level uint32 chunk width and uint32 number of chunks
    per level: the packed chunks, then (except on the last level) the bitmap and a uint32 rank per 512-bit block
    eight zero bytes
"""

from dataclasses import dataclass

import numpy as np

from martwright.llm.arrays import lengths_to_offsets, pack_bits, unpack_bits_at

BLOCK_BITS = 512
BLOCK_WORDS = BLOCK_BITS // 64
FLAG_COST = 1 + 32 / BLOCK_BITS


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size, including bitmaps and rank directories."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    plans = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        n_chunks = np.count_nonzero(values >= 1 << low) if low else len(values)
        plans[low] = min(
            (
                n_chunks * (high - low + FLAG_COST * (high < max_bits))
                + plans[high][0],
                [high - low, *plans[high][1]],
            )
            for high in range(low + 1, max_bits + 1)
        )
    return plans[0][1]


def encode_codes(values: np.ndarray, widths: list[int] | None = None) -> bytes:
    """Encode unsigned 32-bit values. `widths` must sum to at least the bit length of the largest value."""
    values, widths = values.astype(np.uint32), widths or optimal_chunk_widths(values)
    if int(values.max(initial=0)) >> sum(widths):
        raise ValueError(f"Chunks of {widths} bits cannot hold {values.max()}.")
    header, parts = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        parts.append(pack_bits(values, width))
        if level < len(widths):
            high_bits = values >> width
            has_next = high_bits > 0
            bitmap = np.packbits(
                np.pad(has_next, (0, BLOCK_BITS - len(values) % BLOCK_BITS)),
                bitorder="little",
            )
            block_counts = (
                np.bitwise_count(bitmap.view("<u8"))
                .reshape(-1, BLOCK_WORDS)
                .sum(axis=1)
            )
            parts += [
                bitmap.tobytes(),
                lengths_to_offsets(block_counts)[:-1].astype("<u4").tobytes(),
            ]
            values = np.compress(has_next, high_bits)
    parts = [np.array(header, "<u4").tobytes(), *parts, bytes(8)]
    return b"".join(part + bytes(-len(part) % 8) for part in parts)


@dataclass(frozen=True)
class _RankBitmap:
    words: np.ndarray
    directory: np.ndarray

    def is_set(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.words.view(np.uint8)[indices >> 3] >> (indices & 7).astype(np.uint8)
            & 1
            == 1
        )

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each index."""
        blocks, bit_offsets = np.divmod(indices, BLOCK_BITS)
        mask_widths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        masked_words = self.words.reshape(-1, BLOCK_WORDS)[blocks] & ~(
            ~np.uint64(0) << mask_widths
        )
        return self.directory[blocks] + np.bitwise_count(masked_words).sum(
            axis=1, dtype=np.int64
        )


class DirectAccessCodes:
    """A zero-copy reader for encoded values. With a memory-mapped file, only the pages a lookup touches are loaded."""

    def __init__(self, buffer: np.ndarray):
        """`buffer` is a byte array that starts with the output of `encode_codes`."""
        n_levels = int(buffer[:4].view("<u4")[0])
        level_headers = buffer[4 : 4 + 8 * n_levels].view("<u4").reshape(-1, 2).tolist()
        self._count = level_headers[0][1]
        self._levels = []
        offset = 8 + 8 * n_levels
        for level, (width, count) in enumerate(level_headers, start=1):
            chunks, bitmap = buffer[offset:], None
            offset += 8 * -(-width * count // 64)
            if level < n_levels:
                n_blocks = count // BLOCK_BITS + 1
                words = np.frombuffer(buffer, "<u8", n_blocks * BLOCK_WORDS, offset)
                bitmap = _RankBitmap(
                    words, np.frombuffer(buffer, "<u4", n_blocks, offset + words.nbytes)
                )
                offset += words.nbytes + 8 * -(-n_blocks // 2)
            self._levels.append((width, chunks, bitmap))

    def __len__(self) -> int:
        return self._count

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        return self._read(np.asarray(indices, np.int64), adjacent=False)

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the values at `start:stop`. Their chunks are contiguous, so each level needs only one rank query."""
        return self._read(np.arange(start, stop), adjacent=True)

    def _read(self, indices: np.ndarray, adjacent: bool) -> np.ndarray:
        if len(indices) and not 0 <= indices.min() <= indices.max() < len(self):
            raise IndexError(f"There are only {len(self)} values.")
        values = np.zeros(len(indices), np.uint32)
        pending = np.arange(len(indices))
        shift = 0
        for width, chunks, bitmap in self._levels:
            values[pending] |= (
                unpack_bits_at(chunks, width, indices).astype(np.uint32) << shift
            )
            if bitmap:
                has_next = bitmap.is_set(indices)
                pending = np.compress(has_next, pending)
                indices = np.compress(has_next, indices)
                shift = shift + width
                indices = (
                    bitmap.rank(indices[:1]) + np.arange(len(indices))
                    if adjacent
                    else bitmap.rank(indices)
                )
        return values

"""Vectorised word tokenisation for batches of texts, avoiding per-word Python loops in tasks."""

import sys
from collections.abc import Iterable
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import regex

from martwright.llm.arrays import GOLDEN, lengths_to_offsets, mix64, ranges

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
LETTERS_PATTERN = r"\p{L}+"

_STRIDE = 1024


@cache
def _build_lowercase_table(pattern: str) -> np.ndarray:
    """Build a lookup table from each code point to its lowercase form, or to 0 if the pattern excludes it."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.zeros_like(code_points)
    for match in regex.finditer(pattern, all_chars):
        table[match.start() : match.end()] = code_points[match.start() : match.end()]
    for uppercase_match in regex.finditer(r"[\p{Lu}\p{Lt}]", all_chars):
        table[uppercase_match.start()] = ord(uppercase_match[0].lower()[0])
    return table


def _build_power_tables(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Build two small lookup tables for the first `count` powers of `base` modulo 2**64.

    Power `n` is `coarse[n // _STRIDE] * fine[n % _STRIDE]`.
    """
    table_specs = (pow(base, _STRIDE, 1 << 64), count // _STRIDE), (base, _STRIDE - 1)
    return tuple(
        np.cumprod(np.insert(np.full(size, step, np.uint64), 0, 1))
        for step, size in table_specs
    )


class Words:
    """A batch of texts tokenised into lowercase words of letters, marks and digits. A null text has no words.

    `points` holds the code points of the concatenated texts, delimited by newlines, and `text_starts` holds each text's
    offset. Word `i` spans `starts[i]:ends[i]`, and text `t` contains the words `bounds[t]:bounds[t + 1]`.
    """

    def __init__(self, texts: Iterable[str | None], pattern: str = WORD_PATTERN):
        texts = [text or "" for text in texts]
        self.points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.folded = _build_lowercase_table(pattern).take(self.points)
        word_boundaries = np.flatnonzero(np.diff(self.folded != 0)) + 1
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across batches and machines."""
        weighted = np.outer(
            *_build_power_tables(int(GOLDEN), len(self.points))
        ).ravel()[: len(self.points)]
        weighted *= self.folded
        coarse, fine = _build_power_tables(
            pow(int(GOLDEN), -1, 1 << 64), len(self.points)
        )
        inverse_powers = (
            coarse[self.starts // _STRIDE] * fine[self.starts & (_STRIDE - 1)]
        )
        return mix64(np.add.reduceat(weighted, self.starts) * inverse_powers)

    @cached_property
    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """The vocabulary id of each word, and the index of one occurrence of each distinct word."""
        encoded = pa.array(self.hashes).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        occurrence_indices = np.empty(len(encoded.dictionary), np.int64)
        occurrence_indices[word_ids] = np.arange(len(word_ids))
        return word_ids, occurrence_indices

    def spelled(self, indices: np.ndarray) -> list[str]:
        """Decode the words at the given indices to lowercase strings."""
        code_points = self.folded[
            ranges(self.starts[indices], self.ends[indices] - self.starts[indices] + 1)
        ]
        return code_points.tobytes().decode("utf-32-le").split("\0")[:-1]

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hashes, first-word indices and per-text offsets of the word n-grams within each text."""
        counts = np.maximum(self.counts - n + 1, 0)
        start_indices = ranges(self.bounds[:-1], counts)
        rolling_hashes = self.hashes.copy()
        for shift in range(1, n):
            rolling_hashes *= GOLDEN
            rolling_hashes[:-shift] += self.hashes[shift:]
        return (
            mix64(rolling_hashes[start_indices]),
            start_indices,
            lengths_to_offsets(counts),
        )

"""Match thresholds and candidate seeds for detecting benchmark items in a passage."""

import sys
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from math import ceil

import numpy as np
import regex

from martwright.llm.alignment import MATCH, local_align
from martwright.llm.arrays import GOLDEN, mix64
from martwright.llm.words import Words

# Scripts written without spaces between words.
UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]+"
)


@cache
def _unspaced_script_mask() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype=np.uint32)
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    mask = np.zeros(len(all_chars), bool)
    for match in regex.finditer(UNSPACED_SCRIPTS, all_chars):
        mask[match.start() : match.end()] = True
    return mask


class Tokens(Words):
    """Word-level tokens, with one token per character for scripts written without spaces."""

    def __init__(self, texts: Iterable[str | None]):
        super().__init__(texts)
        indices = np.flatnonzero(_unspaced_script_mask().take(self.folded))
        if len(indices):
            splits = np.union1d(
                indices[self.folded[indices - 1] != 0],
                indices[self.folded[indices + 1] != 0] + 1,
            )
            self.starts, self.ends = np.union1d(self.starts, splits), np.union1d(
                self.ends, splits
            )
            self.bounds = np.searchsorted(self.starts, self.text_starts)
            self.counts = np.diff(self.bounds)


def pair_seeds(hashes: np.ndarray, distance: int = 1) -> np.ndarray:
    """Compute a seed hash for each pair of words `distance` positions apart."""
    return mix64(hashes[:-distance] * GOLDEN + hashes[distance:])


@dataclass(frozen=True)
class ContaminationConfig:
    """Alignment thresholds for matching a benchmark item.

    An n-gram of `shared_words` words found in at least `shared_from` items, such as an instruction, is boilerplate and
    scores 0. The remaining words are item-specific. Measured in words, with a half-word penalty per edit, an alignment
    must score at least `share` of the item-specific word count and at least `least_words`. Items with fewer than
    `least_words` item-specific words must match in full. If `excerpt_words` is set, an excerpt with that many
    item-specific words is sufficient, regardless of item length.
    """

    share: float = 0.5
    least_words: int = 6
    shared_words: int = 5
    shared_from: int = 5
    excerpt_words: int | None = None


class BenchmarkItem:
    """A benchmark item, built from its word `hashes` and the start positions of its boilerplate n-grams."""

    def __init__(
        self,
        hashes: np.ndarray,
        boilerplate_starts: Iterable[int],
        sensitivity: ContaminationConfig,
    ):
        is_specific = np.ones(len(hashes), bool)
        is_specific[
            np.add.outer(
                np.fromiter(boilerplate_starts, int),
                np.arange(sensitivity.shared_words),
            )
        ] = False
        self.hashes = hashes
        self._own = is_specific if is_specific.any() else ~is_specific
        self._is_needed_whole = self._own.sum() < sensitivity.least_words
        self._earning = self._own | self._is_needed_whole
        self._worth = self._needed = int(self._earning.sum())
        if not self._is_needed_whole:
            threshold = max(sensitivity.share * self._worth, sensitivity.least_words)
            self._needed = min(threshold, sensitivity.excerpt_words or threshold)

    @property
    def reach(self) -> int:
        """The maximum number of passage words that a match can span."""
        return len(self.hashes) + int(2 * (self._worth - self._needed))

    def seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and positions of bigrams with an item-specific word. A one-word item uses its word hash."""
        if len(self.hashes) == 1:
            return self.hashes, np.zeros(1, int)
        positions = np.flatnonzero(self._own[:-1] | self._own[1:])
        return pair_seeds(self.hashes)[positions], positions

    @property
    def sure_seeds(self) -> int:
        """The minimum number of seed hits in any match, allowing one inserted word within a seed.

        After the first word, each word that completes a seed adds at most 1 to the alignment score. Any other word
        adds at most 0.5, and only after a skipped item word. The bound can be 0 for excerpts or for item-specific
        words scattered through a template, in which case one seed hit is still required.
        """
        if self._is_needed_whole:
            return len(self.seeds()[0])
        n_transitions = np.count_nonzero(self._own[1:] & ~self._own[:-1])
        return max(ceil((4 * self._needed - self._worth - n_transitions) / 3 - 1), 1)

    def copy_in(self, passage: np.ndarray) -> tuple[float, int, int] | None:
        """Return the score (0 to 1) and word span of the best match in a passage, or None if there is no match."""
        offset = passage.tobytes().find(self.hashes.tobytes())
        if offset % passage.itemsize == 0:
            return (
                1.0,
                offset // passage.itemsize,
                offset // passage.itemsize + len(self.hashes),
            )
        score, start, end = local_align(self.hashes, passage, self._earning)
        return (
            (score / (MATCH * self._worth), start, end)
            if score >= MATCH * self._needed
            else None
        )

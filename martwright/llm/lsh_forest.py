"""MinHash LSH forest (Bawa, Condie and Ganesan, 2005) with exact Jaccard verification of candidates.

Each tree labels a shingle set with a sequence of minhashes. Two sets with Jaccard similarity `s` agree on the first
`d` minhashes with probability `s ** d`, so matching on a shorter prefix increases recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from martwright.llm.arrays import (
    GOLDEN,
    lengths_to_offsets,
    distinct,
    mix64,
    ranges,
    row_sums,
)
from martwright.llm.runtime import split_by_size
from martwright.llm.words import Words

MAX_PREFIX_LENGTH = 16

# A label is a 63-bit integer: a hash of the tree index and the shortest prefix, then one digit per additional minhash.
# Sorted labels therefore form a trie, in which the sets sharing a prefix occupy a contiguous range.
DIGIT_BITS = 4

SHINGLES_PER_PASS = 1 << 15


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity threshold and candidate search parameters for the LSH forest.

    A pair with similarity exactly `threshold` is found with probability at least `recall`, and more similar pairs
    are far less likely to be missed. The prefix is shortened by up to `spare_levels` additional levels when that
    adds few candidates, that is, while at most `roomy` sets share it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 40
    recall: float = 0.9999
    spare_levels: int = 2
    roomy: int = 8

    def recall_at(self, depth: int) -> float:
        """Return the probability that two sets at the threshold share a prefix of length `depth` in some tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    @property
    def depths(self) -> range:
        """The prefix lengths in use. The last is the longest that reaches the target recall."""
        depth = MAX_PREFIX_LENGTH
        while depth and self.recall_at(depth) < self.recall:
            depth -= 1
        if not depth:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at {self.threshold}."
            )
        return range(max(depth - self.spare_levels, 1), depth + 1)

    def unmatched_bits(self, depth: int) -> int:
        """Return the number of low-order label bits ignored when matching a prefix of length `depth`."""
        return DIGIT_BITS * (self.depths[-1] - depth)

    def shingle_sets(self, texts: list[str | None]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A text with too few words is one shingle."""
        words = Words(texts)
        hashes, _, offsets = words.ngrams(self.shingle_words)
        sets = [distinct(hashes[start:end]) for start, end in pairwise(offsets)]
        for text_idx in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        ):
            word_hashes = words.hashes[
                words.bounds[text_idx] : words.bounds[text_idx + 1]
            ]
            sets[text_idx] = mix64(
                word_hashes + np.arange(len(word_hashes), dtype=np.uint64)
            ).sum(keepdims=True)
        return sets

    def labels(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a label matrix with one row per set and one column per tree. All sets must be non-empty."""
        depths = self.depths
        minhashes = _compute_minhashes(sets, self.trees * depths[-1]).reshape(
            depths[-1], self.trees, len(sets)
        )
        labels = np.arange(self.trees, dtype=np.uint64)[:, None]
        for minhash in minhashes[: depths[0]]:
            labels = mix64(labels * GOLDEN + minhash)
        for minhash in minhashes[depths[0] :]:
            labels = labels << DIGIT_BITS | mix64(minhash) >> (64 - DIGIT_BITS)
        return (labels << 1 >> 1).T.astype(np.int64, order="C")


def _compute_minhashes(sets: list[np.ndarray], num_permutations: int) -> np.ndarray:
    """Return each set's minhashes, one row per permutation. Sets are processed in chunks that fit the CPU cache."""
    multipliers = (
        mix64(np.arange(1, num_permutations + 1, dtype=np.uint64) * GOLDEN).astype(
            np.uint32
        )
        | 1
    )
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    minhashes = np.empty((num_permutations, len(sets)), np.uint64)
    for span in split_by_size(sizes, SHINGLES_PER_PASS):
        shingles = np.concatenate(sets[span]).astype(np.uint32) | 1
        starts = lengths_to_offsets(sizes[span])[:-1]
        for row, multiplier in zip(minhashes, multipliers, strict=True):
            row[span] = np.minimum.reduceat(shingles * multiplier, starts)
    return minhashes


@dataclass(frozen=True)
class LSHEntry:
    """A distinct shingle set shared by `copies` documents, with its labels and each label's unmatched bit count."""

    node: int
    copies: int
    shingles: np.ndarray
    labels: np.ndarray
    unmatched: np.ndarray


class LSHBlock:
    """An in-memory LSH forest index over a bounded number of entries, probed one entry at a time.

    Links (matching pairs) are counted and merged into components as they are found. They are never materialized,
    because a dense cluster has quadratically many.
    """

    def __init__(self, entries: list[LSHEntry], threshold: float):
        self._residents = entries
        self._threshold = threshold
        self._nodes = np.array([entry.node for entry in entries])
        self._copies = np.array([entry.copies for entry in entries])
        self._links, self._roots = np.zeros(len(entries), np.int64), self._nodes.copy()
        labels = np.concatenate([entry.labels for entry in entries])
        entry_indices = np.repeat(
            np.arange(len(entries)), [len(entry.labels) for entry in entries]
        )
        order = np.argsort(labels)
        self._tries = labels[order]
        self._leaves = entry_indices[order]
        self._sizes = np.array([len(entry.shingles) for entry in entries])
        shingles = np.concatenate([entry.shingles for entry in entries])
        self._vocabulary, shingle_ids = np.unique(shingles, return_inverse=True)
        self._numbered = np.split(shingle_ids, lengths_to_offsets(self._sizes)[1:-1])
        self._present = np.zeros(len(self._vocabulary), np.int32)

    def _candidates(self, entry: LSHEntry) -> np.ndarray:
        """Return the positions of indexed entries that share a prefix with `entry` and pass the set size filter."""
        suffix_masks = (1 << entry.unmatched) - 1
        starts = np.searchsorted(self._tries, entry.labels & ~suffix_masks)
        ends = np.searchsorted(self._tries, entry.labels | suffix_masks, side="right")
        candidates = np.flatnonzero(
            np.bincount(self._leaves[ranges(starts, ends - starts)])
        )
        sizes = self._sizes[candidates]
        entry_size = len(entry.shingles)
        return candidates[
            np.minimum(sizes, entry_size) / np.maximum(sizes, entry_size)
            >= self._threshold
        ]

    def _verified(self, entry: LSHEntry, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to `entry` meets the threshold."""
        if not len(candidates):
            return candidates
        shingle_ids = np.searchsorted(self._vocabulary, entry.shingles) % len(
            self._vocabulary
        )
        shingle_ids = shingle_ids[self._vocabulary[shingle_ids] == entry.shingles]
        self._present[shingle_ids] = 1
        hits = self._present.take(
            np.concatenate(
                [self._numbered[candidate] for candidate in candidates.tolist()]
            )
        )
        self._present[shingle_ids] = 0
        overlap = row_sums(hits, lengths_to_offsets(self._sizes[candidates]))
        return candidates[
            overlap / (self._sizes[candidates] + len(entry.shingles) - overlap)
            >= self._threshold
        ]

    def _link(self, entry: LSHEntry, candidates: np.ndarray) -> tuple[int, int]:
        """Record the entry's links. Return the number of matching documents and a node in the same component."""
        matches = self._verified(entry, candidates)
        if not len(matches):
            return 0, entry.node
        self._links[matches] += entry.copies
        roots = self._roots[matches]
        if roots.min() < roots.max():
            self._roots[np.isin(self._roots, roots)] = roots.min()
        return int(self._copies[matches].sum()), int(roots.min())

    def meet(
        self, probes: Iterator[LSHEntry], each_other: bool
    ) -> Iterator[tuple[int, int, int]]:
        """Probe the index, self-joining it first if `each_other` is set. Yield (node, link count, connected node)."""
        for idx, entry in enumerate(self._residents if each_other else ()):
            candidates = self._candidates(entry)
            self._links[idx], self._roots[idx] = self._link(
                entry, candidates[candidates < idx]
            )
        for probe in probes:
            yield probe.node, *self._link(probe, self._candidates(probe))
        yield from zip(
            self._nodes.tolist(),
            self._links.tolist(),
            self._roots.tolist(),
            strict=True,
        )

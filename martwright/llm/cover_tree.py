"""A cover tree for exact maximum inner product search (MIPS) within a score range.

Inner products do not satisfy the triangle inequality. Adding a coordinate that pads every vector to the maximum norm
maps the vectors onto a sphere without changing their inner products with a query (Bachrach et al., 2014). On the
sphere, the inner product decreases with angular distance, which is a metric. For a node with angular radius r whose
centre is at angle a from the query, all inner products therefore lie between cos(a + r) and cos(a - r), scaled by the
norms.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from io import BytesIO
from itertools import pairwise
from typing import Self

import numpy as np

from martwright.llm.arrays import distinct

# The covering radius shrinks by this factor at each level. Angles concentrate in high dimensions, so halving the
# radius would split a node into single points in one step.
LEVEL_RATIO = 1.2
LEAF_SIZE = 64

# Tolerance used to widen bounds. Exceeds the rounding error of any angle, even near 0 where arccos is ill-conditioned.
ANGLE_SLACK = 1e-5


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(float), axis=1)


def _select_exact_dtype(max_norm_product: float) -> type:
    """Return the fastest dtype exact for integers up to `2 * max_norm_product`, covering any partial sum of a score."""
    return next(
        (
            dtype
            for dtype in (np.float32, np.float64)
            if max_norm_product < 2 ** np.finfo(dtype).nmant
        ),
        np.int64,
    )


@dataclass(frozen=True, eq=False)
class QueryBatch:
    """Integer query vectors, each with an id, a label and an inclusive score range from `lowest` to `highest`."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


class TopKResults:
    """The top-k points per query, ordered by descending score, then ascending id. `verified` counts computed scores.

    Empty slots hold a sentinel: a score just below the query's range and an id that wins every tie.
    """

    def __init__(self, queries: QueryBatch, count: int):
        self.scores = np.repeat(queries.lowest[:, None] - 1, count, axis=1)
        self.ids = np.full_like(self.scores, np.iinfo(np.int64).min)
        self.verified = 0

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidates into each query's top-k results, evicting lower-ranked entries."""
        is_better = (scores > self.scores[query_indices, -1]) | (
            ids < self.ids[query_indices, -1]
        )
        changed = np.unique(query_indices[is_better])
        count = self.scores.shape[1]
        row_indices = np.concatenate(
            [query_indices[is_better], np.repeat(changed, count)]
        )
        scores = np.concatenate([scores[is_better], self.scores[changed].ravel()])
        ids = np.concatenate([ids[is_better], self.ids[changed].ravel()])
        order = np.lexsort((ids, -scores, row_indices))
        top_k = order[
            np.searchsorted(row_indices[order], changed)[:, None] + np.arange(count)
        ]
        self.scores[changed], self.ids[changed] = scores[top_k], ids[top_k]


def _cover_points(
    points: np.ndarray, members: np.ndarray, radius: float, leaf_size: int
) -> Iterator[np.ndarray]:
    """Partition a node's points into balls of the next level's radius. Each ball lists its centre first.

    The first ball reuses the node's centre, and each later centre lies outside all earlier balls. Balls smaller than
    `leaf_size` are filled with the nearest remaining points. If all points coincide, they form leaf-sized chunks.
    """
    level = np.floor(np.log(np.pi / max(radius, ANGLE_SLACK)) / np.log(LEVEL_RATIO)) + 1
    min_cosine = np.cos(np.pi / LEVEL_RATIO**level)
    total = len(members)
    while len(members):
        cosines = points[members] @ points[members[0]]
        cosines[0] = np.inf
        n_covered = np.count_nonzero(cosines >= min_cosine)
        size = max(n_covered, leaf_size) if n_covered < total else leaf_size
        nearest_first = members[np.argsort(-cosines, kind="stable")]
        yield nearest_first[:size]
        members = nearest_first[size:][::-1]


@dataclass(frozen=True, eq=False)
class CoverTree:
    """An index of integer vectors with ids and labels. Each node is a contiguous slice that starts with its centre.

    Node `i` contains the points `starts[i]:ends[i]` within angular radius `radii[i]`, and has the children
    `children[i]:children[i + 1]`. Node 0 is the root. `norm` is the radius of the sphere.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norm: float
    starts: np.ndarray
    ends: np.ndarray
    radii: np.ndarray
    children: np.ndarray

    @classmethod
    def build(
        cls,
        ids: np.ndarray,
        labels: np.ndarray,
        vectors: np.ndarray,
        leaf_size: int = LEAF_SIZE,
    ) -> Self:
        """Build the tree breadth-first. Requires at least one vector, and squared norms must be below 2**62."""
        norm = max(_norms(vectors).max(), 1.0)
        points = np.column_stack(
            [vectors / norm, np.sqrt(np.maximum(1 - (_norms(vectors) / norm) ** 2, 0))]
        )
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        radii = []
        children = [1]
        for start, end in spans:
            members = order[start:end].copy()
            radii.append(_angles((points[members] @ points[members[0]]).min()))
            if len(members) > leaf_size:
                balls = list(_cover_points(points, members, radii[-1], leaf_size))
                order[start:end] = np.concatenate(balls)
                spans += pairwise(np.cumsum([start, *map(len, balls)]))
            children.append(len(spans))
        downcast = vectors[order].astype(
            np.min_scalar_type(-int(np.abs(vectors).max()) - 1)
        )
        return cls(
            ids[order],
            labels[order],
            downcast,
            norm,
            *np.array(spans).T,
            np.array(radii),
            np.array(children)
        )

    def to_bytes(self) -> bytes:
        buffer = BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        return cls(**np.load(BytesIO(content)))

    def search(self, queries: QueryBatch, count: int, same_label: bool) -> TopKResults:
        """Return the top `count` points within each query's score range, excluding the query's own id.

        Results have the query's label if `same_label` is true, and a different label otherwise. All queries share one
        best-first traversal, ordered by upper bound. A node is pruned for a query if it is outside the score range,
        cannot improve the current results, or has no eligible label. Only leaves are scored, using exact arithmetic.
        """
        results = TopKResults(queries, count)
        norms = _norms(queries.vectors)
        vectors = queries.vectors.astype(_select_exact_dtype(norms.max() * self.norm))
        frontier = [(0.0, 0, np.arange(len(norms)), queries.highest.astype(float))]
        while frontier:
            _, node, active, max_scores = heappop(frontier)
            members = slice(self.starts[node], self.ends[node])
            active = active[max_scores >= results.scores[active, -1]]
            active = active[
                self._holds_wanted(members, queries.labels[active], same_label)
            ]
            if not len(active):
                continue
            child_nodes = np.arange(self.children[node], self.children[node + 1])
            if not len(child_nodes):
                self._verify(members, queries, vectors, active, same_label, results)
                continue
            lower, upper = self._bounds(
                child_nodes, vectors[active], norms[active] * self.norm
            )
            max_scores = np.where(
                lower <= queries.highest[active],
                np.minimum(upper, queries.highest[active]),
                -np.inf,
            )
            for child, bounds in zip(child_nodes.tolist(), max_scores, strict=True):
                heappush(frontier, (-bounds.max(), child, active, bounds))
        return results

    def _holds_wanted(
        self, members: slice, labels: np.ndarray, same_label: bool
    ) -> np.ndarray:
        """Return whether the node contains each label, or any other label if `same_label` is false.

        Queries for a rare label never fill their top-k results, so score-based pruning alone is not enough.
        """
        node_labels = distinct(self.labels[members])
        if same_label:
            return (
                node_labels.take(np.searchsorted(node_labels, labels), mode="clip")
                == labels
            )
        return (labels != node_labels[0]) | (len(node_labels) > 1)

    def _bounds(
        self, nodes: np.ndarray, vectors: np.ndarray, scales: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each node and query."""
        angles = _angles(
            self.vectors[self.starts[nodes]].astype(float)
            @ vectors.T
            / np.maximum(scales, 1)
        )
        radii = self.radii[nodes, None] + ANGLE_SLACK
        lower = np.cos(np.minimum(angles + radii, np.pi))
        upper = np.cos(np.maximum(angles - radii, 0))
        return (lower - ANGLE_SLACK) * scales, (upper + ANGLE_SLACK) * scales

    def _verify(
        self,
        leaf: slice,
        queries: QueryBatch,
        vectors: np.ndarray,
        active: np.ndarray,
        same_label: bool,
        results: TopKResults,
    ) -> None:
        scores = (
            vectors.take(active, axis=0) @ self.vectors[leaf].astype(vectors.dtype).T
        )
        results.verified += scores.size
        # The cast is safe: any limit large enough to be rounded is outside the range of scores before and after it.
        low, high = (
            limits[active, None].astype(scores.dtype)
            for limits in (results.scores[:, -1], queries.highest)
        )
        rows, points = np.divmod(
            np.flatnonzero((scores >= low) & (scores <= high)), scores.shape[1]
        )
        query_indices = active[rows]
        ids = self.ids[leaf][points]
        eligible = (
            (self.labels[leaf][points] == queries.labels[query_indices]) == same_label
        ) & (ids != queries.ids[query_indices])
        if eligible.any():
            results.offer(
                query_indices[eligible],
                scores[rows[eligible], points[eligible]].astype(np.int64),
                ids[eligible],
            )

"""Tests for cover tree search and hard negative mining, using brute-force scoring as the reference."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from martwright.llm.cover_tree import CoverTree, QueryBatch
from martwright.llm.hard_negatives import mine_hard_negatives
from tests.llm.corpus import with_conflicting_columns
from tests.support import frame, rows


def clustered(chance, n=3000, length=8):
    centres = chance.integers(-1000, 1000, (30, length))
    return centres[chance.integers(0, 30, n)] + chance.integers(-15, 15, (n, length))


VECTOR_GENERATORS = {
    "clusters": clustered,
    "noise": lambda chance: chance.integers(-128, 128, (1500, 64)),
    "ties": lambda chance: chance.integers(-1, 2, (1500, 2)),
    "all_zero": lambda chance: np.zeros((200, 3), np.int64),
    "uneven_norms": lambda chance: chance.integers(-9, 10, (900, 4))
    * 10 ** chance.integers(0, 5, (900, 1)),
    "edge_of_singles": lambda chance: 1293 + chance.integers(-2, 3, (500, 5)),
    "beyond_singles": lambda chance: 2**11 + chance.integers(-2, 3, (500, 5)),
    "beyond_doubles": lambda chance: 2**29 + chance.integers(-2, 3, (500, 5)),
}


def sample_probes(chance, ids, labels, vectors, n=60):
    """Sample `n` points as queries, with score bounds drawn from scores that occur in the data."""
    indices = chance.choice(len(ids), n)
    bounds = np.sort(
        np.take_along_axis(
            vectors[indices] @ vectors.T, chance.choice(len(ids), (n, 2)), axis=1
        )
    )
    return QueryBatch(ids[indices], labels[indices], vectors[indices], *bounds.T)


@pytest.mark.parametrize("same_label", [True, False])
@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_tree_search_matches_brute_force(shape, same_label):
    rng = np.random.default_rng(0)
    vectors = VECTOR_GENERATORS[shape](rng)
    ids = rng.permutation(len(vectors)) - 100
    labels = rng.integers(0, 4, len(vectors))
    queries = sample_probes(rng, ids, labels, vectors)
    result = CoverTree.from_bytes(
        CoverTree.build(ids, labels, vectors, 8).to_bytes()
    ).search(queries, 4, same_label)
    for n, scores in enumerate(queries.vectors @ vectors.T):
        mask = (
            (queries.lowest[n] <= scores)
            & (scores <= queries.highest[n])
            & (ids != queries.ids[n])
        )
        mask &= (labels == queries.labels[n]) == same_label
        is_hit = result.scores[n] >= queries.lowest[n]
        assert [*zip(-result.scores[n, is_hit], result.ids[n, is_hit])] == sorted(
            zip(-scores[mask], ids[mask])
        )[:4]


def test_prunes_nodes_outside_score_range():
    rng = np.random.default_rng(1)
    vectors = clustered(rng)
    ids = np.arange(len(vectors))
    labels = rng.integers(0, 4, len(vectors))
    tree = CoverTree.build(ids, labels, vectors, 8)
    queries = sample_probes(rng, ids, labels, vectors)
    single_queries = (
        QueryBatch(*(values[[n]] for values in vars(queries).values()))
        for n in range(len(queries.ids))
    )
    n_pairs = len(queries.ids) * len(ids)
    assert (
        sum(
            tree.search(query, 3, same_label=False).verified for query in single_queries
        )
        < 0.15 * n_pairs
    )
    assert tree.search(queries, 3, same_label=False).verified < 0.3 * n_pairs


@pytest.mark.parametrize(
    ("n_labels", "same_label", "share"), [(500, True, 0.03), (1, False, 0)]
)
def test_prunes_nodes_by_label_even_for_unclustered_vectors(
    n_labels, same_label, share
):
    rng = np.random.default_rng(3)
    vectors = VECTOR_GENERATORS["noise"](rng)
    ids = np.arange(len(vectors))
    queries = sample_probes(rng, ids, ids % n_labels, vectors)
    result = CoverTree.build(ids, ids % n_labels, vectors, 8).search(
        queries, 5, same_label
    )
    assert result.verified <= share * len(queries.ids) * len(ids)


def reference_triplets(records):
    for anchor, label, vector in records:
        if anchor % 10 == 0:
            ranked = sorted(
                (-int(np.dot(vector, other)), n, lbl == label)
                for n, lbl, other in records
                if n != anchor
            )
            for pos_score, positive in [
                (-sort_key, n) for sort_key, n, same_label in ranked if same_label
            ][:5]:
                negatives = [
                    (n, -sort_key)
                    for sort_key, n, same_label in ranked
                    if not same_label
                ]
                hard = [
                    (n, s)
                    for n, s in negatives
                    if 50 * pos_score <= 100 * s <= 95 * pos_score
                ]
                yield from (
                    (anchor, positive, rank, n, pos_score, s)
                    for rank, (n, s) in enumerate(hard[:3], start=1)
                )


@pytest.mark.parametrize(
    "layout", [{}, {"tree_entries": 24, "first_wave": 1}], ids=["one_wave", "waves"]
)
def test_triplets_match_brute_force_with_edge_case_rows(spark, layout):
    rng = np.random.default_rng(2)
    records = [
        (n, "abc"[n % 3], rng.integers(-4, 5, 3).tolist()) for n in range(-50, 150)
    ]
    records += [(n, "a", [3, 3, 3]) for n in range(150, 250)]
    records += [
        records[0],
        records[7],
        (250, "alone", [1, 1, 1]),
        (260, "b", [0, 0, 0]),
    ]
    records += [(270, "opposed", [1, 0, 0]), (271, "opposed", [-1, 0, 0])]
    invalid = [
        (None, "a", [9, 9, 9]),
        (300, None, [9, 9, 9]),
        (310, "a", None),
        (320, "a", []),
        (330, "a", [9, 9]),
    ]
    invalid += [(340, "b", [9, None, 9]), (350, "b", [2**31, 0, 0])]
    embeddings = frame(
        spark, "vec_id long, own_label string, vector array<long>", records + invalid
    ).coalesce(3)
    embeddings = with_conflicting_columns(embeddings).withColumn(
        "label", col("own_label")
    )
    triplets_df = mine_hard_negatives(embeddings, col("vec_id") % 10 == 0, **layout)
    assert rows(triplets_df) == sorted(reference_triplets(records))

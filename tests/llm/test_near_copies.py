"""Tests for the Jaccard similarity join, using brute-force pairwise comparison as the reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import regex

from martwright.llm import near_copies
from martwright.llm.components import connected_components
from martwright.llm.lsh_forest import LSHForestConfig
from martwright.llm.near_copies import (
    LEAST_LOAD,
    drop_near_duplicates,
    find_near_duplicates,
)
from martwright.llm.queries import near_copy_classes
from martwright.llm.words import WORD_PATTERN
from tests.llm.corpus import documents, random_words, replace_random_words
from tests.support import frame, rows


def _cluster_brute_force(texts: dict[int, str]) -> list[tuple[int, int, int, int]]:
    """Return each document's ID, cluster ID, cluster size and edge count by comparing all pairs."""
    words = {
        doc_id: regex.findall(WORD_PATTERN, text.lower())
        for doc_id, text in texts.items()
    }
    shingles = {
        doc: {tuple(seq[i : i + 5]) for i in range(max(len(seq) - 4, 1))}
        for doc, seq in words.items()
        if seq
    }
    clusters, degrees = {doc_id: {doc_id} for doc_id in texts}, Counter()
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if 5 * overlap >= 4 * (len(shingles[left]) + len(shingles[right]) - overlap):
            degrees.update([left, right])
            clusters |= dict.fromkeys(
                merged := clusters[left] | clusters[right], merged
            )
    return [
        (doc_id, min(clusters[doc_id]), len(clusters[doc_id]), degrees[doc_id])
        for doc_id in sorted(texts)
    ]


def test_prefix_depth_decreases_until_target_recall_is_met():
    depths = [
        LSHForestConfig(recall=recall).depths[-1] for recall in (0.9, 0.99, 0.9999)
    ]
    assert depths == [12, 9, 7]
    assert LSHForestConfig().recall_at(7) >= 0.9999 > LSHForestConfig().recall_at(8)
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForestConfig(trees=2).labels([])


def test_label_prefix_collision_rate_matches_recall_model():
    rng = np.random.default_rng(0)
    forest = LSHForestConfig()
    unions = rng.integers(2**63, size=(1000, 100)).astype(np.uint64)
    differences = forest.labels(list(unions[:, :90])) ^ forest.labels(
        list(unions[:, 10:])
    )
    for depth in forest.depths:
        matches = differences >> forest.unmatched_bits(depth) == 0
        assert matches.mean() == pytest.approx(0.8**depth, abs=0.02)
        assert matches.any(axis=1).all()


def test_matches_brute_force_for_dense_cluster_chain_and_shared_passage(spark):
    rng = random.Random(1)
    original, chain_words, passage, boundary = (
        random_words(rng, count) for count in (150, 400, 60, 104)
    )
    texts = [replace_random_words(rng, original, rng.randrange(4)) for _ in range(150)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 8)]
    texts += [passage + random_words(rng, 20) for _ in range(60)]
    texts += [
        boundary,
        boundary[:84],
        boundary[21:],
        ["a", "b"],
        ["A", "b!"],
        ["b", "a"],
        ["..."],
        ["..."],
    ]
    texts_by_id = dict(
        zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts), strict=True)
    )
    docs = documents(spark, texts_by_id.items())
    expected = _cluster_brute_force(texts_by_id)
    assert rows(find_near_duplicates(docs, block_load=10 * LEAST_LOAD)) == expected
    assert rows(
        drop_near_duplicates(docs, block_load=10 * LEAST_LOAD), "doc_id"
    ) == sorted({row[1:2] for row in expected})


def test_shuffle_volume_is_linear_in_dense_cluster_size(spark, monkeypatch):
    rng, size = random.Random(4), 2000
    template = random_words(rng, 150)
    texts = [[*template, f"page{i}"] for i in range(size)] + [
        replace_random_words(rng, template, 6)
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    shuffled_dfs, original = [], near_copies._arrivals
    monkeypatch.setattr(
        near_copies,
        "_arrivals",
        lambda *args: shuffled_dfs.append(original(*args)) or shuffled_dfs[0],
    )
    result = find_near_duplicates(docs, block_load=10 * LEAST_LOAD)
    assert rows(result.groupBy("class_id", "n_links").count()) == [
        (0, size - 1, size),
        (size, 0, 1),
    ]
    assert shuffled_dfs[0].count() < 1.5 * size


def test_matches_brute_force_on_shared_dataset(spark, data_dir):
    texts = dict(
        rows(
            spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet")),
            "doc_id",
            "text",
        )
    )
    expected = _cluster_brute_force(texts)
    assert any(degree for *_, degree in expected)
    assert rows(near_copy_classes(spark, str(data_dir / "sf0.001"))) == expected


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    rng = random.Random(2)
    short, other, long = (
        " ".join(random_words(rng, count)) for count in (50, 50, 200_000)
    )
    retained_rows = [
        (None, short),
        (1, None),
        (1, None),
        (2, ""),
        (3, other),
        (3, "same id, own text"),
        (5, long),
    ]
    docs = documents(
        spark,
        [
            *retained_rows,
            (0, short + " more"),
            (3, other),
            (4, other),
            (6, long + " more"),
        ],
    )
    assert rows(drop_near_duplicates(docs)) == rows(documents(spark, retained_rows))


def test_connected_components_labels_path_and_star_with_min_node_id(spark):
    path = random.Random(3).sample(range(64), 64)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (900, 900),
    ]
    expected = [(node, 0) for node in range(1, 64)] + [
        (node, 100) for node in (*range(101, 200), 500)
    ]
    assert rows(connected_components(frame(spark, "a long, b long", edges))) == expected

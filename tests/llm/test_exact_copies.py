"""Tests for exact deduplication by fingerprint exchange, using grouping by full text as the reference."""

import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.exact_copies import (
    drop_exact_duplicates,
    exchange_fingerprints,
    find_exact_duplicates,
)
from martwright.llm.golomb import decode_sorted, encode_sorted
from tests.llm.corpus import documents
from tests.support import rows

LONG_TEXT = "x" * 3_000_000
RETAINED_ROWS = [
    (None, "nobody's"),
    (2, ""),
    (4, "ABÉ"),
    (5, "abé"),
    (6, "abé "),
    (7, "twice"),
    (9, LONG_TEXT),
    (10, LONG_TEXT + "y"),
]
DUPLICATE_ROWS = [
    (None, "nobody's"),
    (None, "TWICE"),
    (1, None),
    (3, "abÉ"),
    (7, "twice"),
    (8, LONG_TEXT.upper()),
]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**56) | st.integers(0, 9)))
def test_golomb_coding_round_trips_sorted_values(values):
    assert decode_sorted(
        encode_sorted(np.array(sorted(values), np.int64))
    ).tolist() == sorted(values)


def test_golomb_encoded_size_is_near_optimal():
    values = np.sort(np.random.default_rng(0).integers(2**30, size=2**14))
    assert 8 * len(encode_sorted(values)) / len(values) < 30 - 14 + 1.7


@pytest.mark.parametrize("spare_bits", [10, -6], ids=["few_collisions", "all_collide"])
def test_duplicate_groups_are_unaffected_by_fingerprint_collisions(spark, spare_bits):
    rng = random.Random(0)
    texts = [
        rng.choice(["hot", "HOT"]) if n % 3 == 0 else f"text {rng.randrange(600)}"
        for n in range(600)
    ]
    groups = [
        [doc_id for doc_id, other in enumerate(texts) if other.lower() == text.lower()]
        for text in texts
    ]
    expected = [
        (
            n,
            group[-1],
            len(group),
            n == group[-1],
            sha256(texts[n].lower().encode()).hexdigest(),
        )
        for n, group in enumerate(groups)
    ]
    assert (
        rows(find_exact_duplicates(documents(spark, enumerate(texts)), spare_bits))
        == expected
    )


def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    docs = documents(spark, RETAINED_ROWS + DUPLICATE_ROWS)
    actual = rows(find_exact_duplicates(docs), "kept", "doc_id")
    assert actual == [(False, doc_id) for doc_id, _ in DUPLICATE_ROWS] + [
        (True, doc_id) for doc_id, _ in RETAINED_ROWS
    ]
    assert rows(drop_exact_duplicates(docs)) == rows(documents(spark, RETAINED_ROWS))


def test_text_is_marked_unique_only_in_its_source_partition(spark):
    docs = spark.range(2000, numPartitions=2).selectExpr(
        "id AS doc_id", "string(if(id < 1990, id, id - 1990)) AS text"
    )
    exchange = exchange_fingerprints(docs)
    first_half = pa.array(map(str, range(1000)))
    source_mask, other_mask = (
        next(exchange.screen([(pa.array([sender]), first_half)]))[1]
        for sender in (0, 7)
    )
    assert source_mask[:10].all() and source_mask.sum() < 20
    assert other_mask.all()


def test_relayed_exchange_matches_direct_and_caps_directories_at_fan_out(spark):
    docs = spark.range(0, 3000, 1, 20).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, id % 700, id)) AS text"
    )
    direct = exchange_fingerprints(docs)
    relayed = exchange_fingerprints(docs, fan_out=3)
    assert all(
        np.array_equal(direct.cleared(sender), relayed.cleared(sender))
        for sender in range(20)
    )
    assert len(relayed.cleared(19)) > 90
    assert len(list(Path(relayed.answers.removeprefix("file:")).glob("shelf=*"))) <= 3


def test_deduplication_is_stable_under_repartition_coalesce_and_union(spark):
    docs = spark.range(4000, numPartitions=4).selectExpr(
        "id AS doc_id", "string(id % 3990) AS text"
    )
    expected = [(doc_id,) for doc_id in range(10, 4000)]
    for deduped_df in (
        drop_exact_duplicates(docs),
        drop_exact_duplicates(docs.repartition(7)),
    ):
        assert (
            rows(deduped_df, "doc_id")
            == rows(deduped_df.coalesce(1), "doc_id")
            == expected
        )
        assert rows(deduped_df.union(deduped_df), "doc_id") == sorted(expected * 2)

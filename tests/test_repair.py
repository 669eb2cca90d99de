"""Tests for late-arrival repair, covering each decision and comparing with a sequential reference implementation."""

import random

import pyarrow as pa
import pytest

from martwright.operators import repair_replay
from martwright.operators.history import HistorySpec
from martwright.operators.repair import preview_splits, repair_history, triage_requests
from tests.support import day, frame, rows, collect_customer_periods

SPEC = HistorySpec(
    "customer_id", "customer_sk", "at", "id", tracked=("city",), overwritten=("name",)
)
VERSIONS_SCHEMA = "id long, customer_id long, at timestamp, city string, name string"
REQUESTS_SCHEMA = "late_arrival_id long, id long, customer_id long, at timestamp"
PERIODS_SCHEMA = (
    "customer_sk long, customer_id long, name string, city string, valid_from timestamp, valid_to timestamp, "
    "is_current boolean, source_id long"
)


def _tables(spark, periods, versions, requests=None):
    """Build the request, version and dimension DataFrames.

    Periods use the `collect_customer_periods` format, versions are (id, customer, day, city),
    and requests are (id, customer, day).
    """
    requests = [version[:3] for version in versions] if requests is None else requests
    return (
        frame(
            spark,
            REQUESTS_SCHEMA,
            [
                (index, id_, key, day(at))
                for index, (id_, key, at) in enumerate(requests)
            ],
        ),
        frame(
            spark,
            VERSIONS_SCHEMA,
            [(id_, key, day(at), city, "stale") for id_, key, at, city in versions],
        ),
        frame(
            spark,
            PERIODS_SCHEMA,
            [
                (sk, key, "kept", city, day(start), day(end), end is None, sk)
                for key, start, end, city, sk in periods
            ],
        ),
    )


def _run_repair(spark, periods, versions, requests=None, max_passes=10):
    requests, versions, dimension_df = _tables(spark, periods, versions, requests)
    repairs = repair_history(
        requests.selectExpr("*", "id AS customer_sk"), versions, dimension_df, SPEC
    )
    assert (
        rows(
            repairs.periods.where("name <> 'kept' OR is_current <> (valid_to IS NULL)")
        )
        == []
    )
    assert repairs.passes <= max_passes
    repaired_df = dimension_df.join(
        repairs.periods, "customer_sk", "left_anti"
    ).unionByName(repairs.periods)
    return collect_customer_periods(repaired_df), [
        decision for _, decision in rows(repairs.decisions)
    ]


@pytest.fixture(scope="module")
def one_of_each():
    """Build eight customers in city A from day 1 and city C from day 3, with one request per decision type."""
    periods = []
    for key in range(1, 9):
        periods += [(key, 1, 3, "A", key * 10), (key, 3, None, "C", key * 10 + 1)]
    versions = [
        (102, 2, 2, "B"),
        (103, 3, 0, "B"),
        (104, 4, 2, "B"),
        (105, 5, 2, "A"),
        (106, 6, 1, "B"),
        (107, 7, 2, "C"),
        (108, 8, 2, "B"),
    ]
    requests = [(101, 1, 2), (102, None, 2), *(version[:3] for version in versions[1:])]
    return periods, [*versions, (109, 4, 2, None)], requests


DECISIONS = [
    "VERSION_MISSING",
    "QUEUE_MISMATCH",
    "NO_CONTAINING_PERIOD",
    "SAME_TIME_CONFLICT",
    "NO_SCD2_CHANGE",
    "BOUNDARY_CONFLICT",
    "MERGE_WITH_NEXT",
    "SPLIT_INSERT",
]


def test_each_decision_produces_expected_periods_and_surrogate_keys(spark, one_of_each):
    history, decisions = _run_repair(spark, *one_of_each)
    assert decisions == DECISIONS
    assert history[:12] == one_of_each[0][:12]
    assert history[12:14] == [(7, 1, 2, "A", 70), (7, 2, None, "C", 71)]
    assert history[14:] == [
        (8, 1, 2, "A", 80),
        (8, 2, 3, "B", 108),
        (8, 3, None, "C", 81),
    ]


def test_triage_matches_repair_decisions(spark, one_of_each):
    triaged_df = triage_requests(*_tables(spark, *one_of_each), SPEC)
    expected_starts = [None] * 3 + [day(1)] * 5
    assert rows(
        triaged_df, "late_arrival_id", "decision", "containing.valid_from"
    ) == list(zip(range(8), DECISIONS, expected_starts, strict=True))


def test_preview_shows_both_segments(spark):
    _, versions_df, dimension_df = _tables(
        spark, [(1, 1, None, "A", 1)], [(2, 1, 2, "B"), (3, 1, 0, "B")]
    )
    assert rows(preview_splits(versions_df, dimension_df, SPEC)) == [
        (2, "EXISTING_LEFT_SIDE", 1, "A", day(1), day(2)),
        (2, "LATE_ARRIVING_STATE", 1, "B", day(2), None),
    ]


def test_repair_result_depends_on_queue_order(spark):
    periods = [
        (1, 0, 10, "A", 1),
        (1, 10, None, "C", 2),
        (2, 0, 10, "A", 3),
        (2, 10, None, "C", 4),
    ]
    history, _ = _run_repair(
        spark, periods, [(5, 1, 5, "A"), (6, 1, 3, "B"), (7, 2, 3, "B"), (8, 2, 5, "A")]
    )
    assert "".join(city for _, _, _, city, _ in history) == "ABC" + "ABAC"


def _repair_sequentially(periods, versions):
    """Apply the versions to the periods one at a time and return the expected history and decisions."""
    periods, decisions = [list(period) for period in periods], []
    for id_, key, at, city in versions:
        customer_periods = [period for period in periods if period[0] == key]
        containing_period = next(
            (p for p in customer_periods if p[1] <= at and (p[2] is None or at < p[2])),
            None,
        )
        next_period = next(
            (
                p
                for p in customer_periods
                if containing_period and p[1] == containing_period[2]
            ),
            None,
        )
        if containing_period is None:
            decisions.append("NO_CONTAINING_PERIOD")
        elif any(other[1:3] == (key, at) and other[3] != city for other in versions):
            decisions.append("SAME_TIME_CONFLICT")
        elif containing_period[3] == city:
            decisions.append("NO_SCD2_CHANGE")
        elif containing_period[1] == at:
            decisions.append("BOUNDARY_CONFLICT")
        elif next_period and next_period[3] == city:
            containing_period[2] = next_period[1] = at
            decisions.append("MERGE_WITH_NEXT")
        else:
            periods.append([key, at, containing_period[2], city, id_])
            containing_period[2] = at
            decisions.append("SPLIT_INSERT")
    return sorted(map(tuple, periods)), decisions


@pytest.mark.parametrize(
    ("cities", "latest"),
    [(["A", "B", None], 620), (["A", "B"], 45)],
    ids=["spread_out", "crowded_at_the_start"],
)
def test_repair_matches_sequential_reference(either_spark, cities, latest):
    rng = random.Random(latest)
    periods = [
        (1, start, start + 10, cities[start // 10 % len(cities)], start + 1)
        for start in range(0, 600, 10)
    ]
    del periods[30]
    periods += [(1, 600, None, "A", 601), (2, 0, None, "A", 602)]
    late_arrivals = []
    while len(late_arrivals) < 40:
        version = (
            rng.choice([1] * 9 + [2]),
            rng.randrange(-2, latest),
            rng.choice(cities),
        )
        late_arrivals += [version] * rng.choice([1, 1, 3])
    late_arrivals += [(1, 590, "Z")] * 2
    versions = [(1000 + index, *version) for index, version in enumerate(late_arrivals)]
    expected = _repair_sequentially(periods, versions)
    assert {"MERGE_WITH_NEXT", "NO_SCD2_CHANGE", "BOUNDARY_CONFLICT"} <= set(
        expected[1]
    )
    assert _run_repair(either_spark, periods, versions) == expected


@pytest.mark.parametrize(
    ("drifts", "most_passes"),
    [((1 / 4, -1), 6), ((0,), 14)],
    ids=["nearly_forwards_and_backwards", "shuffled"],
)
def test_long_queue_in_one_period_needs_far_fewer_passes_than_chunks(
    skewed_spark, drifts, most_passes
):
    rng = random.Random(0)
    num_chunks = 50
    periods = []
    versions = []
    for key, drift in enumerate(drifts):
        history = (0, 500, "A"), (500, 510, "B"), (510, 520, "C"), (530, None, "A")
        periods += [
            (key, *period, 10 * key + index) for index, period in enumerate(history)
        ]
        event_days = sorted(
            range(8 * num_chunks), key=lambda at: drift * at + rng.random()
        )
        versions += [
            (1000 * (key + 1) + index, key, at, rng.choice("ABBC"))
            for index, at in enumerate(event_days)
        ]
    assert _run_repair(
        skewed_spark, periods, versions, None, most_passes
    ) == _repair_sequentially(periods, versions)


def test_replay_group_can_span_arrow_batches():
    columns = {
        "_stretch": [1, 1, 1, 2, 2],
        "_request": [None, 1, 2, None, 3],
        "_state": ["A", "B", "B", "A", "A"],
        "_start": [0, 5, 3, 0, 1],
        "_end": pa.nulls(5, pa.int64()),
        "_source": [10, 11, 12, 13, 14],
        "_changed": pa.nulls(5, pa.bool_()),
        "_decision": pa.nulls(5, pa.string()),
    }
    replayed = pa.Table.from_batches(
        repair_replay.replay_batches(pa.table(columns).to_batches(max_chunksize=2))
    )
    assert replayed["_decision"].to_pylist() == [
        None,
        "SPLIT_INSERT",
        "MERGE_WITH_NEXT",
        None,
        "NO_SCD2_CHANGE",
    ]
    assert replayed.select(["_start", "_source"]).to_pylist()[1] == {
        "_start": 3,
        "_source": 12,
    }

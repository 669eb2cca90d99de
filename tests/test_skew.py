"""Tests for operators that must handle data skew, compared with plain Python reference implementations."""

import random
from itertools import accumulate, groupby

import pytest

from martwright.operators import sequences
from martwright.operators.joins import (
    flag_matching_keys,
    lookup,
    semi_join,
    find_duplicate_key_rows,
    without_keys,
)
from martwright.operators.point_in_time import Timeline
from martwright.operators.sequences import Sequences
from martwright.operators.versions import latest_version
from martwright.session import configure
from tests.support import day, frame, rows


@pytest.fixture(scope="module")
def events():
    """Generate events for two hot keys, one with the same time on every row, and two low-volume keys."""
    rng = random.Random(1)
    keys = [1] * 70 + [2] * 25 + [3] * 4 + [4]
    return [
        (key, 0 if key == 2 else rng.randrange(9), row_id, rng.randrange(-5, 20))
        for row_id, key in enumerate(keys)
    ]


def _make_sequences(spark, events) -> Sequences:
    return Sequences.of(
        frame(spark, "key long, time long, row long, value long", events),
        "key",
        ["time", "row"],
    )


def _group_by_key(events):
    return [
        list(group) for _, group in groupby(sorted(events), key=lambda event: event[0])
    ]


def test_scans_match_sequential_reference_per_key(either_spark, events):
    scanned = _make_sequences(either_spark, events).scan(
        before=sequences.lag_value("value"),
        after=sequences.lead_value("value"),
        last=sequences.final("value"),
        whole=sequences.total("value"),
        so_far=sequences.running_sum("value"),
        record=sequences.preceding_max("value"),
    )
    expected = []
    for group in _group_by_key(events):
        values = [event[3] for event in group]
        padded = [None, *values, None]
        for i, (event, running_sum) in enumerate(
            zip(group, accumulate(values), strict=True)
        ):
            preceding_max = max(values[:i], default=None)
            expected.append(
                (
                    *event,
                    padded[i],
                    padded[i + 2],
                    values[-1],
                    sum(values),
                    running_sum,
                    preceding_max,
                )
            )
    assert rows(scanned.rows()) == expected


def test_scan_after_filter_skips_empty_slices(skewed_spark, events):
    scanned = (
        _make_sequences(skewed_spark, events)
        .where("value > 16")
        .scan(after=sequences.lead_value("row"))
    )
    groups = _group_by_key(event for event in events if event[3] > 16)
    expected = [
        (*event, group[i + 1][2] if i + 1 < len(group) else None)
        for group in groups
        for i, event in enumerate(group)
    ]
    assert rows(scanned.rows()) == expected


def test_only_hot_keys_are_sliced_and_each_spans_multiple_slices(skewed_spark, events):
    slice_sizes = rows(
        _make_sequences(skewed_spark, events).sliced.groupBy("key", "_slice").count(),
        "key",
        "count",
    )
    assert {key for key, _ in slice_sizes} == {1, 2}
    assert max(size for _, size in slice_sizes) < 25


@pytest.mark.parametrize("block_size", [3, 64])
def test_point_in_time_join_matches_brute_force_search(either_spark, block_size):
    periods_with_gaps = [
        (1, start, start + 1 + start % 3) for start in range(0, 120, 4)
    ]
    periods = [*periods_with_gaps, (1, 120, None), (2, 5, 9), (2, 9, None)]
    events = [(key, at) for key in (1, 2, 3, None) for at in range(-1, 125)]
    timeline = Timeline(
        frame(
            either_spark,
            "key long, valid_from timestamp, valid_to timestamp, start long",
            [(key, day(start), day(end), start) for key, start, end in periods],
        ),
        "key",
        block_size,
    )
    facts_df = frame(
        either_spark,
        "key long, number long, at timestamp",
        [(key, at, day(at)) for key, at in events],
    )

    def find_period_start(key, at):
        matches = [
            start
            for k, start, end in periods
            if k == key and start <= at and (end is None or at < end)
        ]
        return matches[0] if matches else None

    expected = {(key, at, find_period_start(key, at)) for key, at in events}
    joined_rows = rows(timeline.attach(facts_df, "at", ["start"], "left").drop("at"))
    assert len(joined_rows) == len(events)
    assert set(joined_rows) == expected
    unmatched_rows = rows(timeline.attach(facts_df, "at", [], "left_anti").drop("at"))
    assert set(unmatched_rows) == {
        (key, at) for key, at, start in expected if start is None
    }


def test_null_keys_never_match_and_duplicate_keys_do_not_fan_out(spark):
    left_df = frame(spark, "key long", [(0,), (1,), (1,), (2,), (None,), (None,)])
    right_df = frame(spark, "key long", [(1,), (1,), (None,)])
    assert rows(semi_join(left_df, right_df, "key")) == [(1,), (1,)]
    assert rows(without_keys(left_df, right_df, "key")) == [
        (None,),
        (None,),
        (0,),
        (2,),
    ]
    assert rows(
        flag_matching_keys(left_df, right_df, "key", "found").where("found"), "key"
    ) == [(1,), (1,)]
    assert rows(find_duplicate_key_rows(left_df, "key")) == [(1,), (1,)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_aqe_skew_join_applies_when_right_side_is_aggregated(spark, capsys, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    lines_df = (
        configure(session)
        .range(60_000, numPartitions=8)
        .selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS line")
    )
    orders_df = latest_version(
        session.range(60_000).selectExpr("id DIV 2 AS key", "id AS version"),
        "key",
        ["version"],
    )
    joined_df = lookup(lines_df, orders_df, "key", how).selectExpr("sum(hash(*))")
    joined_df.collect()
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out

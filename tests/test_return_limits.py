"""Tests for the cumulative limit on returned quantities."""

import random
from fractions import Fraction
from itertools import accumulate

from martwright.operators.running_limits import over_limit
from martwright.retail.feeds import RETURNS
from martwright.retail.issues import CUMULATIVE_EXCEEDS_SOLD, find_feed_issues
from tests import shop
from tests.support import FeedBuilder, day, frame, rows


def _find_over_limit_ids(spark, sold_quantity: int, requests, rejected_before=()):
    """Return the raw record ids over the limit, given (return id, quantity, day, status) requests on one order line."""
    returns = (
        (id_, 1, status, quantity, 0, day(at), None)
        for id_, quantity, at, status in requests
    )
    raw_df = FeedBuilder(spark).land(RETURNS, shop.RETURN_COLUMNS, *returns)
    items_df = frame(
        spark, "order_item_id long, quantity decimal(18,4)", [(1, sold_quantity)]
    )
    ledger_df = frame(
        spark,
        "raw_record_id long, action string",
        [(id_, "REJECT") for id_ in rejected_before],
    )
    issues_df = find_feed_issues(RETURNS, raw_df, {RETURNS.parent: items_df}, ledger_df)
    return [
        id_
        for (id_,) in rows(
            issues_df.where(f"issue_code = '{CUMULATIVE_EXCEEDS_SOLD.code}'"),
            "raw_record_id",
        )
    ]


def test_running_total_includes_over_limit_rows_until_rejection_is_recorded(spark):
    requests = [(1, 2, 1, None), (2, 2, 2, None), (3, 1, 3, None)]
    assert _find_over_limit_ids(spark, 3, requests) == [2, 3]
    assert _find_over_limit_ids(spark, 3, requests, rejected_before=[2]) == []


def test_cancelled_or_rejected_return_does_not_fall_back_to_older_version(spark):
    requests = [
        (1, 2, 1, None),
        ("001", 2, 1, " cancelled"),
        (2, 2, 2, None),
        (2, "two", 2, None),
        (3, 3, 3, None),
    ]
    assert _find_over_limit_ids(spark, 3, requests) == []


def test_quantities_are_summed_without_rounding_on_hot_key(either_spark):
    requests = [(index, "0.10001", 30 - index, None) for index in range(30)]
    assert _find_over_limit_ids(either_spark, 2, requests) == list(range(1, 12))


def test_three_rounded_up_thirds_exceed_limit_of_one(spark):
    assert _find_over_limit_ids(
        spark, 1, [(index, "0.3333333333333333334", index, None) for index in range(3)]
    ) == [3]


def test_limit_boundary_is_exact_at_any_decimal_scale(either_spark):
    rng, order_lines = random.Random(0), []
    for scale in (4, 19, 40, 200):
        for num_returns in (2, 12):
            for delta in (-1, 0, 1):
                splits = sorted(
                    rng.randrange(1, 10**scale - 1) for _ in range(num_returns - 1)
                )
                unscaled = [
                    end - start
                    for start, end in zip(
                        [0, *splits], [*splits, 10**scale + delta], strict=True
                    )
                ]
                order_lines.append([f" +0.{value:0{scale}}0 " for value in unscaled])
    values = [
        (line, seq, text)
        for line, quantities in enumerate(order_lines)
        for seq, text in enumerate(quantities)
    ]
    returns_df = frame(
        either_spark, "line long, turn long, text string", values
    ).selectExpr("*", "1.0000 AS sold")
    expected = [
        (line, seq)
        for line, quantities in enumerate(order_lines)
        for seq, running_total in enumerate(accumulate(map(Fraction, quantities)))
        if running_total > 1
    ]
    assert len(expected) == len(order_lines) // 3
    assert (
        rows(over_limit(returns_df, "line", ["turn"], "text", "sold"), "line", "turn")
        == expected
    )

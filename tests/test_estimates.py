"""Compare approximate aggregates with exact results, and both models with simple baselines on held-out data."""

import numpy as np
import pytest

from martwright.queries import CUTOFF, model_sql, reports
from martwright.retail import predictions
from martwright.retail.derived import DerivedTables
from martwright.retail.monitoring import EVENT_TIME_COLUMNS
from tests import shop
from tests.support import FeedBuilder, open_duckdb, day, rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.1"


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    monthly_sql = f"""SELECT '{{feed}}', date_trunc('month', ingested_at)::DATE AS month, count(*),
                           count(DISTINCT {model_sql.whole("{one}_id")}) FROM raw_{{feed}} GROUP BY ROLLUP (month)"""
    exact = {
        row[:2]: row[2:]
        for row in open_duckdb(folder)
        .sql(model_sql.union_per_feed(monthly_sql))
        .fetchall()
    }
    estimated = {
        row[:2]: row[2:]
        for row in rows(reports.approx_feed_cardinality(spark, str(folder)))
    }
    assert estimated.keys() == exact.keys()
    for key, (row_count, distinct_count) in exact.items():
        assert estimated[key] == (
            row_count,
            pytest.approx(distinct_count, rel=0.05, abs=2),
        )


def test_approx_lag_percentiles_are_observed_values_within_rank_tolerance(
    spark, folder
):
    lags_sql = model_sql.union_all_sql(
        f"""SELECT '{feed.name}', source_system, list(lag ORDER BY lag)
            FROM (SELECT *, (epoch_us(ingested_at) - epoch_us({model_sql.time(time_column)})) / 1e6 AS lag FROM {feed.raw})
            WHERE lag IS NOT NULL GROUP BY source_system"""
        for feed, time_column in EVENT_TIME_COLUMNS.items()
    )
    exact = {row[:2]: row[2] for row in open_duckdb(folder).sql(lags_sql).fetchall()}
    estimated = {
        row[:2]: row[2:] for row in rows(reports.approx_arrival_lag(spark, str(folder)))
    }
    assert estimated.keys() == exact.keys()
    for key, lags in exact.items():
        row_count, *percentiles = estimated[key]
        assert row_count == len(lags)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert (
                value
                in lags[
                    int((quantile - 0.005) * row_count) : int(
                        (quantile + 0.005) * row_count
                    )
                    + 1
                ]
            )


def _roc_auc(labels, scores) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_return_model_beats_category_baseline_auc_on_holdout(spark, folder):
    labels_sql = f"""
        SELECT order_item_id, coalesce(category, '') AS category, order_created_at < {model_sql.CUTOFF} AS training,
               (order_item_id IN (SELECT order_item_id FROM fact_return
                                  WHERE return_status IS DISTINCT FROM 'CANCELLED'))::INT AS returned
        FROM fact_order_item JOIN dim_product USING (product_id)"""
    items = (
        open_duckdb(folder).sql(model_sql.query(labels_sql, model_sql.FACT_CTES)).df()
    )
    return_rates = items[items.training].groupby("category").returned.mean()
    predicted = reports.predict_item_returns(spark, str(folder)).toArrow().to_pandas()
    scored = items[~items.training].merge(
        predicted, on="order_item_id", how="outer", validate="one_to_one"
    )
    assert (scored.label == scored.returned).all()
    assert scored.return_probability.between(0, 1).all()
    baseline_auc = _roc_auc(scored.label, scored.category.map(return_rates))
    assert _roc_auc(scored.label, scored.return_probability) > baseline_auc


def test_delivery_model_beats_carrier_median_mae_on_holdout(spark, folder):
    shipments = (
        open_duckdb(folder)
        .sql(model_sql.query("FROM fact_shipment", model_sql.FACT_CTES))
        .df()
        .fillna({"carrier": ""})
    )
    shipments["hours"] = (
        shipments.delivered_at - shipments.shipped_at
    ).dt.total_seconds() / 3600
    is_holdout = shipments.shipped_at >= CUTOFF
    medians = shipments[~is_holdout].groupby("carrier").hours.median()
    predicted = reports.predict_delivery_hours(spark, str(folder)).toArrow().to_pandas()
    scored = shipments[is_holdout].merge(
        predicted, on="shipment_id", how="outer", validate="one_to_one"
    )
    np.testing.assert_allclose(scored.actual_hours, scored.hours)
    assert (scored.predicted_hours >= 0).all()
    baseline_mae = (scored.carrier.map(medians) - scored.hours).abs().mean()
    assert (scored.predicted_hours - scored.hours).abs().mean() < baseline_mae


def test_both_models_score_every_row_without_training_data(spark):
    feeds = FeedBuilder(spark)
    for land_batch in shop.DAILY_BATCHES:
        land_batch(feeds)
    tables = DerivedTables(spark, feeds.tables())
    assert rows(predictions.predict_return_probabilities(tables, day(0))) == [
        (1, 1, 0),
        (2, 1, 0),
        (3, 0, 0),
    ]
    expected_shipments = [(71, 48, 0), (72, 24, 0), (73, None, 0)]
    assert rows(predictions.delivery_hours(tables, day(0))) == expected_shipments

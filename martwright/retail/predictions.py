"""Return probability and delivery time models trained on the fact tables.

Both models start from a global baseline and adjust it in stages. Each stage groups the training rows by a few
features and fits one multiplicative factor per group, shrunk towards 1 for groups with little data. Training
therefore takes one aggregation per stage, and feature values unseen in training leave the estimate unchanged.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from martwright.functions.times import timestamp_literal, seconds_between, utc_day
from martwright.operators.joins import flag_matching_keys, lookup
from martwright.operators.rollup import aggregate
from martwright.retail.dimensions import DIM_CUSTOMER, DIM_PRODUCT
from martwright.retail.facts import ITEM_FACT, RETURN_FACT, SHIPMENT_FACT
from martwright.retail.measures import NOT_CANCELLED
from martwright.sources.scratch import materialize

# (features, prior weight) per stage. The weight is the pseudo-count given to the current estimate,
# measured in returns for the return model and in shipments for the delivery model.
RETURN_STAGES = (("category", 1), ("price_band, discounted", 10), ("seller_id", 10))
DELIVERY_STAGES = (("carrier", 1), ("country", 20), ("carrier, weekday", 20))


def _add_estimate(
    examples: DataFrame,
    baseline_expr: str,
    factor_expr: str,
    stages: Sequence[tuple[str, int]],
) -> DataFrame:
    """Fit on the rows flagged `training` and add an `estimate` column to all examples.

    `baseline_expr` and `factor_expr` are SQL aggregate expressions; `factor_expr` has a `{weight}` placeholder.
    """
    rows = materialize(examples, "examples")
    baseline = (
        rows.where("training").selectExpr(f"coalesce({baseline_expr}, 0D)").first()[0]
    )
    rows = rows.selectExpr("*", f"{baseline}D AS estimate")
    for features, prior_weight in stages:
        grouped = rows.selectExpr("*", f"struct({features}) AS _group")
        factors = aggregate(
            grouped.where("training"),
            "_group",
            {"_factor": factor_expr.format(weight=prior_weight)},
        )
        rows = lookup(
            grouped, materialize(factors, "factors"), "_group", "left"
        ).selectExpr(
            "* EXCEPT (estimate, _group, _factor)",
            "estimate * coalesce(_factor, 1) AS estimate",
        )
    return rows


def predict_return_probabilities(
    tables: Mapping[str, DataFrame], cutoff: datetime
) -> DataFrame:
    """Train on lines ordered before the cutoff and predict the return probability of the remaining lines.

    `label` indicates whether the line has a non-cancelled return. A line's label never leaks into its own score.
    """
    active_returns = tables[RETURN_FACT.table].where(NOT_CANCELLED)
    lines = flag_matching_keys(
        tables[ITEM_FACT.table], active_returns, "order_item_id", "returned"
    )
    examples = lookup(
        lines, tables[DIM_PRODUCT.table].select("product_id", "category"), "product_id"
    ).selectExpr(
        "order_item_id",
        "int(returned) AS label",
        f"order_created_at < {timestamp_literal(cutoff)} AS training",
        "category",
        "floor(log2(1 + unit_price)) AS price_band",
        "discount_amount > 0 AS discounted",
        "seller_id",
    )
    observed_over_expected = "(sum(label) + {weight}) / (sum(estimate) + {weight})"
    scored = _add_estimate(
        examples, "avg(label)", observed_over_expected, RETURN_STAGES
    ).where("NOT training")
    return scored.selectExpr(
        "order_item_id", "label", "least(estimate, 1D) AS return_probability"
    )


def delivery_hours(tables: Mapping[str, DataFrame], cutoff: datetime) -> DataFrame:
    """Train on delivered shipments dispatched before the cutoff and predict transit hours for later shipments.

    The stages use medians because transit times have a long tail.
    """
    destinations = tables[DIM_CUSTOMER].select("customer_sk", "country")
    examples = lookup(
        tables[SHIPMENT_FACT.table], destinations, "customer_sk", "left"
    ).selectExpr(
        "shipment_id",
        f"{seconds_between('shipped_at', 'delivered_at')} / 3600 AS actual_hours",
        f"shipped_at >= {timestamp_literal(cutoff)} AS scored",
        "NOT scored AND delivered_at IS NOT NULL AS training",
        "carrier",
        "country",
        f"weekday({utc_day('shipped_at')}) AS weekday",
    )
    median_ratio = "percentile_approx(try_divide(actual_hours, estimate), 0.5)"
    factor_expr = f"({median_ratio} * count(*) + {{weight}}) / (count(*) + {{weight}})"
    scored = _add_estimate(
        examples, "avg(actual_hours)", factor_expr, DELIVERY_STAGES
    ).where("scored")
    return scored.selectExpr(
        "shipment_id", "actual_hours", "estimate AS predicted_hours"
    )

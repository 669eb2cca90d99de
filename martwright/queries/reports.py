"""Read-only reports and estimates, each computed from an initial load of the raw feeds.

To query a persisted warehouse, pass it to the functions in `martwright.retail` instead.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.quality import ISSUE_COLUMNS, RAW_ID
from martwright.queries import CUTOFF
from martwright.retail import monitoring, predictions, reports
from martwright.retail.derived import DerivedTables
from martwright.retail.feeds import CUSTOMERS, FEEDS, PAYMENTS, open_input


def profile_field_conformance(spark: SparkSession, input_folder: str) -> DataFrame:
    """Profile data lost in type conversion per field and source system, including losses that no rule reports."""
    return monitoring.field_conformance(open_input(spark, input_folder))


def batch_issue_report(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return every raw payment row with its batch and data quality issues, including rows with no issues."""
    report = monitoring.rows_with_issues(
        DerivedTables.of(spark, input_folder), PAYMENTS
    )
    return report.select(
        "batch_id", RAW_ID, "payment_id", "order_id", *ISSUE_COLUMNS[1:]
    )


def open_issue_summary(spark: SparkSession, input_folder: str) -> DataFrame:
    """Count unresolved issues by severity and action for every feed except customers."""
    feeds = [feed for feed in FEEDS if feed is not CUSTOMERS]
    return monitoring.open_issues(DerivedTables.of(spark, input_folder), feeds)


def raw_row_accounting(spark: SparkSession, input_folder: str) -> DataFrame:
    """Reconcile row counts per batch to show that every raw row is staged, rejected or held."""
    return monitoring.row_accounting(DerivedTables.of(spark, input_folder))


def approx_feed_cardinality(spark: SparkSession, input_folder: str) -> DataFrame:
    """Estimate the number of distinct business keys in each feed, per month and overall."""
    return monitoring.feed_cardinality(open_input(spark, input_folder))


def approx_arrival_lag(spark: SparkSession, input_folder: str) -> DataFrame:
    """Estimate ingestion lag per feed and source system."""
    return monitoring.arrival_lag(open_input(spark, input_folder))


def orders_customer_as_of(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return every order with the customer's address and status as of order time."""
    return reports.orders_with_customer(DerivedTables.of(spark, input_folder))


def order_child_counts(spark: SparkSession, input_folder: str) -> DataFrame:
    """Count the line items, payments, shipments and returns for each order."""
    return reports.child_counts(DerivedTables.of(spark, input_folder))


def join_fanout_report(spark: SparkSession, input_folder: str) -> DataFrame:
    """Compare each order's correct totals with those inflated by the fan-out of joining items directly to payments."""
    return reports.join_fanout(DerivedTables.of(spark, input_folder))


def order_grain_rollup(spark: SparkSession, input_folder: str) -> DataFrame:
    """Roll up all four child facts to one row per current order without double counting."""
    return reports.order_rollup(DerivedTables.of(spark, input_folder))


def order_financial_reconciliation(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the amounts owed, paid and refunded for every current order."""
    return reports.financial_reconciliation(DerivedTables.of(spark, input_folder))


def facts_lost_to_dimensions(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return records dropped from the fact loads by a failed customer period or product lookup, with the reason."""
    return reports.lost_to_dimensions(DerivedTables.of(spark, input_folder))


def order_lineage_trace(spark: SparkSession, input_folder: str) -> DataFrame:
    """Trace every reconciled order back to its raw rows, batches and source systems."""
    return reports.order_lineage(DerivedTables.of(spark, input_folder))


def monthly_sales_by_region(spark: SparkSession, input_folder: str) -> DataFrame:
    """Aggregate monthly sales and cash by customer region, both at order time (as-was) and currently (as-is)."""
    return reports.sales_by_region(DerivedTables.of(spark, input_folder))


def seller_return_rates(spark: SparkSession, input_folder: str) -> DataFrame:
    """Aggregate sales, returns and refunds by seller and product category."""
    return reports.seller_returns(DerivedTables.of(spark, input_folder))


def predict_item_returns(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the return probability of each line item ordered at or after the cutoff, training on earlier items."""
    return predictions.predict_return_probabilities(
        DerivedTables.of(spark, input_folder), cutoff
    )


def predict_delivery_hours(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the transit time of each shipment sent at or after the cutoff, training on earlier shipments."""
    return predictions.delivery_hours(DerivedTables.of(spark, input_folder), cutoff)

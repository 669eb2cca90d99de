"""The SCD Type 2 customer dimension, the two SCD Type 1 dimensions, and current order version selection."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from martwright.operators.history import HistorySpec
from martwright.operators.merge import MergeSpec, AuditColumns
from martwright.operators.quality import RAW_ID
from martwright.operators.versions import latest_version
from martwright.retail.feeds import PRODUCTS, SELLERS, Feed

DIM_CUSTOMER = "dim_customer"

CUSTOMER_HISTORY = HistorySpec(
    key="customer_id",
    surrogate="customer_sk",
    time="effective_at",
    version=RAW_ID,
    tracked=("city", "state", "country", "postal_code", "customer_status"),
    overwritten=(
        "first_name",
        "last_name",
        "email",
        "phone",
        "date_of_birth",
        "signup_date",
    ),
)
PERIOD_AUDIT_COLUMNS = AuditColumns("warehouse_created_at", "warehouse_updated_at")
PERIOD_KEY = (CUSTOMER_HISTORY.key, CUSTOMER_HISTORY.surrogate)
NEW_CUSTOMER = "NEW_CUSTOMER"

ORDERS_CURRENT = "orders_current"

# A version with a null update timestamp ranks below any version that has one, regardless of arrival order.
ORDER_RANK = ("order_updated_at", "order_created_at", RAW_ID)


@dataclass(frozen=True)
class Type1Dimension:
    """An SCD Type 1 dimension: one row per business key, holding the most recently ingested version."""

    table: str
    feed: Feed
    surrogate: str

    @property
    def merge(self) -> MergeSpec:
        key, *attributes = self.feed.fields
        return MergeSpec(
            key,
            self.surrogate,
            f"source_{RAW_ID}",
            tuple(attributes),
            AuditColumns("created_at", "updated_at"),
        )

    def latest(self, versions: DataFrame) -> DataFrame:
        """Return the latest staged version of each business key as a dimension row."""
        latest_rows = latest_version(versions, self.feed.key, [RAW_ID])
        return latest_rows.selectExpr(
            *self.feed.fields, f"{RAW_ID} AS {self.merge.version}"
        )


DIM_PRODUCT = Type1Dimension("dim_product", PRODUCTS, "product_sk")
DIM_SELLER = Type1Dimension("dim_seller", SELLERS, "seller_sk")
TYPE1_DIMENSIONS = (DIM_PRODUCT, DIM_SELLER)


def get_current_customers(versions: DataFrame) -> DataFrame:
    """Return the latest version of each customer by effective time."""
    return latest_version(versions, CUSTOMER_HISTORY.key, CUSTOMER_HISTORY.order)


def get_current_orders(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order according to `ORDER_RANK`."""
    return latest_version(versions, "order_id", ORDER_RANK)

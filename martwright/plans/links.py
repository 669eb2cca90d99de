"""Link tables: secondary indexes from an id to the records that reference it, used to avoid full table scans.

Each table is partitioned by a single id: the five facts by order id, and all other tables by their own business key.
That does not help with reverse lookups, such as lines by order or product, orders by customer, or returns by line.
A link table holds just the two ids and is partitioned by the lookup key.

Link tables are append-only, so they cover every record that has ever referenced an id. Rows written since the last
refresh are scanned directly, as are tables that still fit in one id range. Lookups are therefore complete regardless
of which job wrote last.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from martwright.retail.dimensions import TYPE1_DIMENSIONS
from martwright.retail.facts import ITEM_FACT, PAYMENT_FACT, SHIPMENT_FACT
from martwright.retail.feeds import FEEDS, ORDER_ITEMS, ORDERS, Feed
from martwright.session import run_concurrently
from martwright.sources.id_ranges import ALL, Scope, propagate_scope
from martwright.sources.warehouse import Draft, Tables


@dataclass(frozen=True)
class LinkIndex:
    """An index on a `source` table that maps the lookup key `by` to the id `to`, with an optional `event_time`."""

    source: str
    by: str
    to: str
    event_time: str | None = None

    @property
    def table(self) -> str:
        return f"link_{self.by}_to_{self.to}"

    def _entries(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            self.by,
            self.to,
            *([f"{self.event_time} AS event_at"] if self.event_time else []),
        )

    def follow(self, tables: Tables, scope: Scope) -> DataFrame:
        """Return the index entries for the ids in `scope`. The result may contain duplicates."""
        if scope is ALL or self.table not in tables:
            return scope.among(self._entries(tables[self.source]))
        unindexed = self._entries(tables.since(self.source, tables.marks[self.table]))
        return tables.look_up(self.table, scope).union(scope.among(unindexed))

    def is_behind(self, tables: Tables) -> bool:
        if (
            self.source not in tables
            or tables.table(self.source).is_small
            and self.table not in tables
        ):
            return False
        return tables.marks.get(self.table, 0) < tables.table(self.source).last_load

    def extend(self, draft: Draft) -> None:
        """Append entries for new source rows. No later step of the draft may write to the source table."""
        draft.append(
            self.table,
            self._entries(draft.since(self.source, draft.marks.get(self.table, 0))),
            self.by,
        )
        draft.marks[self.table] = draft.table(self.source).last_load


# Map a parent to its child records in each feed, whether they are staged, on hold or rejected.
CHILD_LINKS = {
    feed: LinkIndex(feed.landed, feed.parent_key, feed.key)
    for feed in FEEDS
    if feed.parent
}

# Map a product or seller to its staged order lines. Keyed by dimension table name.
DIMENSION_LINE_LINKS = {
    dim.table: LinkIndex(ORDER_ITEMS.staged, dim.feed.key, ORDER_ITEMS.key)
    for dim in TYPE1_DIMENSIONS
}

# Map a customer to their orders, and to the fact rows whose keys are resolved as of their own event time. Storing the
# timestamps limits an address change to subsequent events instead of the customer's full history.
CUSTOMER_ORDER_LINK = LinkIndex(
    ORDERS.staged, "customer_id", "order_id", "order_created_at"
)
CUSTOMER_EVENT_LINKS = {
    fact: LinkIndex(fact.table, "customer_id", fact.feed.key, fact.event_time)
    for fact in (PAYMENT_FACT, SHIPMENT_FACT)
}

LINKS = (
    *CHILD_LINKS.values(),
    *DIMENSION_LINE_LINKS.values(),
    CUSTOMER_ORDER_LINK,
    *CUSTOMER_EVENT_LINKS.values(),
)


def refresh_links(draft: Draft) -> None:
    """Incrementally refresh all link tables. This must be the draft's last step."""
    run_concurrently(
        draft.spark,
        (partial(link.extend, draft) for link in LINKS if link.is_behind(draft)),
    )


def find_landed_children(
    tables: Tables, feed: Feed, parent_scope: Scope
) -> tuple[DataFrame, DataFrame]:
    """Return a feed's landed rows that reference a parent in scope, and a superset of those records' versions."""
    versions = tables.near(
        feed.landed,
        propagate_scope(
            parent_scope, CHILD_LINKS[feed].follow(tables, parent_scope), feed.key
        ),
    )
    return parent_scope.among(versions), versions


def get_order_scope_for_lines(tables: Tables, line_scope: Scope) -> Scope:
    """Return every order the lines have ever belonged to. Their sales and returns are stored under these order ids."""
    return propagate_scope(
        line_scope, tables.having(ORDER_ITEMS.staged, line_scope), "order_id"
    )


def read_sales_for_lines(tables: Tables, line_scope: Scope) -> DataFrame:
    """Return a superset of the sales fact rows for the lines in `line_scope`."""
    return tables.near(ITEM_FACT.table, get_order_scope_for_lines(tables, line_scope))

"""Maintain the tables with one current version per id: the product and seller dimensions and the current orders."""

from datetime import datetime

from pyspark.sql import DataFrame

from martwright.operators.merge import changed_rows
from martwright.plans.progress import consume_changes
from martwright.retail.dimensions import ORDER_RANK, ORDERS_CURRENT, Type1Dimension
from martwright.sources.id_ranges import IdSet
from martwright.sources.warehouse import Draft


def merge_dimension(
    draft: Draft, dimension: Type1Dimension, versions: DataFrame, now: datetime
) -> None:
    """Upsert the latest version of each id. Only changed rows are rewritten, and they keep their surrogate keys."""
    _merge(draft, dimension, versions, draft.get(dimension.table), now)


def _merge(
    draft: Draft,
    dimension: Type1Dimension,
    versions: DataFrame,
    stored: DataFrame | None,
    now: datetime,
) -> None:
    changes = changed_rows(dimension.latest(versions), stored, dimension.merge, now)
    draft.upsert(dimension.table, changes, dimension.merge.key)


def refresh_dimension(draft: Draft, dimension: Type1Dimension, now: datetime) -> None:
    """Upsert the records that have newly staged versions, reading only their id ranges."""
    staging_table = dimension.feed.staged
    changes = consume_changes(draft, dimension.table, [staging_table])
    if changes.start_over:
        merge_dimension(draft, dimension, draft[staging_table], now)
    elif changes:
        changed_ids = IdSet(changes.rows[staging_table], dimension.feed.key)
        _merge(
            draft,
            dimension,
            draft.having(staging_table, changed_ids),
            draft.having(dimension.table, changed_ids),
            now,
        )


def merge_current_orders(
    draft: Draft, versions: DataFrame, row_id: str | None = None
) -> None:
    """Upsert order versions, keeping the latest per order by `ORDER_RANK`. Versions may arrive out of order."""
    draft.keep_latest(ORDERS_CURRENT, versions, "order_id", ORDER_RANK, row_id)

"""Populate the raw tables: land delivered files, deduplicate overlapping deliveries, and assign ingestion ids."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from martwright.functions.times import utc_now
from martwright.operators.joins import without_keys
from martwright.operators.quality import RAW_ID
from martwright.operators.versions import assign_ids, get_earliest_version
from martwright.retail.feeds import FEEDS, Feed
from martwright.session import run_concurrently
from martwright.sources.files import Folder
from martwright.sources.landing import csv_files, land, unread_files
from martwright.sources.scratch import scratch_scope
from martwright.sources.warehouse import Draft, Warehouse


def land_feeds(
    warehouse: Warehouse, inbox: str, reader: Callable[..., DataFrame] = csv_files
) -> None:
    """Land the new files in `<inbox>/<feed>/` for every feed that has such a folder. No other files are opened."""
    spark = warehouse.spark
    folder = Folder(spark, inbox)

    def land_feed(feed: Feed) -> None:
        new_files = unread_files(warehouse, feed.raw, folder / feed.name)
        if new_files or feed.raw not in warehouse:
            with scratch_scope(spark), warehouse.publishing() as draft:
                land(
                    draft,
                    feed.raw,
                    reader(
                        spark, new_files or {folder / feed.name: 0}, list(feed.fields)
                    ),
                    utc_now(),
                )

    run_concurrently(
        spark, (partial(land_feed, feed) for feed in FEEDS if folder.exists(feed.name))
    )


class LandedTables(Mapping[str, DataFrame]):
    """A live view of a warehouse's raw tables. A feed with no deliveries yet maps to an empty DataFrame."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._schemas = {feed.raw: feed.raw_schema for feed in FEEDS}

    def __iter__(self) -> Iterator[str]:
        return iter(self._schemas)

    def __len__(self) -> int:
        return len(self._schemas)

    def __getitem__(self, name: str) -> DataFrame:
        schema = self._schemas[name]
        return (
            self.warehouse[name]
            if name in self.warehouse
            else self.warehouse.spark.createDataFrame([], schema)
        )


def append_once_per_batch(draft: Draft, feed: Feed, incoming: DataFrame) -> DataFrame:
    """Append and return the rows whose unparsed business key has not already landed in the same batch.

    The first write wins, including within `incoming`. Rows with a null business key are deduplicated by raw id.
    """
    key_expr = f"struct({feed.key}, batch_id, if({feed.key} IS NULL, {RAW_ID}, NULL) AS row) AS _key"
    deduplicated = get_earliest_version(
        incoming.selectExpr("*", key_expr), "_key", [RAW_ID]
    )
    if feed.raw in draft:
        deduplicated = without_keys(
            deduplicated, draft[feed.raw].selectExpr(key_expr), "_key"
        )
    return draft.append(feed.raw, deduplicated.drop("_key"))


def append_with_ids(
    draft: Draft, table: str, df: DataFrame, id_column: str, order_by: Sequence[str]
) -> None:
    """Append rows with ids above the current maximum, increasing in `order_by` order. Existing ids are unchanged."""
    max_id = (
        draft[table].selectExpr(f"coalesce(max({id_column}), 0)").first()[0]
        if table in draft
        else 0
    )
    draft.append(table, assign_ids(df, id_column, max_id, order_by))

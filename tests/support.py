"""Test helpers for building small DataFrames and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.retail.feeds import CUSTOMERS, FEEDS, Feed
from martwright.session import configure
from martwright.sources.id_ranges import DEFAULT_IDS_PER_RANGE, IDS_PER_RANGE
from martwright.sources.warehouse import Warehouse

START = datetime(2026, 1, 1, tzinfo=UTC)


def day(offset: float | None) -> datetime | None:
    """Return the timestamp `offset` days after START, or None if `offset` is None."""
    return None if offset is None else START + timedelta(offset)


def create_small_data_session(
    spark: SparkSession, ids_per_range: int = DEFAULT_IDS_PER_RANGE
) -> SparkSession:
    """Create a session for repeated end-to-end loads of tiny inputs, where codegen and AQE cost more than they save."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.constraintPropagation.enabled", "false")
    session.conf.set("spark.sql.codegen.wholeStage", "false")
    session.conf.set("spark.sql.codegen.factoryMode", "NO_CODEGEN")
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
    session.conf.set(IDS_PER_RANGE, str(ids_per_range))
    return session


def frame(
    spark: SparkSession, schema: str, values: Iterable[tuple | dict]
) -> DataFrame:
    """Create a small DataFrame from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in values
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def rows(df: DataFrame, *exprs: str) -> list[tuple]:
    """Collect the given SQL expressions (all columns by default) as tuples, sorted with nulls first."""
    values = to_tuples((df.selectExpr(*exprs) if exprs else df).toArrow())
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def collect_tables(
    tables: Mapping[str, DataFrame], names: Iterable[str]
) -> dict[str, Counter]:
    with ThreadPoolExecutor(8) as pool:
        return dict(
            pool.map(
                lambda name: (name, Counter(to_tuples(tables[name].toArrow()))), names
            )
        )


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse from storage, as a new process would."""
    return Warehouse(warehouse.spark, warehouse.folder.location)


def open_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET GLOBAL TimeZone = 'UTC'")
    for table_path in data_dir.glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert Counter(to_tuples(actual)) == Counter(to_tuples(expected))


class FeedBuilder:
    """Builds raw feeds for tests. Raw record ids increment from 1 within each feed."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.today = 0
        self._rows = {feed: [] for feed in FEEDS}

    def land(self, feed: Feed, columns: str, *values: tuple) -> DataFrame:
        """Append rows with the given space-separated columns to a feed and return only the new rows."""
        records = self._rows[feed]
        start_index = len(records)
        for row in values:
            fields = {
                name: str(value)
                for name, value in zip(columns.split(), row, strict=True)
                if value is not None
            }
            lineage = {
                "source_system": "shop",
                "batch_id": f"day{self.today}",
                "ingested_at": day(self.today),
            }
            records.append({"raw_record_id": len(records) + 1, **fields, **lineage})
        return frame(self.spark, feed.raw_schema, records[start_index:])

    def land_moves(self, *changes: tuple[int, str, float]) -> DataFrame:
        """Append customer versions, each given as (customer id, city, effective day)."""
        versions = (
            (customer_id, city, day(offset).isoformat())
            for customer_id, city, offset in changes
        )
        return self.land(CUSTOMERS, "customer_id city updated_at", *versions)

    def __getitem__(self, feed: Feed) -> DataFrame:
        return frame(self.spark, feed.raw_schema, self._rows[feed])

    def customer_versions(self) -> DataFrame:
        return CUSTOMERS.typed_rows(self[CUSTOMERS], valid_only=True)

    def tables(self) -> dict[str, DataFrame]:
        return {feed.raw: self[feed] for feed in FEEDS}


def collect_customer_periods(dimension_df: DataFrame) -> list[tuple]:
    """Collect a customer dimension as (customer id, valid-from day, valid-to day, city, surrogate key) tuples."""
    bounds = (
        f"(unix_seconds({bound}) - {int(START.timestamp())}) DIV 86400"
        for bound in ("valid_from", "valid_to")
    )
    return rows(dimension_df, "customer_id", *bounds, "city", "customer_sk")

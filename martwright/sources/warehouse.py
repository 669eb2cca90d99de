"""A folder of partitioned Parquet tables with atomic multi-table commits.

Jobs never overwrite or delete files. They write new partition folders, followed by one small JSON commit record that
lists every table's folders and the jobs' progress marks. Readers follow the latest commit and read plain Parquet, so a
job that fails partway has no visible effect. Tables are partitioned by id range (see `id_ranges`), and a correction
rewrites only the affected ranges. Every stored row carries the `load_id` of the job that last changed it. A single
writer process is assumed.
"""

import json
import logging
from collections import ChainMap
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from threading import Lock
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martwright.errors import (
    ConcurrentWriteError,
    MissingTableError,
    SchemaMismatchError,
)
from martwright.operators.joins import Key, key_columns, union_all
from martwright.operators.key_sets import KeySet, deduplicate_latest
from martwright.operators.versions import latest_version
from martwright.session import TABLE_SETTINGS, configure
from martwright.sources.files import Folder
from martwright.sources.id_ranges import (
    ALL,
    DEFAULT_IDS_PER_RANGE,
    IdSet,
    Scope,
    get_configured_range_width,
    estimate_range_width,
    id_range_expr,
)
from martwright.sources.scratch import COMPACT_PARQUET, scratch_location

COMMIT_LOG_FOLDER = "_published"
LOAD_ID = "load_id"

# Each task writes a file to every range it has rows for. Rebalancing by range first avoids many small files, but adds
# a full shuffle and sort. That is worthwhile only with very many tasks, or with many tasks and many ranges.
FEW_TASKS, MANY_TASKS = 32, 1024
FEW_RANGES = 32

# Each row group gets a Bloom filter on the table's id column, sized adaptively between 1 kB and 2 MB.
# Parquet only accepts the number of candidate sizes per column. Without it, no filter is smaller than 128 kB.
BLOOM_FILTERS = {
    "parquet.bloom.filter.enabled#{column}": True,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 2 << 20,
    "parquet.bloom.filter.candidates.number#{column}": 12,
}

_PARTITION_GLOB = "part=*/id_range=*"
_PARTITION_PATH_EXPR = (
    "regexp_extract(_metadata.file_path, '([^/]+(/[^/]+){3})/[^/]+$') AS _leaf"
)

# The name of a stored table, or a DataFrame used in its place.
type Source = str | DataFrame

log = logging.getLogger(__name__)


def _parse_id_range(folder: str) -> int | None:
    partition_value = folder.rpartition("=")[2]
    return int(partition_value) if partition_value[-1].isdigit() else None


def _parse_load_id(folder: str) -> int:
    return int(folder.split("/")[1].partition("-")[0])


@dataclass(frozen=True)
class WriteResult:
    """Written rows, partitioned `by` a column, that may not belong to a table yet. An empty write has no folders."""

    tables: "Tables"
    folders: tuple[str, ...]
    columns: dict[str, str]
    by: str | None
    width: int | None

    @cached_property
    def rows(self) -> DataFrame:
        return self.tables.read_folders(self.folders, self.columns)

    def select(self, *columns: str) -> Self:
        return replace(self, columns={name: self.columns[name] for name in columns})

    def drop(self, *columns: str) -> Self:
        return self.select(*(name for name in self.columns if name not in columns))

    def __add__(self, other: Self) -> Self:
        """Combine two parts of the same write."""
        return replace(self, folders=self.folders + other.folders)


@dataclass(frozen=True)
class Table:
    """Table metadata: the schema, partition folders, partition column, range `width` and last load that changed it.

    A reader that has processed load `settled_load` can find every later change by load id. A reader that is further
    behind could miss rows that have since been overwritten or deleted.
    """

    columns: dict[str, str]
    folders: list[str]
    by: str | None
    width: int | None
    last_load: int
    settled_load: int

    @property
    def ranges(self) -> set[int | None]:
        return set(map(_parse_id_range, self.folders))

    @property
    def has_ids(self) -> bool:
        """Whether any row is partitioned under a non-null id. Until then, the folders are valid for any width."""
        return bool(self.by) and any(
            _parse_id_range(folder) is not None for folder in self.folders
        )

    @property
    def is_small(self) -> bool:
        """Whether all ids fall in one range, so that a full scan is cheaper than computing which rows to read."""
        return not self.folders or bool(self.by) and len(self.ranges - {None}) <= 1

    def width_for(self, ids: IdSet) -> int | None:
        return self.width if self.by == ids.column else None

    def folders_for(self, ids: IdSet) -> list[str]:
        """Return the partition folders that may contain any of the ids."""
        width = self.width_for(ids)
        target_ranges = ids.ranges(width)
        return [
            folder
            for folder in self.folders
            if (_parse_id_range(folder) if width else 0) in target_ranges
        ]


class Tables(Mapping[str, DataFrame]):
    """Stored tables keyed by name, and the marks that track each job's progress.

    Tables named `table.section` are written independently of each other, and can also be read together as `table`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        tables: Mapping[str, Table],
        marks: Mapping[str, Any],
    ):
        self.spark = spark
        self.folder = folder
        self.marks = marks
        self._tables = tables

    def __iter__(self) -> Iterator[str]:
        return iter(
            sorted(
                {
                    name
                    for full_name in tuple(self._tables)
                    for name in (full_name, full_name.partition(".")[0])
                }
            )
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def __contains__(self, name: object) -> bool:
        return bool(self._sections(name))

    def __getitem__(self, name: str) -> DataFrame:
        sections = self._sections(name)
        if not sections:
            raise MissingTableError(f"{self.folder.location} has no table {name}.")
        return self.read_folders(
            (folder for table in sections for folder in table.folders),
            sections[0].columns,
        )

    def _sections(self, name: object) -> list[Table]:
        return [
            self._tables[full_name]
            for full_name in tuple(self._tables)
            if name in (full_name, full_name.partition(".")[0])
        ]

    def stored(self) -> dict[str, Table]:
        """Return the metadata of every table or section."""
        return dict(self._tables)

    def snapshot(self) -> "Tables":
        """Return a point-in-time view of the tables that is unaffected by later changes."""
        return Tables(self.spark, self.folder, self.stored(), dict(self.marks))

    def table(self, name: str) -> Table:
        """Return a table's metadata."""
        if name not in self._tables:
            raise MissingTableError(f"{self.folder.location} has no table {name}.")
        return self._tables[name]

    def width_of(self, column: str) -> int | None:
        """Return the range width for a new table: as configured, or else the largest in use for the column, if any."""
        existing_widths = (
            table.width
            for table in self.stored().values()
            if table.by == column and table.has_ids
        )
        return get_configured_range_width(self.spark, column) or max(
            existing_widths, default=None
        )

    def since(self, name: str, load_id: int) -> DataFrame:
        """Return the rows inserted or updated after the given load."""
        table = self.table(name)
        newer_folders = (
            folder
            for folder in table.folders
            if min(_parse_load_id(folder), table.last_load) > load_id
        )
        rows = self.read_folders(newer_folders, table.columns | {LOAD_ID: "bigint"})
        return rows.where(f"{LOAD_ID} > {load_id}").drop(LOAD_ID)

    def look_up(self, name: str, ids: IdSet) -> DataFrame:
        """Return the rows matching the ids, pruning partitions before file listing and skipping row groups.

        Ids on a column other than the partition column only benefit from row group skipping.
        """
        table = self.table(name)
        return ids.scanning(
            self.read_folders(table.folders_for(ids), table.columns),
            table.width_for(ids),
        )

    def _is_read_whole(self, source: Source, ids: Scope) -> bool:
        return (
            ids is ALL or isinstance(source, DataFrame) or self.table(source).is_small
        )

    def near(self, source: Source, ids: Scope) -> DataFrame:
        """Return the rows matching the ids, or a superset if that is cheaper. Use for the lookup side of a join."""
        if self._is_read_whole(source, ids):
            return source if isinstance(source, DataFrame) else self[source]
        return self.look_up(source, ids)

    def having(self, source: Source, ids: Scope) -> DataFrame:
        """Return exactly the rows matching the ids."""
        rows = self.near(source, ids)
        return ids.among(rows) if self._is_read_whole(source, ids) else rows

    def read_folders(
        self, folders: Iterable[str], columns: Mapping[str, str]
    ) -> DataFrame:
        """Read the given warehouse folders as plain Parquet. Every read of stored rows goes through this method."""
        locations = [self.folder / name for name in folders]
        if not locations:
            null_exprs = ", ".join(
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
            )
            return self.spark.sql(f"SELECT {null_exprs} WHERE false")
        schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
        return self.spark.read.schema(schema).parquet(*locations)


class Draft(Tables):
    """One job's open transaction on the warehouse. Its changes become visible to others once they are committed."""

    def __init__(
        self,
        parent: "Warehouse | Draft",
        tables: dict[str, Table],
        marks: dict[str, Any],
    ):
        super().__init__(
            parent.spark,
            parent.folder,
            ChainMap(tables, parent._tables),
            ChainMap(marks, parent.marks),
        )
        self.warehouse = parent.warehouse if isinstance(parent, Draft) else parent
        self.load_id = self.warehouse.next_number()
        self._fitted_widths: dict[str, int | None] = {}

    @contextmanager
    def publishing(self) -> Iterator["Draft"]:
        """Open a nested draft whose changes are merged into this one if the block succeeds.

        This lets a job that commits in several steps run inside a larger job that commits once.
        """
        tables, marks = {}, {}
        yield Draft(self, tables, marks)
        self._tables.update(tables)
        self.marks.update(marks)

    def build_on(self, upstream: "Draft") -> None:
        """Make the uncommitted tables of `upstream` visible. This draft must then not commit before `upstream`."""
        self._tables.maps.insert(1, upstream._tables.maps[0])

    def fit_ranges(self, ids: DataFrame, column: str) -> None:
        """Estimate a column's range width, if it has none, from ids that are cheaper to compute than the full rows."""
        if not self.width_of(column):
            self._fitted_widths[column] = estimate_range_width(ids, column)

    def width_of(self, column: str) -> int | None:
        return super().width_of(column) or self._fitted_widths.get(column)

    def write_parts(
        self,
        name: str,
        rows: DataFrame,
        part_expr: str,
        parts: Iterable[str],
        by: str | None,
        like: str | None = None,
    ) -> list[WriteResult]:
        """Write rows in one pass, partitioned by a SQL expression, and return one result per value in `parts`.

        The range width is the table's if it already has ids, or else the `width_of` the `like` column, which defaults
        to `by`. If there is none, the rows' ids are computed first to estimate it.
        """
        columns = dict(rows.dtypes)
        load_id_exprs = (
            [] if columns.pop(LOAD_ID, None) else [f"{self.load_id}L AS {LOAD_ID}"]
        )
        rows = rows.selectExpr("*", *load_id_exprs, f"{part_expr} AS part")
        table = self._tables.get(name)
        width = (
            table.width
            if table and table.by == by and table.has_ids
            else by and self.width_of(like or by)
        )
        if by and not width:
            width = estimate_range_width(rows, by) or DEFAULT_IDS_PER_RANGE
        partition_paths = self._place(
            name, rows, by, width, bool(by) and self._is_widely_spread(like or by)
        )
        folders_per_part = (
            tuple(path for path in partition_paths if f"/part={value}/" in path)
            for value in parts
        )
        return [
            WriteResult(self, folders, columns, by, width)
            for folders in folders_per_part
        ]

    def _is_widely_spread(self, column: str) -> bool:
        """Return whether to rebalance before writing, given the task count and the tables partitioned by the column."""
        num_tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_ranges = max(
            (
                len(table.ranges)
                for table in self.stored().values()
                if table.by == column
            ),
            default=0,
        )
        return num_tasks > (FEW_TASKS if num_ranges > FEW_RANGES else MANY_TASKS)

    def _place(
        self,
        name: str,
        rows: DataFrame,
        by: str | None,
        width: int | None,
        rebalance: bool,
    ) -> list[str]:
        root = f"{name}/{self.load_id:08}-{uuid4().hex}"
        output = rows.selectExpr("*", f"{id_range_expr(by, width)} AS id_range")
        if rebalance:
            output = output.hint("rebalance", "part", "id_range").sortWithinPartitions(
                "part", "id_range", by
            )
        options = (
            {option.format(column=by): value for option, value in BLOOM_FILTERS.items()}
            if by
            else {}
        )
        output.write.options(**COMPACT_PARQUET, **options).partitionBy(
            "part", "id_range"
        ).parquet(self.folder / root)
        return self.folder.matching(f"{root}/{_PARTITION_GLOB}")

    def write_apart(
        self, name: str, rows: DataFrame, predicate: str, by: str | None = None
    ) -> list[WriteResult]:
        """Write rows in one pass, split by a SQL predicate. Return the non-matching part, then the matching part."""
        return self.write_parts(
            name, rows, f"if({predicate}, 'aside', 'kept')", ["kept", "aside"], by
        )

    def write(
        self,
        name: str,
        rows: DataFrame | WriteResult,
        by: str | None = None,
        like: str | None = None,
    ) -> WriteResult:
        """Stage rows on storage without adding them to the table, using its partitioning if it exists."""
        if isinstance(rows, WriteResult):
            return rows
        return self.write_parts(
            name,
            rows,
            "'kept'",
            ["kept"],
            self.table(name).by if name in self else by,
            like,
        )[0]

    def replace(
        self, name: str, rows: DataFrame | WriteResult, by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with the rows, and return them as stored."""
        written = self.write(name, rows, by)
        layout = written.columns, [*written.folders], written.by, written.width
        self._tables[name] = Table(*layout, self.load_id, self.load_id)
        return written.rows

    def append(
        self, name: str, rows: DataFrame | WriteResult, by: str | None = None
    ) -> DataFrame:
        """Append rows, creating the table if needed, and return them as stored."""
        if name not in self:
            return self.replace(name, rows, by)
        written = self._fitting(name, rows)
        table = self.table(name)
        if written.folders:
            self._tables[name] = replace(
                table,
                folders=[*table.folders, *written.folders],
                last_load=self.load_id,
            )
        return written.rows

    def append_unseen(
        self, name: str, rows: DataFrame, key: Key, by: str | None = None
    ) -> DataFrame:
        """Append the rows whose key is not in the table. The key must be unique on both sides and determine `by`."""
        if name in self:
            rows = rows.join(
                self.near(name, IdSet(rows, by) if by else ALL),
                key_columns(key),
                "left_anti",
            )
        return self.append(name, rows, by)

    def upsert(
        self,
        name: str,
        rows: DataFrame | WriteResult,
        key: Key,
        replacing: DataFrame | None = None,
    ) -> DataFrame:
        """Insert rows, replacing existing rows with the same unique key, and return them as stored.

        A new table is partitioned by the first key column. Existing rows listed in `replacing` are deleted; a row that
        moves to another range must be listed there with its previous id.
        """
        key = key_columns(key)
        if name not in self:
            return self.replace(name, rows, key[0])
        written = self._fitting(name, rows)
        stored_ranges = self.table(name).ranges
        affected_ranges = set(map(_parse_id_range, written.folders))
        key_sources = [written.rows]
        if replacing is not None:
            key_sources.append(replacing)
            if stored_ranges - affected_ranges:
                affected_ranges |= (
                    IdSet(replacing, written.by).ranges(written.width)
                    if written.by
                    else stored_ranges
                )
        keys = union_all(rows.select(*key) for rows in key_sources)
        if affected_ranges & stored_ranges:
            self._begin_overwriting(name)
            self.rewrite(name, KeySet(keys, key).outside, affected_ranges)
        return self.append(name, written)

    def remove(self, name: str, rows: DataFrame, key: Key, ids: IdSet) -> None:
        """Delete the stored rows whose key appears in `rows`. Every row to delete must have an id in `ids`.

        Only the ranges of those ids are scanned, and only the folders that contain a matching row are rewritten.
        """
        table, keys = self.table(name), KeySet(rows, key)
        if folders := table.folders if table.is_small else table.folders_for(ids):
            existing = self.read_folders(folders, table.columns).selectExpr(
                "*", _PARTITION_PATH_EXPR
            )
            existing = (
                existing
                if table.is_small
                else ids.scanning(existing, table.width_for(ids))
            )
            affected_folders = keys.among(existing).select("_leaf").distinct().collect()
            self._rewrite(
                name, {folder for (folder,) in affected_folders}, keys.outside
            )

    def keep_latest(
        self,
        name: str,
        versions: DataFrame,
        key: str,
        order_by: Sequence[str],
        row_id: str | None = None,
    ) -> None:
        """Merge new versions into the table, keeping the row that is greatest by `order_by` for each key.

        If the versions are cheap to re-read, pass their `row_id` column so that only the ranking columns are shuffled.
        """
        latest = latest_version(versions, key, order_by)
        if row_id:
            latest = deduplicate_latest(
                IdSet.stored(latest, row_id).among(versions), key, order_by
            )
        if name not in self:
            self.replace(name, latest, key)
            return
        written = self._fitting(name, latest)
        overlapping_ranges = (
            set(map(_parse_id_range, written.folders)) & self.table(name).ranges
        )
        if overlapping_ranges:
            self._begin_overwriting(name)
        self.append(name, written)
        self.rewrite(
            name,
            lambda rows: deduplicate_latest(rows, key, [*order_by, f"-{LOAD_ID}"]),
            overlapping_ranges,
        )

    def _begin_overwriting(self, name: str) -> None:
        table = self.table(name)
        if table.last_load != self.load_id:
            self._tables[name] = replace(
                table, last_load=self.load_id, settled_load=table.last_load
            )

    def rewrite(
        self,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        ranges: Collection[int | None] | None = None,
    ) -> None:
        """Rewrite the given ranges, or all by default, by applying `transform`. Rows keep their load ids."""
        folders = self.table(name).folders
        self._rewrite(
            name,
            {
                folder
                for folder in folders
                if ranges is None or _parse_id_range(folder) in ranges
            },
            transform,
        )

    def _rewrite(
        self, name: str, folders: set[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        if folders:
            table = self.table(name)
            written = self.write(
                name,
                transform(
                    self.read_folders(folders, table.columns | {LOAD_ID: "bigint"})
                ),
            )
            unchanged_folders = [
                folder for folder in table.folders if folder not in folders
            ]
            self._tables[name] = replace(
                table, folders=[*unchanged_folders, *written.folders]
            )

    def _fitting(self, name: str, rows: DataFrame | WriteResult) -> WriteResult:
        written = self.write(name, rows)
        table = self.table(name)
        if missing_columns := table.columns.items() - written.columns.items():
            raise SchemaMismatchError(
                f"Rows for {name} lack the columns {sorted(missing_columns)}."
            )
        if written.by != table.by or written.width != table.width and table.has_ids:
            written = self.write(name, written.rows)
        if written.width != table.width:
            self._tables[name] = replace(table, width=written.width)
        return written


class Warehouse(Tables):
    """The committed tables in a folder, which need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        folder = Folder(configure(spark, TABLE_SETTINGS), location)
        latest_commit_path = folder.last_matching(f"{COMMIT_LOG_FOLDER}/*.json")
        empty_commit = {"number": 0, "issued": 0, "tables": {}, "marks": {}}
        commit = (
            json.loads(folder.read_text(latest_commit_path))
            if latest_commit_path
            else empty_commit
        )
        tables = {name: Table(**table) for name, table in commit["tables"].items()}
        super().__init__(spark, folder, tables, commit["marks"])
        self._number = commit["number"]
        self._issued = commit["issued"]
        self._lock = Lock()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared checkpoint folder that lasts as long as the Spark application."""
        return cls(spark, scratch_location(spark, "warehouse"))

    def next_number(self) -> int:
        """Allocate the warehouse's next sequence number, for a load id or a block of row ids."""
        with self._lock:
            self._issued += 1
            return self._issued

    @contextmanager
    def publishing(self) -> Iterator[Draft]:
        """Open a draft and commit its changes atomically if the block succeeds. Nothing is committed on failure.

        Threads may hold drafts concurrently as long as they change different tables and marks.
        """
        tables, marks = {}, {}
        yield Draft(self, tables, marks)
        with self._lock:
            commit = {"tables": self._tables | tables, "marks": self.marks | marks}
            if commit["tables"] == self._tables and commit["marks"] == self.marks:
                return
            commit |= {"number": self._number + 1, "issued": self._issued}
            commit_path = f"{COMMIT_LOG_FOLDER}/{commit['number']:012}.json"
            if not self.folder.create_file(
                commit_path, json.dumps(commit, default=asdict).encode()
            ):
                raise ConcurrentWriteError(
                    f"Another process has published to {self.folder.location}."
                )
            self._number += 1
            self._tables.update(tables)
            self.marks.update(marks)
        log.info(
            "Published %s with changes to: %s",
            commit_path,
            ", ".join([*tables, *marks]),
        )

    def unused_paths(self) -> list[str]:
        """Return old commit records and unreferenced folders, whether superseded or orphaned by a failed job.

        The library never deletes them. Remove them while no job is running, to free space or complete an erasure.
        """
        used = {folder for table in self._tables.values() for folder in table.folders}
        unused = [
            folder
            for folder in self.folder.matching(f"[!_]*/*/{_PARTITION_GLOB}")
            if folder not in used
        ]
        return [
            self.folder / name
            for name in self.folder.matching(f"{COMMIT_LOG_FOLDER}/*.json")[:-1]
            + unused
        ]

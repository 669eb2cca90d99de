"""Id range partitioning, and id sets for pruning partitions and filtering rows.

Source systems assign ids sequentially, so a day's inserts and corrections fall into few ranges. Each range covers a
fixed number of consecutive ids, set when its table is first written. A growing table gains ranges but never widens
them, so the I/O cost of a correction is independent of table size, and the layout needs no maintenance.

The default width suits sequential ids. Sparse ids, such as hashes, would each end up in their own partition. Unless a
width is configured, it is therefore estimated from the first ids of each kind before any rows are written.
"""

from copy import copy
from functools import cache, partial
from itertools import batched, groupby, pairwise
from statistics import median_low
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, isnull, percentile_approx

from martwright.session import compute_once
from martwright.sources.scratch import materialize

IDS_PER_RANGE = "spark.martwright.idsPerRange"
DEFAULT_IDS_PER_RANGE = 1 << 22
MAX_IDS_PER_RANGE = 1 << 62

# Ids within this many default ranges of zero keep the default width: however sparse, they create few partitions.
NEAR_RANGES = 16

# Number of quantile buckets used to estimate the gap between ids.
MEASURED_SHARES = 64

# Number of consecutive ids whose counts are packed into one row.
IDS_PER_TALLY = 16

# Up to this many ids are pushed down as an IN list, so that Bloom filters and dictionaries can skip row groups.
LISTED_IDS = 1000

# Larger sets are pushed down as at most this many BETWEEN predicates; adjacent spans are merged to fit the limit.
MAX_SPANS = 16

# An id set is stored as one bitmap row per block of 512 consecutive ids. Null uses a sentinel block that no id maps to.
WORDS_PER_BLOCK = 8
_NULL_BLOCK = 1 << 62

# Up to this many blocks, of about 100 bytes each, are collected to the driver instead of being materialized.
FETCHED_BLOCKS = 4096

# Maximum number of blocks to broadcast.
FEW_BLOCKS = 250_000

# The minimum and maximum id in one range. Null has its own span.
type Span = tuple[int, int] | tuple[None, None]


def get_configured_range_width(spark: SparkSession, column: str) -> int | None:
    """Return the width set by `spark.martwright.idsPerRange.<column>`, falling back to the global setting."""
    configured = spark.conf.get(f"{IDS_PER_RANGE}.{column}", None) or spark.conf.get(
        IDS_PER_RANGE, None
    )
    return int(configured) if configured else None


def count_rows_by_id(rows: DataFrame, column: str) -> DataFrame:
    """Return the row `count` for each id, including null. Adjacent ids are packed into one row for the shuffle."""
    bucketed = rows.selectExpr(
        f"{column} & -{IDS_PER_TALLY} AS _low",
        f"nvl({column}, 0) & {IDS_PER_TALLY - 1} AS _step",
    )
    count_exprs = ", ".join(
        f"count_if(_step = {offset})" for offset in range(IDS_PER_TALLY)
    )
    bucket_counts = bucketed.groupBy("_low").agg(
        expr(f"array({count_exprs}) AS _counts")
    )
    id_counts = bucket_counts.selectExpr(
        "_low", "posexplode(_counts) AS (_step, count)"
    ).where("count > 0")
    return id_counts.selectExpr(f"_low + _step AS {column}", "count")


def estimate_range_width(rows: DataFrame, column: str) -> int | None:
    """Estimate a width that puts about as many of these ids in a range as the default does for consecutive ids.

    The gap between ids comes from the median quantile bucket of the distinct ids, so it is robust to hot keys,
    outliers, and gaps between the sequences of different source systems. Returns None if there are no non-null ids.
    """
    ids = count_rows_by_id(rows, column).where(f"{column} IS NOT NULL")
    probabilities = [i / MEASURED_SHARES for i in range(MEASURED_SHARES + 1)]
    count, quantiles = ids.select(
        F.count("*"), percentile_approx(column, probabilities)
    ).first()
    if not count:
        return None
    if max(-quantiles[0], quantiles[-1]) < NEAR_RANGES * DEFAULT_IDS_PER_RANGE:
        return DEFAULT_IDS_PER_RANGE
    bucket_widths = [high - low for low, high in pairwise(quantiles) if low < high]
    id_gap = (
        median_low(bucket_widths) * len(bucket_widths) // count if bucket_widths else 1
    )
    return min(DEFAULT_IDS_PER_RANGE << (id_gap // 2).bit_length(), MAX_IDS_PER_RANGE)


def id_range_expr(column: str | None, width: int | None) -> str:
    """Return SQL for an id's range number. Null has its own range; without a width, all rows share one range."""
    return f"{column} DIV {width}" if width else "0L"


def _range_number(value: int | None, width: int | None) -> int | None:
    """Return the range number of a single id, matching `id_range_expr`."""
    if not width:
        return 0
    return (
        None if value is None else value // width if value >= 0 else -(-value // width)
    )


def _block(column: str) -> str:
    return f"nvl(shiftright(bigint({column}), 9), {_NULL_BLOCK}L)"


def _word_index_expr(column: str) -> str:
    return f"int(shiftright(nvl({column}, 0L), 6) & {WORDS_PER_BLOCK - 1})"


def _bit_mask_expr(column: str) -> str:
    return f"shiftleft(1L, int(nvl({column}, 0L) & 63))"


def _is_bit_set_expr(column: str) -> str:
    return f"(_id_bits[{_word_index_expr(column)}] & {_bit_mask_expr(column)}) <> 0"


def _decode_block_ids(block: Row) -> list[int | None]:
    _, bits, low, high = block
    return (
        [None]
        if low is None
        else [
            n
            for n in range(low, high + 1)
            if bits[n // 64 % WORDS_PER_BLOCK] >> n % 64 & 1
        ]
    )


class _IdBitmap:
    """A bitmap of the values in an `_id` column, computed lazily and cached.

    Sequential ids take about one bit each, so a set of many millions can be broadcast, which avoids shuffling the rows
    tested against it. Sparse ids take one row each and are joined like any other table.
    """

    def __init__(self, ids: DataFrame):
        positions = ids.selectExpr(
            "_id",
            f"{_block('_id')} AS _id_block",
            f"{_word_index_expr('_id')} AS w",
            f"{_bit_mask_expr('_id')} AS bit",
        )
        word_exprs = ", ".join(
            f"bit_or(if(w = {i}, bit, 0L))" for i in range(WORDS_PER_BLOCK)
        )
        agg_exprs = (
            f"array({word_exprs}) AS _id_bits",
            "min(_id) AS low",
            "max(_id) AS high",
        )
        self._rows = positions.groupBy("_id_block").agg(*map(expr, agg_exprs))
        self.store, self.fetched, self.listed = (
            compute_once(self._store),
            compute_once(self._fetch),
            compute_once(self._list),
        )
        self.table, self.spans = compute_once(self._table), cache(self._spans)

    def _store(self) -> DataFrame:
        self._rows = materialize(self._rows, "ids")
        return self._rows

    def _fetch(self) -> list[Row] | None:
        """Collect the blocks to the driver, or return None if there are more than `FETCHED_BLOCKS`."""
        blocks = self._rows.take(FETCHED_BLOCKS + 1)
        return blocks if len(blocks) <= FETCHED_BLOCKS else None

    def _list(self) -> set[int | None] | None:
        """Return the decoded ids, or None if there are more than `LISTED_IDS`."""
        blocks = self.fetched()
        if (
            blocks is None
            or sum(
                (word % 2**64).bit_count() for _, bits, *_ in blocks for word in bits
            )
            > LISTED_IDS
        ):
            return None
        return {value for block in blocks for value in _decode_block_ids(block)}

    def _table(self) -> DataFrame:
        """Return the blocks with a join hint. Bitmaps compress so well that file size would mislead the planner."""
        if (blocks := self.fetched()) is None:
            materialized = self.store().select("_id_block", "_id_bits")
            return materialized.hint(
                "broadcast" if materialized.count() <= FEW_BLOCKS else "merge"
            )
        block_ids, bits, *_ = zip(*blocks, strict=True)
        return broadcast(
            self._rows.sparkSession.createDataFrame(
                pa.table({"_id_block": block_ids, "_id_bits": bits})
            )
        )

    def _spans(self, width: int | None) -> list[Span]:
        """Return the min and max id per range. Only blocks that cross a range boundary need to be decoded."""
        if (blocks := self.fetched()) is None:
            crosses_range = (
                f"{id_range_expr('low', width)} <> {id_range_expr('high', width)}"
            )
            bounds = self.store().selectExpr(
                "*",
                f"explode(if({crosses_range}, sequence(low, high), array(low, high))) AS _id",
            )
            bounds = bounds.where(_is_bit_set_expr("_id")).selectExpr(
                "_id", f"{id_range_expr('_id', width)} AS range"
            )
            spans = bounds.groupBy("range", isnull("_id")).agg(
                F.min("_id"), F.max("_id")
            )
            return [(low, high) for *_, low, high in spans.collect()]
        get_range, bounds = partial(_range_number, width=width), set()
        for block in blocks:
            bounds.update(
                (block.low, block.high)
                if get_range(block.low) == get_range(block.high)
                else _decode_block_ids(block)
            )
        groups = (
            list(group) for _, group in groupby(sorted(bounds - {None}), get_range)
        )
        return [(group[0], group[-1]) for group in groups] + (
            [(None, None)] if None in bounds else []
        )


class IdSet:
    """The distinct values of an id column, including null. Spark evaluates them only when they are needed."""

    def __init__(self, rows: DataFrame, column: str, are_distinct: bool = False):
        self.column = column
        ids = rows.selectExpr(f"bigint({column}) AS _id")
        self._distinct = (lambda: ids) if are_distinct else ids.distinct
        self._blocks = _IdBitmap(ids)

    @classmethod
    def stored(cls, rows: DataFrame, column: str) -> Self:
        """Create a materialized set. Use this for ids that take joins to compute or are looked up in many tables."""
        ids = cls(rows, column)
        candidates = ids._blocks.store().selectExpr(
            "_id_bits", "explode_outer(sequence(low, high)) AS _id"
        )
        ids._distinct = compute_once(
            partial(
                materialize,
                candidates.where(_is_bit_set_expr("_id")).select("_id"),
                "ids",
            )
        )
        return ids

    def named(self, column: str) -> Self:
        """Return a copy that matches the same ids against a different column."""
        renamed = copy(self)
        renamed.column = column
        return renamed

    @property
    def rows(self) -> DataFrame:
        """The distinct ids as a DataFrame."""
        return self._distinct().toDF(self.column)

    def is_empty(self) -> bool:
        return self._blocks.fetched() == []

    def are_few(self) -> bool:
        return self._blocks.listed() is not None

    def ranges(self, width: int | None) -> set[int | None]:
        return {_range_number(low, width) for low, _ in self._blocks.spans(width)}

    def _listing(self) -> str | None:
        """Return an IN-list SQL predicate, or None if the set is too large. Treat a SQL null result as false."""
        if (ids := self._blocks.listed()) is None:
            return None
        predicates = [f"{self.column} IS NULL" if None in ids else "false"]
        if values := sorted(ids - {None}):
            predicates.append(
                f"{self.column} IN ({', '.join(f'{value}L' for value in values)})"
            )
        return " OR ".join(predicates)

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        is_member = (
            f"{_block(self.column)} = _id_block AND {_is_bit_set_expr(self.column)}"
        )
        return rows.join(self._blocks.table(), expr(is_member), how)

    def among(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set."""
        return (
            rows.where(predicate)
            if (predicate := self._listing())
            else self._joined(rows, "left_semi")
        )

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is not in the set."""
        return (
            rows.where(f"({predicate}) IS NOT TRUE")
            if (predicate := self._listing())
            else self._joined(rows, "left_anti")
        )

    def flag(self, rows: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean column indicating whether each row's id is in the set."""
        if predicate := self._listing():
            return rows.selectExpr("*", f"({predicate}) IS TRUE AS {flag_column}")
        joined = self._joined(rows, "left")
        return joined.selectExpr(
            "* EXCEPT (_id_block, _id_bits)", f"_id_block IS NOT NULL AS {flag_column}"
        )

    def scanning(self, rows: DataFrame, width: int | None) -> DataFrame:
        """Return the rows whose id is in the set, using a predicate that is pushed down to the Parquet scan."""
        if self._blocks.listed() is not None:
            return self.among(rows)
        spans = sorted(set(self._blocks.spans(width)) - {(None, None)})
        predicates = [
            (
                f"{self.column} IS NULL"
                if (None, None) in self._blocks.spans(width)
                else "false"
            )
        ]
        for group in batched(spans, len(spans) // MAX_SPANS + 1):
            predicates.append(
                f"{self.column} BETWEEN {group[0][0]}L AND {group[-1][1]}L"
            )
        return self.among(rows.where(" OR ".join(predicates)))


class AllIds:
    """A substitute for `IdSet` that matches every id, for steps that process full tables."""

    def named(self, column: str) -> Self:
        return self

    def are_few(self) -> bool:
        return False

    def among(self, rows: DataFrame) -> DataFrame:
        return rows


ALL = AllIds()

type Scope = IdSet | AllIds


def propagate_scope(scope: Scope, rows: DataFrame, column: str) -> Scope:
    """Derive a new scope from a column of the rows selected by `scope`. `ALL` propagates unchanged."""
    return ALL if scope is ALL else IdSet(rows, column)

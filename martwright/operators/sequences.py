"""Skew-aware window functions that avoid processing a hot key in a single task.

Non-skewed keys use a regular window. Hot keys are range-partitioned into consecutive slices. Each slice is
windowed independently and aggregated into one summary row. A second window over the summaries gives each slice
the values it needs from the others, such as the previous row or the running total.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, spark_partition_id

from martwright.operators.joins import lookup
from martwright.session import get_hot_key_threshold
from martwright.sources.scratch import materialize

SLICES_PER_PARTITION = 3

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class Scan:
    """A window function over `value`, with SQL templates for merging its per-slice results."""

    value: str
    function: str
    frame: str
    slice_summary: str
    summary_frame: str
    combined: str


def lag_value(value: str) -> Scan:
    """Build a scan for the previous row's value, or null on a key's first row. `value` must not be null."""
    return Scan(
        value, "lag", "", "max_by({value}, {order})", "", "coalesce({own}, {others})"
    )


def lead_value(value: str) -> Scan:
    """Build a scan for the next row's value, or null on a key's last row. `value` must not be null."""
    return Scan(
        value, "lead", "", "min_by({value}, {order})", "", "coalesce({own}, {others})"
    )


def final(value: str) -> Scan:
    """Build a scan for the value on each key's last row."""
    return Scan(
        value,
        "last",
        _UNBOUNDED_FRAME,
        "max_by({value}, {order})",
        _UNBOUNDED_FRAME,
        "{others}",
    )


def total(value: str) -> Scan:
    """Build a scan for the sum over all rows of each key."""
    return Scan(
        value, "sum", _UNBOUNDED_FRAME, "sum({value})", _UNBOUNDED_FRAME, "{others}"
    )


def running_sum(value: str) -> Scan:
    """Build a scan for the cumulative sum, including the current row. `value` must not be null."""
    return Scan(
        value,
        "sum",
        _CUMULATIVE_FRAME,
        "sum({value})",
        _PRECEDING_FRAME,
        "{own} + coalesce({others}, 0)",
    )


def preceding_max(value: str) -> Scan:
    """Build a scan for the maximum over all preceding rows, or null on a key's first row."""
    return Scan(
        value,
        "max",
        _PRECEDING_FRAME,
        "max({value})",
        _PRECEDING_FRAME,
        "greatest({own}, {others})",
    )


def find_skewed_keys(rows: DataFrame, key: str, threshold: int) -> DataFrame:
    """Return the keys with more than `threshold` rows."""
    return rows.groupBy(key).count().where(f"count > {threshold}").drop("count")


def largest_group(rows: DataFrame, key: str) -> int:
    """Return the row count of the most frequent key."""
    max_count_row = (
        rows.groupBy(key).count().select("count").orderBy(desc("count")).first()
    )
    return max_count_row[0] if max_count_row else 0


def _slice_count(rows: DataFrame) -> int:
    return SLICES_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by a non-null key, with a total order within each key."""

    key: str
    order: tuple[str, ...]
    ordinary: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str,
        order_by: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> Self:
        """Count rows per key and range-partition any hot keys into slices.

        If given, `sized_by` is counted instead: a cheaper DataFrame with at least as many rows for every key.
        """
        spark = rows.sparkSession
        sizing_df = (rows if sized_by is None else sized_by).where(f"{key} IS NOT NULL")
        if largest_group(sizing_df, key) <= get_hot_key_threshold(spark):
            return cls(key, tuple(order_by), rows)
        hot_keys = find_skewed_keys(
            sizing_df, key, get_hot_key_threshold(spark)
        ).selectExpr("*", "true AS _hot")
        flagged_df = materialize(lookup(rows, hot_keys, key, "left"), "flagged_rows")
        partitioned_df = (
            flagged_df.where("_hot")
            .drop("_hot")
            .repartitionByRange(_slice_count(rows), key, *order_by)
        )
        # Every action resamples the range boundaries, so materialize to keep the slice ids stable.
        sliced_df = materialize(
            partitioned_df.withColumn("_slice", spark_partition_id()), "slices"
        )
        return cls(
            key,
            tuple(order_by),
            flagged_df.where("_hot IS NULL").drop("_hot"),
            sliced_df,
        )

    def scan(self, **scans: Scan) -> Self:
        """Add one column per scan."""
        columns = [
            f"{self._own(scan, self.key)} AS {name}" for name, scan in scans.items()
        ]
        sliced_df = None if self.sliced is None else self._scan_slices(scans)
        return replace(
            self, ordinary=self.ordinary.selectExpr("*", *columns), sliced=sliced_df
        )

    def where(self, condition: str) -> Self:
        """Filter the rows that later scans see, without reshuffling non-skewed keys."""
        sliced_df = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced_df)

    def rows(self) -> DataFrame:
        """Return the rows for all keys, including the columns added so far."""
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop("_slice"))
        )

    def _own(self, scan: Scan, partition_by: str) -> str:
        window = (
            f"PARTITION BY {partition_by} ORDER BY {', '.join(self.order)} {scan.frame}"
        )
        return f"{scan.function}({scan.value}) OVER ({window})"

    def _scan_slices(self, scans: dict[str, Scan]) -> DataFrame:
        sort_key = f"struct({', '.join(self.order)})"
        summary_exprs, carry_exprs, columns = [], [], []
        for name, scan in scans.items():
            carry_col = f"_others_{name}"
            window = f"PARTITION BY {self.key} ORDER BY _slice {scan.summary_frame}"
            local_expr = self._own(scan, f"{self.key}, _slice")
            summary_exprs.append(
                expr(
                    f"{scan.slice_summary.format(value=scan.value, order=sort_key)} AS {name}"
                )
            )
            carry_exprs.append(
                f"{scan.function}({name}) OVER ({window}) AS {carry_col}"
            )
            columns.append(
                f"{scan.combined.format(own=local_expr, others=carry_col)} AS {name}"
            )
        slice_key = [self.key, "_slice"]
        carry_df = (
            self.sliced.groupBy(*slice_key)
            .agg(*summary_exprs)
            .selectExpr(*slice_key, *carry_exprs)
        )
        joined_df = lookup(
            self.sliced, materialize(carry_df, "slice_carries"), slice_key
        )
        return joined_df.repartition(_slice_count(joined_df), *slice_key).selectExpr(
            *self.sliced.columns, *columns
        )

"""Point-in-time joins: match each row to the validity period that contains its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martwright.operators.joins import lookup
from martwright.operators.sequences import (
    Sequences,
    find_skewed_keys,
    largest_group,
    running_sum,
)
from martwright.sources.scratch import materialize

PERIODS_PER_BLOCK = 64


def period_contains(
    timestamp: str, start: str = "valid_from", end: str = "valid_to"
) -> str:
    """Return a SQL predicate for `timestamp` being in [start, end). A null end means the period is open-ended."""
    return f"({start} <= {timestamp} AND ({end} IS NULL OR {timestamp} < {end}))"


class Timeline:
    """A reusable index of non-overlapping periods per key for point-in-time joins.

    Joining on the key alone compares each row with every period of that key, which is quadratic for keys with
    both many rows and a long history. Long histories are therefore indexed as a hierarchy of blocks of
    consecutive periods. Each row is resolved to its block top-down, with one small join per level and at most
    `block_size` candidates per join. If there are no long histories, a single join is used.
    """

    def __init__(
        self, periods: DataFrame, key: str, block_size: int = PERIODS_PER_BLOCK
    ):
        self.key = key
        self.periods = periods
        self.longest = largest_group(periods, key)
        self._blocked = periods
        self._levels: list[DataFrame] = []
        if self.longest > block_size:
            self._cut_into_blocks(block_size)

    def attach(
        self, df: DataFrame, timestamp: str, columns: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join each row to the period containing `timestamp`, adding `columns` (SQL expressions over the period).

        Set `how` to inner to drop unmatched rows, left to keep them, or left_anti to return only those rows.
        """
        join_keys = [self.key]
        in_period = period_contains(timestamp, "_from", "_to")
        if self._levels:
            join_keys.append("_block")
            df = df.selectExpr("*", "0L AS _block")
        for level in self._levels:
            df = lookup(df, level, join_keys, "left", in_period)
            df = df.withColumn("_block", expr("coalesce(_inner, 0)")).drop(
                "_inner", "_from", "_to"
            )
        periods = self._blocked.selectExpr(
            *join_keys, "valid_from AS _from", "valid_to AS _to", *columns
        )
        return lookup(df, periods, join_keys, how, in_period).drop(
            "_block", "_from", "_to"
        )

    def _cut_into_blocks(self, block_size: int) -> None:
        hot_keys = materialize(
            find_skewed_keys(self.periods, self.key, block_size), "long_histories"
        )
        short_histories = lookup(self.periods, hot_keys, self.key, "left_anti")
        long_histories = Sequences.of(
            lookup(self.periods, hot_keys, self.key, "left_semi"),
            self.key,
            ["valid_from"],
        )
        numbered = materialize(
            long_histories.scan(_number=running_sum("1")).rows(), "numbered_periods"
        )
        self._blocked = short_histories.selectExpr("*", "0L AS _block").unionByName(
            numbered.selectExpr(
                "* EXCEPT (_number)", f"(_number - 1) DIV {block_size} AS _block"
            )
        )
        span = block_size
        while span < self.longest:
            level = numbered.groupBy(
                self.key,
                expr(f"(_number - 1) DIV {span * block_size} AS _block"),
                expr(f"(_number - 1) DIV {span} AS _inner"),
            ).agg(
                expr("min(valid_from) AS _from"),
                expr("max_by(valid_to, _number) AS _to"),
            )
            self._levels.insert(0, materialize(level, "period_blocks"))
            span *= block_size

"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

Key = str | Sequence[str]


def key_columns(key: Key) -> list[str]:
    """Normalise a single-column or composite key to a list of column names."""
    return [key] if isinstance(key, str) else list(key)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Key,
    how: str = "inner",
    where: str | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key. Null keys never match.

    No broadcast hint is used. Spark broadcasts the lookup table if it is small enough; otherwise adaptive query
    execution (AQE) splits the skewed partitions of `df`. AQE can only do that when both inputs come directly from
    the join's own shuffles, but a table that was just grouped by the key would reuse its partitioning
    instead. Null-safe equality hashes the key differently, which forces a shuffle on that side too.
    """
    key_aliases = {name: f"_looked_up_{name}" for name in key_columns(key)}
    conditions = [
        f"{name} <=> {alias} AND {alias} IS NOT NULL"
        for name, alias in key_aliases.items()
    ]
    if where:
        conditions.append(f"({where})")
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    )
    return (
        joined
        if how in ("left_semi", "left_anti")
        else joined.drop(*key_aliases.values())
    )


def distinct_keys(df: DataFrame, key: Key) -> DataFrame:
    """Return the distinct keys. Map-side deduplication prevents hot keys from skewing the shuffle."""
    return df.selectExpr(*key_columns(key)).distinct()


def semi_join(df: DataFrame, other_df: DataFrame, key: Key) -> DataFrame:
    """Return the rows whose key exists in `other_df`."""
    return lookup(df, distinct_keys(other_df, key), key, "left_semi")


def without_keys(df: DataFrame, other_df: DataFrame, key: Key) -> DataFrame:
    """Return the rows whose key is null or missing from `other_df` (left anti join)."""
    return lookup(df, distinct_keys(other_df, key), key, "left_anti")


def flag_matching_keys(
    df: DataFrame, other_df: DataFrame, key: Key, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in `other_df`."""
    flagged_keys = distinct_keys(other_df, key).selectExpr(
        "*", f"true AS {flag_column}"
    )
    return lookup(df, flagged_keys, key, "left").withColumn(
        flag_column, expr(f"{flag_column} IS NOT NULL")
    )


def find_duplicate_key_rows(df: DataFrame, key: Key) -> DataFrame:
    """Return all rows whose non-null key occurs more than once."""
    duplicate_keys = df.groupBy(*key_columns(key)).count().where("count > 1")
    return lookup(df, duplicate_keys, key, "left_semi")

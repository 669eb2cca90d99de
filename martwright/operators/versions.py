"""Deduplicate, assign ids to and compare the rows of append-only logs."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct
from pyspark.sql.types import StructType

from martwright.operators.joins import Key, key_columns


def _top_row_per_key(df: DataFrame, key: Key, sort_exprs: Sequence[str]) -> DataFrame:
    """Return the top-ranked row per key.

    Spark also applies this form of rank filter before the shuffle, so a hot key shuffles only one row per task.
    """
    window = (
        f"PARTITION BY {', '.join(key_columns(key))} ORDER BY {', '.join(sort_exprs)}"
    )
    return (
        df.selectExpr("*", f"row_number() OVER ({window}) AS _rank")
        .where("_rank = 1")
        .drop("_rank")
    )


def latest_version(df: DataFrame, key: Key, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to `order_by`. Nulls sort lowest."""
    return _top_row_per_key(
        df, key, [f"{column} DESC NULLS LAST" for column in order_by]
    )


def get_earliest_version(df: DataFrame, key: Key, order_by: Sequence[str]) -> DataFrame:
    """Return the earliest row per key according to `order_by`. Nulls sort lowest."""
    return _top_row_per_key(
        df, key, [f"{column} ASC NULLS FIRST" for column in order_by]
    )


def get_newer_versions(
    df: DataFrame, current_df: DataFrame | None, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key if the key is new or the row is newer than its match in `current_df`."""
    latest_df = latest_version(df, key, order_by)
    if current_df is None:
        return latest_df
    sort_key = f"struct({', '.join(order_by)})"
    joined_df = latest_df.join(
        current_df.selectExpr(key, f"{sort_key} AS _standing"), key, "left"
    )
    return joined_df.where(f"_standing IS NULL OR {sort_key} > _standing").drop(
        "_standing"
    )


def assign_ids(
    df: DataFrame, id_col: str, last_id: int, order_by: Sequence[str] = ()
) -> DataFrame:
    """Add unique ids greater than `last_id`, strictly increasing in `order_by` order if given.

    Each partition uses its own id range, so ids are not consecutive and no task processes all rows.
    The ids are non-deterministic until persisted: write the result and read it back before using them.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return df.selectExpr(
        f"monotonically_increasing_id() + {last_id + 1} AS {id_col}", "*"
    )


def assign_ids_in_block(
    df: DataFrame, id_col: str, block: int, row_bits: int = 29
) -> DataFrame:
    """Add unique ids in row order from a block of 2**40 ids. The caller must not reuse a block.

    Unlike `assign_ids`, this does not need the current maximum id, so writers can assign ids concurrently. The block
    is split across at most `2**(40 - row_bits)` tasks, and the job fails if any task exceeds `2**row_bits` rows.
    """
    indexed_df = df.coalesce(1 << (40 - row_bits)).selectExpr(
        "monotonically_increasing_id() AS _place", "*"
    )
    offset = f"_place % {1 << 33}"
    checked_offset = f"if({offset} < {1 << row_bits}, {offset}, raise_error('Use more partitions or more row_bits to number rows.'))"
    id_expr = f"{block << 40}L + (_place >> 33 << {row_bits}) + {checked_offset}"
    return indexed_df.selectExpr(f"{id_expr} AS {id_col}", "* EXCEPT (_place)")


def evolve_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Any]
) -> DataFrame:
    """Cast `df` to a wider schema, adding missing columns as null and then filling nulls from `defaults`."""
    columns = []
    for field in schema:
        value = col(field.name) if field.name in df.columns else lit(None)
        if field.name in defaults:
            value = coalesce(value, lit(defaults[field.name]))
        columns.append(value.cast(field.dataType).alias(field.name))
    return df.select(*columns)


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of `left_df` with no match in `right_df` on `columns`, treating nulls as equal."""
    join_key = struct(*columns)
    return left_df.join(
        right_df.select(join_key.alias("_other")),
        join_key == col("_other"),
        "left_anti",
    )


def snapshot_diff(
    before: DataFrame,
    after: DataFrame,
    labels: tuple[str, str] = ("BEFORE_ONLY", "AFTER_ONLY"),
) -> DataFrame:
    """Return the distinct rows found in only one snapshot, labelled in `side`. Nulls are treated as equal."""
    combined_df = before.selectExpr("*", "1 AS _side").unionByName(
        after.selectExpr("*", "2 AS _side")
    )
    diff_df = (
        combined_df.groupBy(*before.columns)
        .agg(expr("bit_or(_side) AS _side"))
        .where("_side < 3")
    )
    return diff_df.selectExpr(
        f"elt(_side, '{labels[0]}', '{labels[1]}') AS side", *before.columns
    )

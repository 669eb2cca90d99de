"""Aggregate child tables to their parent's grain without double counting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType

from martwright.operators.joins import Key, key_columns

# Output column -> SQL aggregate.
Measures = Mapping[str, str]


def aggregate(df: DataFrame, key: Key, measures: Measures) -> DataFrame:
    """Group by `key` and compute the named measures."""
    return df.groupBy(*key_columns(key)).agg(
        *(expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def rollup_to_grain(
    parent_df: DataFrame, key: str, children: Sequence[tuple[DataFrame, Measures]]
) -> DataFrame:
    """Add each child's measures to `parent_df`, which must have one row per key. Missing measures default to 0.

    Each child is aggregated before the join. This prevents join fan-out, reduces hot keys before the
    shuffle, and lets all joins share the same partitioning.
    """
    joined_df = parent_df
    for child_df, measures in children:
        joined_df = joined_df.join(aggregate(child_df, key, measures), key, "left")
    measure_exprs = [
        f"coalesce({name}, 0) AS {name}"
        for _, measures in children
        for name in measures
    ]
    return joined_df.selectExpr(*parent_df.columns, *measure_exprs)


def with_decimal_precision(df: DataFrame, precision: int) -> DataFrame:
    """Cast every decimal column to `precision`, preserving its scale. Overflow raises an error."""
    return df.selectExpr(
        *(
            (
                f"CAST({field.name} AS decimal({precision},{field.dataType.scale})) AS {field.name}"
                if isinstance(field.dataType, DecimalType)
                else field.name
            )
            for field in df.schema
        )
    )

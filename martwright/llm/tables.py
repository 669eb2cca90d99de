"""Helpers for adding columns to and filtering document DataFrames, regardless of their other columns."""

from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, translate, xxhash64

# Broadcast up to this many row keys (16 bytes each) to avoid shuffling the document text in joins.
MAX_BROADCAST_KEYS = 1_000_000


def temp_column_name() -> str:
    """Return a unique name for a temporary column."""
    return f"_{uuid4().hex}"


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column with the same name."""
    struct_col = temp_column_name()
    df = df.withColumn(struct_col, struct)
    return df.withColumns(
        {
            field: col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def row_key() -> Column:
    """Build a key that identifies a row even if its `doc_id` is null or not unique. Only duplicate rows share a key."""
    return F.struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def _join_on_row_key(docs: DataFrame, keyed_df: DataFrame, how: str) -> DataFrame:
    key_col = temp_column_name()
    keys = keyed_df.select(col("key").alias(key_col))
    return docs.join(
        broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys,
        row_key() == col(key_col),
        how,
    )


def semi_join_by_row_key(docs: DataFrame, keyed_df: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is in the `key` column of a materialized DataFrame."""
    return _join_on_row_key(docs, keyed_df, "left_semi")


def anti_join_by_row_key(docs: DataFrame, keyed_df: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is not in the `key` column of a materialized DataFrame."""
    return _join_on_row_key(docs, keyed_df, "left_anti")


def first_row_per_group(df: DataFrame, group_by: Column, order_by: Column) -> DataFrame:
    """Return the first row per group. Spark also applies the limit before the shuffle, so skewed groups stay cheap."""
    key_col = temp_column_name()
    rank_col = temp_column_name()
    ranked = df.withColumn(key_col, group_by).withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(order_by))
    )
    return ranked.where(col(rank_col) == 1).drop(key_col, rank_col)

"""Helpers for adding result columns to DataFrames with arbitrary schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from genotally.runtime.broadcasts import broadcast_if_small


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def document_key() -> Column:
    """Return a non-null join key built from the hashes of `doc_id` and `text`."""
    return struct(
        xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")
    )


def join_lookup(
    df: DataFrame, join_key: Column, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Match `join_key` to the `key` column of `lookup` and add its other columns to `df`.

    `lookup` is read once to measure its size and again for the join, so it should be materialized.
    If it is small, it is broadcast to avoid shuffling `df`; otherwise both sides are shuffled and
    Spark splits skewed partitions.
    """
    key_col = unique_column_name(df, "key")
    lookup_col = unique_column_name(df, "facts")
    nested = broadcast_if_small(
        lookup.select(struct(*lookup.columns).alias(lookup_col))
    )
    joined = df.withColumn(key_col, join_key).join(
        nested, col(key_col) == col(lookup_col)["key"], how
    )
    new_columns = {
        name: col(lookup_col)[name] for name in lookup.columns if name != "key"
    }
    return joined.withColumns(new_columns).drop(key_col, lookup_col)

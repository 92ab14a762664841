"""Constraint checks. Each returns the violations, so a valid table yields an empty DataFrame."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    greatest,
    inline,
    length,
    lit,
    struct,
    when,
)


def find_missing_values(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return rows with nulls in required columns, listing those columns in ``missing_columns``."""
    missing_cols = array_compact(
        array(*(when(col(c).isNull(), c) for c in required_cols))
    )
    any_missing = greatest(lit(False), *(col(c).isNull() for c in required_cols))
    return df.filter(any_missing).withColumn("missing_columns", missing_cols)


def find_overlong_values(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return the distinct values that exceed their column's character limit, in a single scan."""
    value_structs = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("bad_value"),
            length(name).alias("value_length"),
            lit(limit).alias("max_length"),
        )
        for name, limit in limits.items()
    ]
    any_overlong = greatest(
        lit(False), *(length(c) > limit for c, limit in limits.items())
    )
    return (
        df.filter(any_overlong)
        .select(inline(array(*value_structs)))
        .filter(col("value_length") > col("max_length"))
        .groupBy("column_name", "bad_value", "value_length", "max_length")
        .agg(count("*").alias("row_count"))
    )


def find_duplicate_keys(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    load_time_col: str = "load_dt",
) -> DataFrame:
    """Return each duplicate key with its row count and first and last load times.

    ``variants`` is the number of distinct ``value_cols`` combinations for the key.
    """
    variants = df.groupBy(*keys, *value_cols).agg(
        count("*").alias("row_count"),
        F.min(load_time_col).alias("first_load_dt"),
        F.max(load_time_col).alias("last_load_dt"),
    )
    return (
        variants.groupBy(*keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("variants"),
            F.min("first_load_dt").alias("first_load_dt"),
            F.max("last_load_dt").alias("last_load_dt"),
        )
        .filter(col("row_count") > 1)
    )


def find_orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return each non-null ``missing_key`` not in the parent, with its ``orphan_rows`` count."""
    key_counts = child.filter(col(key).isNotNull()).groupBy(key).count()
    orphans = key_counts.join(parent.select(key).distinct(), key, "left_anti")
    return orphans.select(
        col(key).alias("missing_key"), col("count").alias("orphan_rows")
    )

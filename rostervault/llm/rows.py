"""Helpers for adding result columns to documents while preserving their rows and other columns."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    lit,
    md5,
    struct,
    unhex,
)

from rostervault.operators.frames import prevent_inlining
from rostervault.sources.scratch import MaterializedFrame, store


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Return a 128-bit key hashed from id and text, usable even with null or duplicate ids."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return unhex(md5(concat(doc_id, lit(":"), text_or_empty())))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it once regardless of downstream use."""
    struct_col = unique_column_name(df, "fields")
    df = df.withColumn(struct_col, prevent_inlining(fields))
    columns = {
        field: col(struct_col)[field] for field in df.schema[struct_col].dataType.names
    }
    return df.withColumns(columns).drop(struct_col)


def with_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` and add columns derived from the matching row.

    ``join_key`` is matched against the first lookup column, which must be unique. ``build_columns``
    receives the remaining lookup columns as a struct, which is null for unmatched rows.
    """
    left_key, right_key, match_col = (
        unique_column_name(df, prefix) for prefix in ("wanted", "offered", "found")
    )
    lookup_key, *value_cols = lookup_df.columns
    lookup_df = lookup_df.select(
        col(lookup_key).alias(right_key), struct(*value_cols).alias(match_col)
    )
    joined_df = df.withColumn(left_key, join_key).join(
        lookup_df, col(left_key) == col(right_key), "left"
    )
    return joined_df.withColumns(dict(build_columns(col(match_col)))).drop(
        left_key, right_key, match_col
    )


def anti_join(df: DataFrame, join_key: Column, lookup_df: DataFrame) -> DataFrame:
    """Return the rows whose ``join_key`` is not in the first column of ``lookup_df``."""
    right_key = unique_column_name(df, "listed")
    keys_df = lookup_df.select(col(lookup_df.columns[0]).alias(right_key))
    return df.join(keys_df, join_key == col(right_key), "left_anti")


def store_with_arrays(
    df: DataFrame, purpose: str, **element_bytes: int
) -> MaterializedFrame:
    """Materialize a DataFrame, including its array elements in the measured size."""
    stored = store(
        df, purpose, **{name: F.sum(array_size(name)) for name in element_bytes}
    )
    array_bytes = sum(
        (stored.totals[name] or 0) * size for name, size in element_bytes.items()
    )
    return replace(stored, text_bytes=stored.text_bytes + array_bytes)

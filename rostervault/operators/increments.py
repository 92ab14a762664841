"""Find new rows for incremental loads into insert-only hubs, links and satellites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rostervault.functions.keys import hash_key
from rostervault.operators.frames import union_by_name


def with_hub_key(
    df: DataFrame, hub: DataFrame, business_key: str, how: str = "inner"
) -> DataFrame:
    """Add the hub's ``hk_<business_key>`` column. An inner join drops unmatched rows.

    Hubs grow with the data, so the join strategy is left to Spark, which also handles key skew.
    """
    return df.join(hub.select(business_key, f"hk_{business_key}"), business_key, how)


def anti_join(df: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no match in ``existing`` on ``keys``. Null keys never match."""
    keys = list(keys)
    return df.join(existing.select(keys).distinct(), keys, "left_anti")


def distinct_anti_join(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key that is not in ``existing``, using null-safe equality.

    Each non-key column takes its minimum value. Deduplication and the anti join share a single
    shuffle.
    """
    value_aggs = [F.min(name).alias(name) for name in df.columns if name not in keys]
    return (
        union_by_name([df, existing.select(*keys, lit(True).alias("_stored"))])
        .groupBy(*keys)
        .agg(F.max("_stored").alias("_stored"), *value_aggs)
        .filter(col("_stored").isNull())
        .select(df.columns)
    )


def new_hub_rows(df: DataFrame, hub: DataFrame, business_key: str) -> DataFrame:
    """Return the distinct non-null business keys not yet in the hub, with their hash keys."""
    new_keys = distinct_anti_join(df.select(business_key).dropna(), hub, [business_key])
    return new_keys.withColumn(f"hk_{business_key}", hash_key(business_key))

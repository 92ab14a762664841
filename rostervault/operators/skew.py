"""Utilities for skewed data: hot key detection, salted joins and broadcast sizing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
)

from rostervault.functions.keys import hash_bucket
from rostervault.operators.frames import prevent_inlining
from rostervault.session import parallelism

# Below this row count a key fits comfortably in one task, regardless of its share of the data.
HOT_KEY_ROWS = 50_000
BROADCAST_BYTES = 32 << 20

# Size per field and overhead per row in a broadcast hash table.
_FIELD_BYTES = 8
_ROW_BYTES = 40
_KEY_BUCKETS = 4_096
_HOT_FACTOR = 4
_COPIES_PER_CHUNK = 100_000


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching every hot key, or None if there are no hot keys.

    Rows are counted in a fixed number of hash buckets, which needs one scan of the key columns and
    a minimal shuffle. The few non-skewed keys that share a bucket with a hot key also match.
    """
    return detect_hot_keys_and_count(rows, keys)[0]


def detect_hot_keys_and_count(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[Column | None, int]:
    """Return the `detect_hot_keys` predicate and the total row count from a single scan."""
    sizes = _bucket_sizes(rows, keys)
    hot_buckets = _hot_buckets(sizes)
    return (
        hash_bucket(keys, _KEY_BUCKETS).isin(list(hot_buckets)) if hot_buckets else None
    ), sum(sizes.values())


def salt_counts(facts: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return each key's salt count, proportional to its fact rows, or None if no key is hot."""
    hot_buckets = _hot_buckets(_bucket_sizes(facts, keys))
    if not hot_buckets:
        return None
    salts_by_bucket = map_from_arrays(
        lit(list(hot_buckets)), lit(list(hot_buckets.values()))
    )
    return coalesce(
        salts_by_bucket[hash_bucket(keys, _KEY_BUCKETS).cast("int")], lit(1)
    )


def salted_join(
    lookup: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    num_salts: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup with one row per key to distinct facts, using ``num_salts`` from `salt_counts`.

    Salting at most doubles ``lookup``. An outer join may emit extra unmatched copies of a row.
    """
    if num_salts is None:
        return lookup.join(facts, list(keys), how)
    salted_facts = facts.withColumn("_salt", pmod(F.hash(*facts.columns), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return replicated_lookup.join(salted_facts, [*keys, "_salt"], how).drop("_salt")


def salted_lookup(
    lookup: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a `salted_join` that may deduplicate facts. Safe for min and existence checks, not counts."""
    num_salts = salt_counts(facts, keys)
    return salted_join(
        lookup, facts if num_salts is None else facts.distinct(), keys, num_salts, how
    )


def prepare_for_skew_join(aggregated: DataFrame, key: str) -> DataFrame:
    """Prepare a per-key aggregate for a join with data that may be skewed on that key.

    Spark would otherwise reuse the aggregate's partitioning and be unable to split skewed partitions.
    Passing the key through a generator forces a separate shuffle for the join.
    """
    return aggregated.withColumn(key, prevent_inlining(col(key)))


def fields_fit_broadcast(field_count: int, row_count: int, text_bytes: int = 0) -> bool:
    """Return whether flat rows fit the broadcast limit, given the total size of their strings."""
    return (
        row_count * (_ROW_BYTES + _FIELD_BYTES * field_count) + text_bytes
        <= BROADCAST_BYTES
    )


def fits_broadcast(rows: DataFrame, row_count: int, text_bytes: int = 0) -> bool:
    return fields_fit_broadcast(len(rows.columns), row_count, text_bytes)


def broadcast_if_small(
    rows: DataFrame, row_count: int, text_bytes: int = 0
) -> DataFrame:
    """Add a broadcast hint if the measured size allows it; otherwise leave the rows to be shuffled."""
    return broadcast(rows) if fits_broadcast(rows, row_count, text_bytes) else rows


def count_copies(rows: DataFrame, name: str = "copies") -> DataFrame:
    """Return each distinct row with its occurrence count. Duplicates are combined map-side."""
    return rows.groupBy(rows.columns).agg(count("*").alias(name))


def explode_copies(rows: DataFrame, name: str) -> DataFrame:
    """Repeat each row ``copies`` times, at least once, numbering the copies from 1.

    Rows with very high counts are exploded in chunks across tasks. The partition count is explicit
    because AQE would otherwise coalesce the small shuffle into a single task.
    """
    num_partitions = parallelism(rows.sparkSession)
    columns = rows.drop("copies").columns
    chunk_start = col("_first")
    copies = col("copies")
    chunk = sequence(chunk_start, least(chunk_start + _COPIES_PER_CHUNK - 1, copies))
    return (
        rows.withColumn(
            "_first", explode(sequence(lit(1), copies, lit(_COPIES_PER_CHUNK)))
        )
        .repartition(num_partitions, *columns, chunk_start)
        .select(*columns, explode(chunk).alias(name))
    )


def repeat_rows(rows: DataFrame, max_copies: int | None = None) -> DataFrame:
    """Invert `count_copies`, skipping the shuffle if ``max_copies`` fits in a single chunk."""
    if max_copies is not None and max_copies <= _COPIES_PER_CHUNK:
        copy_number = explode(sequence(lit(1), col("copies")))
        return rows.withColumn("copies", copy_number).drop("copies")
    return explode_copies(rows, "_copy").drop("_copy")


def _bucket_sizes(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    return dict(rows.groupBy(hash_bucket(keys, _KEY_BUCKETS)).count().collect())


def _hot_buckets(sizes: dict[int, int]) -> dict[int, int]:
    """Map each skewed bucket to its size as a multiple of the baseline bucket size."""
    baseline_size = max(HOT_KEY_ROWS / _HOT_FACTOR, sum(sizes.values()) / _KEY_BUCKETS)
    return {
        bucket: int(size / baseline_size)
        for bucket, size in sizes.items()
        if size > _HOT_FACTOR * baseline_size
    }

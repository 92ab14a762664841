"""Jaccard set-similarity self-join that avoids an all-pairs comparison.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). With items ordered by ascending
frequency, two similar sets must share an item in their prefixes (their rarest few items). Only
prefix items are joined, which excludes items that occur in every set.

If even a set's prefix items are hot (shared by many sets), that join would be quadratic. Such sets
use MinHash LSH instead, with a false negative rate of 1 in `FALSE_NEGATIVE_ODDS` at the threshold
and far lower for more similar pairs. No other pair is missed, and all are verified exactly.
"""

from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rostervault.functions.keys import hash_bucket
from rostervault.operators.frames import union_by_name
from rostervault.operators.totals import with_group_totals
from rostervault.session import parallelism
from rostervault.sources.scratch import MaterializedFrame, store

FALSE_NEGATIVE_ODDS = 1_000
# An item is hot if it appears in the prefix of more than this many sets.
HOT_ITEM_THRESHOLD = 32

_HASHES_PER_BAND = 4
_ITEMS_PER_TASK = 100_000
_COPIES_PER_SALT = 256
# For ordering, items with the same floor(log2(frequency)) are hashed into this many classes.
_CLASSES_PER_OCTAVE = 32
# Floating-point tolerance that keeps the filters conservative; the final comparison needs none.
_EPSILON = 1e-9


def similar_sets(members: DataFrame, threshold: float, min_size: int = 1) -> DataFrame:
    """Return similar pairs ``set_a`` < ``set_b`` with their ``shared`` count and exact ``similarity``.

    ``members`` has the columns ``set_id`` and ``item``; duplicate rows are ignored. Identical sets
    are deduplicated to one canonical set for the search and expanded again at the end.
    """
    members = store(members.select("set_id", "item").distinct(), "members")
    sets = store(_with_canonical_sets(members, min_size), "sets")
    canonical = (
        sets.lookup().filter(col("set_id") == col("original")).select("set_id", "size")
    )
    items = store(
        _with_item_frequency(members.rows.join(canonical, "set_id"), members.count),
        "items",
    ).rows
    prefixes_a, prefixes_b = _prefixes(items, threshold)
    hot_items = (
        prefixes_a.groupBy("item")
        .count()
        .filter(col("count") > HOT_ITEM_THRESHOLD)
        .select("item")
    )
    hot_items = store(hot_items, "crowded-items")
    candidates = _prefix_candidates(
        prefixes_a.join(hot_items.lookup(), "item", "left_anti"), prefixes_b, threshold
    )
    if hot_items.count:
        lsh_set_ids = prefixes_b.join(hot_items.lookup(), "item").select(
            col("set_b").alias("set_id")
        )
        lsh_items = items.join(
            store(lsh_set_ids.distinct(), "crowded-sets").lookup(), "set_id"
        )
        candidates = candidates.union(_lsh_candidates(lsh_items, threshold)).distinct()

    # Verify each candidate pair by looking up the smaller set's items in the larger set.
    matches = (
        candidates.join(items.select(col("set_id").alias("set_a"), "item"), "set_a")
        .join(items.select(col("set_id").alias("set_b"), "item"), ["set_b", "item"])
        .groupBy("set_a", "set_b", "size_sum")
        .agg(count("*").alias("shared"))
        .withColumn("similarity", col("shared") / (col("size_sum") - col("shared")))
        .filter(col("similarity") >= threshold)
    )
    duplicate_matches = sets.rows.filter(col("set_id") != col("original")).select(
        col("original").alias("set_a"),
        col("original").alias("set_b"),
        col("size").alias("shared"),
        lit(1.0).alias("similarity"),
    )
    left_id, right_id = col("one"), col("other")
    salt = pmod(xxhash64("set_id"), col("salts"))
    return (
        union_by_name([matches, duplicate_matches.distinct()])
        .join(sets.lookup().select("set_id", "salts").toDF("set_b", "salts"), "set_b")
        .join(sets.lookup().select("original", "set_id").toDF("set_a", "one"), "set_a")
        # Output is quadratic in a set's duplicate count, so salt the join to spread it across tasks.
        .withColumn("salt", explode(sequence(lit(0), col("salts") - 1)))
        .repartition(parallelism(members.rows.sparkSession), "set_b", "salt")
        .join(
            sets.lookup()
            .select("original", salt, "set_id")
            .toDF("set_b", "salt", "other"),
            ["set_b", "salt"],
        )
        .filter((col("set_a") != col("set_b")) | (left_id < right_id))
        .select(
            least(left_id, right_id),
            greatest(left_id, right_id),
            "shared",
            "similarity",
        )
        .toDF("set_a", "set_b", "shared", "similarity")
    )


def _with_canonical_sets(members: MaterializedFrame, min_size: int) -> DataFrame:
    """Return each set's size and canonical ID: the lowest ID with the same 128-bit item fingerprint."""
    hashes = [
        bit_xor(xxhash64("item", lit(seed))).alias(f"print_{seed}") for seed in (0, 1)
    ]
    sets = members.rows.groupBy("set_id").agg(count("*").alias("size"), *hashes)
    sets = sets.filter(col("size") >= min_size)
    fingerprint_cols = ["size", "print_0", "print_1"]
    max_sets = members.count // min_size
    aggregates = {
        "original": F.min("set_id"),
        "salts": F.ceil(count("*") / _COPIES_PER_SALT),
    }
    canonicalized = with_group_totals(sets, fingerprint_cols, max_sets, **aggregates)
    return canonicalized.select("set_id", "size", *aggregates)


def _with_item_frequency(items: DataFrame, row_count: int) -> DataFrame:
    log_frequency = floor(log2(count("*")))
    freq_class = log_frequency * _CLASSES_PER_OCTAVE + hash_bucket(
        ["item"], _CLASSES_PER_OCTAVE
    )
    return with_group_totals(items, ["item"], row_count, rarity=freq_class)


def _prefixes(items: DataFrame, threshold: float) -> list[DataFrame]:
    """Return each set's prefix items as the smaller ("a") and the larger ("b") side of a pair.

    The smaller set needs a higher overlap ratio, so its prefix is shorter. It includes frequent
    items only if they alone would make it similar to other same-sized sets that contain them.
    """
    lower_bound = threshold - _EPSILON
    min_overlap_ratios = {"a": 2 * lower_bound / (1 + lower_bound), "b": lower_bound}
    size, freq_class = col("size"), col("rarity")
    # Prefixes consist of whole frequency classes, which avoids sorting a set's items in one task.
    running_count = F.sum("count").over(
        Window.partitionBy("set_id").orderBy(freq_class)
    )
    classes = (
        items.groupBy("set_id", size, freq_class)
        .count()
        .withColumn("rest", size - running_count)
    )
    cutoffs = []
    for side, min_ratio in min_overlap_ratios.items():
        is_valid_cutoff = col("rest") < size * min_ratio
        cutoffs.append(F.min(when(is_valid_cutoff, freq_class)).alias(f"cut_{side}"))
        cutoffs.append(F.max(when(is_valid_cutoff, col("rest"))).alias(f"rest_{side}"))
    with_cutoffs = items.join(
        store(classes.groupBy("set_id").agg(*cutoffs), "cuts").lookup(), "set_id"
    )
    columns = ["set", "size", "cut", "rest"]
    return [
        with_cutoffs.filter(freq_class <= col(f"cut_{side}"))
        .select("item", "set_id", size, f"cut_{side}", f"rest_{side}")
        .toDF("item", *(f"{name}_{side}" for name in columns))
        for side in "ab"
    ]


def _prefix_candidates(
    prefixes_a: DataFrame, prefixes_b: DataFrame, threshold: float
) -> DataFrame:
    """Return candidate pairs whose prefixes overlap enough that they could meet the threshold."""
    lower_bound = threshold - _EPSILON
    # The overlap is exact up to the earlier cutoff; assume every item after it could be shared.
    suffix_size = when(col("cut_a") <= col("cut_b"), col("rest_a")).otherwise(
        col("rest_b")
    )
    size_sum = col("size_a") + col("size_b")
    return (
        prefixes_a.join(prefixes_b, "item")
        .filter(_size_filter(threshold))
        .groupBy(
            "set_a", "set_b", size_sum.alias("size_sum"), suffix_size.alias("unseen")
        )
        .count()
        .filter(
            col("count") + col("unseen")
            >= col("size_sum") * (lower_bound / (1 + lower_bound))
        )
        .select("set_a", "set_b", "size_sum")
    )


def _lsh_candidates(items: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs whose MinHash signatures match in at least one band (Broder, 1997)."""
    band_match_prob = (threshold - _EPSILON) ** _HASHES_PER_BAND
    bands = sequence(
        lit(1), lit(ceil(-log(FALSE_NEGATIVE_ODDS) / log(1 - band_match_prob)))
    )
    minhashes = (
        F.min(xxhash64("item", "band", lit(seed))) for seed in range(_HASHES_PER_BAND)
    )
    # Repartition before exploding the bands so the exploded rows are aggregated map-side.
    salt = pmod(xxhash64("item"), F.ceil(col("size") / _ITEMS_PER_TASK))
    signatures = (
        items.repartition(parallelism(items.sparkSession), "set_id", salt)
        .withColumn("band", explode(bands))
        .groupBy("set_id", "size", "band")
        .agg(xxhash64(*minhashes))
        .drop("band")
    )
    materialized = store(
        signatures.toDF("set_id", "size", "signature"), "signatures"
    ).rows
    left, right = (
        materialized.toDF(f"set_{side}", f"size_{side}", "signature") for side in "ab"
    )
    pairs = left.join(right, "signature").filter(_size_filter(threshold))
    return pairs.select("set_a", "set_b", col("size_a") + col("size_b"))


def _size_filter(threshold: float) -> Column:
    """Return a predicate for pairs with the smaller set first and a size ratio meeting the threshold."""
    size_a, size_b = col("size_a"), col("size_b")
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (col("set_a") < col("set_b"))
    )
    return is_ordered & (size_a >= size_b * (threshold - _EPSILON))

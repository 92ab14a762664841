"""SimHash near-duplicate detection with pigeonhole blocking.

If two fingerprints differ in at most d bits, then for any split of their bits into blocks, at most
d blocks differ (Manku, Jain and Das Sarma, WWW 2007). Comparing only fingerprints that share
blocks therefore finds every pair within the Hamming distance threshold.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Oversized buckets
of near-duplicates are split again using the same principle, and each task emits a spanning forest
of its buckets rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    getbit,
    lit,
    lpad,
    size,
    unhex,
    xxhash64,
)
from xxhash import xxh64_intdigest

from rostervault.llm.rows import (
    row_key,
    unique_column_name,
    text_or_empty,
    with_lookup,
    anti_join,
)
from rostervault.llm.workers import row_udf, prepare_workers
from rostervault.operators.frames import union_by_name
from rostervault.operators.graphs import connected_components
from rostervault.operators.totals import with_group_totals
from rostervault.sources.scratch import MaterializedFrame, store

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_LIMIT = 2_048

_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
# Use more blocks once this many unrelated fingerprints would collide in a bucket. If that would
# require too many masks, leave the oversized buckets to be split later.
_CHANCE_BUCKET_SIZE = 128
_MAX_MASKS = 256


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in over half of its XXH64 shingle hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Text shorter than a shingle is
    treated as a single shingle. Null text and text with no words have fingerprint 0.
    """
    return row_udf(partial(_fingerprint, width=shingle_words), "long")(
        text.cast("binary")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within ``max_distance`` bits are linked, and ``component_id`` is the minimum id in
    the connected component. It is null only if every id in the component is null. Null and empty
    texts count as duplicates of each other. Duplicate rows are preserved, other columns are
    ignored, and empty input produces an empty result.
    """
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = store(docs.select("doc_id", fingerprint), "simhashes").rows
    min_ids = _min_per_component(
        fingerprints, col("doc_id"), max_distance, bucket_limit
    )
    return with_lookup(
        fingerprints,
        col("fingerprint"),
        min_ids.lookup(),
        lambda group: {"component_id": coalesce(group["least"], col("doc_id"))},
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the lowest id is kept, with nulls ordered last. Ties on id are broken by a digest
    of the text. If both id and text are equal, an arbitrary row is kept.
    """
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = store(
        docs.select(_document_sort_key().alias("rank"), fingerprint), "simhashes"
    ).rows
    min_ranks = _min_per_component(
        fingerprints, col("rank"), max_distance, bucket_limit
    )
    group_members = fingerprints.join(min_ranks.lookup(), "fingerprint")
    is_canonical = (col("rank") == col("least")).alias("stays")
    duplicates = (
        group_members.groupBy("rank", is_canonical)
        .count()
        .filter(~col("stays") | (col("count") > 1))
    )
    duplicates = store(duplicates.drop("count"), "surplus", repeated=count_if("stays"))

    unique_docs = anti_join(docs, _document_sort_key(), duplicates.lookup())
    if not duplicates.totals["repeated"]:
        return unique_docs
    rank_col = unique_column_name(docs, "rank")
    tied_ranks = duplicates.lookup().filter("stays").select(col("rank").alias(rank_col))
    return unique_docs.union(
        docs.join(tied_ranks, _document_sort_key() == col(rank_col))
        .dropDuplicates([rank_col])
        .drop(rank_col)
    )


def find_near_duplicate_edges(
    fingerprints: MaterializedFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return ``src``/``dst`` edges that yield the same components as all near-duplicate pairs.

    Nodes are distinct fingerprints. No task compares more than ``bucket_limit`` fingerprints
    pairwise. The limit affects only how the work is split, not the resulting components.
    """
    if not 0 <= max_distance < _BITS // 2:
        raise ValueError(f"max_distance must be at least 0 and below {_BITS // 2}")
    prepare_workers(fingerprints.rows.sparkSession)
    masks = lit(_build_masks(fingerprints.count, max_distance)).cast("array<long>")
    members = _assign_buckets(fingerprints.rows.withColumn("mask", explode(masks)))
    within_limit_dfs = []
    while (
        refined_masks := store(
            _refine_masks(members, max_distance, bucket_limit), "overfull"
        )
    ).count:
        within_limit_dfs.append(
            members.join(refined_masks.lookup(), "bucket", "left_anti")
        )
        members = store(
            _assign_buckets(members.join(refined_masks.lookup(), "bucket")).distinct(),
            "blocks",
        ).rows
    buckets = (
        union_by_name([*within_limit_dfs, members])
        .repartition("bucket")
        .groupBy("bucket")
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
    )
    return buckets.mapInArrow(
        partial(_link_within_buckets, max_distance=max_distance), "src long, dst long"
    )


def _min_per_component(
    fingerprints: DataFrame, value: Column, max_distance: int, bucket_limit: int
) -> MaterializedFrame:
    """Map each ``fingerprint`` in a multi-row component to the component's minimum, ``least``."""
    aggregations = F.min(value).alias("own"), count("*").alias("copies")
    distinct = store(
        fingerprints.groupBy("fingerprint").agg(*aggregations), "distinct-simhashes"
    )
    components = connected_components(
        find_near_duplicate_edges(distinct, max_distance, bucket_limit)
    )
    component_ids = components.select(col("node").alias("fingerprint"), "component_id")
    duplicates = store(
        distinct.rows.join(component_ids, "fingerprint", "left")
        .filter(col("component_id").isNotNull() | (col("copies") > 1))
        .select(
            "fingerprint",
            "own",
            coalesce("component_id", "fingerprint").alias("component"),
        ),
        "shared-simhashes",
    )
    labelled = with_group_totals(duplicates.rows, ["component"], least=F.min("own"))
    return store(labelled.select("fingerprint", "least"), "simhash-groups")


def _document_sort_key() -> Column:
    """Build a binary sort key that orders documents by id (nulls last), then by digest."""
    unsigned_hex = lpad(
        F.hex(col("doc_id").cast("long").bitwiseXOR(-(1 << 63))), 18, "0"
    )
    return concat(unhex(coalesce(unsigned_hex, lit("FF"))), row_key())


def _fingerprint(text: bytes | None, width: int) -> int:
    words = (text or b"").lower().split()
    width = min(width, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _build_masks(fingerprint_count: int, max_distance: int) -> list[int]:
    """Build signed masks that keep buckets small. Every near-duplicate pair agrees on some mask."""
    num_blocks = max_distance + 1
    while fingerprint_count > _CHANCE_BUCKET_SIZE * 2 ** (
        _BITS * (1 - max_distance / num_blocks)
    ):
        if comb(num_blocks + 1, max_distance) > _MAX_MASKS:
            break
        num_blocks += 1
    bit_values = [1 << bit for bit in range(_BITS - 1)] + [-(1 << _BITS - 1)]
    block_masks = [sum(bit_values[block::num_blocks]) for block in range(num_blocks)]
    return [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]


def _assign_buckets(df: DataFrame) -> DataFrame:
    masked_bits = col("fingerprint").bitwiseAND(col("mask"))
    return df.select(xxhash64("mask", masked_bits).alias("bucket"), "fingerprint")


def _refine_masks(
    members: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Split each oversized ``bucket``'s varying bits into blocks and return a ``mask`` for each."""
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    bucket_stats = members.groupBy("bucket").agg(count("*").alias("size"), varying_bits)
    bit_positions = F.filter(
        lit(list(range(_BITS))), lambda bit: getbit("varying", bit) == 1
    )

    def build_mask(block: int) -> Column:
        return aggregate(
            F.filter(bit_positions, lambda _, i: i % (max_distance + 1) == block),
            bitwise_not("varying"),
            lambda acc, bit: acc.bitwiseOR(
                call_function("shiftleft", lit(1).cast("long"), bit)
            ),
        )

    # Over 2^d members implies over d varying bits, so no block is empty and splitting terminates.
    oversized = bucket_stats.filter(col("size") > max(bucket_limit, 2**max_distance))
    masks = array(*map(build_mask, range(max_distance + 1)))
    return oversized.select("bucket", explode(masks).alias("mask"))


def _link_within_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances per bucket and link each fingerprint to its union-find root."""
    for batch in batches:
        fingerprints = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        indices = np.arange(len(fingerprints))
        bits = fingerprints.view(np.uint64)
        for offset in range(1, sizes.max(initial=0)):
            indices = indices[indices + offset < bucket_ends[indices]]
            matched = indices[
                np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= max_distance
            ]
            roots = _union_components(
                roots, node_indices[matched], node_indices[matched + offset]
            )
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"src": nodes[is_non_root], "dst": nodes[roots[is_non_root]]}
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots

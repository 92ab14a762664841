"""Find seeds (word n-gram hashes) shared across documents, and their first corpus occurrences.

There is one seed per word, so one row per seed would be several times larger than the text. Seeds
are therefore shuffled as compressed arrays: first by seed, to colocate their occurrences, and then,
for shared seeds only, by document.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rostervault.llm.parcels import (
    PACKED_SCHEMA,
    Batches,
    coalesce_arrays,
    pack_by_hash,
    iter_rows,
    unpack_row,
)
from rostervault.llm.stretches import ngram_hashes, word_hashes
from rostervault.llm.workers import prepare_workers
from rostervault.session import parallelism

# Approximate amount of text whose seeds a task holds in memory at once.
_BUCKET_BYTES = 8 << 20
# With this many buckets, seeds in a bucket share their first byte, which compresses away.
_MIN_SEED_BUCKETS = 256
_BUCKETS_PER_TASK = 4


def map_shared_seeds(
    docs: DataFrame,
    width: int,
    text_bytes: int,
    func: Callable[..., Iterable[dict]],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to the shared seeds of each bucket of whole documents and return its rows.

    ``func`` receives four arrays: each occurrence's ``doc_id`` (which must be a long) and position,
    and those of the seed's first occurrence. ``text_bytes`` only affects partitioning.
    """
    prepare_workers(docs.sparkSession)
    buckets = text_bytes // _BUCKET_BYTES + 1
    arrow_schema = to_arrow_schema(schema)
    num_partitions = max(
        parallelism(docs.sparkSession), buckets // _BUCKETS_PER_TASK + 1
    )

    def process_bucket(bucket: pa.Table) -> pa.Table:
        rows = iter_rows(bucket.to_batches())
        ids, positions, id_xors, position_xors = np.hstack(
            [unpack_row(row, 4) for row in rows]
        )
        results = func(ids, positions, ids ^ id_xors, positions ^ position_xors)
        return pa.Table.from_pylist(list(results), arrow_schema)

    bucket_by_seed = partial(
        _bucket_by_seed, width=width, buckets=max(buckets, _MIN_SEED_BUCKETS)
    )
    return (
        docs.mapInArrow(bucket_by_seed, PACKED_SCHEMA)
        .repartition(num_partitions, "bucket")
        .sortWithinPartitions("bucket", "is_late")
        .mapInArrow(partial(_bucket_by_document, buckets=2 * buckets), PACKED_SCHEMA)
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the integer codes and the distinct values."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def _bucket_by_seed(batches: Batches, width: int, buckets: int) -> Batches:
    """Bucket occurrences by seed. ``is_inner`` marks all but a seed's first and last per batch."""
    for occurrences in coalesce_arrays(_iter_seed_occurrences(batches, width)):
        occurrences = occurrences.take(occurrences[0].argsort(kind="stable"), axis=1)
        seeds = occurrences[2]
        index_bits = occurrences.shape[1].bit_length()
        order = (
            np.sort(seeds << index_bits | np.arange(len(seeds))) & (1 << index_bits) - 1
        )
        equals_next = np.diff(seeds[order]) == 0
        is_inner = np.zeros(len(seeds), bool)
        is_inner[order[1:-1][equals_next[:-1] & equals_next[1:]]] = True
        for is_late in (False, True):
            subset = occurrences.compress(is_inner == is_late, axis=1)
            yield from pack_by_hash(subset, subset[2], buckets, is_late)


def _iter_seed_occurrences(batches: Batches, width: int) -> Iterator[np.ndarray]:
    """Yield the document ids, positions and hashes of all ``width``-word n-grams in each batch."""
    for batch in filter(len, batches):
        seeds = [
            ngram_hashes(word_hashes(text), width) for text in batch["text"].to_pylist()
        ]
        sizes = np.array([*map(len, seeds)])
        positions = np.arange(sizes.sum()) - (sizes.cumsum() - sizes).repeat(sizes)
        ids = batch["doc_id"].to_numpy().repeat(sizes)
        yield np.stack([ids, positions, np.concatenate(seeds).view(np.int64)])


def _bucket_by_document(batches: Batches, buckets: int) -> Batches:
    seed_buckets = groupby(iter_rows(batches), itemgetter("bucket"))
    for shared_seeds in coalesce_arrays(
        chain.from_iterable(_find_shared_seeds(rows) for _, rows in seed_buckets)
    ):
        id_hashes = shared_seeds[0].view(np.uint64) * np.uint64(0x9E37_79B9_7F4A_7C15)
        yield from pack_by_hash(shared_seeds, id_hashes, buckets)


def _find_shared_seeds(bucket: Iterable[dict]) -> Iterator[np.ndarray]:
    """Yield the document ids and positions of shared seeds, and their XORs with first occurrences.

    Inner occurrences arrive last and cannot change which seeds are shared or where they first
    occur, so they are streamed rather than all held in memory for a frequent seed.
    """
    for is_inner, rows in groupby(bucket, itemgetter("is_late")):
        chunks = (unpack_row(row, 3) for row in rows)
        if not is_inner:
            chunks = [np.hstack(list(chunks))]
            shared_seeds, first_ids, first_positions = _find_first_occurrences(
                *chunks[0]
            )
        for ids, positions, seeds in coalesce_arrays(chunks):
            codes = pc.index_in(seeds, shared_seeds).fill_null(-1).to_numpy()
            matched = np.flatnonzero(codes >= 0)
            ids = ids[matched]
            positions = positions[matched]
            codes = codes[matched]
            yield np.stack(
                [
                    ids,
                    positions,
                    ids ^ first_ids[codes],
                    positions ^ first_positions[codes],
                ]
            )


def _find_first_occurrences(
    ids: np.ndarray, positions: np.ndarray, seeds: np.ndarray
) -> tuple:
    """Return the shared seeds, each with its lowest document id and its first position there."""
    unique_seeds, codes = np.unique(seeds, return_inverse=True)
    first_ids = reduce_by_group(np.minimum, codes, ids, len(unique_seeds))
    in_first_doc = ids == first_ids[codes]
    first_positions = reduce_by_group(
        np.minimum, codes[in_first_doc], positions[in_first_doc], len(unique_seeds)
    )
    shared_codes = np.flatnonzero(np.bincount(codes[~in_first_doc]))
    return (
        pa.array(unique_seeds[shared_codes]),
        first_ids[shared_codes],
        first_positions[shared_codes],
    )


def reduce_by_group(
    min_or_max: np.ufunc, group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    results = np.empty(num_groups, np.int64)
    results[group_ids] = values
    min_or_max.at(results, group_ids, values)
    return results

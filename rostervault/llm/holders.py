"""Inverted index from seeds to documents, with posting lists paginated in document id order.

A self-join on seeds would produce every pair of documents that share a line. Instead, each query
document fetches only the next page of postings for each seed, and requests more as needed.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame

from rostervault.llm.parcels import (
    ENTRIES_PER_BATCH,
    PACKED_SCHEMA,
    Batches,
    coalesce_arrays,
    packed,
    pack_by_hash,
    iter_rows,
    unpack_row,
)
from rostervault.llm.seeds import reduce_by_group
from rostervault.llm.stretches import concat_ranges
from rostervault.session import parallelism
from rostervault.sources.scratch import store

KeyExtractor = Callable[[dict], np.ndarray]

_BUCKETS_PER_SHARD = 8
# Approximate cap on postings fetched per text at a time. Long texts get smaller pages.
_POSTINGS_PER_TEXT = 1 << 21
_ID_LIMITS = np.iinfo(np.int64)


class InvertedIndex:
    """Indexes each source's ``doc_id`` under its ``keys``, which must be distinct hashes.

    ``last_asker`` is the id of the last document that will query a source's keys, or null. Every
    query document must be declared in ``sources`` this way, because postings that no document will
    request are pruned.
    """

    def __init__(self, sources: DataFrame, keys: KeyExtractor, shards: int):
        self._keys = keys
        self._tasks = max(shards, parallelism(sources.sparkSession))
        self._buckets = max(self._tasks, shards * _BUCKETS_PER_SHARD)
        entries = sources.mapInArrow(
            partial(_build_index_entries, keys=keys, buckets=self._buckets),
            PACKED_SCHEMA,
        )
        self._stored = store(
            self._by_bucket(entries).mapInArrow(
                _filter_requested_postings, PACKED_SCHEMA
            ),
            "holders",
        )

    def pages(self, queries: DataFrame, page: int, buckets: int) -> DataFrame:
        """Return the next page of postings in ``[since, doc_id)`` for each key of each query.

        Results are packed and bucketed by the query's ``number`` modulo ``buckets``.
        """
        build_requests = partial(
            _build_lookup_requests, keys=self._keys, page=page, buckets=self._buckets
        )
        combined = self._stored.rows.unionByName(
            queries.mapInArrow(build_requests, PACKED_SCHEMA)
        )
        return self._by_bucket(combined).mapInArrow(
            partial(_build_posting_pages, buckets=buckets), PACKED_SCHEMA
        )

    def discard(self) -> None:
        self._stored.discard()

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._tasks, "bucket").sortWithinPartitions(
            "bucket", "is_late"
        )


def postings_per_key(page: int, keys: int) -> int:
    """Return the page size per key for a text with the given number of keys."""
    return min(page, _POSTINGS_PER_TEXT // keys + 1)


def group_pages_by_query(bucket: Iterable[dict]) -> dict[int, np.ndarray]:
    """Group a bucket of pages by query ``number`` into arrays of key indices and document ids."""
    hits = np.hstack([unpack_row(row, 3) for row in bucket])
    hits = hits.take(hits[0].argsort(kind="stable"), axis=1)
    starts = np.flatnonzero(np.diff(hits[0], prepend=-1))
    return dict(zip(hits[0, starts].tolist(), np.hsplit(hits[1:], starts[1:])))


def _explode_keys(
    batches: Batches, keys: KeyExtractor, fields: Callable[..., tuple]
) -> Iterator[np.ndarray]:
    """Explode rows into one columnar entry per key: ``fields(row, key_count)``, then the key."""

    def explode_row(row: dict) -> np.ndarray:
        row_keys = keys(row)
        values = *fields(row, len(row_keys)), row_keys
        result = np.empty((len(values), len(row_keys)), np.int64)
        for idx, value in enumerate(values):
            result[idx] = value
        return result

    return coalesce_arrays(map(explode_row, iter_rows(batches)))


def _build_index_entries(batches: Batches, keys: KeyExtractor, buckets: int) -> Batches:
    def get_fields(row: dict, _: int) -> tuple:
        """Return the id and a queried-by code: 0 = none, 1 = this document, 2 = a later one."""
        return row["doc_id"], {None: 0, row["doc_id"]: 1}.get(row["last_asker"], 2)

    for entries in _explode_keys(batches, keys, get_fields):
        yield from pack_by_hash(entries, entries[-1], buckets)


def _filter_requested_postings(batches: Batches) -> Batches:
    """Keep each bucket's postings that a later document will request, sorted by key and id."""
    for bucket, rows in groupby(iter_rows(batches), itemgetter("bucket")):
        doc_ids, queried_by, keys = np.hstack([unpack_row(row, 3) for row in rows])
        unique_keys, groups = np.unique(keys, return_inverse=True)
        queried_by = queried_by.choose([_ID_LIMITS.min, doc_ids, _ID_LIMITS.max])
        is_requested = (
            doc_ids
            < reduce_by_group(np.maximum, groups, queried_by, len(unique_keys))[groups]
        )
        entries = np.stack([keys[is_requested], doc_ids[is_requested]])
        entries = entries.take(np.lexsort(entries[::-1]), axis=1)
        yield from packed(entries, np.full(entries.shape[1], bucket))


def _build_lookup_requests(
    batches: Batches, keys: KeyExtractor, page: int, buckets: int
) -> Batches:
    def get_fields(row: dict, count: int) -> tuple:
        since = _ID_LIMITS.min if row["since"] is None else row["since"]
        return (
            row["number"],
            np.arange(count),
            since,
            row["doc_id"],
            postings_per_key(page, count),
        )

    for requests in _explode_keys(batches, keys, get_fields):
        yield from pack_by_hash(requests, requests[-1], buckets, is_late=True)


def _build_posting_pages(batches: Batches, buckets: int) -> Batches:
    key_buckets = groupby(iter_rows(batches), itemgetter("bucket"))
    for hits in coalesce_arrays(
        chain.from_iterable(_hits(rows) for _, rows in key_buckets)
    ):
        hits = hits.take(hits[0].argsort(kind="stable"), axis=1)
        yield from packed(hits, hits[0] % buckets)


def _hits(bucket: Iterator[dict]) -> Iterator[np.ndarray]:
    """Look up a bucket's requests and yield query numbers, key indices and matching doc ids."""
    index_row = next(bucket)
    if index_row["is_late"]:
        return
    keys, doc_ids = unpack_row(index_row, 2)
    unique_ids, id_ranks = np.unique(doc_ids, return_inverse=True)
    composite_keys = keys.searchsorted(keys) << 32 | id_ranks
    for requests in coalesce_arrays(unpack_row(row, 6) for row in bucket):
        positions = keys.searchsorted(requests[-1])
        is_indexed = keys.take(positions, mode="clip") == requests[-1]
        requests = requests.compress(is_indexed, axis=1)
        prefixes = positions[is_indexed] << 32
        starts, ends = composite_keys.searchsorted(
            prefixes | unique_ids.searchsorted(requests[2:4])
        )
        sizes = np.minimum(ends - starts, requests[4])
        split_points = np.flatnonzero(np.diff(sizes.cumsum() // ENTRIES_PER_BATCH)) + 1
        for chunk in np.split(np.arange(len(sizes)), split_points):
            query_fields = requests[:2, chunk].repeat(sizes[chunk], axis=1)
            yield np.vstack(
                [query_fields, doc_ids[concat_ranges(starts[chunk], sizes[chunk])]]
            )

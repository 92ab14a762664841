"""Pack int64 columns into compressed rows, for shuffles with one entry per word."""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

# ``is_late`` marks rows that must be read after the other rows in their bucket.
PACKED_SCHEMA = "bucket long, is_late boolean, count long, packed binary"
ENTRIES_PER_BATCH = 1 << 19


def coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays into larger batches to amortize per-batch overhead."""
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += array.shape[1]
        if count >= ENTRIES_PER_BATCH:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if count:
        yield np.hstack(buffer)


def pack_by_hash(
    columns: np.ndarray, hashes: np.ndarray, buckets: int, is_late: bool = False
) -> Batches:
    """Partition entries by hash range and pack each bucket into one row."""
    return packed(columns, (hashes.view(np.uint64) >> 32) * buckets >> 32, is_late)


def packed(
    columns: np.ndarray, bucket_ids: np.ndarray, is_late: bool = False
) -> Batches:
    """Pack entries into one compressed row per non-empty bucket.

    The first column (ids) is delta-encoded, and all columns are byte-shuffled before compression.
    """
    if not len(bucket_ids):
        return
    bucket_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max()))
    sizes = np.bincount(bucket_ids)
    nonempty = np.flatnonzero(sizes)
    codec = pa.Codec("zstd", 1)
    rows = []
    ordered = columns.take(bucket_ids.argsort(kind="stable"), axis=1)
    for bucket, chunk in zip(
        nonempty.tolist(), np.hsplit(ordered, sizes[nonempty].cumsum()[:-1])
    ):
        chunk = chunk.astype("<i8", order="C")
        chunk[0, 1:] = np.diff(chunk[0])
        byte_planes = chunk.view(np.uint8).reshape(len(chunk), -1, 8).transpose(0, 2, 1)
        payload = codec.compress(
            np.ascontiguousarray(byte_planes).ravel(), asbytes=True
        )
        rows.append(
            dict(bucket=bucket, is_late=is_late, count=chunk.shape[1], packed=payload)
        )
    yield pa.RecordBatch.from_pylist(rows)


def unpack_row(row: dict, width: int) -> np.ndarray:
    raw = pa.decompress(row["packed"], 8 * width * row["count"], "zstd")
    byte_planes = np.frombuffer(raw, np.uint8).reshape(width, 8, -1)
    columns = byte_planes.transpose(0, 2, 1).copy().view("<i8").reshape(width, -1)
    columns[0] = columns[0].cumsum()
    return columns


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)

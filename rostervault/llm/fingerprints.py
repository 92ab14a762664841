"""Document fingerprints based on prefix hashes, for comparing spans without rescanning the text.

These are column functions, so they add no shuffle and work on any row that has two texts, such as
after joining two crawls on URL. They leave other columns untouched and give duplicate rows the same
result. A null text or array is treated as empty text. See `prefix_hashes` for the hash arithmetic.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from rostervault.llm.prefix_hashes import PrefixHashes
from rostervault.llm.workers import batch_udf, row_udf

_SIMILARITY_FIELDS = (
    "fingerprint: string, common_prefix: long, common_suffix: long, likeness: double"
)


def fingerprint(text: Column) -> Column:
    """Return a deterministic fingerprint: the text's length and hash as 24 hex digits."""
    return compare_texts(text)["fingerprint"]


def compare_texts(text: Column, **others: Column) -> Column:
    """Return a struct with the text's ``fingerprint`` and one comparison per keyword argument.

    Each comparison has the other text's ``fingerprint``, the ``common_prefix`` length, the
    ``common_suffix`` length (excluding the prefix) and ``likeness``: the fraction of the longer
    text that they cover, or 1 if both texts are empty.
    """
    fields = [
        "fingerprint: string",
        *(f"`{name}`: struct<{_SIMILARITY_FIELDS}>" for name in others),
    ]
    return row_udf(_compare, f"struct<{', '.join(fields)}>")(text, *others.values())


def prefix_hash_array(text: Column) -> Column:
    """Return the hash of every prefix of a text, starting with the empty prefix.

    Use the result as input to `spans_equal` and `longest_common_extension`.
    """
    return row_udf(lambda value: PrefixHashes.of(value).prefixes, "array<long>")(text)


def spans_equal(
    left: Column, left_start: Column, right: Column, right_start: Column, length: Column
) -> Column:
    """Return whether spans of two prefix hash arrays are equal; false if out of bounds or null."""

    def compare(*columns: pa.Array) -> pa.Array:
        results = [a.span_equals(i, b, j, n) for a, b, i, j, n in _rows(*columns)]
        return pa.array(results, pa.bool_())

    return batch_udf(compare, "boolean")(
        left, right, *_places(left_start, right_start, length)
    )


def longest_common_extension(
    left: Column, left_start: Column, right: Column, right_start: Column
) -> Column:
    """Return the length of the longest common span from the offsets in two prefix hash arrays.

    The result is 0 if either offset is out of bounds or null.
    """

    def compute_lengths(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [a.extension(i, b, j) for a, b, i, j in _rows(*columns)], pa.int64()
        )

    return batch_udf(compute_lengths, "long")(
        left, right, *_places(left_start, right_start)
    )


def _compare(text: str | None, *others: str | None) -> tuple:
    hashes = PrefixHashes.of(text)
    return hashes.digest, *(
        _compute_similarity(hashes, PrefixHashes.of(other)) for other in others
    )


def _compute_similarity(base: PrefixHashes, other: PrefixHashes) -> tuple:
    min_length, max_length = sorted((base.length, other.length))
    prefix = base.extension(0, other, 0)
    suffix = min(
        base.extension(base.length, other, other.length, step=-1), min_length - prefix
    )
    return (
        other.digest,
        prefix,
        suffix,
        (prefix + suffix) / max_length if max_length else 1.0,
    )


def _places(*columns: Column) -> list[Column]:
    return [coalesce(column.cast("long"), lit(-1)) for column in columns]


def _rows(left: pa.Array, right: pa.Array, *columns: pa.Array) -> Iterator[tuple]:
    def iter_hashes(arrays: pa.Array) -> Iterator[PrefixHashes]:
        for array in arrays:
            yield PrefixHashes(
                array.values.to_numpy() if array.is_valid else np.zeros(1, np.int64)
            )

    return zip(
        iter_hashes(left),
        iter_hashes(right),
        *(column.to_pylist() for column in columns),
    )

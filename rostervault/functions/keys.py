"""Data Vault hash key expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    lit,
    md5,
    pmod,
    substring,
    xxhash64,
)


def hash_key(*columns: str) -> Column:
    """Hash non-null integers to the first 60 bits of the MD5 of their ``|``-joined decimal strings.

    Unlike Spark's native hashes, the key is independent of the integer type and can be
    reproduced in any database.
    """
    return conv(substring(md5_hash_key(*columns), 1, 15), 16, 10).cast("bigint")


def md5_hash_key(*columns: Column | str) -> Column:
    """Return the full 32-character MD5 hex digest of non-null values joined by ``|``."""
    values = (col(column) if isinstance(column, str) else column for column in columns)
    return md5(concat_ws("|", *(value.cast("string") for value in values)))


def hash_bucket(columns: Sequence[str], buckets: int) -> Column:
    """Return an evenly distributed bucket ID in ``[0, buckets)``, stable across task retries."""
    return pmod(xxhash64(*columns), lit(buckets))

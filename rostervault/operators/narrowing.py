"""Prefilter a large table by a batch's keys during the scan, before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from rostervault.operators.bloom import (
    build_filter,
    filter_fits_broadcast,
    probe_filter,
)
from rostervault.operators.skew import fits_broadcast
from rostervault.sources.scratch import SizedFrame


def prefilter_by_keys(
    df: DataFrame, batch: SizedFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows whose keys are all non-null and occur in the batch.

    Uses an exact broadcast semi join for a small batch and a broadcast Bloom filter for a larger
    one. If the filter is also too large to broadcast, returns ``df`` unchanged.
    """
    batch_keys = batch.rows.select(*keys)
    if fits_broadcast(batch_keys, batch.count, batch.text_bytes):
        return df.join(broadcast(batch_keys), list(keys), "left_semi")
    if not filter_fits_broadcast(batch.count):
        return df
    flagged = probe_filter(df, build_filter(batch_keys, keys), keys, "_wanted")
    return flagged.filter("_wanted").drop("_wanted")


def with_match_flag(
    df: DataFrame, values: SizedFrame, column: str, flag_col: str
) -> DataFrame:
    """Flag rows whose ``column`` is in ``values``, a single-column table of distinct values."""
    lookup = values.lookup().toDF(column).withColumn(flag_col, lit(True))
    return df.join(lookup, column, "left").fillna(False, flag_col)

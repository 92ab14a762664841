"""Gap-based sessionization of each key's rows into bursts of activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, when

from rostervault.functions.times import seconds_between, time_bucket


def with_bursts(df: DataFrame, key: str, time_col: str, gap_seconds: int) -> DataFrame:
    """Add ``burst_start`` and ``burst_rows``. Inactivity over ``gap_seconds`` starts a new burst.

    Rows in the same ``gap_seconds``-wide time bucket always share a burst, so only one row per
    bucket is sorted. The window size is therefore bounded by the time range, even for hot keys.
    Rows with a null key or timestamp are dropped, and ``df`` is scanned twice.
    """
    bucketed = df.withColumn("_slot", time_bucket(time_col, gap_seconds))
    key_window = Window.partitionBy(key).orderBy("_slot")
    is_new_burst = coalesce(
        seconds_between("_before", "_first") > gap_seconds, lit(True)
    )
    bucket_bursts = (
        bucketed.groupBy(key, "_slot")
        .agg(
            F.min(time_col).alias("_first"),
            F.max(time_col).alias("_last"),
            count("*").alias("_rows"),
        )
        .withColumn("_before", lag("_last").over(key_window))
        .withColumn(
            "burst_start", F.max(when(is_new_burst, col("_first"))).over(key_window)
        )
        .withColumn(
            "burst_rows", F.sum("_rows").over(Window.partitionBy(key, "burst_start"))
        )
        .select(key, "_slot", "burst_start", "burst_rows")
    )
    return bucketed.join(bucket_bursts, [key, "_slot"]).drop("_slot")

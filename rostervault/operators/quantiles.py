"""Exact order statistics that avoid collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, bin_width: int
) -> DataFrame:
    """Return the exact ``median`` of the non-null values per key.

    For an even count, the two middle values are averaged.

    Spark's ``median`` buffers every value of a group. This uses a histogram to find the one or two
    bins containing the median and sorts only their distinct values, so a task's data per group is
    bounded by the value range rather than the row count. ``df`` is scanned twice.
    """
    binned = df.filter(col(value_col).isNotNull()).select(
        *keys,
        col(value_col).alias("_value"),
        floor(col(value_col) / bin_width).alias("_bin")
    )
    count = col("count")
    count_below = col("_below")
    total = col("_total")
    # The 1-based median ranks are (total + 1) // 2 and total // 2 + 1.
    contains_median = (count_below * 2 <= total) & ((count_below + count) * 2 >= total)

    group_window = Window.partitionBy(*keys)
    median_bins = (
        binned.groupBy(*keys, "_bin")
        .count()
        .withColumn("_total", F.sum(count).over(group_window))
        .withColumn("_below", F.sum(count).over(group_window.orderBy("_bin")) - count)
        .filter(contains_median)
        .drop("count")
    )
    bin_window = Window.partitionBy(*keys, "_bin").orderBy("_value")
    return (
        binned.join(median_bins, [*keys, "_bin"])
        .groupBy(*keys, "_bin", "_total", "_below", "_value")
        .count()
        .withColumn("_below", count_below + F.sum(count).over(bin_window) - count)
        .filter(contains_median)
        .groupBy(*keys)
        .agg(((F.min("_value") + F.max("_value")).cast("double") / 2).alias("median"))
    )

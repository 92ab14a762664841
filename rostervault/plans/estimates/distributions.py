"""Approximate quantiles and heavy hitters in bounded memory."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from rostervault.functions.events import is_leave
from rostervault.functions.times import truncate_to_month, seconds_between
from rostervault.model import PAIR
from rostervault.operators.timeline import first_at_or_after
from rostervault.plans.membership.joins import first_joins

TENURE_PERCENTILES = (50, 90, 99)
# A group is a heavy hitter if it accounts for at least this fraction of the log rows.
HEAVY_HITTER_SHARE = 0.005

# The relative rank error of an estimated quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Heavy hitter counts are accurate to within this fraction of the threshold.
_COUNT_TOLERANCE = 0.1
# A frequent-items sketch with m counters has a maximum error of 3.5 / m of the total row count.
_SKETCH_ERROR_FACTOR = 3.5
_MERGE_TASKS = 256


def estimate_tenure_quantiles(log: DataFrame) -> DataFrame:
    """Estimate quantiles of tenure (time from first join to the next leave) by join month."""
    joins = first_joins(log).select(*PAIR, "joined_at")
    tenures = first_at_or_after(
        joins, log.filter(is_leave()), PAIR, "joined_at", "datetime"
    ).dropna()
    tenure_seconds = seconds_between("joined_at", "datetime").cast("double")
    probabilities = [percentile / 100 for percentile in TENURE_PERCENTILES]
    monthly = tenures.groupBy(truncate_to_month("joined_at").alias("join_month")).agg(
        count("*").alias("stays"),
        percentile_approx(tenure_seconds, probabilities, _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_cols = [
        col("quantiles")[index].alias(f"p{percentile}_seconds")
        for index, percentile in enumerate(TENURE_PERCENTILES)
    ]
    return monthly.select("join_month", "stays", *quantile_cols)


def find_heavy_hitter_groups(
    log: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return every group with at least ``min_share`` of the rows, and none below 90% of that.

    A single scan builds one fixed-size frequent-items sketch per task, regardless of group
    cardinality. Sketches are merged in two stages so that no single task receives them all.
    """
    max_error = min_share * _COUNT_TOLERANCE / 2
    num_counters = ceil(_SKETCH_ERROR_FACTOR / max_error)
    top_k = ceil(1 / (min_share - 2 * max_error))

    def call_top_k(step: str, column: str, size: int) -> Column:
        return call_function(f"approx_top_k_{step}", col(column), lit(size))

    return (
        log.groupBy(spark_partition_id() % _MERGE_TASKS)
        .agg(
            call_top_k("accumulate", "group_id", num_counters).alias("part"),
            count("*").alias("rows"),
        )
        # Group by a constant so an empty log yields no rows; Spark cannot combine zero sketches.
        .groupBy(lit("all"))
        .agg(
            call_top_k("combine", "part", num_counters).alias("whole"),
            F.sum("rows").alias("total_rows"),
        )
        .select(inline(call_top_k("estimate", "whole", top_k)), "total_rows")
        .toDF("group_id", "approx_rows", "total_rows")
        .filter(col("approx_rows") >= col("total_rows") * (min_share - max_error))
    )

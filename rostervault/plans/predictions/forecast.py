"""Forecast the number of new members per group.

Joins spike when a group launches and then settle to a fairly steady rate. The forecast estimates
that rate from post-launch joins. For new groups it relies on a prior based on how other groups
grew relative to their launch size.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_diff,
    floor,
    greatest,
    lit,
    to_date,
    try_divide,
)

from rostervault.functions.numbers import sum_if
from rostervault.functions.times import timestamp_ntz_literal
from rostervault.plans.membership.joins import first_joins
from rostervault.sources.scratch import store

FORECAST_START = date(2024, 6, 1)
FORECAST_DAYS = 28
HALF_LIFE_DAYS = 112

_LAUNCH_DAYS = 28
# Weight of the launch-based prior, in equivalent days of the group's own history.
_PRIOR_DAYS = 14


def forecast_joins(
    log: DataFrame,
    start: date = FORECAST_START,
    days: int = FORECAST_DAYS,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return each group's actual joins for ``days`` before ``start`` and predicted joins from it.

    Uses the full history, with exponentially decaying weights that halve every ``half_life_days``.
    """
    joins = first_joins(log.filter(col("datetime") < timestamp_ntz_literal(start)))
    days_ago, age = col("days_ago"), col("age")
    in_launch = age - days_ago < _LAUNCH_DAYS
    decay = 0.5 ** (1 / half_life_days)
    # Decimal sums are order-independent, so the forecast does not depend on partitioning.
    weighted_joins = (col("count") * F.pow(decay, days_ago - 1)).cast("decimal(28, 12)")
    steady_days = (1 - F.pow(decay, greatest(lit(0), age - _LAUNCH_DAYS))) / (1 - decay)
    stats = (
        joins.withColumn("days_ago", date_diff(lit(start), to_date("joined_at")))
        .groupBy("group_id", days_ago)
        .count()
        .withColumn("age", F.max(days_ago).over(Window.partitionBy("group_id")))
        .withColumn("weighted", weighted_joins)
        .groupBy("group_id", steady_days.alias("steady_days"))
        .agg(
            sum_if(days_ago <= days, "count").alias("recent_joins"),
            (sum_if(in_launch, "count") + 1).alias("launch"),
            sum_if(~in_launch, "weighted").cast("double").alias("steady_joins"),
        )
    )
    exposure = F.sum(col("steady_days").cast("double") * col("launch"))
    groups = store(
        stats, "group-records", carry=try_divide(F.sum("steady_joins"), exposure)
    )
    # If no group is past its launch period, assume that the launch rate continues.
    pooled_rate = (
        1 / _LAUNCH_DAYS if groups.totals["carry"] is None else groups.totals["carry"]
    )
    smoothed_joins = col("steady_joins") + _PRIOR_DAYS * pooled_rate * col("launch")
    daily_rate = smoothed_joins / (col("steady_days") + _PRIOR_DAYS)
    predicted = _poisson_median(daily_rate * days).alias("predicted_joins")
    return groups.rows.select("group_id", "recent_joins", predicted)


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median, which, unlike the mean, minimizes absolute error."""
    return floor(mean + 1 / 3).cast("double")

"""Approximate distinct counts using mergeable HyperLogLog sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_union_agg,
    lit,
    sequence,
    substring,
    to_date,
    when,
    xxhash64,
)

from rostervault.functions.numbers import percent
from rostervault.functions.sketches import distinct_estimate, distinct_sketch
from rostervault.functions.times import truncate_to_month
from rostervault.model import PAIR
from rostervault.operators.frames import union_by_name
from rostervault.plans.reports.conversion import GROUP, GroupActivity

ACTIVITY_WINDOWS = (1, 7, 30)
# Sketches are built per group, so keep them small: at most 4 KiB each, with a 1.6% error.
_GROUP_SKETCH_BITS = 12
_SKETCH_COLUMNS = ("groups", "users", "pairs")


def summarize_months(log: DataFrame) -> DataFrame:
    """Return each month's row count and sketches of its distinct groups, users and pairs."""
    columns = ("group_id", "user_id", xxhash64(*PAIR))
    sketches = [
        distinct_sketch(column).alias(name)
        for name, column in zip(_SKETCH_COLUMNS, columns)
    ]
    monthly = log.groupBy(truncate_to_month("datetime").alias("period")).agg(
        count("*").alias("total_events"), *sketches
    )
    return monthly.withColumn(
        "period", coalesce(substring("period", 1, 7), lit("undated"))
    )


def profile_from_summaries(summaries: DataFrame) -> DataFrame:
    """Return estimates per period and overall (``all``). Summaries may come from separate loads."""
    total_events = coalesce(F.sum("total_events"), lit(0)).alias("total_events")
    estimates = [
        distinct_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in _SKETCH_COLUMNS
    ]
    overall = summaries.agg(lit("all").alias("period"), total_events, *estimates)
    return (
        summaries.groupBy("period").agg(total_events, *estimates).unionByName(overall)
    )


def estimate_conversion(activity: GroupActivity) -> DataFrame:
    """Estimate each group's conversion rate. Only sketches are shuffled by group, not user rows."""
    sources = {
        "approx_added_users": activity.link,
        "approx_writers": activity.writers(),
    }
    group_users = union_by_name(
        df.select(GROUP, col("hk_user_id").alias(n)) for n, df in sources.items()
    )
    estimates = group_users.groupBy(GROUP).agg(
        *(
            distinct_estimate(distinct_sketch(n, _GROUP_SKETCH_BITS)).alias(n)
            for n in sources
        )
    )
    report = (
        activity.groups.select(GROUP)
        .join(estimates, GROUP, "left")
        .fillna(0, list(sources))
    )
    return report.withColumn(
        "approx_conversion", percent("approx_writers", "approx_added_users")
    )


def rolling_active_users(
    log: DataFrame, dialogs: DataFrame, window_days: Sequence[int] = ACTIVITY_WINDOWS
) -> DataFrame:
    """Estimate distinct users over the trailing windows ending on each day with activity.

    The data is scanned once into daily sketches. Only the sketches are replicated across windows.
    """
    activity = union_by_name(
        df.select("user_id", to_date(time_col).alias("day"))
        for df, time_col in ((log, "datetime"), (dialogs, "message_ts"))
    )
    daily_sketches = (
        activity.dropna().groupBy("day").agg(distinct_sketch("user_id").alias("users"))
    )
    day_offset = col("age")
    estimates = [
        distinct_estimate(hll_union_agg(when(day_offset < days, col("users")))).alias(
            f"approx_users_{days}d"
        )
        for days in window_days
    ]
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("day", day_offset).alias("activity_date"))
        .agg(F.min(day_offset).alias("age"), *estimates)
        .filter(day_offset == 0)
        .drop("age")
    )

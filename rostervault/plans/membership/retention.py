"""Group membership retention by monthly join cohort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    first,
    lag,
    lead,
    sequence,
    when,
)

from rostervault.functions.events import is_dated_event, is_join, latest_event
from rostervault.functions.numbers import percent
from rostervault.functions.times import month_number, truncate_to_month
from rostervault.model import LEAVE, PAIR


def cohort_retention(log: DataFrame) -> DataFrame:
    """Return retention per cohort and month since joining, up to the last month of the log.

    The retained count is a running sum of membership changes, which avoids exploding group-user
    pairs across all months. Every window partition has at most one row per month.
    """
    events = log.filter(is_dated_event())
    monthly_states = events.groupBy(
        *PAIR, truncate_to_month("datetime").alias("month")
    ).agg(
        bool_or(is_join()).alias("joined"),
        (latest_event("datetime") != LEAVE).cast("int").alias("member"),
    )
    pair_window = Window.partitionBy(*PAIR).orderBy("month")
    changes = (
        monthly_states.select(
            "month",
            F.min(when(col("joined"), col("month")))
            .over(pair_window)
            .alias("cohort_month"),
            (col("member") - lag("member", default=0).over(pair_window)).alias(
                "change"
            ),
        )
        .filter(col("cohort_month").isNotNull())
        .groupBy("cohort_month", "month")
        .agg(F.sum("change").alias("change"), count("*").alias("pairs"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    retention_intervals = changes.select(
        "cohort_month",
        month_number("month").alias("since"),
        (month_number(lead("month").over(cohort_window)) - 1).alias("until"),
        first("pairs").over(cohort_window).alias("cohort_size"),
        F.sum("change").over(cohort_window).alias("retained"),
    )
    last_month = events.agg(month_number(F.max("datetime"))).scalar()
    first_month = month_number("cohort_month")
    months_after = explode(
        sequence(col("since") - first_month, col("until") - first_month)
    )
    return (
        retention_intervals.withColumn("until", coalesce("until", last_month))
        .select(
            "cohort_month",
            months_after.alias("months_after"),
            "cohort_size",
            "retained",
        )
        .withColumn("retention", percent("retained", "cohort_size"))
    )

"""Date partitioning and age-based partition compaction."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    to_date,
    trunc,
    when,
    year,
)

from rostervault.functions.times import month_number
from rostervault.lineage import Load
from rostervault.model import PAIR
from rostervault.sources.tables import Table

# Ages at which daily partitions are compacted into monthly ones (in calendar months) and into
# yearly ones (in calendar years).
DAILY_MONTHS = 3
MONTHLY_YEARS = 2
_BUCKET_TYPES = {"tier": "string", "bucket_start": "date"}


def describe_log_partitions(table: Table) -> DataFrame:
    """Return the row, group-user pair and delivery counts and time range per log partition."""
    return (
        table.read_partitioned()
        .groupBy("event_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct(*PAIR).alias("unique_pairs"),
            count_distinct("load_dt").alias("deliveries"),
            F.min("datetime").alias("earliest_event"),
            F.max("datetime").alias("latest_event"),
        )
    )


def age_bucket(
    day: Column, as_of: date | None, months: int, years: int
) -> dict[str, Column]:
    """Return the ``tier`` and ``bucket_start`` partition columns for a date, based on its age."""
    as_of_date = lit(as_of).cast("date")
    is_yearly = year(as_of_date) - year(day) >= years
    is_monthly = month_number(as_of_date) - month_number(day) >= months
    tier = (
        when(day.isNull(), "undated").when(is_yearly, "year").when(is_monthly, "month")
    )
    start = when(is_yearly, trunc(day, "year")).when(is_monthly, trunc(day, "month"))
    return {"tier": tier.otherwise("day"), "bucket_start": start.otherwise(day)}


def compact_by_age(
    table: Table,
    load: Load,
    as_of: date | None = None,
    months: int = DAILY_MONTHS,
    years: int = MONTHLY_YEARS,
) -> None:
    """Rewrite a table, partitioning recent rows by day, older by month and the oldest by year.

    Age is measured from ``as_of``, which defaults to the table's latest date. The new layout is
    published only if the row count is unchanged.
    """
    df = table.read()
    day = to_date(table.spec.sort_by)
    row_count, latest_date = df.agg(count("*"), F.max(day)).first()
    partition_cols = age_bucket(day, as_of or latest_date, months, years)
    table.replace(
        df.withColumns(partition_cols),
        load,
        row_count,
        partition_by=list(partition_cols),
    )


def describe_buckets(table: Table) -> DataFrame:
    """Count the rows and distinct days in each partition of a compacted table."""
    df = table.read_partitioned()
    # An empty table has no partition directories to infer these columns from.
    partition_cols = [
        (col(name) if name in df.columns else lit(None)).cast(data_type).alias(name)
        for name, data_type in _BUCKET_TYPES.items()
    ]
    return df.groupBy(lit(table.spec.name).alias("table_name"), *partition_cols).agg(
        count("*").alias("row_count"),
        count_distinct(to_date(table.spec.sort_by)).alias("day_count"),
    )

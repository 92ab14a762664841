"""Data profiling for the staged log."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping,
    lit,
    struct,
    when,
)

from rostervault.functions.numbers import sum_if
from rostervault.lineage import Load
from rostervault.model import EVENTS
from rostervault.sources.scratch import store
from rostervault.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

ESSENTIAL_COLUMNS = ("group_id", "user_id", "event", "datetime")
_NULL_COUNTS = [f"null_{name}" for name in ESSENTIAL_COLUMNS]


def profile_log(log: DataFrame) -> DataFrame:
    """Return one row with the event, group, user and invitation counts and the time range."""
    return log.agg(*_profile_aggregates())


def count_by_event(log: DataFrame) -> DataFrame:
    """Count rows and distinct users per event type, treating null as a separate type."""
    counts = log.groupBy("event").agg(
        count("*").alias("event_count"), count_distinct("user_id").alias("unique_users")
    )
    return counts.orderBy(asc_nulls_last("event"))


def audit_nulls(log: DataFrame) -> DataFrame:
    """Return one row of null counts for `ESSENTIAL_COLUMNS`. Nulls only trigger a warning."""
    counts = log.agg(*_null_counts()).withColumn(
        "has_nulls", greatest(*_NULL_COUNTS) > 0
    )
    audit = store(counts, "null-audit", **{name: F.max(name) for name in _NULL_COUNTS})
    _warn_about_nulls(audit.totals)
    return audit.rows


def report_staging(staged: DataFrame, warehouse: Warehouse, load: Load) -> DataFrame:
    """Profile a newly staged batch in one pass, both overall and per event type.

    The result is published as ``staging_profile``, logged, and returned.
    """
    is_total = (grouping("event") == 1).alias("is_total")
    rolled_up = staged.rollup("event").agg(
        is_total, *_profile_aggregates(), *_null_counts()
    )
    report = warehouse.publish("staging_profile", rolled_up, load)
    is_unknown = ~coalesce(col("event").isin(*EVENTS), lit(True))
    summary_rows, unknown_type_count, unknown_row_count = report.agg(
        collect_list(when(~is_unknown, struct(*report.columns))),
        count_if(is_unknown),
        sum_if(is_unknown, "total_events"),
    ).first()
    for row in summary_rows:
        if row.is_total:
            logger.info("staged log: %s", dict(zip(report.columns[2:], row[2:])))
            _warn_about_nulls(row.asDict())
        else:
            logger.info(
                "event %s: %d rows, %d users",
                row.event,
                row.total_events,
                row.unique_users,
            )
    if unknown_type_count:
        message = "%d rows have one of %d unknown events, which staging_profile lists"
        logger.warning(message, unknown_row_count, unknown_type_count)
    return report


def _profile_aggregates() -> list[Column]:
    return [
        count("*").alias("total_events"),
        count_distinct("group_id").alias("unique_groups"),
        count_distinct("user_id").alias("unique_users"),
        count("user_id_from").alias("invited_users"),
        F.min("datetime").alias("earliest_event"),
        F.max("datetime").alias("latest_event"),
    ]


def _null_counts() -> list[Column]:
    return [
        count_if(col(name).isNull()).alias(f"null_{name}") for name in ESSENTIAL_COLUMNS
    ]


def _warn_about_nulls(counts: Mapping[str, int]) -> None:
    if nonzero_counts := {name: counts[name] for name in _NULL_COUNTS if counts[name]}:
        logger.warning("the staged log has nulls: %s", nonzero_counts)

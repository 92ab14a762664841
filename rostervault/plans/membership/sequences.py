"""Event sequence analysis for each group-user pair.

Timestamped events are ordered by time, with ties broken as create, add, leave. Duplicates count
once. A user is a member whenever their latest event is a join.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    struct,
    to_date,
    when,
)

from rostervault.functions.events import (
    event_rank,
    is_dated_event,
    is_event,
    is_join,
    is_leave,
)
from rostervault.functions.numbers import sum_if
from rostervault.model import ADD, CREATE, EVENTS, LEAVE, PAIR
from rostervault.operators.frames import union_by_name
from rostervault.operators.timeline import Timeline

_LEAVE_RANK = EVENTS.index(LEAVE) + 1


def find_sequence_anomalies(log: DataFrame) -> DataFrame:
    """Return invalid state transitions: a repeated join, or a leave by a non-member."""

    def add_previous_event(events: DataFrame, timeline: Timeline) -> DataFrame:
        current = struct(is_join().alias("joined"), "datetime")
        return timeline.previous(events, "before", current)

    previous = col("before")
    joined_earlier = previous["joined"] & (previous["datetime"] < col("datetime"))
    anomaly = (
        when(is_leave() & previous.isNull(), "leave_without_join")
        .when(is_leave() & ~previous["joined"], "repeated_leave")
        .when(is_join() & joined_earlier, "repeated_join")
    )
    classified = _apply_over_timeline(log, add_previous_event).select(
        *PAIR, "event", "datetime", anomaly.alias("anomaly")
    )
    return classified.filter(col("anomaly").isNotNull())


def build_membership_periods(log: DataFrame) -> DataFrame:
    """Return each pair's membership periods, numbered from 1. ``valid_to`` is null while open."""

    def add_join_count(events: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.running_sum(
            _filter_state_changes(events, timeline), "joins", is_join().cast("int")
        )

    return (
        _apply_over_timeline(log, add_join_count)
        .groupBy(*PAIR, col("joins").cast("int").alias("period_no"))
        .agg(
            F.min("datetime").alias("valid_from"),
            F.max(when(is_leave(), col("datetime"))).alias("valid_to"),
            when(bool_or(is_event(CREATE)), CREATE).otherwise(ADD).alias("opened_by"),
        )
    )


def compute_daily_sizes(log: DataFrame) -> DataFrame:
    """Return each group's joins, leaves and end-of-day size for days with membership changes."""
    daily_counts = (
        _apply_over_timeline(log, _filter_state_changes)
        .groupBy("group_id", to_date("datetime").alias("event_date"))
        .agg(
            count_if(is_join()).alias("joined"), count_if(is_leave()).alias("departed")
        )
    )
    # Each window partition has at most one row per day, regardless of group size.
    group_window = Window.partitionBy("group_id").orderBy("event_date")
    return daily_counts.withColumn(
        "members", F.sum(col("joined") - col("departed")).over(group_window)
    )


def count_messages_by_state(log: DataFrame, dialogs: DataFrame) -> DataFrame:
    """Count each group's distinct messages by the author's membership state when posting."""
    group_messages = dialogs.filter(col("group_id").isNotNull())
    has_author_and_time = col("user_id").isNotNull() & col("message_ts").isNotNull()
    messages = group_messages.filter(has_author_and_time).withColumnRenamed(
        "message_ts", "datetime"
    )
    events = log.filter(is_dated_event()).select(
        *PAIR, "datetime", event_rank().alias("rank")
    )
    activity = union_by_name([events, messages])

    def aggregate_by_timestamp(df: DataFrame) -> DataFrame:
        # Events take effect before messages with the same timestamp, so both can share one row.
        return df.groupBy(*PAIR, "datetime").agg(
            F.max("rank").alias("rank"), count_distinct("message_id").alias("messages")
        )

    def forward_fill_rank(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.carry_forward(df, "last_rank", col("rank"))

    resolved = Timeline(PAIR, "datetime").over(
        activity, forward_fill_rank, aggregate_by_timestamp
    )
    unresolved = (
        group_messages.filter(~has_author_and_time)
        .distinct()
        .select("group_id", lit(1).alias("messages"))
    )
    last_rank = col("last_rank")
    has_timestamp = col("datetime").isNotNull()
    return (
        union_by_name([resolved.filter(col("messages") > 0), unresolved])
        .groupBy("group_id")
        .agg(
            sum_if(last_rank < _LEAVE_RANK, "messages").alias("by_members"),
            sum_if(last_rank == _LEAVE_RANK, "messages").alias("by_former_members"),
            sum_if(has_timestamp & last_rank.isNull(), "messages").alias(
                "by_outsiders"
            ),
            sum_if(~has_timestamp, "messages").alias("undetermined"),
        )
    )


def _apply_over_timeline(
    log: DataFrame, transform: Callable[[DataFrame, Timeline], DataFrame]
) -> DataFrame:
    dated_events = log.filter(is_dated_event()).select(*PAIR, "event", "datetime")
    ranked_events = dated_events.withColumn("rank", event_rank())
    return Timeline(PAIR, "datetime", ["rank"]).over(ranked_events, transform)


def _filter_state_changes(events: DataFrame, timeline: Timeline) -> DataFrame:
    """Keep only events that change membership. The result alternates between joins and leaves."""
    lagged_events = timeline.previous(events, "was_member", is_join())
    return lagged_events.filter(is_join() != coalesce("was_member", lit(False))).drop(
        "was_member"
    )

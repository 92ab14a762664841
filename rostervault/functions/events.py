"""Predicates and aggregates over the ``event`` column of the log and the satellite."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, lit, when

from rostervault.model import ADD, EVENTS, JOIN_EVENTS, LEAVE


def is_event(name: str) -> Column:
    return col("event") == name


def is_join() -> Column:
    """Check whether the user created, joined or was added to the group."""
    return col("event").isin(*JOIN_EVENTS)


def is_leave() -> Column:
    return is_event(LEAVE)


def is_invitation() -> Column:
    """Check whether the user was added by another user."""
    return is_event(ADD) & (col("user_id_from") != col("user_id"))


def is_dated_event(time_col: str = "datetime") -> Column:
    """Check whether the row has a known event type and a non-null timestamp."""
    return col("event").isin(*EVENTS) & col(time_col).isNotNull()


def is_dated_join() -> Column:
    return is_join() & col("datetime").isNotNull()


def event_rank(event_col: str = "event") -> Column:
    """Return the tie-break rank for events with the same timestamp: create, add, leave."""
    return array_position(lit(list(EVENTS)), col(event_col))


def latest_event(time_col: str, event_col: str = "event") -> Column:
    """Aggregate timestamped events to the latest event type, breaking ties by highest rank.

    Using one ``max`` per event type instead of ``max_by`` on a struct allows hash aggregation.
    """
    latest_time = F.max(time_col)
    return coalesce(
        *(
            when(
                F.max(when(col(event_col) == name, col(time_col))) == latest_time, name
            )
            for name in reversed(EVENTS)
        )
    )

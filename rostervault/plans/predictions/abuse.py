"""Rank inviters by the spam signals in their invitations."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    nullif,
    sqrt,
    when,
)

from rostervault.functions.events import is_invitation, is_leave
from rostervault.functions.times import timestamp_ntz_literal
from rostervault.model import PAIR
from rostervault.operators.frames import union_by_name
from rostervault.operators.ranking import with_global_rank
from rostervault.operators.sessions import with_bursts
from rostervault.operators.timeline import Timeline
from rostervault.plans.membership.joins import first_joins
from rostervault.plans.network.invitations import BURST_GAP_SECONDS
from rostervault.plans.predictions.outcomes import LEAVE_HORIZON, WRITE_HORIZON
from rostervault.sources.scratch import store

# Per-invitation signals: it was part of a burst, or the invitee had no prior group in common
# with the inviter, left within thirty days, or did not post within two weeks.
ABUSE_SIGNALS = ("rushed", "stranger", "left", "silent")
BURST_INVITATION_THRESHOLD = 5
# Rates vary slightly even among legitimate inviters (overdispersion). Without this correlation
# among an inviter's invitees, a tiny deviation would flag a high-volume account.
_INVITEE_CORRELATION = 0.01
# In standard deviations. Fewer than one in ten thousand inviters reach this by chance.
SUSPECT_SCORE_THRESHOLD = 4.0


def rank_inviters(log: DataFrame, dialogs: DataFrame) -> DataFrame:
    """Return each inviter's share of invitations with each signal, abuse score and rank.

    Each signal count is compared with the count expected at the global rate, and the z-scores
    are combined using Stouffer's method. Neither a high volume of typical invitations nor a
    single flagged invitation produces a high score. Invitations without a timestamp cannot be
    evaluated; an inviter who has only those scores 0, with null shares.
    """
    signal_counts = [count_if(signal).alias(signal) for signal in ABUSE_SIGNALS]
    undated = log.filter(is_invitation() & col("datetime").isNull()).select(
        "user_id_from"
    )
    inviters = (
        union_by_name([flag_invitations(log, dialogs), undated.toDF("inviter")])
        .groupBy(col("inviter").alias("user_id_from"))
        .agg(
            count("joined_at").alias("invitations"),
            coalesce(F.max("burst_rows"), lit(0)).alias("largest_burst"),
            *signal_counts,
        )
    )
    invitation_count = nullif(col("invitations"), lit(0))
    base_rates = {
        signal: F.sum(signal) / F.sum(invitation_count) for signal in ABUSE_SIGNALS
    }
    inviters = store(inviters, "inviters", **base_rates)
    variance_factor = invitation_count * (
        1 + (invitation_count - 1) * _INVITEE_CORRELATION
    )
    z_scores = [
        (col(signal) - invitation_count * rate)
        / sqrt(variance_factor * rate * (1 - rate))
        for signal, rate in sorted(inviters.totals.items())
        if rate not in (None, 0, 1)
    ]
    score = coalesce(sum(z_scores, lit(0.0)), lit(0.0)) / max(len(z_scores), 1) ** 0.5
    scored = inviters.rows.select(
        "user_id_from",
        "invitations",
        "largest_burst",
        *(
            (col(signal) / invitation_count).alias(f"{signal}_share")
            for signal in ABUSE_SIGNALS
        ),
        score.alias("abuse_score"),
        (score >= SUSPECT_SCORE_THRESHOLD).alias("is_suspect"),
    )
    return with_global_rank(scored, [desc("abuse_score"), "user_id_from"], "abuse_rank")


def flag_invitations(log: DataFrame, dialogs: DataFrame) -> DataFrame:
    """Add the `ABUSE_SIGNALS` flags to each distinct dated invitation, including re-invitations."""
    invitations = store(_with_next_events(log, dialogs), "invitations").rows
    joins = store(first_joins(log).select(*PAIR, "joined_at"), "joins").rows
    shared_group_times = _first_shared_group_times(invitations, joins)

    def is_within_horizon(time_col: str, horizon: timedelta) -> Column:
        return coalesce(col(time_col) < col("joined_at") + lit(horizon), lit(False))

    return (
        with_bursts(invitations, "inviter", "joined_at", BURST_GAP_SECONDS)
        .join(shared_group_times, ["inviter", "user_id"], "left")
        .withColumns(
            {
                "rushed": col("burst_rows") >= BURST_INVITATION_THRESHOLD,
                "stranger": coalesce(col("met_at") >= col("joined_at"), lit(True)),
                "left": is_within_horizon("next_leave", LEAVE_HORIZON),
                "silent": ~is_within_horizon("next_message", WRITE_HORIZON),
            }
        )
    )


def _with_next_events(log: DataFrame, dialogs: DataFrame) -> DataFrame:
    """Return distinct invitations with each pair's ``next_leave`` and ``next_message`` times.

    Both are as-of lookups on a reversed timeline.
    """
    sources = {
        "invitation": log.filter(is_invitation()).withColumnRenamed(
            "user_id_from", "inviter"
        ),
        "leave": log.filter(is_leave()),
        "message": dialogs.withColumnRenamed("message_ts", "datetime"),
    }
    epoch = timestamp_ntz_literal(date(1970, 1, 1))
    time = col("datetime")
    events = (
        union_by_name(df.withColumn("kind", lit(kind)) for kind, df in sources.items())
        .dropna(subset=[*PAIR, "datetime"])
        .select(
            *PAIR, "inviter", "kind", time, (epoch - (time - epoch)).alias("mirrored")
        )
    )

    def add_next_event_times(df: DataFrame, timeline: Timeline) -> DataFrame:
        for kind in ("leave", "message"):
            df = timeline.carry_forward(
                df, f"next_{kind}", when(col("kind") == kind, time)
            )
        return df.filter(col("kind") == "invitation")

    timeline = Timeline(PAIR, "mirrored", ties=["inviter", "kind"])
    invitations = timeline.over(events, add_next_event_times)
    return invitations.drop("kind", "mirrored").withColumnRenamed(
        "datetime", "joined_at"
    )


def _first_shared_group_times(invitations: DataFrame, joins: DataFrame) -> DataFrame:
    """Return the earliest time by which each inviter and invitee had joined a common group.

    The join starts from the user with fewer groups. This avoids fanning out an account that
    belongs to every group once per invitation.
    """
    group_counts = store(joins.groupBy("user_id").count(), "group-counts").lookup()
    inviter_has_fewer = col("inviter_groups") <= col("invitee_groups")
    inviter = col("inviter")
    invitee = col("user_id")
    return (
        invitations.select(inviter, invitee)
        .distinct()
        .join(group_counts.toDF("inviter", "inviter_groups"), "inviter")
        .join(group_counts.toDF("user_id", "invitee_groups"), "user_id")
        .withColumn("fewer", when(inviter_has_fewer, inviter).otherwise(invitee))
        .withColumn("more", when(inviter_has_fewer, invitee).otherwise(inviter))
        .join(joins.toDF("group_id", "fewer", "one_joined"), "fewer")
        .join(joins.toDF("group_id", "more", "other_joined"), ["group_id", "more"])
        .groupBy(inviter, invitee)
        .agg(F.min(greatest("one_joined", "other_joined")).alias("met_at"))
    )

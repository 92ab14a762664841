"""Invitation graph analyses and burst detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from rostervault.functions.events import is_event, is_invitation
from rostervault.model import ADD, PAIR
from rostervault.operators import graphs
from rostervault.operators.sessions import with_bursts
from rostervault.plans.membership.joins import first_joins, with_inviter_membership
from rostervault.sources.scratch import store

# The inactivity gap that ends an inviter's burst, and the minimum invitee count to report one.
BURST_GAP_SECONDS = 600
BURST_MIN_INVITEES = 10


def build_invitation_chains(log: DataFrame) -> DataFrame:
    """Return each member's parent, root, depth and tree size in the group's invitation forest.

    An inviter is a parent only if they joined the group strictly earlier. This prevents cycles;
    users invited by themselves or by someone who had not yet joined become roots.
    """
    joins = store(first_joins(log).drop("join_type"), "first-joins").rows
    parent = when(col("inviter_was_member"), col("inviter"))
    nodes = with_inviter_membership(joins).select("group_id", "user_id", parent)
    return (
        graphs.forest_roots(
            nodes.toDF("group_id", "node", "parent"), scope=["group_id"]
        )
        .select("group_id", "node", "parent", "root", "depth", "tree_size")
        .toDF(*PAIR, "parent_user_id", "root_user_id", "depth", "tree_size")
    )


def components(log: DataFrame) -> DataFrame:
    """Return the connected components of the invitation graph across all groups."""
    return graphs.connected_components(_edges(log)).withColumnRenamed("node", "user_id")


def influence(log: DataFrame) -> DataFrame:
    """Compute PageRank over edges directed from invitees to their inviters."""
    return graphs.page_rank(_edges(log)).toDF("user_id", "influence", "invitees")


def filter_dated_invitations(log: DataFrame) -> DataFrame:
    """Return add events that have a timestamp and an inviter, including self-invitations."""
    return log.filter(is_event(ADD)).select("user_id_from", "datetime", *PAIR).dropna()


def detect_bursts(
    invitations: DataFrame, min_invitees: int = BURST_MIN_INVITEES
) -> DataFrame:
    """Find bursts in which one account added at least ``min_invitees`` distinct users.

    Expects the output of `filter_dated_invitations`.
    """
    return (
        with_bursts(invitations, "user_id_from", "datetime", BURST_GAP_SECONDS)
        .filter(col("burst_rows") >= min_invitees)
        .groupBy("user_id_from", "burst_start")
        .agg(
            F.max("datetime").alias("burst_end"),
            count_distinct("user_id").alias("invitees"),
            count_distinct("group_id").alias("group_count"),
        )
        .filter(col("invitees") >= min_invitees)
    )


def _edges(log: DataFrame) -> DataFrame:
    return (
        log.filter(is_invitation()).select("user_id", "user_id_from").toDF("src", "dst")
    )

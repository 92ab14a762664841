"""Find each user's first join event in each group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from rostervault.functions.events import is_dated_join, is_event
from rostervault.model import CREATE, PAIR


def first_joins(log: DataFrame) -> DataFrame:
    """Return ``joined_at``, ``join_type`` and ``inviter`` for each group-user pair's first join.

    Joins without a timestamp are ignored. If rows tie on the earliest timestamp, the type is
    ``created`` if any is a create, else ``invited`` if any has an inviter, else ``unaided``.
    The inviter is the lowest inviter ID among the tied rows.
    """
    joined_at = F.min("datetime")
    has_inviter = col("user_id_from").isNotNull()

    def matches_first_join(condition: Column) -> Column:
        return F.min(when(condition, col("datetime"))) == joined_at

    first_invitation = F.min(when(has_inviter, struct("datetime", "user_id_from")))
    join_type = (
        when(matches_first_join(is_event(CREATE)), "created")
        .when(matches_first_join(has_inviter), "invited")
        .otherwise("unaided")
    )
    return (
        log.filter(is_dated_join())
        .groupBy(PAIR)
        .agg(
            joined_at.alias("joined_at"),
            join_type.alias("join_type"),
            when(
                matches_first_join(has_inviter), first_invitation["user_id_from"]
            ).alias("inviter"),
        )
    )


def with_inviter_membership(joins: DataFrame) -> DataFrame:
    """Flag the `first_joins` rows whose inviter joined the same group strictly earlier."""
    members = joins.select(*PAIR, "joined_at").toDF(
        "group_id", "member", "member_since"
    )
    # Fall back to the user's own ID to avoid skew on null join keys; a self-match is never earlier.
    keyed_joins = joins.withColumn("member", coalesce("inviter", "user_id"))
    joined_earlier = coalesce(col("member_since") < col("joined_at"), lit(False))
    matched = keyed_joins.join(members, ["group_id", "member"], "left")
    return matched.select(*joins.columns, joined_earlier.alias("inviter_was_member"))

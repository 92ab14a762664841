"""User activity mart: a denormalized table with one row per user, built from the vault."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, lit

from rostervault.functions.events import is_event, is_leave
from rostervault.model import ADD, CREATE, HUB_PAIR, LINK_KEY
from rostervault.operators.frames import union_by_name
from rostervault.operators.skew import prepare_for_skew_join
from rostervault.plans.reports.conversion import group_writers


def build_user_activity(
    users: DataFrame,
    link: DataFrame,
    history: DataFrame,
    message_groups: DataFrame,
    message_authors: DataFrame,
) -> DataFrame:
    """Count each user's invitations, messages and groups joined, created, left and posted in."""
    one = lit(1)
    event_flags = (
        history.filter(is_event(CREATE) | is_leave())
        .groupBy(LINK_KEY)
        .agg(
            bool_or(is_event(CREATE)).alias("created"),
            bool_or(is_leave()).alias("left"),
        )
    )
    memberships = (
        link.select(LINK_KEY, *HUB_PAIR)
        .distinct()
        .join(prepare_for_skew_join(event_flags, LINK_KEY), LINK_KEY, "left")
        .groupBy(HUB_PAIR)
        .agg(
            one.alias("groups_joined"),
            bool_or("created").cast("int").alias("groups_created"),
            bool_or("left").cast("int").alias("groups_left"),
        )
    )
    messages = message_authors.select("hk_user_id", "hk_message_id").distinct()
    writer_groups = group_writers(message_groups, message_authors).distinct()
    sum_cols = [
        "groups_joined",
        "groups_created",
        "groups_left",
        "messages",
        "groups_written",
    ]
    totals = (
        union_by_name(
            [
                memberships,
                messages.withColumn("messages", one),
                writer_groups.withColumn("groups_written", one),
            ]
        )
        .groupBy("hk_user_id")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    # The satellite identifies inviters by business key, not by hash key.
    invitations = (
        history.filter(is_event(ADD))
        .groupBy(col("user_id_from").alias("user_id"))
        .agg(count_distinct(LINK_KEY).alias("invitations"))
    )
    metric_cols = [*sum_cols[:3], "invitations", *sum_cols[3:]]
    return (
        users.join(totals, "hk_user_id", "left")
        .join(invitations, "user_id", "left")
        .select("hk_user_id", "user_id", *metric_cols)
        .fillna(0, metric_cols)
    )

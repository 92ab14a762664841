"""New member engagement reports, built from the group log and the message feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from rostervault.functions.events import is_invitation
from rostervault.functions.numbers import percent
from rostervault.functions.times import (
    SECONDS_PER_DAY,
    truncate_to_month,
    seconds_between,
)
from rostervault.model import PAIR
from rostervault.operators.frames import top_per_key
from rostervault.operators.quantiles import exact_median
from rostervault.operators.timeline import first_at_or_after
from rostervault.plans.membership.joins import first_joins
from rostervault.sources.scratch import store

TOP_INVITERS = 3
_WAIT_BIN_SECONDS = 60


def join_type_conversion(log: DataFrame, dialogs: DataFrame) -> DataFrame:
    """Return the share of members who posted in their group after joining, by month and join type."""
    last_messages = dialogs.groupBy(PAIR).agg(
        F.max("message_ts").alias("last_message_ts")
    )
    return (
        first_joins(log)
        .join(last_messages, PAIR, "left")
        .groupBy(truncate_to_month("joined_at").alias("join_month"), "join_type")
        .agg(
            count("*").alias("joiners"),
            count_if(col("last_message_ts") >= col("joined_at")).alias("writers"),
        )
        .withColumn("conversion", percent("writers", "joiners"))
    )


def first_message_latency(log: DataFrame, dialogs: DataFrame) -> DataFrame:
    """Return each group's exact median latency from joining to first message.

    Also counts the users who joined, those who then posted, and those who posted within a day.
    """
    joins = first_joins(log).select(*PAIR, "joined_at")
    first_messages = first_at_or_after(joins, dialogs, PAIR, "joined_at", "message_ts")
    latency = seconds_between("joined_at", "message_ts")
    latencies = store(
        first_messages.select("group_id", latency.alias("wait")), "waits"
    ).rows
    counts = latencies.groupBy("group_id").agg(
        count("*").alias("joiners"),
        count("wait").alias("writers"),
        count_if(col("wait") <= SECONDS_PER_DAY).alias("within_day"),
    )
    medians = exact_median(latencies, ["group_id"], "wait", _WAIT_BIN_SECONDS)
    return counts.join(medians, "group_id", "left").withColumnRenamed(
        "median", "median_wait_seconds"
    )


def top_inviters(
    log: DataFrame, dialogs: DataFrame, top_n: int = TOP_INVITERS
) -> DataFrame:
    """Return each group's top inviters by invitee count, with how many invitees posted in it."""
    invitations = log.filter(is_invitation()).select(*PAIR, "user_id_from").distinct()
    writers = dialogs.select(*PAIR, lit(True).alias("wrote")).distinct()
    inviters = (
        invitations.join(writers, PAIR, "left")
        .groupBy("group_id", "user_id_from")
        .agg(count("*").alias("invitees"), count("wrote").alias("writing_invitees"))
    )
    order_by = [desc("invitees"), "user_id_from"]
    return top_per_key(inviters, ["group_id"], order_by, top_n, "inviter_rank").select(
        "group_id", "inviter_rank", "user_id_from", "invitees", "writing_invitees"
    )

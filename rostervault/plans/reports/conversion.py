"""Vault conversion reports: a group's writers (message authors) as a percentage of its members.

Writers may be non-members, so conversion can exceed 100%. Members who left are still counted.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
)

from rostervault.functions.events import is_event
from rostervault.functions.numbers import percent
from rostervault.functions.times import truncate_to_month
from rostervault.model import (
    ACTIVITY_LINK,
    ADD,
    GROUP_HUB,
    HUB_PAIR,
    LINK_KEY,
    MESSAGE_AUTHORS,
    MESSAGE_GROUPS,
)
from rostervault.operators.frames import union_by_name
from rostervault.operators.narrowing import prefilter_by_keys
from rostervault.operators.skew import broadcast_if_small, prepare_for_skew_join
from rostervault.sources.scratch import store
from rostervault.sources.tables import read_tables

REPORT_SIZE = 10
GROUP = "hk_group_id"
MEMBERS = "cnt_added_users"
WRITERS = "cnt_users_in_group_with_messages"


@dataclass(frozen=True)
class GroupActivity:
    """Vault tables that record group membership and message authorship."""

    groups: DataFrame
    link: DataFrame
    message_groups: DataFrame
    message_authors: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "GroupActivity":
        specs = (GROUP_HUB, ACTIVITY_LINK, MESSAGE_GROUPS, MESSAGE_AUTHORS)
        return cls(*read_tables(spark, data_dir, *specs))

    def writers(self) -> DataFrame:
        return group_writers(self.message_groups, self.message_authors)


def group_writers(message_groups: DataFrame, message_authors: DataFrame) -> DataFrame:
    """Return the (author, group) pair for each group message, without deduplicating pairs."""
    # Deduplicate one side to avoid join fan-out when a message is duplicated in both links.
    group_messages = message_groups.select(GROUP, "hk_message_id").distinct()
    return group_messages.join(message_authors, "hk_message_id").select(HUB_PAIR)


def oldest_groups(groups: DataFrame, size: int = REPORT_SIZE) -> DataFrame:
    """Return the keys of the earliest registered groups, sorting null dates last."""
    oldest = groups.orderBy(asc_nulls_last("registration_dt"), GROUP).limit(size)
    return oldest.select(GROUP)


def top_by_measure(
    report: DataFrame, measure: str, size: int = REPORT_SIZE
) -> DataFrame:
    """Return the top groups by descending ``measure``, breaking ties by ascending group key."""
    return report.orderBy(desc(measure), GROUP).limit(size)


def top_by_writers(writers: DataFrame, size: int = REPORT_SIZE) -> DataFrame:
    """Return the top groups by distinct writer count, in descending order."""
    counts = writers.groupBy(GROUP).agg(count_distinct("hk_user_id").alias(WRITERS))
    return top_by_measure(counts, WRITERS, size)


def oldest_group_members(
    groups: DataFrame, link: DataFrame, size: int = REPORT_SIZE
) -> DataFrame:
    """Count the users who ever created or joined each of the oldest groups, highest count first."""
    oldest = oldest_groups(groups, size)
    counts = (
        _filter_to_groups(link, oldest, size)
        .groupBy(GROUP)
        .agg(count_distinct("hk_user_id").alias(MEMBERS))
    )
    return top_by_measure(
        _join_counts_or_zero(oldest, broadcast_if_small(counts, size)), MEMBERS, size
    )


def oldest_group_conversion(
    activity: GroupActivity, size: int = REPORT_SIZE, history: DataFrame | None = None
) -> DataFrame:
    """Return conversion rates for the oldest groups, in descending order.

    By default, every user linked to a group counts as a member, including its creator. If the
    ``history`` satellite is provided, only users with an ``add`` event count as members.
    """
    oldest = oldest_groups(activity.groups, size)
    link = _filter_to_groups(activity.link, oldest, size)
    if history is not None:
        pairs = store(link.select(LINK_KEY, *HUB_PAIR).distinct(), "report-links")
        add_keys = prefilter_by_keys(
            history.filter(is_event(ADD)), pairs, [LINK_KEY]
        ).select(LINK_KEY)
        link = pairs.rows.join(
            prepare_for_skew_join(add_keys.distinct(), LINK_KEY), LINK_KEY, "left_semi"
        )
    messages = _filter_to_groups(activity.message_groups, oldest, size)
    counts = _count_participants(replace(activity, link=link, message_groups=messages))
    report = _join_counts_or_zero(
        oldest, broadcast_if_small(counts.select(GROUP, MEMBERS, WRITERS), size)
    )
    report = report.withColumn("group_conversion", percent(WRITERS, MEMBERS))
    return top_by_measure(report, "group_conversion", size)


def with_history_rows(
    report: DataFrame,
    activity: GroupActivity,
    history: DataFrame,
    size: int = REPORT_SIZE,
) -> DataFrame:
    """Add each group's satellite row count to an oldest-groups report as ``history_rows``."""
    links = _filter_to_groups(activity.link, oldest_groups(activity.groups, size), size)
    link_keys = store(links.select(LINK_KEY, GROUP).distinct(), "report-links")
    counts = (
        prefilter_by_keys(history, link_keys, [LINK_KEY])
        .groupBy(LINK_KEY)
        .count()
        .join(link_keys.lookup(), LINK_KEY)
        .groupBy(GROUP)
        .agg(F.sum("count").alias("history_rows"))
    )
    return _join_counts_or_zero(report, broadcast_if_small(counts, size))


def all_group_conversion(activity: GroupActivity) -> DataFrame:
    """Return every group's conversion rate, with writers split into members and non-members."""
    counts = _join_counts_or_zero(
        activity.groups.select(GROUP), _count_participants(activity)
    )
    return counts.withColumns(
        {
            "outside_writers": col(WRITERS) - col("member_writers"),
            "group_conversion": percent(WRITERS, MEMBERS),
            "member_conversion": percent("member_writers", MEMBERS),
        }
    )


def cohort_conversion(activity: GroupActivity) -> DataFrame:
    """Return conversion rates by group registration month."""
    cohorts = activity.groups.select(
        GROUP, truncate_to_month("registration_dt").alias("cohort_month")
    )
    return (
        _join_counts_or_zero(cohorts, _count_participants(activity))
        .groupBy("cohort_month")
        .agg(
            count("*").alias("group_count"),
            count_if((col(MEMBERS) > 0) & (col(WRITERS) == 0)).alias("silent_groups"),
            F.sum(MEMBERS).alias("members"),
            F.sum(WRITERS).alias("writers"),
        )
        .withColumn("conversion", percent("writers", "members"))
    )


def _count_participants(activity: GroupActivity) -> DataFrame:
    """Count distinct members, writers and users who are both, per group.

    The main shuffle is keyed by user and group, so large groups do not cause partition skew.
    """
    roles = union_by_name(
        pairs.select(*HUB_PAIR, lit(is_membership).alias("joined"))
        for pairs, is_membership in ((activity.link, True), (activity.writers(), False))
    )
    return (
        roles.groupBy(HUB_PAIR)
        .agg(bool_or("joined").alias("member"), bool_or(~col("joined")).alias("writer"))
        .groupBy(GROUP)
        .agg(
            count_if("member").alias(MEMBERS),
            count_if("writer").alias(WRITERS),
            count_if(col("member") & col("writer")).alias("member_writers"),
        )
    )


def _filter_to_groups(df: DataFrame, groups: DataFrame, size: int) -> DataFrame:
    return df.join(broadcast_if_small(groups, size), GROUP, "left_semi")


def _join_counts_or_zero(groups: DataFrame, counts: DataFrame) -> DataFrame:
    return groups.join(counts, GROUP, "left").fillna(0, counts.drop(GROUP).columns)

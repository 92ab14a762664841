"""Engagement report queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rostervault.lineage import Load
from rostervault.model import (
    ACTIVITY_LINK,
    AUTH_HISTORY,
    DIALOGS,
    GROUP_HUB,
    GROUP_LOG,
    MESSAGE_AUTHORS,
    MESSAGE_GROUPS,
    USER_HUB,
)
from rostervault.plans.reports import conversion, engagement
from rostervault.plans.reports.conversion import REPORT_SIZE, GroupActivity
from rostervault.plans.reports.user_mart import build_user_activity
from rostervault.sources.tables import read_table, read_tables
from rostervault.sources.warehouse import Warehouse


def group_conversion(
    spark: SparkSession, data_dir: str, *, size: int = REPORT_SIZE
) -> DataFrame:
    """Return the main report: writers as a percentage of members for the ``size`` oldest groups."""
    return conversion.oldest_group_conversion(GroupActivity.read(spark, data_dir), size)


def group_conversion_add_only(
    spark: SparkSession, data_dir: str, *, size: int = REPORT_SIZE
) -> DataFrame:
    """Return the main conversion report, counting only users with an ``add`` event as members."""
    history = read_table(spark, data_dir, AUTH_HISTORY)
    return conversion.oldest_group_conversion(
        GroupActivity.read(spark, data_dir), size, history
    )


def top_groups_by_writers(
    spark: SparkSession, data_dir: str, *, size: int = REPORT_SIZE
) -> DataFrame:
    """Return the top ``size`` groups by distinct writer count."""
    links = read_tables(spark, data_dir, MESSAGE_GROUPS, MESSAGE_AUTHORS)
    return conversion.top_by_writers(conversion.group_writers(*links), size)


def members_of_oldest_groups(
    spark: SparkSession, data_dir: str, *, size: int = REPORT_SIZE
) -> DataFrame:
    """Count the users who ever joined each of the ``size`` oldest groups."""
    groups, link = read_tables(spark, data_dir, GROUP_HUB, ACTIVITY_LINK)
    return conversion.oldest_group_members(groups, link, size)


def conversion_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every group's conversion rate, with writers split into members and non-members."""
    return conversion.all_group_conversion(GroupActivity.read(spark, data_dir))


def conversion_by_group_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion rates by group registration month."""
    return conversion.cohort_conversion(GroupActivity.read(spark, data_dir))


def conversion_by_join_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare conversion rates for creators, invitees and users who joined without an invitation."""
    return engagement.join_type_conversion(
        *read_tables(spark, data_dir, GROUP_LOG, DIALOGS)
    )


def time_to_first_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from joining to first message for each group."""
    return engagement.first_message_latency(
        *read_tables(spark, data_dir, GROUP_LOG, DIALOGS)
    )


def top_inviters_per_group(
    spark: SparkSession, data_dir: str, *, count: int = engagement.TOP_INVITERS
) -> DataFrame:
    """Return each group's top ``count`` inviters by number of invitees."""
    return engagement.top_inviters(
        *read_tables(spark, data_dir, GROUP_LOG, DIALOGS), count
    )


def user_activity_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per user with their group, leave, invitation and message counts."""
    specs = (USER_HUB, ACTIVITY_LINK, AUTH_HISTORY, MESSAGE_GROUPS, MESSAGE_AUTHORS)
    mart = build_user_activity(*read_tables(spark, data_dir, *specs))
    return Warehouse.branch(spark).publish("user_activity_mart", mart, Load())

"""Membership analyses that run on the tables in a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rostervault.lineage import Load
from rostervault.model import ACTIVITY_LINK, AUTH_HISTORY, DIALOGS, GROUP_LOG
from rostervault.plans.membership import sequences, state
from rostervault.plans.membership.retention import cohort_retention
from rostervault.plans.vault.increments import Hubs
from rostervault.sources.tables import read_table, read_tables
from rostervault.sources.warehouse import Warehouse


def event_sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid event sequences: a leave without a join, or consecutive joins or leaves."""
    return sequences.find_sequence_anomalies(read_table(spark, data_dir, GROUP_LOG))


def membership_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build membership periods with start and end times from the log."""
    return sequences.build_membership_periods(read_table(spark, data_dir, GROUP_LOG))


def daily_group_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily join, leave and member counts for each group."""
    return sequences.compute_daily_sizes(read_table(spark, data_dir, GROUP_LOG))


def messages_by_membership_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each group's messages from members, former members and users who had not joined."""
    return sequences.count_messages_by_state(
        *read_tables(spark, data_dir, GROUP_LOG, DIALOGS)
    )


def join_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each monthly join cohort in every subsequent month."""
    return cohort_retention(read_table(spark, data_dir, GROUP_LOG))


def point_in_time_table(
    spark: SparkSession, data_dir: str, *, dates: Sequence[date] = state.SNAPSHOT_DATES
) -> DataFrame:
    """Publish each link's latest event as of fixed dates, partitioned by date."""
    snapshots = state.point_in_time(read_table(spark, data_dir, AUTH_HISTORY), dates)
    warehouse, load = Warehouse.branch(spark), Load()
    return warehouse.publish(
        "membership_snapshots", snapshots, load, partition_by="snapshot_date"
    )


def upsert_current_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current membership table from the vault, then upsert from the staged log."""
    log, link, history = read_tables(
        spark, data_dir, GROUP_LOG, ACTIVITY_LINK, AUTH_HISTORY
    )
    warehouse = Warehouse.branch(spark)
    state.seed_current_membership(history, link, warehouse, Load())
    return state.merge_current_membership(
        log, Hubs.read(spark, data_dir), warehouse, Load()
    )

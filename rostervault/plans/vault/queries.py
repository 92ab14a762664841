"""Vault loads that run against a branch of a data directory, leaving the original unchanged."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rostervault.lineage import Load
from rostervault.model import (
    ACTIVITY_LINK,
    AUTH_HISTORY,
    DIALOGS,
    ERASURE_REQUESTS,
    FILE_MANIFEST,
    GROUP_HUB,
    GROUP_LOG,
    LINKS_AND_SATELLITES,
    MESSAGE_AUTHORS,
    MESSAGE_GROUPS,
    REJECTS,
    USER_HUB,
    VAULT_TABLES,
)
from rostervault.operators.frames import union_by_name
from rostervault.plans.reports.publishing import publish_reports
from rostervault.plans.staging.file_load import parse_files, quarantine_rejects
from rostervault.plans.vault import loads
from rostervault.plans.vault.backfill import backfill, get_backfill_progress
from rostervault.plans.vault.end_to_end import run_conversion_pipeline
from rostervault.plans.vault.erasure import erase
from rostervault.plans.vault.increments import Hubs
from rostervault.plans.vault.rekeying import rekey
from rostervault.plans.vault.repair import deduplicate_tables
from rostervault.plans.vault.rollback import roll_back
from rostervault.sources.files import read_log_files
from rostervault.sources.scratch import scratch_scope
from rostervault.sources.tables import read_table, read_tables
from rostervault.sources.warehouse import Warehouse


def load_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new business IDs from the log and the messages into the hubs; return the new rows."""
    vault = Warehouse.branch(spark, data_dir, [USER_HUB, GROUP_HUB])
    load = Load()
    loads.load_hubs(*read_tables(spark, data_dir, GROUP_LOG, DIALOGS), vault, load)
    return union_by_name(
        vault.table(spec)
        .read_load(load)
        .select(lit(spec.name), business_id, *spec.key, "load_dt", "load_src")
        .toDF("hub", "business_id", "hash_key", "load_dt", "load_src")
        for spec, business_id in ((USER_HUB, "user_id"), (GROUP_HUB, "group_id"))
    )


def load_message_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link new messages to their authors and groups; return the new rows."""
    specs = [MESSAGE_AUTHORS, MESSAGE_GROUPS]
    vault = Warehouse.branch(spark, data_dir, specs)
    load = Load()
    dialogs = read_table(spark, data_dir, DIALOGS)
    loads.load_message_links(dialogs, Hubs.read(spark, data_dir), vault, load)
    return union_by_name(
        vault.table(spec)
        .read_load(load)
        .select(lit(spec.name), "*")
        .toDF("link_table", "hub_key", "hk_message_id", "load_dt", "load_src")
        for spec in specs
    )


def load_user_group_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged log's new user-group pairs to the link; return the new rows."""
    vault = Warehouse.branch(spark, data_dir, [ACTIVITY_LINK])
    load = Load()
    loads.load_link(*_read_log_and_hubs(spark, data_dir), vault, load)
    return vault.table(ACTIVITY_LINK).read_load(load)


def load_auth_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new events of linked user-group pairs to the satellite, including duplicates."""
    return _load_history(spark, data_dir, idempotent=False)


def load_auth_history_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each new event to the satellite once, even if its event or timestamp is null."""
    return _load_history(spark, data_dir, idempotent=True)


def load_vault_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the link and then the satellite, and return the inserted row counts per group."""
    vault = Warehouse.branch(spark, data_dir, [ACTIVITY_LINK, AUTH_HISTORY])
    return loads.load_increment(*_read_log_and_hubs(spark, data_dir), vault, Load())


def backfill_vault_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty link and satellite in quarterly batches, stopping once and resuming."""
    (log, hubs), vault = _read_log_and_hubs(spark, data_dir), Warehouse.branch(spark)
    backfill(log, hubs, vault, max_steps=1)
    backfill(log, hubs, vault)
    return get_backfill_progress(log, vault)


def rebuild_vault_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the link and the satellite from staging, and publish the three group reports."""
    vault = Warehouse.branch(spark, data_dir, VAULT_TABLES)
    load = Load()
    loads.rebuild(*_read_log_and_hubs(spark, data_dir), vault, load)
    return publish_reports(vault, load)


def files_to_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify and stage the manifest's files, load the vault, and return the conversion report."""
    warehouse = Warehouse.branch(spark, data_dir, VAULT_TABLES)
    manifest = read_table(spark, data_dir, FILE_MANIFEST)
    return run_conversion_pipeline(
        manifest, read_log_files(spark, data_dir), warehouse, warehouse, Load()
    )


def deduplicate_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the links and the satellite; return kept and removed counts per load date."""
    return deduplicate_tables(
        Warehouse.branch(spark, data_dir, LINKS_AND_SATELLITES), Load()
    )


def roll_back_load(
    spark: SparkSession, data_dir: str, *, load_date: date = date(2023, 10, 2)
) -> DataFrame:
    """Roll back one day's link and satellite loads; return row counts by table and key."""
    return roll_back(
        Warehouse.branch(spark, data_dir, LINKS_AND_SATELLITES), load_date, Load()
    )


def rekey_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the vault to full-length keys, and count its rows by old key, new key and status."""
    return rekey(Warehouse(spark, data_dir), Warehouse.branch(spark), Load())


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply user erasure requests to staging, rejects and vault; return row counts per table."""
    target = Warehouse.branch(spark)
    requests = read_table(spark, data_dir, ERASURE_REQUESTS)
    # Exiting the scope deletes every file from this job that still references an erased user.
    with scratch_scope():
        source = Warehouse.branch(spark, data_dir, [GROUP_LOG, DIALOGS, *VAULT_TABLES])
        quarantine_rejects(parse_files(read_log_files(spark, data_dir)), source, Load())
        summary_df = erase(requests, source, target, Load())
    return summary_df.replace(REJECTS.name, "rejects", "table_name")


def _read_log_and_hubs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Hubs]:
    return read_table(spark, data_dir, GROUP_LOG), Hubs.read(spark, data_dir)


def _load_history(spark: SparkSession, data_dir: str, idempotent: bool) -> DataFrame:
    vault = Warehouse.branch(spark, data_dir, [ACTIVITY_LINK, AUTH_HISTORY])
    load = Load()
    loads.load_history(*_read_log_and_hubs(spark, data_dir), vault, load, idempotent)
    return vault.table(AUTH_HISTORY).read_load(load)

"""Data quality queries: profiles, constraint checks and audits over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rostervault.functions.text import null_if_in, strip
from rostervault.model import (
    ACTIVITY_LINK,
    AUTH_HISTORY,
    FOREIGN_KEYS,
    GROUP_HUB,
    GROUP_LOG,
    HUB_PAIR,
    LINKS_AND_SATELLITES,
    LOG_FIELDS,
    RAW_GROUP_LOG,
    USER_HUB,
    VAULT_TABLES,
)
from rostervault.operators import constraints
from rostervault.operators.frames import union_by_name
from rostervault.plans.quality import audits, profile
from rostervault.plans.quality.scorecard import count_constraint_violations
from rostervault.plans.vault.increments import Hubs
from rostervault.sources.tables import read_table, read_tables

SAMPLE_ROWS = 5


def log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the staged log: row count, distinct groups and users, invitations and time range."""
    return profile.profile_log(read_table(spark, data_dir, GROUP_LOG))


def event_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows and distinct users per event type."""
    return profile.count_by_event(read_table(spark, data_dir, GROUP_LOG))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in the staged log's critical columns, and warn if there are any."""
    return profile.audit_nulls(read_table(spark, data_dir, GROUP_LOG))


def sample_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five arbitrary rows from the staged log."""
    return read_table(spark, data_dir, GROUP_LOG).limit(SAMPLE_ROWS)


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows that are missing a field required by staging."""
    required_cols = [field.name for field in LOG_FIELDS if field.required]
    raw = read_table(spark, data_dir, RAW_GROUP_LOG)
    normalized = raw.withColumns(
        {name: null_if_in(strip(name)) for name in required_cols}
    )
    return constraints.find_missing_values(normalized, required_cols).select(
        "line_no", "missing_columns"
    )


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed their maximum length in the raw log, staging and the vault."""
    return union_by_name(
        constraints.find_overlong_values(
            read_table(spark, data_dir, spec),
            {field.name: field.max_length for field in spec.fields if field.max_length},
        ).select(lit(spec.name).alias("table_name"), "*")
        for spec in (RAW_GROUP_LOG, GROUP_LOG, ACTIVITY_LINK, AUTH_HISTORY)
    )


def check_link_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in the activity link."""
    link = read_table(spark, data_dir, ACTIVITY_LINK)
    duplicates = constraints.find_duplicate_keys(link, ACTIVITY_LINK.key, HUB_PAIR)
    return duplicates.withColumnRenamed("variants", "distinct_pairs")


def check_vault_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan keys for each foreign key constraint in the vault."""
    return union_by_name(
        constraints.find_orphan_keys(
            *read_tables(spark, data_dir, foreign_key.child, foreign_key.parent),
            foreign_key.column
        ).select(lit(foreign_key.name).alias("constraint_name"), "*")
        for foreign_key in FOREIGN_KEYS
    )


def check_hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hub and link hash key mismatches, which would cause duplicates in a later load."""
    hash_inputs = {
        USER_HUB: ["user_id"],
        GROUP_HUB: ["group_id"],
        ACTIVITY_LINK: HUB_PAIR,
    }
    return union_by_name(
        audits.find_hash_key_mismatches(
            read_table(spark, data_dir, spec), spec.key[0], columns
        ).select(lit(spec.name).alias("table_name"), "*")
        for spec, columns in hash_inputs.items()
    )


def constraint_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of every constraint declared on the staging and vault tables."""
    specs = (GROUP_LOG, *VAULT_TABLES)
    return count_constraint_violations(
        {spec: read_table(spark, data_dir, spec) for spec in specs}
    )


def audit_link_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-group pairs with colliding link keys, which a load would drop or conflate."""
    log, link = read_tables(spark, data_dir, GROUP_LOG, ACTIVITY_LINK)
    return audits.find_key_collisions(log, Hubs.read(spark, data_dir), link)


def audit_history_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events in the satellite."""
    return audits.find_history_duplicates(read_table(spark, data_dir, AUTH_HISTORY))


def account_for_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows by batch and expected satellite load outcome, including dropped rows."""
    log, link, history = read_tables(
        spark, data_dir, GROUP_LOG, ACTIVITY_LINK, AUTH_HISTORY
    )
    return audits.staged_row_outcomes(log, Hubs.read(spark, data_dir), link, history)


def reconcile_log_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging and vault events by day to detect missed loads and source deletions."""
    log, link, history = read_tables(
        spark, data_dir, GROUP_LOG, ACTIVITY_LINK, AUTH_HISTORY
    )
    return audits.reconcile_events(log, Hubs.read(spark, data_dir), link, history)


def late_arrival_profile(
    spark: SparkSession, data_dir: str, *, late_after_days: int = audits.LATE_AFTER_DAYS
) -> DataFrame:
    """Profile late-arriving and redelivered rows in each batch."""
    return audits.profile_late_arrivals(
        read_table(spark, data_dir, GROUP_LOG), late_after_days
    )


def audit_load_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    interval_days: int = audits.LOAD_INTERVAL_DAYS
) -> DataFrame:
    """List staging, link and satellite loads by day, and flag gaps in the load schedule."""
    loads = union_by_name(
        read_table(spark, data_dir, spec).select(
            lit(spec.name).alias("table_name"), "load_dt"
        )
        for spec in (GROUP_LOG, *LINKS_AND_SATELLITES)
    )
    return audits.build_load_calendar(loads, interval_days)

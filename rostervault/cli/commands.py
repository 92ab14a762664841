"""CLI command handlers. Docstrings are used as help text, and returned DataFrames are displayed."""

import logging
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from rostervault import model
from rostervault.cli.registry import available_queries
from rostervault.errors import ConstraintViolationError, LoadError
from rostervault.lineage import Load
from rostervault.operators.parsing import CsvFormat
from rostervault.plans.landing import repair
from rostervault.plans.landing.fetch import VERIFIED, fetch_and_verify
from rostervault.plans.landing.transcode import transcode_files
from rostervault.plans.layout.clustering import cluster_vault
from rostervault.plans.layout.definitions import LAYERS, recreate_in_catalog
from rostervault.plans.layout.partitions import compact_by_age, describe_buckets
from rostervault.plans.layout.segmented import BucketedWarehouse
from rostervault.plans.membership import state
from rostervault.plans.quality import queries as quality
from rostervault.plans.quality.audits import assert_no_key_collisions
from rostervault.plans.quality.profile import report_staging
from rostervault.plans.quality.scorecard import count_constraint_violations
from rostervault.plans.reports.publishing import publish_reports
from rostervault.plans.staging import bulk, file_load
from rostervault.plans.staging.gate import stage_complete_delivery
from rostervault.plans.vault import backfill as backfilling
from rostervault.plans.vault import erasure, loads, rekeying, rollback
from rostervault.plans.vault.end_to_end import run_conversion_pipeline
from rostervault.plans.vault.increments import Hubs
from rostervault.plans.vault.repair import deduplicate_tables
from rostervault.sources.files import open_files
from rostervault.sources.filesystem import Location
from rostervault.sources.tables import open_table, read_table, read_tables
from rostervault.sources.warehouse import Warehouse
from rostervault.streaming import feeds, live_tables
from rostervault.streaming import loads as stream_loads
from rostervault.streaming.runner import StreamRunner

logger = logging.getLogger(__name__)

STORED_TABLES = {
    spec.name: spec for spec in (model.TRACED_GROUP_LOG, *model.VAULT_TABLES)
}
VAULT_STREAMING_JOBS = {
    "link": stream_loads.keep_link_current,
    "history": stream_loads.keep_history_current,
}
LOG_STREAMING_JOBS = {
    "daily-events": live_tables.daily_event_counts,
    "membership": live_tables.current_membership,
    "invite-bursts": live_tables.invite_bursts,
}
LOG_AND_MESSAGE_STREAMING_JOBS = {
    "conversion": live_tables.group_conversion,
    "first-day-messages": live_tables.first_day_messages,
}


def init(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from the tables in a data directory without copying them."""
    for spec in (model.GROUP_LOG, model.DIALOGS, *model.VAULT_TABLES):
        if open_table(spark, args.data, spec).exists():
            Warehouse(spark, args.warehouse).table(spec).adopt(args.data)


def fetch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch the files listed in a manifest into the landing zone and verify them."""
    source = open_files(spark, args.source)
    staging = Warehouse(spark, args.staging)
    entries = fetch_and_verify(
        _read_manifest(spark, args),
        source,
        args.landing,
        staging,
        _build_load_run(args),
    )
    if args.require_all and not entries.filter(entries.status != VERIFIED).isEmpty():
        raise FileNotFoundError(
            "some listed files are missing or empty; see file_verification"
        )
    return entries


def repair_landing(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare landed files with the source and refetch any that are missing or corrupt."""
    source = open_files(spark, args.source)
    staging = Warehouse(spark, args.staging)
    findings = repair.repair_landing(
        _read_manifest(spark, args),
        source,
        args.landing,
        staging,
        _build_load_run(args),
    )
    return findings.groupBy("finding").count()


def transcode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert files with mixed encodings to UTF-8."""
    files = open_files(spark, args.source)
    staging = Warehouse(spark, args.staging)
    return transcode_files(
        files, args.output, staging, _build_load_run(args), args.legacy_encoding
    )


def stage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the staging table with delivered CSV files and reconcile row counts per file."""
    files = open_files(spark, args.source)
    staging = Warehouse(spark, args.staging)
    manifest = _read_manifest(spark, args) if args.manifest else files.names()
    files = files.only(manifest)
    load = _build_load_run(args)
    csv_format = _build_csv_format(args)
    if args.strict:
        result = stage_complete_delivery(
            manifest, files, staging, load, args.max_rejects, csv_format
        )
    elif files.names().isEmpty():
        raise FileNotFoundError(
            f"{args.source} holds no files; staging is left as it is"
        )
    else:
        result = file_load.stage_files(
            files, staging, load, args.max_rejects, csv_format
        )
    report_staging(result.staged, staging, load)
    return file_load.reconcile_row_counts(files, result, csv_format)


def recover(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reparse rejects with other delimiters or cleaned timestamps and publish recovered_lines."""
    files = open_files(spark, args.source)
    staging = Warehouse(spark, args.staging)
    recovered = file_load.recover_rejects(staging.read(model.REJECTS), files)
    return staging.publish("recovered_lines", recovered, _build_load_run(args))


def bulk_load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the staging table with headerless, backslash-escaped CSV."""
    staging = Warehouse(spark, args.staging)
    load = _build_load_run(args)
    report_staging(
        bulk.bulk_load(args.source, staging, load, args.max_rejects), staging, load
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the staging table as headerless CSV."""
    logger.info(
        "exported to %s", bulk.export_log(_read_group_log(spark, args), args.output)
    )


def load_hubs(spark: SparkSession, args: Namespace) -> None:
    """Load the hubs and the message links from the staged log and message feed."""
    dialogs = read_table(spark, args.staging, model.DIALOGS)
    vault = Warehouse(spark, args.vault)
    load = _build_load_run(args)
    loads.load_hubs(_read_group_log(spark, args), dialogs, vault, load)
    loads.load_message_links(dialogs, Hubs.read(spark, args.vault), vault, load)


def load_vault(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Append the staged log to the link and the satellite."""
    (log, hubs, vault), load = _read_vault_inputs(spark, args), _build_load_run(args)
    if args.check_collisions:
        assert_no_key_collisions(log, hubs, vault.table(model.ACTIVITY_LINK).read())
    if not args.idempotent:
        return loads.load_increment(log, hubs, vault, load)
    loads.load_link(log, hubs, vault, load)
    loads.load_history(log, hubs, vault, load, idempotent=True)
    return None


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill the link and the satellite from staged deliveries in quarterly batches."""
    log, hubs, vault = _read_vault_inputs(spark, args)
    logger.info(
        "%d steps are left", backfilling.backfill(log, hubs, vault, args.max_steps)
    )
    return backfilling.get_backfill_progress(log, vault).orderBy("batch_start")


def rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the link and the satellite from staging and publish the reports."""
    (log, hubs, vault), load = _read_vault_inputs(spark, args), _build_load_run(args)
    loads.rebuild(log, hubs, vault, load)
    return publish_reports(vault, load)


def merge_membership(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the staged log into the current membership table (latest state per user and group)."""
    log, hubs, vault = _read_vault_inputs(spark, args)
    if not vault.table(state.CURRENT_MEMBERSHIP).exists():
        history, link = read_tables(
            spark, args.vault, model.AUTH_HISTORY, model.ACTIVITY_LINK
        )
        state.seed_current_membership(history, link, vault, Load())
    merged = state.merge_current_membership(log, hubs, vault, _build_load_run(args))
    return merged.groupBy("merge_action").count()


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the three group reports."""
    return publish_reports(Warehouse(spark, args.vault), _build_load_run(args))


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the end-to-end pipeline for a manifest: staging, vault load and conversion report."""
    delivery = _read_manifest(spark, args), open_files(spark, args.source)
    warehouses = Warehouse(spark, args.staging), Warehouse(spark, args.vault)
    staging_options = args.max_rejects, _build_csv_format(args), args.strict
    return run_conversion_pipeline(
        *delivery, *warehouses, _build_load_run(args), *staging_options
    )


def check(spark: SparkSession, args: Namespace) -> None:
    """Validate the vault's declared constraints and hash keys, and fail on any violation."""
    invalid_key_count = quality.check_hash_keys(spark, args.vault).count()
    tables = map(Warehouse(spark, args.vault).table, model.VAULT_TABLES)
    violation_counts = count_constraint_violations(
        {table.spec: table.read() for table in tables if table.exists()}
    )
    violations = violation_counts.filter(violation_counts.violating_rows > 0).collect()
    for violation in violations:
        logger.error("%s breaks %s (%s) in %d rows", *violation)
    if violations or invalid_key_count:
        raise ConstraintViolationError(
            f"{len(violations)} constraints and {invalid_key_count} hash keys are broken"
        )


def deduplicate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rewrite the links and the satellite to remove duplicate rows."""
    vault = Warehouse(spark, args.vault)
    specs = [spec for spec in model.LINKS_AND_SATELLITES if vault.table(spec).exists()]
    if not specs:
        raise FileNotFoundError(f"{args.vault} holds no link or satellite")
    dedup_stats = deduplicate_tables(vault, _build_load_run(args), specs)
    count_cols = ("rows_kept", "rows_removed")
    return (
        dedup_stats.groupBy("table_name")
        .sum(*count_cols)
        .toDF("table_name", *count_cols)
    )


def roll_back(spark: SparkSession, args: Namespace) -> DataFrame:
    """Roll back the link and satellite loads for a given load date."""
    rollback_stats = rollback.roll_back(
        Warehouse(spark, args.vault), args.load_date, _build_load_run(args)
    )
    count_cols = ("rows_removed", "rows_retained")
    return (
        rollback_stats.groupBy("table_name")
        .sum(*count_cols)
        .toDF("table_name", *count_cols)
    )


def rekey(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the vault to a new one with full-length hash keys, quarantining unresolvable rows."""
    rekey_stats = rekeying.rekey(
        Warehouse(spark, args.vault),
        _create_output_warehouse(spark, args),
        _build_load_run(args),
    )
    return rekey_stats.groupBy("table_name", "status").sum("row_count")


def erase(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy a warehouse to a new one, excluding the users listed in erasure_requests."""
    source = Warehouse(spark, args.data)
    target = _create_output_warehouse(spark, args)
    load = _build_load_run(args)
    erasure_report = erasure.erase(
        source.read(model.ERASURE_REQUESTS), source, target, load
    )
    target.table(model.GROUP_HUB).rewrite(source.read(model.GROUP_HUB), load)
    logger.warning(
        "%s still holds the erased users; destroy it once nothing reads it", args.data
    )
    return erasure_report


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact a table's old daily partitions into monthly and yearly partitions."""
    table = Warehouse(spark, args.warehouse).table(STORED_TABLES[args.table])
    if not table.exists():
        raise FileNotFoundError(f"{args.warehouse} holds no table {args.table}")
    compact_by_age(table, _build_load_run(args))
    logger.info("folders that are no longer read: %s", table.unused_folders())
    return describe_buckets(table)


def create_tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recreate staging, link and satellite as documented tables in the Spark catalog."""
    layer_paths = {"staging": args.staging, "dwh": args.vault}
    namespaces = {"staging": args.staging_namespace, "dwh": args.vault_namespace}
    tables = {
        spec: read_table(spark, layer_paths[layer], spec)
        for spec, layer in LAYERS.items()
    }
    return recreate_in_catalog(spark, tables, namespaces, args.output)


def cluster(spark: SparkSession, args: Namespace) -> None:
    """Copy the link and the satellite into bucketed catalog tables for shuffle-free joins."""
    tables = read_tables(spark, args.vault, model.ACTIVITY_LINK, model.AUTH_HISTORY)
    cluster_vault(*tables, args.namespace, args.output, args.segments)


def load_segmented(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the staged log into bucketed catalog tables, seeded from the vault on the first run."""
    log, hubs, vault = _read_vault_inputs(spark, args)
    bucketed_warehouse = BucketedWarehouse(spark, args.namespace)
    if not bucketed_warehouse.exists():
        link, history = (
            vault.table(s).read() for s in (model.ACTIVITY_LINK, model.AUTH_HISTORY)
        )
        bucketed_warehouse.create(args.output, link, history, args.segments)
    bucketed_warehouse.load(log, hubs, _build_load_run(args))
    return bucketed_warehouse.describe_staged_pairs(hubs)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on incoming CSV files (staging) or Parquet log files."""
    warehouse_and_runner = Warehouse(spark, args.warehouse), StreamRunner(
        args.checkpoint, args.interval
    )
    if args.job == "staging":
        files = feeds.file_feed(spark, args.feed, args.files_per_batch)
        stream_loads.stage_arriving_files(
            files, *warehouse_and_runner
        ).awaitTermination()
        return
    log = feeds.table_feed(spark, args.feed, model.GROUP_LOG, args.files_per_batch)
    if args.job in VAULT_STREAMING_JOBS:
        streaming_query = VAULT_STREAMING_JOBS[args.job](log, *warehouse_and_runner)
    elif args.job in LOG_STREAMING_JOBS:
        streaming_query = LOG_STREAMING_JOBS[args.job](log, *warehouse_and_runner).query
    else:
        dialogs = feeds.table_feed(
            spark, args.messages, model.DIALOGS, args.files_per_batch
        )
        streaming_query = LOG_AND_MESSAGE_STREAMING_JOBS[args.job](
            log, dialogs, *warehouse_and_runner
        ).query
    streaming_query.awaitTermination()


def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a named query on a data directory and show the result or write it as Parquet."""
    result = available_queries()[args.name](spark, args.data, **args.settings)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return None


def _build_load_run(args: Namespace) -> Load:
    return Load(args.load_name, source=args.load_source)


def _create_output_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Return a copy job's target warehouse. Existing tables must be from the run being resumed."""
    target = Warehouse(spark, args.output)
    tables = map(target.table, STORED_TABLES.values())
    if any(table.exists() and not table.has(_build_load_run(args)) for table in tables):
        raise LoadError(f"{args.output} already holds tables")
    return target


def _build_csv_format(args: Namespace) -> CsvFormat:
    return CsvFormat(
        header=args.header,
        delimiters=args.delimiters,
        null_words=args.null_words,
        time_patterns=args.time_patterns,
        scrub_times=args.scrub_times,
    )


def _read_group_log(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table(spark, args.staging, model.GROUP_LOG)


def _read_vault_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, Hubs, Warehouse]:
    return (
        _read_group_log(spark, args),
        Hubs.read(spark, args.vault),
        Warehouse(spark, args.vault),
    )


def _read_manifest(spark: SparkSession, args: Namespace) -> DataFrame:
    if not Location(spark, args.manifest).exists():
        raise FileNotFoundError(f"there is no manifest at {args.manifest}")
    reader = spark.read.schema(model.FILE_MANIFEST.ddl)
    if args.manifest.endswith(".json"):
        return reader.json(args.manifest, multiLine=True, mode="FAILFAST")
    return reader.parquet(args.manifest)

"""Staging jobs that read from a data directory and write tables to a branch of it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from rostervault.errors import InvalidDeliveryError, RejectLimitExceededError
from rostervault.lineage import Load
from rostervault.model import FILE_MANIFEST, GROUP_LOG, LOG_FIELDS, RAW_GROUP_LOG
from rostervault.operators.frames import union_by_name
from rostervault.operators.parsing import parse_fields, split_rejects
from rostervault.plans.quality.profile import report_staging
from rostervault.plans.staging import bulk, file_load, gate, raw_export
from rostervault.sources.files import FolderFiles, read_log_files
from rostervault.sources.scratch import create_scratch_folder
from rostervault.sources.tables import read_table
from rostervault.sources.warehouse import Warehouse


def stage_group_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staging table with the delivered files' valid lines and profile the result."""
    warehouse, load = Warehouse.branch(spark), Load()
    staged_df = file_load.stage_files(
        read_log_files(spark, data_dir), warehouse, load
    ).staged
    report_staging(staged_df, warehouse, load)
    return staged_df.select(GROUP_LOG.columns)


def gate_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to stage the full manifest, then retry with only the files that passed validation.

    Returns each file's status from the first run, plus the staging row count after each run.
    """
    warehouse = Warehouse.branch(spark, data_dir, [GROUP_LOG])
    source = read_log_files(spark, data_dir)

    def try_stage_delivery(manifest_df: DataFrame) -> tuple[bool, int]:
        try:
            gate.stage_complete_delivery(manifest_df, source, warehouse, Load())
            failed = False
        except InvalidDeliveryError:
            failed = True
        return failed, warehouse.read(GROUP_LOG).count()

    failed, rows_after_first = try_stage_delivery(
        read_table(spark, data_dir, FILE_MANIFEST)
    )
    files_df = warehouse.read(gate.DELIVERY_FILES)
    _, rows_after_second = try_stage_delivery(
        files_df.filter(col("status") == gate.PASSED)
    )
    return files_df.select(
        "*",
        lit(failed).alias("first_run_failed"),
        lit(rows_after_first).cast("bigint").alias("rows_after_first"),
        lit(rows_after_second).cast("bigint").alias("rows_after_second"),
    )


def read_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the files by column name to tolerate reordered and extra columns."""
    return file_load.read_by_header(read_log_files(spark, data_dir))


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each rejected line with its file, line number, raw text, reason and batch ID."""
    parsed_df = file_load.parse_files(read_log_files(spark, data_dir))
    return file_load.quarantine_rejects(parsed_df, Warehouse.branch(spark), Load())


def reconcile_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files and verify per file that every line was loaded, rejected or withheld."""
    files = read_log_files(spark, data_dir)
    return file_load.reconcile_row_counts(
        files, file_load.stage_files(files, Warehouse.branch(spark), Load())
    )


def sample_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five rejected lines with their reject reasons."""
    _, rejects_df = split_rejects(
        file_load.parse_files(read_log_files(spark, data_dir), spread=False)
    )
    return file_load.show_rejects(rejects_df)


def recover_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse quarantined lines with alternative delimiters and lenient timestamp parsing."""
    rejects_df = quarantine_rejected_lines(spark, data_dir)
    return file_load.recover_rejects(rejects_df, read_log_files(spark, data_dir))


def clean_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and normalize the raw export, adding a reject reason to invalid rows."""
    return parse_fields(read_table(spark, data_dir, RAW_GROUP_LOG), LOG_FIELDS)


def unknown_event_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the event values that cleaning would silently turn into null."""
    return raw_export.find_unknown_events(read_table(spark, data_dir, RAW_GROUP_LOG))


def scrub_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stray characters from the raw export's timestamps and parse the result."""
    return raw_export.scrub_times(read_table(spark, data_dir, RAW_GROUP_LOG))


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged log as CSV for a bulk load, and return the written lines."""
    log_df = read_table(spark, data_dir, GROUP_LOG)
    return spark.read.text(
        bulk.export_log(log_df, create_scratch_folder(spark, "export").uri)
    ).toDF("line")


def refresh_staging_with_reject_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh staging from the raw export with a reject limit of 0, then of the actual reject count.

    Returns one row per attempt, summarizing the table after that attempt.
    """
    warehouse = Warehouse.branch(spark, data_dir, [GROUP_LOG])
    parsed_df = raw_export.parse_with_rejects(
        read_table(spark, data_dir, RAW_GROUP_LOG)
    )
    summary_dfs, max_rejects = [], 0
    for attempt in (1, 2):
        try:
            rejected_rows = raw_export.refresh_staging(
                parsed_df, warehouse, Load(), max_rejects
            )
            published = True
        except RejectLimitExceededError as exc:
            rejected_rows, published = exc.rejected_rows, False
        summary_dfs.append(
            warehouse.read(GROUP_LOG).agg(
                lit(attempt).alias("attempt"),
                lit(max_rejects).cast("bigint").alias("max_rejects"),
                lit(rejected_rows).cast("bigint").alias("rejected_rows"),
                lit(published).alias("published"),
                count("*").alias("staged_rows"),
                F.max("datetime").alias("latest_event"),
            )
        )
        max_rejects = rejected_rows
    return union_by_name(summary_dfs)

"""Bulk import and export of the log as headerless CSV with backslash escapes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from rostervault.functions.text import normalize, null_unless_in
from rostervault.lineage import Load
from rostervault.model import EVENTS, GROUP_LOG, LOG_COLUMNS
from rostervault.operators.frames import union_by_name
from rostervault.operators.parsing import EXACT_FORMAT, MALFORMED
from rostervault.plans.staging.file_load import MAX_REJECTS
from rostervault.plans.staging.raw_export import parse_with_rejects, refresh_staging
from rostervault.sources.filesystem import Location
from rostervault.sources.warehouse import Warehouse
from rostervault.sources.writers import BULK_CSV_DIALECT, LINE_BREAKS, export_csv


def export_log(log: DataFrame, output_path: str) -> str:
    """Export the five log columns with ``event`` normalized, and return the output directory."""
    cleaned = log.withColumn("event", null_unless_in(normalize("event"), EVENTS))
    return export_csv(cleaned.select(LOG_COLUMNS), output_path)


def read_bulk_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse bulk-load files strictly: values are not trimmed, and only empty fields become null.

    Files are read in splits, so records with quoted line breaks must be stored separately in the
    ``line_breaks=true`` partition, which is read in multiline mode with one task per file. All
    other records then belong in ``line_breaks=false``.
    """
    root = Location(spark, input_dir)
    partitions = {
        multiline: root / f"{LINE_BREAKS}={str(multiline).lower()}"
        for multiline in (False, True)
    }
    dfs = [
        _read_fields(spark, path.uri, multiline)
        for multiline, path in partitions.items()
        if path.exists()
    ]
    raw = (
        union_by_name(dfs)
        if dfs
        else _read_fields(spark, input_dir, has_line_breaks=False)
    )
    parsed = parse_with_rejects(raw, EXACT_FORMAT)
    raw_text = coalesce("_unsplit", "rejected_data")
    return parsed.withColumn("rejected_data", raw_text).drop("_unsplit")


def bulk_load(
    input_dir: str,
    warehouse: Warehouse,
    load: Load,
    max_rejects: int | None = MAX_REJECTS,
) -> DataFrame:
    """Overwrite the staging table from bulk-load files, and return the loaded rows.

    Rows that violate a type, not-null or length constraint go to the reject table.
    """
    parsed = read_bulk_files(warehouse.spark, input_dir)
    refresh_staging(parsed, warehouse, load, max_rejects)
    return warehouse.read(GROUP_LOG)


def _read_fields(
    spark: SparkSession, input_dir: str, has_line_breaks: bool
) -> DataFrame:
    raw = spark.read.options(**BULK_CSV_DIALECT).csv(
        input_dir,
        schema=", ".join(f"{name} string" for name in [*LOG_COLUMNS, "_unsplit"]),
        columnNameOfCorruptRecord="_unsplit",
        multiLine=has_line_breaks,
        # Line separator auto-detection would also normalize line endings inside quoted fields.
        lineSep="\n" if has_line_breaks else None,
    )
    return raw.withColumns(
        {
            "object_key": col("_metadata.file_name"),
            MALFORMED: col("_unsplit").isNotNull(),
        }
    )

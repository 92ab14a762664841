"""Landing jobs that run on the ``log_files`` and ``file_manifest`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rostervault.lineage import Load
from rostervault.model import FILE_MANIFEST
from rostervault.plans.landing import audits
from rostervault.plans.landing.transcode import transcode_files
from rostervault.sources.files import read_log_files
from rostervault.sources.tables import read_table
from rostervault.sources.warehouse import Warehouse


def landing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize file counts and sizes by encoding, and count files missing from the manifest."""
    manifest = read_table(spark, data_dir, FILE_MANIFEST)
    return audits.summarize_landing(read_log_files(spark, data_dir), manifest)


def audit_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's first line and whether its columns can be loaded by position."""
    return audits.audit_headers(read_log_files(spark, data_dir))


def find_repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered under another name, which would duplicate rows in staging."""
    return audits.find_duplicate_files(read_log_files(spark, data_dir))


def transcode_files_to_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite every file as UTF-8 and report its source encoding, sizes and checksum."""
    warehouse = Warehouse.branch(spark)
    files = read_log_files(spark, data_dir)
    return transcode_files(files, f"{warehouse.root}/utf8", warehouse, Load()).drop(
        "path"
    )

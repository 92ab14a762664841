"""Stage a delivery only if all of its files pass validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when

from rostervault.errors import InvalidDeliveryError
from rostervault.lineage import Load
from rostervault.model import Field, TableSpec
from rostervault.operators.parsing import DEFAULT_FORMAT, CsvFormat
from rostervault.plans.staging import file_load
from rostervault.plans.staging.file_load import (
    MAX_REJECTS,
    MAX_REPORTED_FILES,
    FileLoadResult,
    ValidationResult,
)
from rostervault.sources.files import DeliveredFiles
from rostervault.sources.warehouse import Warehouse

PASSED = "passed"
DELIVERY_FILES = TableSpec(
    "delivery_files",
    (
        Field("object_key", "string", "A file that the delivery should hold"),
        Field("status", "string", "missing, empty, refused or passed"),
        Field("rejected_rows", "bigint", "Lines of the file that could not be staged"),
        Field(
            "sample_data", "array<string>", "The first rejected lines of a refused file"
        ),
        Field(
            "sample_reasons", "array<string>", "Why each of those lines was rejected"
        ),
    ),
    "How each file of the latest gated delivery fared",
)


def stage_complete_delivery(
    manifest_df: DataFrame,
    source: DeliveredFiles,
    warehouse: Warehouse,
    load: Load,
    max_rejects: int = MAX_REJECTS,
    csv: CsvFormat = DEFAULT_FORMAT,
) -> FileLoadResult:
    """Overwrite staging with the manifest's files, unless any is missing, empty or refused.

    In that case, or if the manifest is empty, raises `InvalidDeliveryError` and leaves staging
    unchanged. The rejects and the `DELIVERY_FILES` table are written either way.
    """
    files = source.only(manifest_df)
    validation = file_load.validate_parsed_rows(
        file_load.parse_files(files, csv), warehouse, load, max_rejects
    )
    table = warehouse.table(DELIVERY_FILES)
    # Use a new load name so that a retry records the current status of each file.
    table.replace(_classify_delivery_files(manifest_df, files, validation), Load())
    failed_df = table.read().filter(col("status") != PASSED)
    if reported_files := failed_df.orderBy("object_key").take(MAX_REPORTED_FILES):
        details = ", ".join(
            f"{file.object_key} ({file.status})" for file in reported_files
        )
        raise InvalidDeliveryError(
            f"{failed_df.count()} files failed, as {table.spec.name} shows: {details}"
        )
    if table.read().isEmpty():
        raise InvalidDeliveryError("the delivery lists no file")
    return file_load.stage_validated_rows(validation, warehouse, load)


def _classify_delivery_files(
    manifest_df: DataFrame, files: DeliveredFiles, validation: ValidationResult
) -> DataFrame:
    size = col("size")
    size_status = when(size.isNull(), "missing").when(size == 0, "empty")
    return (
        manifest_df.select("object_key")
        .distinct()
        .join(files.names(), "object_key", "left")
        .join(validation.tally.lookup(), "object_key", "left")
        .join(validation.refusals().drop("rejected_rows"), "object_key", "left")
        .select(
            "object_key",
            size_status.when(col("refused"), "refused")
            .otherwise(PASSED)
            .alias("status"),
            coalesce("rejected_rows", lit(0)).alias("rejected_rows"),
            coalesce("samples.rejected_data", array()).alias("sample_data"),
            coalesce("samples.rejected_reason", array()).alias("sample_reasons"),
        )
    )

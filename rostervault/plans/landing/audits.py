"""Pre-load audits of the files in a landing area."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    min_by,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rostervault.functions.numbers import KIB, MIB, bytes_to_unit
from rostervault.functions.text import normalize, truncate_text, strip
from rostervault.model import LOG_COLUMNS
from rostervault.operators.totals import with_group_totals
from rostervault.sources.files import DeliveredFiles
from rostervault.sources.scratch import store

HEADER_PREVIEW_FIELDS = 5


def summarize_landing(files: DeliveredFiles, manifest: DataFrame) -> DataFrame:
    """Count files, bytes and files missing from the manifest, per encoding and overall (``all``)."""
    size = col("size")
    file_metadata = files.describe().select(
        "object_key",
        size,
        when(size == 0, "empty").otherwise(col("encoding")).alias("kind"),
    )
    manifest_keys = manifest.select("object_key", lit(True).alias("listed")).distinct()
    rollup_rows = file_metadata.join(manifest_keys, "object_key", "left").select(
        explode(array("kind", lit("all"))).alias("encoding"), size, "listed"
    )
    # Guarantees a total row even for an empty landing area, without being counted as a file.
    placeholder_row = manifest.sparkSession.range(1, numPartitions=1).select(
        lit("all"), lit(None), lit(True)
    )
    totals = (
        rollup_rows.union(placeholder_row)
        .groupBy("encoding")
        .agg(
            count(size).alias("total_files"),
            count_if(col("listed").isNull()).alias("unlisted_files"),
            coalesce(F.sum(size), lit(0)).alias("total_size"),
            F.max(size).alias("largest"),
        )
    )
    return totals.withColumns(
        {
            "total_mib": bytes_to_unit("total_size", MIB),
            "largest_kib": bytes_to_unit("largest", KIB),
        }
    ).drop("largest")


def audit_headers(files: DeliveredFiles) -> DataFrame:
    """Classify each non-empty file's first line to show whether it is safe to load by position.

    ``reordered`` columns would be misread, and a first line of ``data`` would be dropped.
    """
    column_names = col("names")
    tokens = col("pieces")
    header_status = (
        when(column_names == lit(LOG_COLUMNS), "expected")
        .when(sort_array(column_names) == lit(sorted(LOG_COLUMNS)), "reordered")
        .when(column_names[0].rlike(r"\A[0-9]+\z"), "data")
        .otherwise("other")
    )
    preview_fields = when(F.size(tokens) > 1, F.slice(tokens, 1, HEADER_PREVIEW_FIELDS))
    return (
        files.describe()
        .filter(col("size") > 0)
        .withColumn("line", strip(coalesce(get("head", 0), lit(""))))
        .withColumn("pieces", split("line", ","))
        .withColumn(
            "names",
            transform(tokens, lambda token: normalize(replace(token, lit('"')))),
        )
        .select(
            "object_key",
            truncate_text(col("line")).alias("preview"),
            F.size(tokens).alias("field_count"),
            preview_fields.alias("header_fields"),
            header_status.alias("verdict"),
        )
    )


def find_duplicate_files(files: DeliveredFiles) -> DataFrame:
    """Return non-empty files that duplicate an earlier file's content, with the original's key.

    Contents are read once; only their sizes and SHA-256 digests are shuffled.
    """
    digests = files.digests().select("object_key", "arrived_at", "size", "sha256")
    digests = store(digests.filter(col("size") > 0), "digests")
    earliest_key = min_by("object_key", struct("arrived_at", "object_key"))
    return (
        with_group_totals(digests.rows, ["size", "sha256"], original_key=earliest_key)
        .select("object_key", "arrived_at", "original_key", "size")
        .filter(col("object_key") != col("original_key"))
    )

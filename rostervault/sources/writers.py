"""DataFrame writers for partitioned tables, bucketed tables and CSV exports."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, pmod

from rostervault.session import SKEW_JOIN_SETTINGS, scoped_settings
from rostervault.sources.filesystem import UniqueFolder, Location

# Small writes to many partition directories are dominated by the cost of opening files. By
# default, AQE would coalesce the shuffle partitions by size and run that work on a single core.
_WRITE_PARALLELISM_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"
}

# Parquet pages already have checksums, and our tables have their own commit markers. On a mounted
# disk, Hadoop's .crc and _SUCCESS files would more than double the number of files created.
_NO_SIDECAR_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# CSV dialect for bulk-load files. Spark's writer would otherwise trim values and quote empty ones.
BULK_CSV_DIALECT = {
    "header": "false",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
LINE_BREAKS = "line_breaks"


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: str | None = None,
    gather: bool = True,
    columns: Sequence[Column | str] = (),
) -> None:
    """Write Parquet to a new directory, with few files per partition, optionally sorted.

    Rebalancing colocates each partition's rows but splits large partitions across tasks. Set
    ``gather=False`` to skip that shuffle when all rows belong to the same partition.
    If given, the ``columns`` projection is applied after the shuffle and the sort.
    """
    gather = gather and bool(partition_by)
    if gather:
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, sort_by)
    if columns:
        df = df.select(*columns)
    with scoped_settings(
        df.sparkSession,
        SKEW_JOIN_SETTINGS | (_WRITE_PARALLELISM_SETTINGS if gather else {}),
    ):
        df.write.options(**_NO_SIDECAR_OPTIONS).partitionBy(*partition_by).parquet(path)


def insert_partitioned(
    df: DataFrame, table_name: str, partition_by: str, sort_by: str
) -> None:
    """Append to a partitioned catalog table, matching columns by name."""
    sorted_df = df.hint("rebalance", partition_by).sortWithinPartitions(
        partition_by, sort_by
    )
    spark = df.sparkSession
    with scoped_settings(spark, _WRITE_PARALLELISM_SETTINGS):
        sorted_df.select(spark.table(table_name).columns).write.insertInto(table_name)


def repartition_by_bucket(
    df: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Repartition rows by their Spark bucket ID so that each task writes few files."""
    bucket_id = pmod(F.hash(*keys), lit(num_buckets))
    return (
        df.withColumn("_segment", bucket_id)
        .hint("rebalance", "_segment")
        .drop("_segment")
    )


def write_bucketed(
    df: DataFrame,
    table_name: str,
    path: str,
    keys: Sequence[str],
    sort_by: str,
    num_buckets: int,
) -> None:
    """Create a catalog table bucketed by ``keys``, with each file sorted.

    Tables with the same bucket keys and bucket count join and aggregate without a shuffle.
    """
    repartitioned_df = repartition_by_bucket(df, keys, num_buckets)
    writer = (
        repartitioned_df.write.format("parquet")
        .bucketBy(num_buckets, *keys)
        .sortBy(sort_by)
    )
    with scoped_settings(df.sparkSession, _WRITE_PARALLELISM_SETTINGS):
        writer.option("path", Location(df.sparkSession, path).qualified()).saveAsTable(
            table_name
        )


def export_csv(df: DataFrame, location: str, line_breaks: bool = False) -> str:
    """Overwrite ``<location>/current`` with CSV files in the bulk-load dialect and return its URI.

    The new files are swapped in only after the write completes, and the old ones are archived
    under ``<location>/previous``. Set ``line_breaks`` if values may contain line breaks: multiline
    rows are then written to a separate partition so that the other files remain splittable.
    """
    if line_breaks:
        df = df.withColumn(LINE_BREAKS, concat_ws("", *df.columns).rlike("[\r\n]"))
    root = Location(df.sparkSession, location)
    incoming_dir = UniqueFolder(root, "incoming")
    current_dir = root / "current"
    try:
        writer = df.write.partitionBy(LINE_BREAKS) if line_breaks else df.write
        writer.options(**BULK_CSV_DIALECT).csv(incoming_dir.uri)
    except Exception:
        incoming_dir.discard()
        raise
    if current_dir.exists():
        current_dir.rename(root / f"previous/{uuid4().hex[:16]}")
    incoming_dir.rename(current_dir)
    return current_dir.uri

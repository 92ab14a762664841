"""Read delivered text files, in any of three supported encodings, as DataFrames.

Files are stored either in a folder or packed one per row in a Parquet table, which scales to
millions of small files. Both layouts return the same results, so jobs can use either.
"""

from pyspark.sql import SparkSession

from rostervault.model import LOG_FILES
from rostervault.sources.files.base import DeliveredFiles
from rostervault.sources.files.folder import FolderFiles
from rostervault.sources.files.packed import PackedFiles
from rostervault.sources.filesystem import Location

__all__ = [
    "DeliveredFiles",
    "FolderFiles",
    "PackedFiles",
    "open_files",
    "read_log_files",
]


def open_files(spark: SparkSession, location: str) -> DeliveredFiles:
    """Open a location as a table of packed files if it ends in .parquet, otherwise as a folder."""
    location = str(location).rstrip("/")
    if location.endswith(".parquet"):
        return PackedFiles(spark.read.schema(LOG_FILES.ddl).parquet(location))
    return FolderFiles(spark, location)


def read_log_files(spark: SparkSession, data_dir: str) -> DeliveredFiles:
    """Open ``log_files.parquet`` in ``data_dir``, falling back to the ``log_files`` folder."""
    location = f"{data_dir}/{LOG_FILES.name}"
    packed_location = Location(spark, f"{location}.parquet")
    return open_files(
        spark, packed_location.uri if packed_location.exists() else location
    )

"""Transcode files with mixed encodings to UTF-8."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, replace

from rostervault.functions.encoding import CP1251, LATIN1
from rostervault.lineage import Load
from rostervault.sources.files import DeliveredFiles
from rostervault.sources.files.writer import sanitize_path
from rostervault.sources.scratch import store
from rostervault.sources.warehouse import Warehouse


def transcode_files(
    files: DeliveredFiles,
    output_dir: str,
    warehouse: Warehouse,
    load: Load,
    legacy_encoding: str | None = None,
) -> DataFrame:
    """Write each file to ``output_dir`` under its object key, as UTF-8 without a byte-order mark.

    The text is otherwise unchanged. Most Latin-1 text is also valid cp1251, so pass
    ``legacy_encoding`` if the encoding of the non-UTF-8 files is known. Publishes and returns an
    index of each file's source encoding, sizes, checksum and ``path``.
    """
    if legacy_encoding not in (None, CP1251, LATIN1):
        raise ValueError(f"{legacy_encoding} is neither {CP1251} nor {LATIN1}")
    encoding = replace("encoding", lit(CP1251), lit(legacy_encoding or CP1251))
    targets = files.digests().select(
        "object_key",
        encoding.alias("source_encoding"),
        col("size").alias("source_size"),
        sanitize_path(col("object_key")).alias("path"),
    )
    file_index = files.copy_to(output_dir, store(targets, "encodings").rows).select(
        "object_key",
        "source_encoding",
        "source_size",
        col("size").alias("utf8_size"),
        col("md5").alias("utf8_md5"),
        "path",
    )
    return warehouse.publish("transcoded_files", file_index, load)

"""Plain files in a folder or bucket, listed and read on the executors.

Line numbers and the file's encoding cannot be determined from a single split. A first scan
therefore builds an index with one row per split, and a second scan uses it to read the lines.
"""

import io
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import islice

from pyarrow.fs import FileInfo
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    regexp_replace,
    sequence,
)

from rostervault.functions.encoding import (
    BYTE_ORDER_MARK,
    UNDEFINED_IN_CP1251,
    choose_encoding,
)
from rostervault.session import parallelism
from rostervault.sources.files.access import (
    FILE_METADATA_SCHEMA,
    PARTIAL_DIR,
    Bucket,
    flat_map_rows,
    compute_file_metadata,
)
from rostervault.sources.files.base import (
    DeliveredFiles,
    HeaderReader,
    explode_numbered_lines,
    with_head,
)
from rostervault.sources.files.writer import is_within_folder, write_files
from rostervault.sources.filesystem import Location
from rostervault.sources.scratch import store

SPLIT_BYTES = 32 << 20

_ENTRY_SCHEMA = (
    "object_key string, is_file boolean, arrived_at timestamp_ntz, size bigint"
)
# Matches our staged copies and the checksum files that Hadoop writes next to local files.
_IGNORED_PATH_PATTERN = re.compile(
    rf"{PARTIAL_DIR}(/.*)?|(.*/)?\.[^/]*\.crc", re.DOTALL
)


@dataclass(frozen=True)
class FolderFiles(DeliveredFiles):
    """The files under a folder. Contents are streamed, so there is no file size limit."""

    spark: SparkSession
    folder: str
    chosen: DataFrame | None = None

    def only(self, keys: DataFrame) -> "FolderFiles":
        selected = keys.select("object_key").distinct()
        return replace(
            self,
            chosen=selected if self.chosen is None else self.chosen.intersect(selected),
        )

    def names(self) -> DataFrame:
        return self._listing.select("object_key", "size")

    def digests(self) -> DataFrame:
        inspect_file = partial(_inspect_file, bucket=self._bucket)
        return flat_map_rows(
            self._spread(self._listing), inspect_file, FILE_METADATA_SCHEMA
        ).drop("opening")

    def describe(self, head_lines: int = 1) -> DataFrame:
        files = with_head(
            self._splits(head_lines).filter(col("start") == 0), head_lines
        )
        return files.select("object_key", "size", "encoding", "head")

    def lines(
        self, read_header: HeaderReader | None = None, spread: bool = True
    ) -> DataFrame:
        splits = with_head(self._spread(self._index, "start"), 1)
        if read_header:
            first_line = regexp_replace(coalesce(get("head", 0), lit("")), r"\r\z", "")
            splits = splits.withColumn("header", read_header(first_line))
        read_split = partial(_read_split, bucket=self._bucket)
        block_schema = "lines_before bigint, block string"
        return explode_numbered_lines(
            flat_map_rows(splits.drop("head"), read_split, block_schema, batch_rows=8)
        )

    def copy_to(
        self, folder: str, targets: DataFrame, head_lines: int = 0
    ) -> DataFrame:
        existing_files = targets.join(
            self.only(targets).names(), "object_key", "left_semi"
        )
        return write_files(
            self._spread(existing_files, "path"), folder, head_lines, self._bucket
        )

    @property
    def _bucket(self) -> Bucket:
        return Bucket.at(self.spark, self.folder)

    @cached_property
    def _listing(self) -> DataFrame:
        """File keys, arrival times and sizes. Selected keys are looked up without a listing."""
        if not Location(self.spark, self.folder).exists():
            raise FileNotFoundError(f"there is no folder {self.folder}")
        if self.chosen is None:
            root = self.spark.range(1, numPartitions=1).select(
                lit("").alias("object_key")
            )
            top_level = flat_map_rows(
                root, partial(_list_entries, bucket=self._bucket), _ENTRY_SCHEMA
            )
            entries = flat_map_rows(
                self._spread(top_level),
                partial(_list_entries, bucket=self._bucket),
                _ENTRY_SCHEMA,
            )
        else:
            keys = self.chosen.filter(is_within_folder(col("object_key")))
            entries = flat_map_rows(
                self._spread(keys),
                partial(_stat_file, bucket=self._bucket),
                _ENTRY_SCHEMA,
            )
        return store(entries.filter("is_file").drop("is_file"), "listing").rows

    @cached_property
    def _index(self) -> DataFrame:
        return store(self._splits(head_lines=1), "splits").rows

    def _splits(self, head_lines: int) -> DataFrame:
        """Return one row per split, with its line offset and its file's encoding and head bytes."""
        starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(SPLIT_BYTES))
        ranges = self.names().withColumn("start", explode(starts))
        splits = flat_map_rows(
            self._spread(
                ranges.withColumn("stop", col("start") + SPLIT_BYTES), "start"
            ),
            partial(_index_split, bucket=self._bucket, head_lines=head_lines),
            "line_feeds bigint, is_utf8 boolean, is_cp1251 boolean, opening binary",
        )
        file_window = Window.partitionBy("object_key")
        cumulative_line_feeds = F.sum("line_feeds").over(file_window.orderBy("start"))
        encoding_flags = (
            bool_and(name).over(file_window) for name in ("is_utf8", "is_cp1251")
        )
        return splits.withColumns(
            {
                "lines_before": cumulative_line_feeds - col("line_feeds"),
                "encoding": choose_encoding(*encoding_flags),
                "opening": F.max("opening").over(file_window),
            }
        )

    def _spread(self, rows: DataFrame, *extra_keys: str) -> DataFrame:
        """Repartition explicitly, because Spark underestimates the cost of these small rows."""
        return rows.repartition(parallelism(self.spark), "object_key", *extra_keys)


def _make_entry(key: str, info: FileInfo) -> dict:
    arrived_at = info.mtime_ns and info.mtime_ns // 1000
    return {
        "object_key": key,
        "is_file": info.is_file,
        "arrived_at": arrived_at,
        "size": info.size,
    }


def _stat_file(row: dict, bucket: Bucket) -> Iterator[dict]:
    yield _make_entry(
        row["object_key"], bucket.files.get_file_info(bucket.path(row["object_key"]))
    )


def _list_entries(row: dict, bucket: Bucket) -> Iterator[dict]:
    """Yield a file row unchanged, or list a folder's entries (recursively, except for the root)."""
    if row.get("is_file"):
        yield row
        return
    for key, info in bucket.entries(
        row["object_key"], recursive=bool(row["object_key"])
    ):
        if not _IGNORED_PATH_PATTERN.fullmatch(key):
            yield _make_entry(key, info)


def _inspect_file(row: dict, bucket: Bucket) -> Iterator[dict]:
    yield compute_file_metadata(bucket.chunks(row["object_key"]))


def _index_split(row: dict, bucket: Bucket, head_lines: int) -> Iterator[dict]:
    line_feeds, is_utf8, is_cp1251 = 0, True, True
    for block in bucket.blocks(row["object_key"], row["start"], row["stop"]):
        line_feeds += block.count(b"\n")
        is_utf8 = is_utf8 and (
            block.isascii() or block.decode(errors="ignore").encode() == block
        )
        is_cp1251 = is_cp1251 and UNDEFINED_IN_CP1251 not in block
    lines = (
        line for block in bucket.blocks(row["object_key"]) for line in io.BytesIO(block)
    )
    head = None if row["start"] else b"".join(islice(lines, head_lines))
    yield {
        "line_feeds": line_feeds,
        "is_utf8": is_utf8,
        "is_cp1251": is_cp1251,
        "opening": head,
    }


def _read_split(row: dict, bucket: Bucket) -> Iterator[dict]:
    lines_before = row["lines_before"]
    for block in bucket.blocks(row["object_key"], row["start"], row["stop"]):
        text = block.decode(row["encoding"]).removeprefix(
            "" if lines_before else BYTE_ORDER_MARK
        )
        yield {"lines_before": lines_before, "block": text}
        lines_before += block.count(b"\n")
    if lines_before != row["lines_before"] + row["line_feeds"]:
        raise OSError(f"{row['object_key']} changed while it was being loaded")

"""Files stored in a table, one file per row."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    md5,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    split,
    transform,
)

from rostervault.functions import encoding
from rostervault.operators.narrowing import prefilter_by_keys
from rostervault.session import parallelism
from rostervault.sources.files.base import (
    DeliveredFiles,
    HeaderReader,
    take_first_lines,
    explode_numbered_lines,
)
from rostervault.sources.files.writer import write_files
from rostervault.sources.scratch import store

# The task that reads a large file only splits it into blocks of this many lines. The remaining
# decoding, line splitting and parsing can then be distributed across tasks.
LINES_PER_BLOCK = 2_000
LARGE_FILE_BYTES = 4 << 20


@dataclass(frozen=True)
class PackedFiles(DeliveredFiles):
    """Files stored as DataFrame rows, subject to Spark's 2 GB limit per value."""

    rows: DataFrame
    chosen: DataFrame | None = None

    def only(self, keys: DataFrame) -> "PackedFiles":
        return replace(
            self, chosen=self._among_chosen(keys.select("object_key").distinct())
        )

    def names(self) -> DataFrame:
        return self._among_chosen(self.rows.select("object_key", _size()))

    def digests(self) -> DataFrame:
        return self._files.select(
            "object_key",
            "arrived_at",
            _size(),
            sha2("content", 256).alias("sha256"),
            md5("content").alias("md5"),
            encoding.detect_encoding(col("content")).alias("encoding"),
        )

    def describe(self, head_lines: int = 1) -> DataFrame:
        head = transform(
            take_first_lines(col("draft"), head_lines), _correct_draft_text
        ).alias("head")
        return _with_draft_text(self._files).select(
            "object_key", _size(), "encoding", head
        )

    def lines(
        self, read_header: HeaderReader | None = None, spread: bool = True
    ) -> DataFrame:
        def split_and_repartition(files: DataFrame) -> DataFrame:
            return _blocks(files, read_header).repartition("object_key", "lines_before")

        is_large = _size() > LARGE_FILE_BYTES
        if not spread:
            blocks = _blocks(self._files, read_header)
        elif self._is_read_in_parallel():
            small_file_blocks = _blocks(self._files.filter(~is_large), read_header)
            blocks = small_file_blocks.union(
                split_and_repartition(self._files.filter(is_large))
            )
        else:
            blocks = split_and_repartition(self._files)
        return explode_numbered_lines(
            blocks.withColumn("block", _correct_draft_text(col("block")))
        )

    def copy_to(
        self, folder: str, targets: DataFrame, head_lines: int = 0
    ) -> DataFrame:
        files = self._joined(self._among_chosen(targets)).select(
            *targets.columns, "content"
        )
        return write_files(files, folder, head_lines)

    @cached_property
    def _files(self) -> DataFrame:
        return self.rows if self.chosen is None else self._joined(self.chosen)

    def _among_chosen(self, files: DataFrame) -> DataFrame:
        # Use an inner join, which Spark leaves in place; it would push a semi-join down to the scan.
        return files if self.chosen is None else files.join(self.chosen, "object_key")

    def _joined(self, files: DataFrame) -> DataFrame:
        """Join ``files`` to their contents, broadcasting a small delivery to avoid a shuffle."""
        delivery = store(files, "delivery")
        contents = (
            self.rows
            if delivery.is_small
            else prefilter_by_keys(self.rows, delivery, ["object_key"])
        )
        return contents.join(delivery.lookup(), "object_key")

    def _is_read_in_parallel(self) -> bool:
        """Return whether the scan already uses all cores, so small files need no shuffle."""
        df = self.rows
        return not df.isStreaming and len(df.inputFiles()) >= parallelism(
            df.sparkSession
        )


def _size() -> Column:
    return octet_length("content").cast("bigint").alias("size")


def _blocks(files: DataFrame, read_header: HeaderReader | None) -> DataFrame:
    block_pattern = lit(rf"(?:[^\n]*\n?){{1,{LINES_PER_BLOCK}}}+")
    blocks = regexp_extract_all("draft", block_pattern, 0).alias("blocks")
    files = _with_draft_text(files).select("object_key", "encoding", blocks)
    if read_header:
        first_line = split(col("blocks")[0], "\r?\n", 2)[0]
        files = files.withColumn("first_line", _correct_draft_text(first_line))
        files = files.withColumn("header", read_header(col("first_line"))).drop(
            "first_line"
        )
    # With a plain posexplode, Spark would recompute the blocks to check for an empty array.
    numbered = files.select("*", posexplode_outer("blocks").alias("block_no", "block"))
    lines_before = col("block_no").cast("bigint") * LINES_PER_BLOCK
    return numbered.withColumn("lines_before", lines_before).drop("blocks", "block_no")


def _with_draft_text(files: DataFrame) -> DataFrame:
    content = col("content")
    return (
        files.withColumn("encoding", encoding.detect_encoding(content))
        .withColumn("draft", encoding.decode_provisional(content, col("encoding")))
        .withColumn("draft", encoding.drop_byte_order_mark(col("draft")))
    )


def _correct_draft_text(draft: Column) -> Column:
    return encoding.remap_cp1251_characters(draft, col("encoding"))

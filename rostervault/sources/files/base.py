"""The interface that jobs use to access delivered files."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    least,
    lit,
    posexplode,
    replace,
    size,
    split,
    transform,
)

from rostervault.functions.encoding import decode, drop_byte_order_mark

HeaderReader = Callable[[Column], Column]


class DeliveredFiles(ABC):
    """A set of files, each identified by its ``object_key``.

    Each file has a single encoding, detected from its full contents. A leading byte-order mark
    is stripped from decoded text.
    """

    @abstractmethod
    def only(self, keys: DataFrame) -> "DeliveredFiles":
        """Filter to the files whose ``object_key`` is in ``keys``. No other file is decoded."""

    @abstractmethod
    def names(self) -> DataFrame:
        """Return each file's ``object_key`` and ``size`` without decoding its contents."""

    @abstractmethod
    def digests(self) -> DataFrame:
        """Return each file's checksums and metadata.

        Columns: ``object_key``, ``arrived_at``, ``size``, ``sha256``, ``md5`` and ``encoding``.
        """

    @abstractmethod
    def describe(self, head_lines: int = 1) -> DataFrame:
        """Return each file's ``object_key``, ``size``, ``encoding`` and ``head``.

        ``head`` contains the first ``head_lines`` lines, split on LF.
        """

    @abstractmethod
    def lines(
        self, read_header: HeaderReader | None = None, spread: bool = True
    ) -> DataFrame:
        """Return ``object_key``, ``line_no`` and ``line`` for every non-empty line.

        LF and CRLF line endings are stripped. ``read_header`` is applied to each file's first
        line, and the result is added to every line as ``header``. Distributing a large file's
        lines across tasks may require a shuffle; pass ``spread=False`` to skip it when lines are
        only counted or sampled.
        """

    @abstractmethod
    def copy_to(
        self, folder: str, targets: DataFrame, head_lines: int = 0
    ) -> DataFrame:
        """Copy each target's ``object_key`` to its ``path`` when the result is evaluated.

        Targets with a ``source_encoding`` are transcoded to UTF-8. Returns the targets whose
        source file exists, with the ``size``, digests, ``encoding`` and ``head`` of each copy.
        """


def take_first_lines(text: Column, count: int) -> Column:
    """Return up to the first ``count`` lines. A trailing line feed does not start a new line."""

    def drop_remainder(parts: Column) -> Column:
        line_count = size(parts) - (element_at(parts, -1) == "").cast("int")
        return F.slice(parts, 1, least(line_count, lit(count)))

    return transform(array(split(text, "\n", count + 1)), drop_remainder)[0]


def with_head(files: DataFrame, count: int) -> DataFrame:
    """Replace the binary ``opening`` column with ``head``, the decoded first lines of each file."""
    text = drop_byte_order_mark(decode(col("opening"), col("encoding")))
    return files.withColumn("head", take_first_lines(text, count)).drop("opening")


def explode_numbered_lines(blocks: DataFrame) -> DataFrame:
    """Explode each ``block`` into non-empty lines, with line numbers offset by ``lines_before``."""
    id_columns = [name for name in ("object_key", "header") if name in blocks.columns]
    text = replace("block", lit("\r\n"), lit("\n"))
    lines = posexplode(split(text, "\n")).alias("place", "line")
    return (
        blocks.select(*id_columns, "lines_before", lines)
        .filter(col("line") != "")
        .select(
            *id_columns,
            (col("lines_before") + col("place") + 1).alias("line_no"),
            "line"
        )
    )

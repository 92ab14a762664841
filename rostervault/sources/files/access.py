"""List and read plain files in chunks from within Spark tasks.

Spark's built-in file sources skip empty files and names that start with a dot or an underscore,
cannot open names containing a colon, and infer compression from the extension alone. A delivery
may contain files affected by any of these limitations.
"""

import codecs
import io
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from hashlib import md5, sha256
from itertools import islice
from sys import maxsize

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rostervault.functions.encoding import CP1251, LATIN1, UNDEFINED_IN_CP1251, UTF8
from rostervault.sources.filesystem import Location
from rostervault.sources.shipping import ship_library

CHUNK_BYTES = 1 << 20
# Staging folder for copies that are still being written.
PARTIAL_DIR = "_partial"
FILE_METADATA_SCHEMA = (
    "size bigint, sha256 string, md5 string, encoding string, opening binary"
)

# Maps each compressed file extension to its codec and magic bytes.
_COMPRESSIONS = {
    "gz": ("gzip", b"\x1f\x8b"),
    "bz2": ("bz2", b"BZh"),
    "zst": ("zstd", b"(\xb5/\xfd"),
}


@dataclass(frozen=True)
class Bucket:
    """Executor-side access to a folder through ``pyarrow.fs``."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Bucket":
        return cls(Location(spark, folder).arrow_uri())

    @cached_property
    def _connection(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self.uri)

    @property
    def files(self) -> FileSystem:
        return self._connection[0]

    def path(self, key: str) -> str:
        return f"{self._connection[1].rstrip('/')}/{key}"

    def entries(self, key: str, recursive: bool) -> Iterator[tuple[str, FileInfo]]:
        for info in self.files.get_file_info(
            FileSelector(self.path(key), recursive=recursive)
        ):
            yield info.path.removeprefix(self.path("")), info

    def chunks(self, key: str) -> Iterator[bytes]:
        """Yield a file's raw bytes in chunks, without decompressing them."""
        with self.files.open_input_file(self.path(key)) as file:
            yield from iter(partial(file.read, CHUNK_BYTES), b"")

    def blocks(self, key: str, start: int = 0, stop: int = maxsize) -> Iterator[bytes]:
        """Yield the lines that start within a byte range, in blocks of complete lines.

        A file is decompressed if its extension and magic bytes match the same codec. Compressed
        files are not splittable, so all their lines belong to the range that starts at 0.
        """
        codec, magic = _COMPRESSIONS.get(key.rpartition(".")[2], (None, None))
        with self.files.open_input_file(self.path(key)) as file:
            is_compressed = codec and file.read(len(magic)) == magic
            if is_compressed and start:
                return
            file.seek(max(start - 1, 0))
            stream = pa.CompressedInputStream(file, codec) if is_compressed else file
            reader = io.BufferedReader(stream, CHUNK_BYTES)
            remaining_bytes = maxsize if is_compressed else stop - start
            if start:
                remaining_bytes -= len(reader.readline()) - 1
            while remaining_bytes > 0 and (
                block := reader.read(min(CHUNK_BYTES, remaining_bytes))
            ):
                block += b"" if block.endswith(b"\n") else reader.readline()
                remaining_bytes -= len(block)
                yield block


def flat_map_rows(
    df: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    added_schema: str,
    batch_rows: int = 256,
) -> DataFrame:
    """Emit one row per result of ``func``, adding ``added_schema`` and dropping ``content``."""
    ship_library(df.sparkSession)
    new_fields = StructType.fromDDL(added_schema)
    schema = StructType(
        [*df.drop("content", *new_fields.names).schema, *new_fields]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            row | new
            for batch in batches
            for row in batch.to_pylist()
            for new in func(row)
        )
        while output_rows := list(islice(results, batch_rows)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def compute_file_metadata(chunks: Iterable[bytes], head_lines: int = 0) -> dict:
    """Compute the `FILE_METADATA_SCHEMA` fields and ``line_feeds`` count for a byte stream.

    ``opening`` contains the raw bytes of the first ``head_lines`` lines.
    """
    digests = {"sha256": sha256(), "md5": md5()}
    utf8_decoder = codecs.getincrementaldecoder(UTF8)()
    size = 0
    line_feeds = 0
    head_parts = []
    decodable = dict.fromkeys([UTF8, CP1251, LATIN1], True)
    for chunk in chunks:
        if line_feeds < head_lines:
            head_parts += islice(io.BytesIO(chunk), head_lines - line_feeds)
        size = size + len(chunk)
        line_feeds = line_feeds + chunk.count(b"\n")
        for digest in digests.values():
            digest.update(chunk)
        decodable[UTF8] = decodable[UTF8] and _can_decode(utf8_decoder, chunk)
        decodable[CP1251] = decodable[CP1251] and UNDEFINED_IN_CP1251 not in chunk
    decodable[UTF8] = decodable[UTF8] and _can_decode(utf8_decoder, b"", is_last=True)
    return {
        "size": size,
        "line_feeds": line_feeds,
        "encoding": next(
            name for name, is_decodable in decodable.items() if is_decodable
        ),
        "opening": b"".join(head_parts),
        **{name: digest.hexdigest() for name, digest in digests.items()},
    }


def _can_decode(
    decoder: codecs.IncrementalDecoder, chunk: bytes, is_last: bool = False
) -> bool:
    try:
        decoder.decode(chunk, is_last)
    except UnicodeDecodeError:
        return False
    return True

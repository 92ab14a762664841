"""Write whole files to caller-specified paths from the executors."""

import codecs
import posixpath
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, decode, lit, md5, when

from rostervault.functions.encoding import UTF8
from rostervault.sources.files.access import (
    FILE_METADATA_SCHEMA,
    PARTIAL_DIR,
    Bucket,
    flat_map_rows,
    compute_file_metadata,
)
from rostervault.sources.files.base import with_head

RENAMED, CONTESTED = "@renamed", "@contested"

# Match a path segment that cannot escape its folder, and one that exceeds file system limits.
_PATH_SEGMENT_PATTERN = r"(?!\.\.?(?:/|\z))[^/\x00]++"
_OVERLONG_SEGMENT_PATTERN = "[^/]{256}"


def is_within_folder(path: Column) -> Column:
    """Return whether a relative path is a valid file path that cannot escape its folder."""
    as_bytes = decode(path.cast("binary"), "ISO-8859-1")
    return path.rlike(
        rf"\A(?:{_PATH_SEGMENT_PATTERN}/)*+{_PATH_SEGMENT_PATTERN}\z"
    ) & ~as_bytes.rlike(_OVERLONG_SEGMENT_PATTERN)


def sanitize_path(name: Column) -> Column:
    """Return the name if it is a safe relative path, otherwise ``@renamed/<md5 of name>``.

    Names are supplied by senders, so they could allow path traversal or use a reserved name.
    Nested paths are preserved only if the last segment contains a dot and no other does, so that
    their folder names cannot collide with such file names.
    """
    is_reserved = name.rlike(rf"\A(?:{PARTIAL_DIR}|{RENAMED}|{CONTESTED})(?:/|\z)")
    may_collide = name.rlike(r"(?s)\..*/|/[^.]*\z")
    is_safe = is_within_folder(name) & ~is_reserved & ~may_collide
    return when(is_safe, name).otherwise(concat(lit(f"{RENAMED}/"), md5(name)))


def write_files(
    files: DataFrame, folder: str, head_lines: int = 0, source: Bucket | None = None
) -> DataFrame:
    """Write each row to its relative ``path`` under ``folder`` when the result is evaluated.

    The bytes come from the row's ``content``, or from its ``object_key`` in ``source`` if given.
    Each file is staged, read back, and moved into place only if its checksum matches, so a failed
    or retried task never leaves a partial or duplicate copy. See `DeliveredFiles.copy_to`.
    """
    target = Bucket.at(files.sparkSession, folder)
    write = partial(_write, source=source, target=target, head_lines=head_lines)
    return with_head(flat_map_rows(files, write, FILE_METADATA_SCHEMA), head_lines)


def _write(
    row: dict, source: Bucket | None, target: Bucket, head_lines: int
) -> Iterator[dict]:
    chunks = source.chunks(row["object_key"]) if source else [row["content"]]
    if encoding := row.get("source_encoding"):
        chunks = _transcode_to_utf8(chunks, encoding)
    staging_key = f"{PARTIAL_DIR}/{uuid4().hex}"
    path = target.path(row["path"])
    checksum = sha256()
    for parent in (target.path(PARTIAL_DIR), posixpath.dirname(path)):
        target.files.create_dir(parent)
    try:
        with target.files.open_output_stream(
            target.path(staging_key), compression=None
        ) as output:
            for chunk in chunks:
                checksum.update(chunk)
                output.write(chunk)
        metadata = compute_file_metadata(target.chunks(staging_key), head_lines)
        if metadata["sha256"] != checksum.hexdigest():
            raise OSError(f"the copy of {row['path']} is damaged")
        target.files.move(target.path(staging_key), path)
    except OSError:
        with suppress(OSError):
            target.files.delete_file(target.path(staging_key))
        raise
    yield metadata


def _transcode_to_utf8(chunks: Iterable[bytes], encoding: str) -> Iterator[bytes]:
    return map(
        str.encode,
        codecs.iterdecode(chunks, "utf-8-sig" if encoding == UTF8 else encoding),
    )

"""Tests for the packed and folder file readers against plain Python reference results."""

import gzip
from hashlib import md5, sha256
from pathlib import Path

import pytest
from pyspark.sql.functions import length, spark_partition_id

from rostervault.lineage import Load
from rostervault.model import FILE_MANIFEST, LOG_FILES
from rostervault.plans.landing.transcode import transcode_files
from rostervault.sources.files import FolderFiles, PackedFiles, access, folder, packed
from tests.datasets import LOADED_AT, BOM, EDGE_CASE_FILES, write_folder
from tests.support import to_multiset, make_df


def reference_decode(content: bytes) -> tuple[str, str]:
    for encoding in ("utf-8", "cp1251"):
        try:
            return encoding, content.decode(encoding).removeprefix(BOM)
        except UnicodeDecodeError:
            continue
    return "latin-1", content.decode("latin-1")


def read_folder_files(root: Path) -> dict[str, bytes]:
    paths = [path for path in root.rglob("*") if path.is_file()]
    return {str(path.relative_to(root)): path.read_bytes() for path in paths}


@pytest.fixture(params=["packed", "packed in many files", "folder"])
def files(request, spark, tmp_path, monkeypatch):
    """Return a reader for the edge-case files, with blocks and splits far smaller than a file."""
    monkeypatch.setattr(packed, "LINES_PER_BLOCK", 3)
    monkeypatch.setattr(packed, "LARGE_FILE_BYTES", 100)
    monkeypatch.setattr(folder, "SPLIT_BYTES", 46)
    if request.param == "folder":
        return FolderFiles(spark, write_folder(tmp_path / "in box", EDGE_CASE_FILES))
    monkeypatch.setattr(
        PackedFiles, "_is_read_in_parallel", lambda _: "many" in request.param
    )
    rows = [(key, LOADED_AT, content) for key, content in EDGE_CASE_FILES.items()]
    return PackedFiles(make_df(spark, rows, LOG_FILES.ddl))


def test_digests_match_raw_bytes(files):
    expected = [
        (
            key,
            len(data),
            sha256(data).hexdigest(),
            md5(data).hexdigest(),
            reference_decode(data)[0],
        )
        for key, data in EDGE_CASE_FILES.items()
    ]
    assert to_multiset(files.digests().drop("arrived_at")) == to_multiset(expected)
    assert files.digests().dtypes[1] == ("arrived_at", "timestamp_ntz")


@pytest.mark.parametrize("chunk_bytes", [1, 7])
def test_file_metadata_is_independent_of_chunk_boundaries(chunk_bytes):
    for data in EDGE_CASE_FILES.values():
        chunks = (
            data[start : start + chunk_bytes]
            for start in range(0, len(data), chunk_bytes)
        )
        assert access.compute_file_metadata(
            chunks, head_lines=2
        ) == access.compute_file_metadata([data], head_lines=2)


def test_lines_are_decoded_and_numbered(files):
    expected = []
    for key, content in EDGE_CASE_FILES.items():
        lines = reference_decode(content)[1].replace("\r\n", "\n").split("\n")
        expected += [
            (key, n, line, len(lines[0])) for n, line in enumerate(lines, 1) if line
        ]
    assert to_multiset(
        files.lines(length), "object_key", "line_no", "line", "header"
    ) == to_multiset(expected)


def test_describe_returns_size_encoding_and_first_lines(files):
    expected = []
    for key, content in EDGE_CASE_FILES.items():
        encoding, text = reference_decode(content)
        head = text.removesuffix("\n").split("\n")[:3] if text else []
        expected.append((key, len(content), encoding, head))
    assert to_multiset(files.describe(3)) == to_multiset(expected)


def test_reads_only_selected_files(spark, files):
    selected_keys = make_df(
        spark, [("plain.csv",), ("plain.csv",), ("lost.csv",)], "object_key string"
    )
    assert to_multiset(files.only(selected_keys).lines(), "object_key") == {
        ("plain.csv",): 3
    }


def test_unmatched_selection_returns_empty_results(spark, files):
    selected = files.only(make_df(spark, [("lost.csv",)], "object_key string"))
    assert (
        selected.lines().isEmpty()
        and selected.describe().isEmpty()
        and selected.digests().isEmpty()
    )


def test_folder_reader_never_opens_unselected_files(spark, tmp_path):
    # The gzip file is deliberately corrupt.
    source_files = {
        "a[1]*.csv": b"one\n",
        "a1.csv": b"two\n",
        "broken.gz": b"\x1f\x8b no gzip",
    }
    reader = FolderFiles(spark, write_folder(tmp_path / "{x}", source_files))
    selected = reader.only(make_df(spark, [("a[1]*.csv",)], "object_key string"))
    assert to_multiset(selected.lines()) == to_multiset([("a[1]*.csv", 1, "one")])


def test_large_file_is_read_in_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folder, "SPLIT_BYTES", 20_000)
    lines = [f"line {number}" if number % 7 else "" for number in range(1, 20_001)] + [
        "конец"
    ]
    reader = FolderFiles(
        spark, write_folder(tmp_path, {"a.csv": "\r\n".join(lines).encode("cp1251")})
    )
    assert len(to_multiset(reader.lines().select(spark_partition_id()))) > 1
    actual, (metadata,) = (
        to_multiset(reader.lines(), "line_no", "line"),
        reader.describe(2).collect(),
    )
    assert actual == to_multiset(
        (number, line) for number, line in enumerate(lines, 1) if line
    )
    assert (metadata.encoding, metadata["head"]) == ("cp1251", ["line 1\r", "line 2\r"])


def test_line_numbering_fails_if_file_changes(spark, tmp_path):
    lines = FolderFiles(
        spark, write_folder(tmp_path, {"big.csv": b"line\n" * 200})
    ).lines()
    write_folder(tmp_path, {"big.csv": b"line\n" * 199})
    with pytest.raises(Exception, match="big.csv changed"):
        lines.collect()


def test_decompression_requires_gzip_magic_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folder, "SPLIT_BYTES", 9)
    source_files = {
        "true.csv.gz": gzip.compress(b"one\ntwo\n"),
        "false.csv.gz": b"one\ntwo\n",
    }
    lines = FolderFiles(spark, write_folder(tmp_path, source_files)).lines()
    assert to_multiset(lines) == to_multiset(
        (key, *line) for key in source_files for line in [(1, "one"), (2, "two")]
    )


def test_multi_chunk_file_is_fully_transcoded(spark, warehouse, tmp_path):
    text = "x" + "вступил" * (access.CHUNK_BYTES // 3)
    source_files = {
        "old.csv": text.encode("cp1251"),
        "new.csv": f"{BOM}{text}".encode(),
    }
    reader = FolderFiles(spark, write_folder(tmp_path / "in", source_files))
    index = transcode_files(reader, str(tmp_path / "utf8"), warehouse, Load())
    assert read_folder_files(tmp_path / "utf8") == dict.fromkeys(
        source_files, text.encode()
    )
    assert to_multiset(index, "utf8_md5") == {(md5(text.encode()).hexdigest(),): 2}


def test_transcoding_preserves_content(files, warehouse, tmp_path):
    transcode_files(files, str(tmp_path / "utf8"), warehouse, Load())
    expected = {
        key: reference_decode(content)[1].encode()
        for key, content in EDGE_CASE_FILES.items()
    }
    assert read_folder_files(tmp_path / "utf8") == expected


def test_explicit_legacy_encoding_overrides_detection(spark, warehouse, tmp_path):
    source_files = {
        "old.csv": "invité".encode("latin-1"),
        "new.csv": "вступил".encode(),
    }
    reader = FolderFiles(spark, write_folder(tmp_path / "in", source_files))
    transcode_files(reader, str(tmp_path / "utf8"), warehouse, Load(), "latin-1")
    assert read_folder_files(tmp_path / "utf8") == {
        **source_files,
        "old.csv": "invité".encode(),
    }

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from rostervault.errors import ConcurrentWriteError, RowCountMismatchError
from rostervault.lineage import Load
from rostervault.model import GROUP_LOG, USER_HUB, Field, TableSpec
from rostervault.sources.tables import read_table
from rostervault.sources.writers import export_csv
from tests.support import SimulatedCrash, to_multiset, make_df

NOTES_SPEC = TableSpec(
    "notes", (Field("id", "bigint"), Field("text", "string")), key=("id",)
)
TIME_PARTITIONED_SPEC = TableSpec(
    "timed", (Field("at", "timestamp_ntz"),), sort_by="at", partition_by="day"
)


def notes(spark, *rows):
    return make_df(spark, rows, NOTES_SPEC.ddl)


def test_append_is_idempotent_per_load_and_matches_columns_by_name(spark, warehouse):
    table = warehouse.table(NOTES_SPEC)
    load_run = Load("daily/2024.07.01 10:00")
    assert table.read().dtypes == [("id", "bigint"), ("text", "string")]
    for _ in range(2):
        table.append(notes(spark, (1, "a")).select("text", "id"), load_run)
    table.append(notes(spark, (1, "a"), (2, None)), Load())
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (1, "a"), (2, None)])
    assert to_multiset(table.read_load(load_run)) == to_multiset([(1, "a")])
    assert table.read_before(load_run).isEmpty()


def test_failed_replace_preserves_existing_rows(spark, warehouse, stop_once):
    table = warehouse.table(NOTES_SPEC)
    table.append(notes(spark, (1, "old")), Load())
    failing_df = spark.range(9).withColumn(
        "text", when(col("id") == 8, raise_error("boom"))
    )
    with pytest.raises(Exception, match="boom"):
        table.replace(failing_df, Load())
    with pytest.raises(RowCountMismatchError):
        table.replace(notes(spark, (2, "new")), Load(), expected_rows=2)
    assert table.unused_folders() == []
    stop_once("notes")
    with pytest.raises(SimulatedCrash):
        table.replace(notes(spark, (2, "new")), Load("retried"))
    assert to_multiset(table.read()) == to_multiset([(1, "old")])

    table.replace(notes(spark, (2, "new")), Load("retried"))
    assert to_multiset(table.read()) == to_multiset([(2, "new")])
    assert [Path(folder).exists() for folder in table.unused_folders()] == [True, True]


def test_write_fails_after_concurrent_commit(spark, warehouse, monkeypatch):
    slow_writer = warehouse.table(NOTES_SPEC)
    fast_writer = warehouse.table(NOTES_SPEC)
    monkeypatch.setattr(
        slow_writer,
        "_write_files",
        lambda *_: fast_writer.append(notes(spark, (1,)), Load()),
    )
    with pytest.raises(ConcurrentWriteError):
        slow_writer.replace(notes(spark, (2,)), Load())
    assert to_multiset(slow_writer.read(), "id") == to_multiset([(1,)])


def test_adopt_does_not_copy_or_modify_source_files(spark, warehouse, example_data):
    source_path = Path(example_data, "group_log.parquet")
    original_bytes = source_path.read_bytes()
    source_df = read_table(spark, example_data, GROUP_LOG)
    table = warehouse.table(GROUP_LOG)
    table.adopt(example_data)
    assert not list(Path(warehouse.root).rglob("*.parquet"))
    table.append(source_df, Load())
    table.adopt(example_data)
    assert to_multiset(warehouse.read(GROUP_LOG)) == to_multiset(
        source_df
    ) + to_multiset(source_df)
    assert source_path.read_bytes() == original_bytes


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="notes"):
        warehouse.read(NOTES_SPEC)


def test_partitions_are_sorted_and_pruned(spark, warehouse):
    timestamps = [datetime(2024, 1, day, hour) for hour in (9, 3, 5) for day in (1, 2)]
    table = warehouse.table(TIME_PARTITIONED_SPEC)
    table.replace(
        make_df(
            spark, [(ts,) for ts in [*timestamps, None]], TIME_PARTITIONED_SPEC.ddl
        ),
        Load(),
    )
    (first_day_file,) = Path(warehouse.root).rglob("day=2024-01-01/*.parquet")
    assert [
        ts.hour for ts in pq.ParquetFile(first_day_file).read()["at"].to_pylist()
    ] == [3, 5, 9]
    # Corrupt the file to verify partition pruning: reading another day must never open it.
    first_day_file.write_bytes(b"not parquet")
    assert table.read_partitioned().filter(col("day") == date(2024, 1, 2)).count() == 3


def test_single_partition_load_is_written_by_all_tasks(spark, warehouse):
    table = warehouse.table(USER_HUB)
    load_run = Load()
    users_df = (
        spark.range(1_000, numPartitions=5)
        .select("id", "id")
        .toDF("hk_user_id", "user_id")
    )
    table.append(load_run.stamp(users_df), load_run)
    assert len(list(Path(warehouse.root).rglob("load_date=*/*.parquet"))) == 5
    assert to_multiset(table.read_with_load_names(), "load_name") == {
        (load_run.name,): 1_000
    }


def test_upsert_replaces_all_rows_per_key_and_compacts_batches(spark, warehouse):
    table = warehouse.table(replace(NOTES_SPEC, upserts=True))
    table.max_batches = 2
    table.upsert(notes(spark, (1, "a"), (1, "b"), (2, "c"), (None, "d")), Load())
    table.upsert(notes(spark, (1, "e"), (None, "f")), Load())
    assert to_multiset(table.read()) == to_multiset([(1, "e"), (2, "c"), (None, "f")])
    assert to_multiset(warehouse.read(table.spec)) == to_multiset(table.read())
    table.upsert(notes(spark, (1, "g"), (3, "h")), Load())
    assert to_multiset(table.read()) == to_multiset(
        [(1, "g"), (2, "c"), (3, "h"), (None, "f")]
    )
    assert len(table.unused_folders()) == 3


def test_export_overwrites_previous_output(spark, tmp_path):
    export_csv(notes(spark, (1, "old")), tmp_path)
    folder = export_csv(notes(spark, (2, None)), tmp_path)
    assert to_multiset(spark.read.text(folder)) == to_multiset([("2,",)])

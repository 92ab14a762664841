from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rostervault.operators import skew
from rostervault.session import map_concurrently, parallelism, scoped_settings
from rostervault.sources.scratch import held, scratch_scope, get_shared_folder, store

UNMANAGED_SETTING = "spark.sql.files.maxRecordsPerFile"


def test_intermediate_tables_are_written_to_shared_folder(spark):
    stored_table = store(spark.range(5), "numbers", total=F.sum("id"))
    assert (stored_table.count, stored_table.totals) == (5, {"total": 10})
    assert stored_table.folder.uri.startswith(get_shared_folder(spark).uri)
    with held(spark.range(5), "numbers") as temp_table:
        assert temp_table.folder.exists()
    assert not temp_table.folder.exists()


def test_starting_cluster_uses_shuffle_partitions_and_requires_checkpoint_dir():
    mock_context = SimpleNamespace(
        master="yarn", defaultParallelism=2, getCheckpointDir=lambda: None
    )
    mock_spark = SimpleNamespace(
        sparkContext=mock_context, conf={"spark.sql.shuffle.partitions": "4000"}
    )
    assert parallelism(mock_spark) == 4_000
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    outer_table = store(spark.range(5), "numbers")
    with scratch_scope():
        inner_table = store(outer_table.rows, "numbers")
    assert outer_table.folder.exists() and not inner_table.folder.exists()


def test_broadcast_size_check_accounts_for_string_length(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10_000)
    short_text_df, long_text_df = (
        spark.range(20).withColumn("text", lit("x" * n)) for n in (10, 1_000)
    )
    assert (
        store(short_text_df, "texts").is_small
        and not store(long_text_df, "texts").is_small
    )


def test_scoped_settings_do_not_override_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    with scoped_settings(spark, {configured_key: "3", UNMANAGED_SETTING: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(UNMANAGED_SETTING)) == (
            "8",
            "3",
        )
    assert spark.conf.get(UNMANAGED_SETTING, None) is None


def test_setting_persists_until_last_overlapping_scope_exits(spark):
    first_scope = scoped_settings(spark, {UNMANAGED_SETTING: "3"})
    first_scope.__enter__()
    with scoped_settings(spark, {UNMANAGED_SETTING: "3"}):
        first_scope.__exit__(None, None, None)
        assert spark.conf.get(UNMANAGED_SETTING) == "3"
    assert spark.conf.get(UNMANAGED_SETTING, None) is None


def test_concurrent_jobs_overlap_and_all_finish_before_error_is_raised(spark):
    barrier, finished = Barrier(3, timeout=30), []

    def invert(number: int) -> float:
        barrier.wait()
        finished.append(number)
        return 1 / number

    assert map_concurrently(spark, invert, [1, 2, 4]) == [1, 0.5, 0.25]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, invert, [0, 8, 16])
    assert sorted(finished) == [0, 1, 2, 4, 8, 16]

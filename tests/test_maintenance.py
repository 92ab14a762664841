"""Tests for rollback, rekeying, user erasure and loads into bucketed tables."""

from datetime import date
from hashlib import md5
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    input_file_name,
    lit,
    pmod,
    regexp_extract,
    xxhash64,
)

from rostervault.errors import ConstraintViolationError
from rostervault.lineage import Load
from rostervault.model import (
    ACTIVITY_LINK,
    AUTH_HISTORY,
    DIALOGS,
    ERASURE_REQUESTS,
    GROUP_LOG,
    LINK_KEY,
    LINKS_AND_SATELLITES,
    VAULT_TABLES,
)
from rostervault.operators import skew
from rostervault.operators.narrowing import prefilter_by_keys
from rostervault.plans.layout.queries import load_segmented_warehouse
from rostervault.plans.layout.segmented import BUCKET_KEYS, BucketedWarehouse
from rostervault.plans.layout.sql import SEGMENTED_PAIRS
from rostervault.plans.vault import queries, sql
from rostervault.plans.vault.erasure import erase
from rostervault.plans.vault.rekeying import rekey, make_quarantine_spec, with_full_keys
from rostervault.plans.vault.rollback import roll_back
from rostervault.sources.scratch import store
from rostervault.sources.tables import read_table
from rostervault.sources.warehouse import Warehouse
from tests.datasets import write_dataset
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    to_multiset,
    get_physical_plan,
    collect_stage_metrics,
)

FAULTY_DAY = date(2023, 4, 9)


def find_orphaned_history_keys(vault):
    return set(to_multiset(vault.read(AUTH_HISTORY), LINK_KEY)) - set(
        to_multiset(vault.read(ACTIVITY_LINK), LINK_KEY)
    )


def test_interrupted_rollback_creates_no_orphans(spark, messy_data, stop_once):
    vault = Warehouse.branch(spark, messy_data, LINKS_AND_SATELLITES)
    orphans_before = find_orphaned_history_keys(vault)
    for table in ("l_user_group_activity", "l_user_message"):
        stop_once(table)
        with pytest.raises(SimulatedCrash):
            roll_back(vault, FAULTY_DAY, Load("undo"))
        assert find_orphaned_history_keys(vault) <= orphans_before
    audit_df = roll_back(vault, FAULTY_DAY, Load("undo"))
    assert_matches_sql(audit_df, sql.build_rollback_sql(FAULTY_DAY), messy_data)
    assert not audit_df.filter("rows_retained > 0").isEmpty()
    assert roll_back(vault, FAULTY_DAY, Load()).filter("rows_removed > 0").isEmpty()


def test_rekey_migrates_or_quarantines_every_row(spark, messy_data, warehouse):
    source = Warehouse(spark, messy_data)
    audit_df = rekey(source, warehouse, Load())
    assert_matches_sql(audit_df, sql.NEW_KEYS, messy_data)
    assert len(to_multiset(audit_df, "status")) == 3
    for spec in VAULT_TABLES:
        unchanged_columns = [
            field.name for field in spec.fields if field in with_full_keys(spec).fields
        ]
        rekeyed_df = warehouse.read(with_full_keys(spec))
        quarantined_df = warehouse.read(make_quarantine_spec(spec))
        assert to_multiset(rekeyed_df, *unchanged_columns) + to_multiset(
            quarantined_df, *unchanged_columns
        ) == to_multiset(source.read(spec), *unchanged_columns)
        assert to_multiset(quarantined_df.drop("status")) <= to_multiset(
            source.read(spec)
        )


def generate_vault(spark, row_count):
    """Build a valid vault with `row_count` rows in each table."""
    vault = Warehouse.branch(spark)
    load_dt = expr("timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, id % 7)")
    column_exprs = {"user_id": col("id"), "group_id": col("id"), "load_dt": load_dt}
    for spec in VAULT_TABLES:
        column_exprs |= {
            name: xxhash64("id", lit(name)) for name in spec.columns if "hk_" in name
        }
        columns = [
            column_exprs.get(name, lit(None)).alias(name) for name in spec.columns
        ]
        vault.table(spec).replace(
            spark.range(row_count, numPartitions=1).select(columns), Load()
        )
    return vault


def test_rekey_limits_bytes_written_and_sorts_output_files(spark, warehouse):
    source = generate_vault(spark, 20_000)
    stages = collect_stage_metrics(
        spark, lambda: rekey(source, warehouse, Load()).count()
    )
    assert (
        0
        < sum(s.shuffleWriteBytes() + s.outputBytes() for s in stages)
        < 200 * 6 * 20_000
    )
    for path in Path(warehouse.root).rglob("*.parquet"):
        load_times = pq.ParquetFile(path).read()["load_dt"].to_pylist()
        assert load_times == sorted(load_times)


def test_rekey_limits_read_amplification(spark, messy_data, warehouse):
    source = Warehouse(spark, messy_data)
    row_count = sum(source.read(spec).count() for spec in VAULT_TABLES)
    stages = collect_stage_metrics(
        spark, lambda: rekey(source, warehouse, Load()).collect()
    )
    assert row_count < sum(stage.inputRecords() for stage in stages) < 4.5 * row_count


@pytest.mark.usefixtures("as_if_huge")
def test_rekey_reports_null_and_duplicate_keys(spark, tmp_path):
    # These rows deliberately violate the hub and link constraints.
    data_dir = write_dataset(
        tmp_path,
        h_users=[(1, 10), (1, 10), (2, 10), (None, 30)],
        h_groups=[(5, 50), (6, 50), (7, None)],
        l_user_group_activity=[
            (100, 2, 5),
            (101, 2, 5),
            (101, 2, 6),
            (102, None, 5),
            (None, 2, 5),
        ],
        s_auth_history=[(100,), (100,), (101,), (102,), (None,)],
        l_user_message=[(1, 900), (None, 901)],
    )
    user_hash, group_hash, null_id_hash = (
        md5(text).hexdigest() for text in (b"10", b"50", b"")
    )
    link_hash = md5(f"{user_hash}|{group_hash}".encode()).hexdigest()
    assert to_multiset(queries.rekey_vault(spark, data_dir)) == to_multiset(
        [
            ("h_users", 1, user_hash, "rekeyed", 4),
            ("h_users", 2, user_hash, "rekeyed", 1),
            ("h_users", None, None, "orphan", 1),
            ("h_groups", 5, group_hash, "rekeyed", 1),
            ("h_groups", 6, group_hash, "rekeyed", 1),
            ("h_groups", 7, null_id_hash, "rekeyed", 1),
            ("l_user_group_activity", 100, link_hash, "rekeyed", 1),
            ("l_user_group_activity", 101, link_hash, "rekeyed", 2),
            ("l_user_group_activity", 102, None, "orphan", 1),
            ("l_user_group_activity", None, link_hash, "rekeyed", 1),
            ("s_auth_history", 100, link_hash, "rekeyed", 2),
            ("s_auth_history", 101, None, "ambiguous", 1),
            ("s_auth_history", 102, None, "orphan", 1),
            ("s_auth_history", None, None, "orphan", 1),
            ("l_user_message", 1, user_hash, "rekeyed", 2),
            ("l_user_message", None, None, "orphan", 1),
        ]
    )


def test_rekey_writes_empty_tables_for_empty_vault(spark, empty_data, warehouse):
    assert rekey(Warehouse(spark, empty_data), warehouse, Load()).isEmpty()
    for spec in VAULT_TABLES:
        assert warehouse.read(with_full_keys(spec)).isEmpty()
        assert warehouse.read(make_quarantine_spec(spec)).isEmpty()


def test_rekey_raises_on_missing_parent_keys(spark, warehouse):
    load_run = Load("migration")
    link_spec = with_full_keys(ACTIVITY_LINK)
    warehouse.table(link_spec).replace(
        spark.createDataFrame([], link_spec.ddl), load_run
    )
    with pytest.raises(ConstraintViolationError, match="^5 keys"):
        rekey(generate_vault(spark, 5), warehouse, load_run)


@pytest.mark.parametrize("dataset", ["messy_data", "empty_data"])
def test_erasure_row_counts_match_sql(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    assert_matches_sql(queries.erase_users(spark, data_dir), sql.ERASED_ROWS, data_dir)


def test_resumed_erasure_removes_users_from_all_files(
    spark, messy_data, warehouse, stop_once
):
    source = Warehouse.branch(spark, messy_data, [GROUP_LOG, DIALOGS, *VAULT_TABLES])
    requests_df = read_table(spark, messy_data, ERASURE_REQUESTS)
    stop_once("s_auth_history")
    with pytest.raises(SimulatedCrash):
        erase(requests_df, source, warehouse, Load("erasure"))
    audit_df = erase(requests_df, source, warehouse, Load("erasure")).filter(
        "rows_before > 0"
    )
    assert_matches_sql(
        audit_df, f"FROM ({sql.ERASED_ROWS}) WHERE table_name <> 'rejects'", messy_data
    )

    erased_ids = {user_id for (user_id,) in to_multiset(requests_df, "user_id")}
    for path in Path(warehouse.root).rglob("*.parquet"):
        columns = pq.ParquetFile(path).read().to_pydict()
        assert erased_ids.isdisjoint(
            columns.get("user_id", []) + columns.get("user_id_from", [])
        )
    rerun_df = erase(requests_df, warehouse, Warehouse.branch(spark), Load())
    assert to_multiset(rerun_df, "rows_removed", "inviters_cleared") == {(0, 0): 8}


def test_bucketed_load_assigns_correct_buckets_and_populates_lineage(spark, messy_data):
    pairs_df = load_segmented_warehouse(spark, messy_data)
    assert_matches_sql(pairs_df, SEGMENTED_PAIRS, messy_data, ["load_dt"])
    ((load_time,),) = to_multiset(pairs_df, "load_dt")
    assert load_time is not None
    bucketed_warehouse = BucketedWarehouse(spark, "rostervault_segmented")
    bucket_id = regexp_extract(input_file_name(), r"_(\d{5})\.c\d+", 1).cast("int")
    for spec, keys in BUCKET_KEYS.items():
        expected = pmod(F.hash(*keys), lit(spark.sparkContext.defaultParallelism))
        assert set(
            to_multiset(bucketed_warehouse.read(spec).select(bucket_id == expected))
        ) == {(True,)}


def test_prefilter_uses_bloom_filter_when_batch_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10_000)
    filtered_df = prefilter_by_keys(
        spark.range(50_000), store(spark.range(1_000), "batch"), ["id"]
    )
    assert "Broadcast" in get_physical_plan(filtered_df)
    assert (
        to_multiset(spark.range(1_000)) <= to_multiset(filtered_df)
        and filtered_df.count() < 2_000
    )

from datetime import datetime

import pytest

from rostervault.lineage import Load
from rostervault.model import (
    ACTIVITY_LINK,
    AUTH_HISTORY,
    DIALOGS,
    FILE_MANIFEST,
    GROUP_LOG,
    REJECTS,
    VAULT_TABLES,
)
from rostervault.plans.membership.state import merge_current_membership
from rostervault.plans.quality import queries as quality
from rostervault.plans.reports.conversion import GroupActivity, oldest_group_conversion
from rostervault.plans.vault import loads, sql
from rostervault.plans.vault.backfill import backfill, get_backfill_progress
from rostervault.plans.vault.end_to_end import run_conversion_pipeline
from rostervault.plans.vault.increments import Hubs
from rostervault.plans.vault.repair import deduplicate_tables
from rostervault.sources.files import read_log_files
from rostervault.sources.tables import KeyedTable, read_table, read_tables
from rostervault.sources.warehouse import Warehouse
from tests.datasets import (
    compute_hash_key,
    make_link_row,
    make_example_tables,
    write_dataset,
)
from tests.support import SimulatedCrash, assert_matches_sql, to_multiset

EXAMPLE_LINKS = [
    make_link_row(1, 10),
    make_link_row(2, 10),
    make_link_row(3, 10),
    make_link_row(2, 20),
]


def set_up_vault_load(spark, data_dir):
    vault = Warehouse.branch(spark, data_dir, VAULT_TABLES)
    return read_table(spark, data_dir, GROUP_LOG), Hubs.read(spark, data_dir), vault


def test_load_link_inserts_known_membership_pairs_once(spark, example_data):
    log_df, hubs, vault = set_up_vault_load(spark, example_data)
    load_time = datetime(2024, 3, 10, 2, 30)
    loads.load_link(log_df.filter("user_id < 3"), hubs, vault, Load(time=load_time))
    for _ in range(2):
        loads.load_link(log_df, hubs, vault, Load(time=load_time))
    assert to_multiset(vault.read(ACTIVITY_LINK)) == to_multiset(
        (*row, load_time, "s3") for row in EXAMPLE_LINKS
    )


def test_loads_into_plain_parquet_folder_in_place(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, **make_example_tables(), l_user_group_activity=EXAMPLE_LINKS[:3]
    )
    log_df = read_table(spark, data_dir, GROUP_LOG)
    hubs = Hubs.read(spark, data_dir)
    loads.load_link(log_df, hubs, Warehouse(spark, data_dir), Load())
    link_df = read_table(spark, data_dir, ACTIVITY_LINK)
    assert to_multiset(link_df.drop("load_dt", "load_src")) == to_multiset(
        EXAMPLE_LINKS
    )


@pytest.mark.parametrize("idempotent, first, second", [(False, 7, 2), (True, 6, 0)])
def test_satellite_load_duplicates_rows_with_nulls_unless_idempotent(
    spark, example_data, idempotent, first, second
):
    log_df, hubs, vault = set_up_vault_load(spark, example_data)
    loads.load_link(log_df, hubs, vault, Load())
    for expected_count in (first, second):
        load_run = Load()
        loads.load_history(log_df, hubs, vault, load_run, idempotent)
        assert vault.table(AUTH_HISTORY).read_load(load_run).count() == expected_count


def test_conversion_report_matches_hand_computed_values(spark, example_data):
    log_df, hubs, vault = set_up_vault_load(spark, example_data)
    loads.rebuild(log_df, hubs, vault, Load())
    activity = GroupActivity.read(spark, vault.root)
    expected = [
        (compute_hash_key(20), 1, 2, 200.0),
        (compute_hash_key(10), 3, 1, 33.33),
        (compute_hash_key(30), 0, 0, 0.0),
    ]
    assert oldest_group_conversion(activity, 3).collect() == expected
    expected[1] = (compute_hash_key(10), 2, 1, 50.0)
    assert (
        oldest_group_conversion(activity, 3, vault.read(AUTH_HISTORY)).collect()
        == expected
    )


def test_initial_load_passes_integrity_checks_and_is_idempotent(
    spark, messy_data, warehouse
):
    log_df, dialogs_df = read_tables(spark, messy_data, GROUP_LOG, DIALOGS)
    for load_run in (Load("first"), Load("second")):
        loads.load_hubs(log_df, dialogs_df, warehouse, load_run)
        hubs = Hubs.read(spark, warehouse.root)
        loads.load_message_links(dialogs_df, hubs, warehouse, load_run)
        loads.load_link(log_df, hubs, warehouse, load_run)
        loads.load_history(log_df, hubs, warehouse, load_run, idempotent=True)
    for table in map(warehouse.table, VAULT_TABLES):
        assert not table.read_load(Load("first")).isEmpty()
        assert table.read_load(Load("second")).isEmpty()
    assert quality.check_link_primary_key(spark, warehouse.root).isEmpty()
    assert quality.check_vault_references(spark, warehouse.root).isEmpty()
    assert quality.check_hash_keys(spark, warehouse.root).isEmpty()


def test_incremental_load_resumes_after_crash_at_any_step(spark, messy_data, stop_once):
    log_df, hubs, vault = set_up_vault_load(spark, messy_data)
    for table_name in (
        "l_user_group_activity",
        "vault_load_accounts",
        "s_auth_history",
    ):
        stop_once(table_name)
        with pytest.raises(SimulatedCrash):
            loads.load_increment(log_df, hubs, vault, Load("weekly"))
    for _ in range(2):
        summary_df = loads.load_increment(log_df, hubs, vault, Load("weekly"))
        assert_matches_sql(summary_df, sql.INCREMENT_SUMMARY, messy_data)
    appended_counts = [
        vault.table(spec).read_appended().count()
        for spec in (ACTIVITY_LINK, AUTH_HISTORY)
    ]
    assert (
        list(summary_df.groupBy().sum("links_added", "history_added").first())
        == appended_counts
    )


def test_backfill_resumes_after_mid_batch_crash(
    spark, messy_data, warehouse, stop_once
):
    log_df = read_table(spark, messy_data, GROUP_LOG)
    hubs = Hubs.read(spark, messy_data)
    for table_name in ("s_auth_history", "l_user_group_activity"):
        stop_once(table_name)
        with pytest.raises(SimulatedCrash):
            backfill(log_df, hubs, warehouse)
    assert [backfill(log_df, hubs, warehouse, max_steps=1) for _ in range(3)] == [
        1,
        0,
        0,
    ]
    assert_matches_sql(
        get_backfill_progress(log_df, warehouse), sql.BACKFILL_BATCHES, messy_data
    )


def test_backfill_stores_same_inviters_regardless_of_resume_point(spark, tmp_path):
    add_events = [
        (1, 9, 1),
        (1, 2, 7),
        (2, None, 1),
        (2, 8, 1),
        (2, 3, 7),
        (3, None, 1),
        (3, 4, 7),
    ]
    group_log = [
        (10, user_id, inviter_id, "add", None, datetime(2023, month, 5))
        for user_id, inviter_id, month in add_events
    ]
    data_dir = write_dataset(
        tmp_path, **make_example_tables() | {"group_log": group_log}
    )
    for max_steps in range(4):
        group_log, hubs, vault = set_up_vault_load(spark, data_dir)
        backfill(group_log, hubs, vault, max_steps=max_steps)
        backfill(group_log, hubs, vault)
        assert to_multiset(vault.read(AUTH_HISTORY), "user_id_from") == to_multiset(
            [(9,), (8,), (None,)]
        )


def test_merge_is_idempotent_across_compaction(spark, example_data, monkeypatch):
    monkeypatch.setattr(KeyedTable, "max_batches", 2)
    log_df, hubs, vault = set_up_vault_load(spark, example_data)
    action_counts = [
        to_multiset(
            merge_current_membership(log_df, hubs, vault, Load()), "merge_action"
        )
        for _ in range(4)
    ]
    assert action_counts == [{("inserted",): 4}] + [{("unchanged",): 4}] * 3


def test_deduplication_preserves_distinct_rows_and_is_idempotent(spark, messy_data):
    vault = Warehouse.branch(spark, messy_data, [AUTH_HISTORY])
    history_df = vault.read(AUTH_HISTORY).drop("load_dt", "load_src")
    deduplicate_tables(vault, Load(), [AUTH_HISTORY])
    assert (
        to_multiset(vault.read(AUTH_HISTORY), *history_df.columns)
        == to_multiset(history_df.distinct())
        != to_multiset(history_df)
    )
    assert (
        deduplicate_tables(vault, Load(), [AUTH_HISTORY])
        .filter("rows_removed > 0")
        .isEmpty()
    )


def test_pipeline_resumes_after_crash_at_any_stage(
    spark, example_data, warehouse, stop_once
):
    vault = Warehouse.branch(spark, example_data, VAULT_TABLES)
    manifest_df = read_table(spark, example_data, FILE_MANIFEST)
    pipeline_args = (manifest_df, read_log_files(spark, example_data), warehouse, vault)
    for table_name in ("group_log", "s_auth_history", "report_group_conversion"):
        stop_once(table_name)
        with pytest.raises(SimulatedCrash):
            run_conversion_pipeline(*pipeline_args, Load("nightly"))
    report_df = run_conversion_pipeline(*pipeline_args, Load("nightly")).drop(
        "hk_group_id"
    )
    assert to_multiset(report_df) == to_multiset(
        [(1, 2, 200.0, 2), (3, 1, 33.33, 5), (0, 0, 0.0, 0), (0, 0, 0.0, 0)]
    )
    assert warehouse.read(REJECTS).count() == 2

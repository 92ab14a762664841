"""Tests for the physical plan properties that determine how jobs scale."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import length

from rostervault.model import (
    ACTIVITY_LINK,
    AUTH_HISTORY,
    DIALOGS,
    FILE_MANIFEST,
    GROUP_LOG,
)
from rostervault.plans.membership import queries as membership
from rostervault.plans.membership import sequences
from rostervault.plans.quality import queries as quality
from rostervault.plans.reports import queries as reports
from rostervault.plans.staging import queries as staging
from rostervault.plans.vault import increments
from rostervault.session import scoped_settings
from rostervault.sources.files import FolderFiles, read_log_files
from rostervault.sources.tables import read_tables
from tests.datasets import EXAMPLE_CSV, write_folder
from tests.support import to_multiset, make_df, get_physical_plan


def new_links(spark, data_dir):
    log_df, link_df = read_tables(spark, data_dir, GROUP_LOG, ACTIVITY_LINK)
    return increments.new_links(log_df, increments.Hubs.read(spark, data_dir), link_df)


def new_history(spark, data_dir):
    log_df, *existing_dfs = read_tables(
        spark, data_dir, GROUP_LOG, ACTIVITY_LINK, AUTH_HISTORY
    )
    return increments.new_history(
        log_df, increments.Hubs.read(spark, data_dir), *existing_dfs
    )


@pytest.fixture
def plan_of(spark, small_data):
    """Yield a function that returns a query's physical plan with auto-broadcast disabled."""
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda query: get_physical_plan(query(spark, small_data))


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        staging.read_csv_by_header,
        staging.clean_raw_log,
        quality.account_for_staged_rows,
        quality.check_vault_references,
        reports.top_groups_by_writers,
        reports.conversion_all_groups,
        reports.top_inviters_per_group,
        membership.membership_intervals,
        membership.messages_by_membership_state,
    ],
)
def test_plan_avoids_unscalable_operators(plan_of, query):
    plan = plan_of(query)
    for forbidden in ("Broadcast", "CartesianProduct", "SinglePartition", "EvalPython"):
        assert forbidden not in plan


@pytest.mark.parametrize("users", [300, 900])
def test_timeline_partition_count_scales_with_row_count(spark, monkeypatch, users):
    monkeypatch.setattr(
        "rostervault.operators.timeline.ROWS_PER_TASK", 30, raising=False
    )
    noon = datetime(2024, 1, 1, 12)
    log_df = make_df(
        spark, [(1, user, None, "add", noon) for user in range(users)], GROUP_LOG.ddl
    )
    dialogs_df = make_df(
        spark, [(n, 2 * n, 1, noon) for n in range(users)], DIALOGS.ddl
    )
    state_counts_df = sequences.count_messages_by_state(log_df, dialogs_df)
    for result_df, row_count in (
        (state_counts_df, 2 * users),
        (sequences.build_membership_periods(log_df), users),
    ):
        partitioning_pattern = r"hashpartitioning\(group_id#\w+, user_id#\w+, (\d+)\)"
        (num_partitions,) = re.findall(
            partitioning_pattern, get_physical_plan(result_df)
        )
        assert row_count / int(num_partitions) <= 30
    assert to_multiset(state_counts_df) == to_multiset(
        [(1, users // 2, 0, users // 2, 0)]
    )


def test_group_conversion_prunes_inputs_before_shuffle(plan_of):
    plan = plan_of(reports.group_conversion)
    assert "TakeOrderedAndProject" in operators(plan)
    assert (
        len(re.findall(r"BroadcastHashJoin\n(?:.+\n){2}Join type: LeftSemi", plan)) == 2
    )
    assert "load_dt" not in plan


def test_event_filter_is_pushed_down_to_scan(plan_of):
    def build_staged_links(spark, data_dir):
        (log_df,) = read_tables(spark, data_dir, GROUP_LOG)
        return increments.staged_links(log_df, increments.Hubs.read(spark, data_dir))

    assert re.search(
        r"PushedFilters: .*In\(event, \[add,create\]\)", plan_of(build_staged_links)
    )


@pytest.mark.parametrize(("load", "shuffles"), [(new_links, 2), (new_history, 3)])
def test_vault_load_prefilters_target_before_shuffle(plan_of, load, shuffles):
    plan = plan_of(load)
    assert operators(plan).count("Exchange") == shuffles
    assert re.search(r"BroadcastHashJoin LeftSemi .*\n.*Filter .*\n.*Scan", plan)


@pytest.mark.parametrize("load", [new_links, new_history])
def test_large_vault_load_avoids_unscalable_operators(
    spark, small_data, as_if_huge, load
):
    plan = get_physical_plan(load(spark, small_data))
    for forbidden in ("Broadcast", "CartesianProduct", "SinglePartition", "EvalPython"):
        assert forbidden not in plan


def test_manifest_files_are_copied_without_shuffle(plan_of, tmp_path):
    def copy_manifest_files(spark, data_dir):
        (manifest_df,) = read_tables(spark, data_dir, FILE_MANIFEST)
        targets_df = manifest_df.withColumnRenamed("filename", "path")
        return read_log_files(spark, data_dir).copy_to(str(tmp_path), targets_df)

    assert "Exchange" not in operators(plan_of(copy_manifest_files))


def test_top_inviters_applies_window_group_limit_before_shuffle(plan_of):
    assert (
        operators(plan_of(reports.top_inviters_per_group)).count("WindowGroupLimit")
        == 2
    )


def test_membership_intervals_use_one_shuffle(plan_of):
    assert operators(plan_of(membership.membership_intervals)).count("Exchange") == 1


def test_reject_reason_filter_does_not_duplicate_parsing(plan_of):
    plan = plan_of(staging.sample_rejects)
    assert plan.count("regexp_extract_all(concat(line") == 1
    assert (
        plan.count("regexp_extract_all") == 2
    ), "once for a file's blocks, once for the fields"


def test_sample_rejects_can_stop_reading_early(plan_of):
    assert "Exchange" not in operators(plan_of(staging.sample_rejects))


def test_packed_file_is_only_split_into_blocks_before_shuffle(plan_of):
    plan = plan_of(lambda spark, data_dir: read_log_files(spark, data_dir).lines())
    before_shuffle, after_shuffle = re.split(r"\(\d+\) Exchange", plan)
    assert before_shuffle.count("regexp_extract_all") == 1
    assert "translate" not in before_shuffle and "translate" in after_shuffle


def test_folder_lines_are_numbered_without_shuffle(plan_of, tmp_path):
    folder = write_folder(tmp_path, {"log.csv": EXAMPLE_CSV.encode()})
    plan = plan_of(lambda spark, _: FolderFiles(spark, folder).lines(length))
    downstream_operators = operators(plan)[operators(plan).index("MapInArrow") :]
    assert not {"Exchange", "BroadcastExchange"} & set(downstream_operators)

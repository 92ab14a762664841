"""Tests for the delivery audits: edge-case results and shuffle volume."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, timestamp_add, xxhash64

from rostervault.model import (
    ACTIVITY_LINK,
    AUTH_HISTORY,
    GROUP_HUB,
    GROUP_LOG,
    LINK_KEY,
    USER_HUB,
)
from rostervault.operators import skew
from rostervault.plans.quality import audits, queries, sql
from rostervault.plans.vault.increments import Hubs
from tests.datasets import write_dataset
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_df,
    collect_stage_metrics,
)

NOON = datetime(2024, 1, 1, 12)
NIGHT = datetime(2024, 1, 1, 23)
FIRST = datetime(2024, 1, 8)
SECOND = datetime(2024, 1, 15)


def generate_table(spark, spec, num_rows):
    """Generate the first ``num_rows`` rows of a table, for 10,000 users in one group each."""
    user_id = col("id") % 10_000
    ids = {"user_id": user_id, "group_id": user_id % 100}
    event_time = timestamp_add(
        "minute", col("id"), lit("2024-01-01").cast("timestamp_ntz")
    )
    values = {
        **ids,
        **{f"hk_{name}": xxhash64(value) for name, value in ids.items()},
        LINK_KEY: xxhash64(*ids.values()),
        "event": lit("add"),
        "datetime": event_time,
        "event_dt": event_time,
        "load_dt": lit("2024-03-01"),
    }
    columns = [
        values.get(f.name, lit(None)).cast(f.type).alias(f.name) for f in spec.fields
    ]
    return spark.range(num_rows, numPartitions=2).select(columns)


@pytest.mark.usefixtures("as_if_huge")
def test_staged_row_outcomes_stay_within_shuffle_budget(spark):
    log = generate_table(spark, GROUP_LOG, 40_000)
    link = generate_table(spark, ACTIVITY_LINK, 8_000)
    hubs = Hubs(
        generate_table(spark, USER_HUB, 9_000), generate_table(spark, GROUP_HUB, 100)
    )
    outcomes = audits.staged_row_outcomes(
        log, hubs, link, generate_table(spark, AUTH_HISTORY, 15_000)
    )
    stages = collect_stage_metrics(spark, outcomes.collect)
    assert {
        row.outcome: (row.row_count, row.pair_count) for row in outcomes.collect()
    } == {
        "unknown_user": (4_000, 1_000),
        "no_link": (4_000, 1_000),
        "already_stored": (13_000, 8_000),
        "new": (19_000, 8_000),
    }
    assert 0 < sum(stage.shuffleWriteBytes() for stage in stages) < 125 * 40_000


def test_staged_rows_are_counted_once_with_null_and_duplicate_keys(spark, tmp_path):
    # Synthetic rows. User 1 has two hub keys and therefore two link keys in group 10, users 2
    # and 4 share a link key, and user 3 has a null link key.
    events = [(10, 1, "add", NOON), (10, 1, "add", NOON), (10, 1, "leave", NIGHT)]
    events += [(10, 1, "add", NIGHT), (10, 1, None, None), (10, 2, "add", NOON)]
    events += [(10, 2, None, NOON), (10, 2, "add", None), (10, 4, "add", NOON)]
    events += [(10, 3, "add", NOON), (20, 1, "add", NOON), (20, 1, "leave", NIGHT)]
    events += [(10, 5, "add", NOON), (10, None, "add", NOON), (None, 1, "add", NOON)]
    log = [(group, user, None, *event, FIRST) for group, user, *event in events]
    links = [(7, 101, 110), (7, 101, 110), (8, 201, 110), (9, 102, 110), (9, 104, 110)]
    history = [(key, None, "add", NOON) for key in (7, 8, 8, 9, None)]
    history += [(7, None, "leave", NIGHT)] * 2 + [
        (9, None, None, NOON),
        (9, None, "add", None),
    ]
    data_dir = write_dataset(
        tmp_path,
        group_log=[
            *log,
            (10, 1, None, "add", NOON, SECOND),
            (30, 9, None, "add", NOON, None),
        ],
        h_users=[
            (101, 1),
            (201, 1),
            (102, 2),
            (102, 2),
            (103, 3),
            (104, 4),
            (None, 5),
            (106,),
        ],
        h_groups=[(110, 10), (120, 20), (220, 20)],
        l_user_group_activity=[
            *links,
            (None, 102, 110),
            (None, 103, 110),
            (7, 106, 110),
        ],
        s_auth_history=history,
    )
    assert to_multiset(queries.account_for_staged_rows(spark, data_dir)) == to_multiset(
        [
            (FIRST, "already_stored", 4, 3),
            (FIRST, "new", 5, 2),
            (FIRST, "no_link", 3, 2),
            (FIRST, "unknown_user", 2, 1),
            (FIRST, "unknown_group", 1, 0),
            (SECOND, "already_stored", 1, 1),
            (None, "unknown_group", 1, 1),
        ]
    )


def test_empty_log_has_no_staged_row_outcomes(spark, empty_data):
    assert queries.account_for_staged_rows(spark, empty_data).isEmpty()


def count_shuffled_rows(spark, df):
    return sum(
        stage.shuffleWriteRecords()
        for stage in collect_stage_metrics(spark, df.collect)
    )


def test_late_arrival_profile_shuffles_log_once(spark):
    profile = audits.profile_late_arrivals(generate_table(spark, GROUP_LOG, 20_000))
    assert 20_000 <= count_shuffled_rows(spark, profile) < 21_000


def test_hot_key_duplicates_are_aggregated_before_shuffle(spark):
    log = generate_table(spark, GROUP_LOG, 1_000)
    duplicates = (
        spark.range(100_000).crossJoin(generate_table(spark, GROUP_LOG, 1)).drop("id")
    )
    profile = audits.profile_late_arrivals(log.union(duplicates))
    assert 1_000 <= count_shuffled_rows(spark, profile) < 2_500
    assert to_multiset(profile, "row_count", "resent_rows") == to_multiset(
        [(101_000, 0)]
    )


@pytest.mark.usefixtures("as_if_huge")
def test_late_arrival_profile_matches_sql_with_skewed_keys(spark, messy_data):
    profile = queries.late_arrival_profile(spark, messy_data)
    assert_matches_sql(profile, sql.LATE_ARRIVALS, messy_data)


@pytest.mark.parametrize("hot_key_rows", [2, skew.HOT_KEY_ROWS])
def test_resent_row_count_is_null_safe_and_includes_duplicates(
    spark, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    # Synthetic rows, some with nulls in columns that the log requires.
    null_row = (None,) * 5
    add_row = (1, 2, None, "add", NOON)
    rows = [
        (*row, load_dt)
        for row in (null_row, add_row)
        for load_dt in (FIRST, FIRST, SECOND, SECOND)
    ]
    rows += [
        (*add_row, None),
        (1, 2, None, "ADD", NOON, SECOND),
        (1, 2, 3, "add", NOON, SECOND),
    ]
    rows += [(4, 5, None, "", SECOND, FIRST)]
    assert to_multiset(
        audits.profile_late_arrivals(make_df(spark, rows, GROUP_LOG.ddl))
    ) == to_multiset(
        [
            (FIRST, 5, 2, 0, 7, 2, 0),
            (SECOND, 6, 2, 4, 14, 1, 4),
            (None, 1, 0, 0, None, 1, 0),
        ]
    )


def test_empty_log_has_empty_late_arrival_profile(spark, empty_data):
    assert queries.late_arrival_profile(spark, empty_data).isEmpty()

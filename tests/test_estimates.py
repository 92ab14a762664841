"""Tests that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from math import ceil

import pytest
from pyspark.sql.functions import col, when

from rostervault.model import GROUP_LOG
from rostervault.operators.bloom import build_filter, probe_filter
from rostervault.plans.estimates import queries, sql
from rostervault.plans.estimates.distinct_counts import (
    profile_from_summaries,
    summarize_months,
)
from rostervault.plans.estimates.distributions import find_heavy_hitter_groups
from rostervault.plans.reports.sql import ALL_GROUP_CONVERSION
from rostervault.sources.tables import read_table
from tests.support import to_multiset, fetch_sql_rows


@pytest.fixture(params=["messy_data", "large_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def pair_with_exact_values(estimates, exact_sql, data_dir):
    """Return (estimated, exact) values per key, joining both results on their first column."""
    exact = {key: values for key, *values in fetch_sql_rows(exact_sql, data_dir)}
    rows = estimates.collect()
    assert sorted(row[0] for row in rows) == sorted(exact)
    return [(values, exact[key]) for key, *values in rows]


def fraction_within_tolerance(pairs, column, rel_tol, abs_tol):
    is_close = [
        abs(a[column] - b[column]) <= max(rel_tol * b[column], abs_tol)
        for a, b in pairs
    ]
    return sum(is_close) / len(is_close) if is_close else 1


def test_monthly_profile(spark, data):
    pairs = pair_with_exact_values(
        queries.approx_log_profile(spark, data), sql.EXACT_MONTHLY_PROFILE, data
    )
    assert fraction_within_tolerance(pairs, 0, 0, 0) == 1
    assert all(
        fraction_within_tolerance(pairs, column, 0.05, 2) == 1 for column in (1, 2, 3)
    )


def test_merged_sketches_are_unaffected_by_partitioning_and_duplicates(
    spark, large_data
):
    log = read_table(spark, large_data, GROUP_LOG)
    before_cutoff = col("load_dt") < "2023-09-15"
    summaries = summarize_months(log.filter(before_cutoff)).union(
        summarize_months(log.repartition(5))
    )
    expected = profile_from_summaries(summarize_months(log)).drop("total_events")
    assert to_multiset(
        profile_from_summaries(summaries).drop("total_events")
    ) == to_multiset(expected)


def test_group_conversion(spark, data):
    pairs = pair_with_exact_values(
        queries.approx_group_conversion(spark, data), ALL_GROUP_CONVERSION, data
    )
    for column in (0, 1):
        assert fraction_within_tolerance(pairs, column, 0.15, 3) == 1
        assert fraction_within_tolerance(pairs, column, 0.05, 2) >= 0.95
        assert all(
            (estimate[column] == 0) == (exact[column] == 0) for estimate, exact in pairs
        )


def test_rolling_active_users(spark, data):
    pairs = pair_with_exact_values(
        queries.approx_rolling_active_users(spark, data), sql.EXACT_ACTIVE_USERS, data
    )
    assert all(
        fraction_within_tolerance(pairs, column, 0.05, 2) == 1 for column in range(3)
    )


def test_tenure_quantiles(spark, data):
    pairs = pair_with_exact_values(
        queries.approx_stay_quantiles(spark, data), sql.TENURES_BY_MONTH, data
    )
    for (count, *quantiles), (tenures,) in pairs:
        assert count == len(tenures) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert bisect_left(tenures, value) / count <= probability + 0.005
            assert bisect_right(tenures, value) / count >= probability - 0.005


def assert_heavy_hitters(result, exact_counts):
    total = sum(exact_counts.values())
    heavy_hitters = {row.group_id: row for row in result.collect()}
    assert {
        group for group, count in exact_counts.items() if count >= 0.005 * total
    } <= set(heavy_hitters)
    for group, row in heavy_hitters.items():
        assert exact_counts[group] >= 0.004 * total and row.total_rows == total
        assert abs(row.approx_rows - exact_counts[group]) <= ceil(0.001 * total)


def test_heavy_hitter_groups(spark, data):
    exact_counts = dict(fetch_sql_rows(sql.ROWS_PER_GROUP, data))
    assert_heavy_hitters(queries.approx_busiest_groups(spark, data), exact_counts)


def test_heavy_hitter_groups_when_cardinality_far_exceeds_counters(spark):
    row_id = col("id")
    group_id = when(row_id % 200 == 0, -1).when(row_id % 260 == 1, -2).otherwise(row_id)
    log = spark.range(200_000, numPartitions=7).select(group_id.alias("group_id"))
    assert_heavy_hitters(
        find_heavy_hitter_groups(log), dict(log.groupBy("group_id").count().collect())
    )


def test_pair_bloom_filter_has_no_false_negatives(spark, data):
    is_stored = {
        row[:2]: row[2] for row in fetch_sql_rows(sql.STAGED_PAIRS_STORED, data)
    }
    rows = queries.approx_new_pair_screen(spark, data).collect()
    assert len(rows) == len(is_stored)
    assert all(row.maybe_stored for row in rows if is_stored[row[:2]])
    false_positive_flags = [row.maybe_stored for row in rows if not is_stored[row[:2]]]
    assert sum(false_positive_flags) <= max(5, 0.02 * len(false_positive_flags))


def test_bloom_filter_is_compact_and_works_without_broadcast(spark, as_if_huge):
    blocks = build_filter(spark.range(50_000), ["id"])
    assert blocks.count() * 64 < 2 * 50_000
    positives = probe_filter(spark.range(100_000), blocks, ["id"], "maybe").filter(
        "maybe"
    )
    assert positives.filter("id < 50000").count() == 50_000 > positives.count() - 500

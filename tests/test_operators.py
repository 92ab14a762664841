"""Tests that skew-aware operators match the naive result on every code path."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    spark_partition_id,
    when,
)

from rostervault.operators import skew
from rostervault.operators.increments import anti_join, distinct_anti_join
from rostervault.operators.quantiles import exact_median
from rostervault.operators.ranking import with_global_rank
from rostervault.operators.sessions import with_bursts
from rostervault.operators.timeline import Timeline, first_at_or_after
from rostervault.operators.totals import with_group_totals
from rostervault.session import scoped_settings
from tests.support import to_multiset, make_df, get_physical_plan

START = datetime(2024, 1, 1)
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_detects_hot_key_with_one_third_of_rows(spark):
    uniform_df = spark.range(300_000)
    assert skew.detect_hot_keys(uniform_df, ["id"]) is None
    skewed_df = uniform_df.select(
        when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("id")
    )
    assert (
        100_000
        <= skewed_df.filter(skew.detect_hot_keys(skewed_df, ["id"])).count()
        < 101_000
    )


def test_salted_lookup_distributes_hot_key_across_partitions(spark, as_if_huge):
    facts_df = spark.range(9_000).select(
        least(col("id") % 9, lit(1)).alias("key"), "id"
    )
    with scoped_settings(spark, NO_COALESCE_SETTINGS):
        joined_df = skew.salted_lookup(spark.range(3).toDF("key"), facts_df, ["key"])
        assert largest_partition_share(joined_df) < 0.25
    assert to_multiset(joined_df) == to_multiset(facts_df)


def test_aqe_skew_join_applies_only_to_prepared_aggregate(spark, as_if_huge):
    facts_df = spark.range(60_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    counts_df = (
        spark.range(90_000).selectExpr("id % 60000 AS key").groupBy("key").count()
    )
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    joined_dfs = [
        facts_df.join(right_df, "key")
        for right_df in (counts_df, skew.prepare_for_skew_join(counts_df, "key"))
    ]
    with scoped_settings(spark, skew_join_settings):
        assert to_multiset(joined_dfs[0]) == to_multiset(joined_dfs[1])
    assert [
        "skew=true" in get_physical_plan(joined_df) for joined_df in joined_dfs
    ] == [False, True]


@pytest.mark.parametrize("row_count", [None, 500])
def test_group_totals(spark, row_count):
    rows = [(min(i % 5, 2), i) for i in range(500)]
    sizes = Counter(key for key, _ in rows)
    aggregations = {"size": count("*"), "least": F.min("id")}
    input_df = make_df(spark, rows, "key bigint, id bigint")
    result_df = with_group_totals(input_df, ["key"], row_count, **aggregations)
    assert to_multiset(result_df) == to_multiset(
        (key, i, sizes[key], key) for key, i in rows
    )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts_df = make_df(
        spark, [("hot", 2_000_001), ("rare", 1), (None, 2)], "v string, copies bigint"
    )
    repeated_df = skew.repeat_rows(counts_df)
    assert largest_partition_share(repeated_df) < 0.4
    assert to_multiset(skew.count_copies(repeated_df)) == to_multiset(counts_df)


@pytest.mark.parametrize("hot", [None, "key = 0", "true"])
def test_timeline_results_match_with_and_without_time_slicing(spark, hot):
    rng, rows, expected = random.Random(5), [], []
    for key, size in enumerate([300, 20, 1]):
        times = sorted(
            START + timedelta(minutes=30 * rng.randrange(60)) for _ in range(size)
        )
        values = [rng.choice([None] * 12 + [1, 2]) for _ in times]
        forward_filled = list(accumulate(values, lambda last, value: value or last))
        running_sums = accumulate(value or 0 for value in values)
        key_rows = [
            (key, time, tiebreaker, value)
            for tiebreaker, (time, value) in enumerate(zip(times, values))
        ]
        rows += key_rows
        expected += [
            (*row, *window_values)
            for row, *window_values in zip(
                key_rows, [None, *forward_filled], forward_filled, running_sums
            )
        ]

    def add_window_columns(df, timeline):
        df = timeline.previous(df, "previous", col("value"))
        df = timeline.carry_forward(df, "known", col("value"))
        return timeline.running_sum(df, "sum", coalesce("value", lit(0)))

    rng.shuffle(rows)
    events_df = make_df(
        spark, rows, "key bigint, time timestamp_ntz, tie bigint, value bigint"
    )
    result_df = Timeline(["key"], "time", ["tie"]).run(
        events_df, hot and expr(hot), add_window_columns
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_first_at_or_after_includes_equal_timestamp(spark, as_if_huge):
    hours = [START + timedelta(hours=hour) for hour in range(40)]
    anchors = [(1, hours[9]), (2, hours[9]), (3, hours[9])]
    events = [(1, hour) for hour in hours * 2] + [
        (2, hours[8]),
        (2, None),
        (None, hours[10]),
    ]
    result_df = first_at_or_after(
        make_df(spark, anchors, "key bigint, since timestamp_ntz"),
        make_df(spark, events, "key bigint, at timestamp_ntz"),
        ["key"],
        "since",
        "at",
    )
    assert to_multiset(result_df, "key", "at") == to_multiset(
        [(1, hours[9]), (2, None), (3, None)]
    )


def test_median_is_exact(spark):
    rng = random.Random(2)
    values_by_key = defaultdict(list)
    for key in range(60):
        values_by_key[key] = [
            rng.randrange(-30, rng.choice([-28, 0, 90])) for _ in range(key + 1)
        ]
    rows = [
        (key, value)
        for key, values in values_by_key.items()
        for value in [*values, None]
    ] + [(99, None)]
    result_df = exact_median(
        make_df(spark, rows, "key bigint, value bigint"), ["key"], "value", 10
    )
    assert dict(result_df.collect()) == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }


def test_global_rank_is_consecutive_across_partitions(spark):
    with scoped_settings(spark, NO_COALESCE_SETTINGS):
        ranked_df = with_global_rank(spark.range(1_000), [desc("id")], "rank")
    assert len(ranked_df.inputFiles()) > 1
    assert dict(ranked_df.collect()) == {i: 1_000 - i for i in range(1_000)}


def test_gap_equal_to_threshold_does_not_split_burst(spark):
    times = [START + timedelta(seconds=s) for s in (0, 0, 600, 1200.000001, 1201, 5000)]
    events_df = make_df(
        spark, [(1, time) for time in [*times, None]], "key bigint, at timestamp_ntz"
    )
    expected = [(times[0], 3)] * 3 + [(times[3], 2)] * 2 + [(times[5], 1)]
    assert to_multiset(
        with_bursts(events_df, "key", "at", 600), "burst_start", "burst_rows"
    ) == to_multiset(expected)


def test_only_distinct_anti_join_is_null_safe(spark):
    ddl = "key bigint, note string"
    incoming_df = make_df(
        spark, [(1, "x"), (None, "x"), (2, "b"), (2, "a"), (2, None)], ddl
    )
    existing_df = make_df(spark, [(1, "y"), (None, "y")], ddl)
    assert to_multiset(anti_join(incoming_df, existing_df, ["key"]), "key") == {
        (None,): 1,
        (2,): 3,
    }
    assert to_multiset(
        distinct_anti_join(incoming_df, existing_df, ["key"])
    ) == to_multiset([(2, "a")])

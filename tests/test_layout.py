from datetime import date

import pyarrow.parquet as pq
from pyspark.sql.functions import col, to_date

from rostervault.lineage import Load
from rostervault.model import ACTIVITY_LINK, AUTH_HISTORY, GROUP_LOG, LINK_KEY
from rostervault.plans.layout import sql
from rostervault.plans.layout.clustering import cluster_vault, history_totals
from rostervault.plans.layout.partitions import compact_by_age, describe_buckets
from rostervault.plans.layout.queries import (
    create_warehouse_tables,
    write_vault_clustered,
)
from rostervault.session import scoped_settings
from rostervault.sources.tables import read_table, read_tables
from tests.support import assert_matches_sql, to_multiset, get_physical_plan


def test_create_warehouse_tables_is_idempotent_and_sets_comments(spark, example_data):
    first = to_multiset(create_warehouse_tables(spark, example_data))
    second = create_warehouse_tables(spark, example_data).collect()
    assert to_multiset(second) == first and len(second) == 18
    assert all(row.table_comment and row.column_comment for row in second)
    assert spark.sql("SELECT count(*) FROM rostervault_staging.group_log").first() == (
        10,
    )


def test_compaction_preserves_existing_rows_and_later_appends(
    spark, messy_data, warehouse
):
    log = read_table(spark, messy_data, GROUP_LOG)
    table = warehouse.table(GROUP_LOG)
    table.append(log, Load())
    compact_by_age(table, Load())
    buckets = to_multiset(describe_buckets(table))
    assert {tier for _, tier, *_ in buckets} == {"day", "month", "year", "undated"}
    compact_by_age(table, Load())
    assert to_multiset(describe_buckets(table)) == buckets

    table.append(log, Load())
    assert to_multiset(table.read()) == to_multiset(log) + to_multiset(log)
    compacted_date = date(2023, 4, 2)
    stored = table.read_partitioned().filter(col("event_date") == compacted_date)
    assert (
        stored.count()
        == 2 * log.filter(to_date("datetime") == compacted_date).count()
        > 0
    )


def test_clustered_tables_are_co_bucketed_and_join_without_shuffle(
    spark, messy_data, tmp_path
):
    input_tables = read_tables(spark, messy_data, ACTIVITY_LINK, AUTH_HISTORY)
    link, history = cluster_vault(*input_tables, "segmented", str(tmp_path), 4)
    bucket_by_key = {}
    for path in tmp_path.rglob("*.parquet"):
        table, bucket = pq.ParquetFile(path).read(), path.name.rpartition("_")[2][:5]
        assert all(
            bucket_by_key.setdefault(k, bucket) == bucket
            for k in table[LINK_KEY].to_pylist()
        )
        load_times = table["load_dt"].drop_null().to_pylist()
        assert load_times == sorted(load_times)
    assert len(set(bucket_by_key.values())) == 4
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in get_physical_plan(history_totals(link, history))


def test_skewed_buckets_fall_back_to_non_bucketed_scan(spark, messy_data, as_if_huge):
    totals = write_vault_clustered(spark, messy_data)
    assert "Exchange" in get_physical_plan(totals)
    assert_matches_sql(totals, sql.HISTORY_TOTALS, messy_data)

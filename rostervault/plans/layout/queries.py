"""Catalog and layout jobs that run on copies of the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rostervault.lineage import Load
from rostervault.model import (
    ACTIVITY_LINK,
    AUTH_HISTORY,
    GROUP_LOG,
    LOG_FIELDS,
    RAW_GROUP_LOG,
    TRACED_GROUP_LOG,
)
from rostervault.operators.frames import union_by_name
from rostervault.operators.parsing import parse_fields, split_rejects
from rostervault.plans.layout import clustering, partitions
from rostervault.plans.layout.definitions import LAYERS, recreate_in_catalog
from rostervault.plans.layout.segmented import BucketedWarehouse
from rostervault.plans.vault.increments import Hubs
from rostervault.session import map_concurrently
from rostervault.sources.scratch import create_scratch_folder
from rostervault.sources.tables import Table, read_table, read_tables
from rostervault.sources.warehouse import Warehouse


def create_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate staging, link and satellite as documented catalog tables; list their columns."""
    tables = {spec: read_table(spark, data_dir, spec) for spec in LAYERS}
    namespaces = {layer: f"rostervault_{layer}" for layer in LAYERS.values()}
    return recreate_in_catalog(
        spark, tables, namespaces, create_scratch_folder(spark, "catalog").uri
    )


def write_log_by_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log partitioned by event date and sorted by time; return partition statistics."""
    table = Warehouse.branch(spark).table(GROUP_LOG)
    table.replace(read_table(spark, data_dir, GROUP_LOG), Load())
    return partitions.describe_log_partitions(table)


def write_vault_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the link and satellite bucketed by link key, then aggregate the history per key."""
    link, history = read_tables(spark, data_dir, ACTIVITY_LINK, AUTH_HISTORY)
    root = create_scratch_folder(spark, "catalog").uri
    bucketed_tables = clustering.cluster_vault(
        link, history, "rostervault_clustered", root
    )
    return clustering.history_totals(*bucketed_tables)


def load_segmented_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw export into bucketed catalog tables; count rows per staged group-user pair."""
    link, history, raw_log = read_tables(
        spark, data_dir, ACTIVITY_LINK, AUTH_HISTORY, RAW_GROUP_LOG
    )
    warehouse = BucketedWarehouse(spark, "rostervault_segmented")
    hubs = Hubs.read(spark, data_dir)
    warehouse.create(create_scratch_folder(spark, "catalog").uri, link, history)
    valid_rows, _ = split_rejects(parse_fields(raw_log, LOG_FIELDS))
    warehouse.load(valid_rows, hubs, Load())
    return warehouse.describe_staged_pairs(hubs)


def compact_tables_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact older staging, link and satellite data into monthly and yearly partitions."""
    warehouse = Warehouse.branch(spark, data_dir, list(LAYERS))
    load = Load()

    def compact(table: Table) -> DataFrame:
        partitions.compact_by_age(table, load)
        return partitions.describe_buckets(table)

    tables = map(warehouse.table, (TRACED_GROUP_LOG, ACTIVITY_LINK, AUTH_HISTORY))
    return union_by_name(map_concurrently(spark, compact, tables))

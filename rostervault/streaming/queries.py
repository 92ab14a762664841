"""Queries that run the streaming jobs by replaying the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rostervault.model import (
    ACTIVITY_LINK,
    AUTH_HISTORY,
    DIALOGS,
    GROUP_HUB,
    GROUP_LOG,
    LOG_FILES,
    TRACED_GROUP_LOG,
    USER_HUB,
    TableSpec,
)
from rostervault.plans.staging.file_load import LOG_COLUMNS_WITH_SOURCE
from rostervault.sources.warehouse import Warehouse
from rostervault.streaming import loads
from rostervault.streaming.runner import StreamRunner


def _create_warehouse_and_runner(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> tuple[Warehouse, StreamRunner]:
    warehouse = Warehouse.branch(spark, data_dir, specs)
    return warehouse, StreamRunner(f"{warehouse.root}/checkpoint")

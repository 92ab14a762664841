"""Create the staging, link and satellite tables, with comments, in the Spark catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rostervault.model import ACTIVITY_LINK, AUTH_HISTORY, GROUP_LOG, TableSpec
from rostervault.operators.frames import union_by_name
from rostervault.session import map_concurrently
from rostervault.sources import catalog

LAYERS = {GROUP_LOG: "staging", ACTIVITY_LINK: "dwh", AUTH_HISTORY: "dwh"}


def recreate_in_catalog(
    spark: SparkSession,
    tables: Mapping[TableSpec, DataFrame],
    namespaces: Mapping[str, str],
    root: str,
) -> DataFrame:
    """Drop, recreate and populate each table in its layer's namespace; return column metadata."""

    def recreate(spec: TableSpec) -> DataFrame:
        layer = LAYERS[spec]
        table = catalog.recreate_table(spark, namespaces[layer], spec, root)
        catalog.insert_rows(tables[spec], table, spec)
        return catalog.describe_columns(spark, table).select(
            lit(layer).alias("layer"), "*"
        )

    for namespace in namespaces.values():
        catalog.create_namespace(spark, namespace, root)
    return union_by_name(map_concurrently(spark, recreate, tables))

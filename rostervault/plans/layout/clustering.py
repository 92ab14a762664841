"""Bucket the link and satellite tables by link key so that matching rows are co-located."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from rostervault.functions.events import is_event
from rostervault.model import ACTIVITY_LINK, ADD, AUTH_HISTORY, LINK_KEY, TableSpec
from rostervault.operators.skew import detect_hot_keys
from rostervault.session import map_concurrently, parallelism
from rostervault.sources import catalog
from rostervault.sources.filesystem import UniqueFolder, Location
from rostervault.sources.writers import write_bucketed

ROWS_PER_BUCKET = 20_000_000


def choose_bucket_count(df: DataFrame) -> int:
    """Return a bucket count that uses every core and keeps each bucket small enough for a task."""
    return max(parallelism(df.sparkSession), df.count() // ROWS_PER_BUCKET + 1)


def cluster_vault(
    link: DataFrame,
    history: DataFrame,
    namespace: str,
    root: str,
    num_buckets: int | None = None,
) -> list[DataFrame]:
    """Write the link and satellite as identically bucketed catalog tables and return both."""
    spark = link.sparkSession
    tables = {ACTIVITY_LINK: link, AUTH_HISTORY: history}
    write_args = (namespace, root, num_buckets or choose_bucket_count(history))
    catalog.create_namespace(spark, namespace, root)
    return map_concurrently(
        spark, lambda spec: _write_bucketed(tables[spec], spec, *write_args), tables
    )


def history_totals(link: DataFrame, history: DataFrame) -> DataFrame:
    """Return the link, satellite and add row counts and the first add time per link key."""
    link_counts = link.groupBy(LINK_KEY).agg(count("*").alias("link_rows"))
    history_stats = history.groupBy(LINK_KEY).agg(
        count("*").alias("history_rows"),
        count_if(is_event(ADD)).alias("add_rows"),
        F.min(when(is_event(ADD), col("event_dt"))).alias("first_add_dt"),
    )
    return link_counts.join(history_stats, LINK_KEY, "left").fillna(
        0, ["history_rows", "add_rows"]
    )


def _write_bucketed(
    df: DataFrame, spec: TableSpec, namespace: str, root: str, num_buckets: int
) -> DataFrame:
    """Write a vault table to the catalog, bucketed by link key, and read it back.

    A bucketed scan uses one task per bucket, which avoids a shuffle but would stall on a hot key.
    Skewed tables are therefore read as plain Parquet, so partial aggregation runs before the shuffle.
    """
    spark = df.sparkSession
    table = catalog.drop_table(spark, namespace, spec.name)
    folder = UniqueFolder(Location(spark, f"{root}/{namespace}"), spec.name)
    write_bucketed(df, table, folder.uri, [LINK_KEY], spec.sort_by, num_buckets)
    parquet_df = spark.read.schema(spec.ddl).parquet(folder.uri)
    return (
        spark.table(table)
        if detect_hot_keys(parquet_df, [LINK_KEY]) is None
        else parquet_df
    )

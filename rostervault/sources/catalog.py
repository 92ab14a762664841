"""Manage tables in the Spark catalog for SQL users."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from rostervault.functions.times import truncate_to_month
from rostervault.model import Field, TableSpec
from rostervault.sources.filesystem import UniqueFolder, Location
from rostervault.sources.writers import repartition_by_bucket, insert_partitioned

# The catalog tracks every partition, so partition by month to limit their number. Files are sorted
# by time, so single-day reads can skip data using Parquet statistics.
PARTITION_COLUMN = "partition_month"


def create_namespace(spark: SparkSession, namespace: str, root: str) -> None:
    location = _quote_literal(Location(spark, f"{root}/{namespace}").qualified())
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {location}"
    )


def table_name(namespace: str, name: str) -> str:
    return f"{_quote_identifier(namespace)}.{_quote_identifier(name)}"


def drop_table(spark: SparkSession, namespace: str, name: str) -> str:
    """Drop a table if it exists, and return its quoted name. External files are not deleted."""
    table = table_name(namespace, name)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    return table


def recreate_table(
    spark: SparkSession, namespace: str, spec: TableSpec, root: str
) -> str:
    """Recreate an empty, month-partitioned table from its spec, with comments; return its name.

    The table is external and uses a new location, so the previous table's files are preserved.
    """
    month_field = Field(PARTITION_COLUMN, "date", f"Month of {spec.sort_by}")
    partitioned_spec = replace(spec, fields=(*spec.fields, month_field))
    return _recreate(
        spark, namespace, partitioned_spec, root, f"PARTITIONED BY ({PARTITION_COLUMN})"
    )


def recreate_bucketed_table(
    spark: SparkSession,
    namespace: str,
    spec: TableSpec,
    root: str,
    keys: list[str],
    num_buckets: int,
) -> str:
    """Recreate a table like `recreate_table`, but bucketed by ``keys`` with each file sorted."""
    layout = f"CLUSTERED BY ({_format_column_list(keys)}) SORTED BY ({spec.sort_by}) INTO {num_buckets} BUCKETS"
    return _recreate(spark, namespace, spec, root, layout)


def insert_bucketed(
    df: DataFrame, table: str, keys: list[str], overwrite: bool = False
) -> None:
    """Insert into a bucketed table, listing only the columns present in ``df``."""
    spark = df.sparkSession
    details = spark.sql(f"DESCRIBE EXTENDED {table}")
    num_buckets = int(
        details.filter(col("col_name") == "Num Buckets").first().data_type
    )
    target = f"{'OVERWRITE' if overwrite else 'INTO'} {table} ({_format_column_list(df.columns)})"
    spark.sql(
        f"INSERT {target} SELECT * FROM {{rows}}",
        rows=repartition_by_bucket(df, keys, num_buckets),
    )


def insert_rows(df: DataFrame, table: str, spec: TableSpec) -> None:
    """Append to a table created by `recreate_table`, matching columns by name."""
    with_month_df = df.withColumn(PARTITION_COLUMN, truncate_to_month(spec.sort_by))
    insert_partitioned(with_month_df, table, PARTITION_COLUMN, spec.sort_by)


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """Return the catalog metadata and non-null count of each non-partition column."""
    table_info = spark.catalog.getTable(table)
    df = spark.table(table).drop(PARTITION_COLUMN)
    column_stats = [
        struct(
            lit(table_info.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(position).alias("column_position"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(table_info.description).cast("string").alias("table_comment"),
            lit(field.metadata.get("comment")).cast("string").alias("column_comment"),
            count(field.name).alias("filled_rows"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def _recreate(
    spark: SparkSession, namespace: str, spec: TableSpec, root: str, layout: str
) -> str:
    table = drop_table(spark, namespace, spec.name)
    folder = UniqueFolder(Location(spark, f"{root}/{namespace}"), spec.name)
    spark.sql(
        f"CREATE TABLE {table} ({', '.join(map(_format_column_ddl, spec.fields))}) USING parquet {layout} "
        f"COMMENT {_quote_literal(spec.comment)} LOCATION {_quote_literal(folder.qualified())}"
    )
    return table


def _format_column_ddl(field: Field) -> str:
    default = f" DEFAULT {field.default}" if field.default else ""
    return f"{_quote_identifier(field.name)} {field.type}{default} COMMENT {_quote_literal(field.comment)}"


def _format_column_list(columns: list[str]) -> str:
    return ", ".join(map(_quote_identifier, columns))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

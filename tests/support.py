"""Helpers for building DataFrames and comparing results."""

import io
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rostervault.model import INPUT_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def make_arrow_table(rows: Sequence[tuple], ddl: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema, padding short rows with nulls."""
    fields = [column.replace("`", "").split() for column in ddl.split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(list(rows), ddl), ddl)


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset, so comparisons ignore order but count duplicates."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run a Spark action and return the metrics of each stage with completed tasks."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    retained_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    stages = map(scala_sc.statusStore().lastStageAttempt, retained_stage_ids)
    return [stage for stage in stages if stage.numCompleteTasks()]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for spec in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {spec.name} AS FROM '{data_dir}/{spec.name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return run_sql(sql, data_dir)[1]


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, ignored_columns: Sequence[str] = ()
) -> None:
    """Assert that the result has the query's columns and rows, excluding ``ignored_columns``."""
    columns, expected = run_sql(sql, data_dir)
    assert [
        name for name in result_df.columns if name not in ignored_columns
    ] == columns
    assert set(ignored_columns) <= set(result_df.columns)
    actual = to_multiset(result_df, *columns)
    expected = to_multiset(expected)
    assert (
        actual == expected
    ), f"extra: {actual - expected}; missing: {expected - actual}"

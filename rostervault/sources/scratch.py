"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a result there truncates its lineage, protects it from executor loss, and gives the
planner accurate size statistics.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length

from rostervault.operators.skew import fits_broadcast
from rostervault.session import is_local
from rostervault.sources.filesystem import UniqueFolder, Location
from rostervault.sources.writers import write_partitioned

# Folders created within the current thread's innermost `scratch_scope`.
_scope: ContextVar[list[UniqueFolder]] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``; a temporary one only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="rostervault-"))
        folder = context.getCheckpointDir()
    return Location(spark, f"{folder.rstrip('/')}/rostervault")


def create_scratch_folder(spark: SparkSession, prefix: str) -> UniqueFolder:
    folder = UniqueFolder(get_shared_folder(spark), prefix)
    _scope.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the ``with`` block on exit.

    Results are read lazily from those folders, so write or show them within the block.
    """
    token = _scope.set([])
    try:
        yield
    finally:
        folders = _scope.get()
        _scope.reset(token)
        for folder in folders:
            folder.discard()


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with upper bounds on its row count and total string size in bytes."""

    rows: DataFrame
    count: int
    text_bytes: int

    @property
    def is_small(self) -> bool:
        return fits_broadcast(self.rows, self.count, self.text_bytes)

    def lookup(self) -> DataFrame:
        """Return the DataFrame as the lookup side of a join, broadcast if it is small enough.

        Otherwise it is shuffled from its files, which lets Spark split skewed join keys. Spark
        cannot do that when one side comes directly from an aggregation on the same key.
        """
        return broadcast(self.rows) if self.is_small else self.rows


@dataclass(frozen=True)
class MaterializedFrame(SizedFrame):
    """An intermediate table, with its exact size and other metrics observed during the write."""

    totals: dict
    folder: UniqueFolder

    def discard(self) -> None:
        """Delete the backing files. Call this only when the rows will not be read again."""
        self.folder.discard()


def store(
    rows: DataFrame, prefix: str, partition_by: Sequence[str] = (), **totals: Column
) -> MaterializedFrame:
    """Materialize rows in the shared folder, computing the ``totals`` aggregates in the same pass."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, prefix)
    text_columns = [
        name for name, data_type in rows.dtypes if data_type in ("string", "binary")
    ]
    byte_counts = {f"_bytes_{name}": F.sum(octet_length(name)) for name in text_columns}
    metrics = {"_rows": F.count("*"), **byte_counts, **totals}

    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    write_partitioned(observed_df, folder.uri, partition_by, gather=False)
    stats = observation.get
    text_bytes = sum(stats.pop(name) or 0 for name in byte_counts)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.uri)
    return MaterializedFrame(
        materialized_df, stats.pop("_rows"), text_bytes, stats, folder
    )


def with_size_bounds(rows: DataFrame, max_rows: int, prefix: str) -> SizedFrame:
    """Attach size bounds to a DataFrame that has no string columns.

    The rows are materialized and measured unless ``max_rows`` proves they can be broadcast.
    """
    bounded = SizedFrame(rows, max_rows, 0)
    return bounded if bounded.is_small else store(rows, prefix)


@contextmanager
def held(rows: DataFrame, prefix: str, **totals: Column) -> Iterator[MaterializedFrame]:
    """Materialize rows for the duration of a ``with`` block."""
    materialized = store(rows, prefix, **totals)
    try:
        yield materialized
    finally:
        materialized.discard()

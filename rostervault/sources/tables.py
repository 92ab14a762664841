"""Parquet tables with atomic, idempotent writes.

Spark's built-in overwrite deletes existing data before the write succeeds, and a retried append
duplicates rows. Every write therefore goes to a new ``batch=`` folder, which becomes visible to
readers only once an empty marker file publishes it::

    group_log/batch=00000002-<id>/event_date=2024-07-01/part-....parquet
    group_log/_published/00000002-<id>.replace.<load name>

This requires no atomic rename, so it also works on object stores. A table must have one writer at
a time. A write is rejected if another was published while it ran, but this check is not a lock:
two writers that publish simultaneously can both pass it.

Plain Parquet at the sibling path ``group_log.parquet`` is treated as the table's first version.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, create_map, desc, lit, rank

from rostervault.errors import ConcurrentWriteError, RowCountMismatchError
from rostervault.lineage import Load
from rostervault.model import TableSpec
from rostervault.session import parallelism, scoped_settings
from rostervault.sources.filesystem import UniqueFolder, Location
from rostervault.sources.writers import write_partitioned

_APPEND = "append"
_REPLACE = "replace"
_ADOPT = "adopt"


class _Batch(NamedTuple):
    id: str
    mode: str
    load_name: str


_PLAIN_FILES_BATCH = _Batch("0", _ADOPT, "")


def open_table(spark: SparkSession, folder: str, spec: TableSpec) -> "Table":
    """Return the table for ``spec`` under ``folder``, whether or not it exists yet."""
    table_class = KeyedTable if spec.upserts else Table
    return table_class(spark, f"{folder}/{spec.name}", spec)


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a table from a data folder, raising `FileNotFoundError` if it does not exist."""
    table = open_table(spark, folder, spec)
    if not table.exists():
        raise FileNotFoundError(f"{folder} holds no table {spec.name}")
    return table.read()


def read_tables(spark: SparkSession, folder: str, *specs: TableSpec) -> list[DataFrame]:
    return [read_table(spark, folder, spec) for spec in specs]


class Table:
    """A table that applies each load at most once. It reads as empty until the first write."""

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.location = Location(spark, location)
        self._markers = self.location / "_published"
        self._plain = Location(spark, f"{self.location.uri}.parquet")
        self._unmarked = [_PLAIN_FILES_BATCH] if self._plain.exists() else []
        # Batch folders are immutable, so their file listings can be cached.
        self._listed: dict[tuple[str, ...], DataFrame] = {}

    def exists(self) -> bool:
        return bool(self._unmarked or self._batches())

    def has(self, load: Load) -> bool:
        """Return whether a load with this name has been published."""
        return any(batch.load_name == load.name for batch in self._batches())

    def read(self) -> DataFrame:
        batches = _get_active_batches(self._batches())
        if batches == [_PLAIN_FILES_BATCH]:
            return self._read_plain()
        return self._scan(batches).select(self.spec.columns)

    def plain_folder(self) -> str | None:
        """Return the plain Parquet path if it is the only active batch, otherwise None."""
        return (
            self._plain.uri
            if _get_active_batches(self._batches()) == [_PLAIN_FILES_BATCH]
            else None
        )

    def read_partitioned(self) -> DataFrame:
        """Read the table with its partition columns, so that filters can prune partitions."""
        return self._scan(_get_active_batches(self._batches())).drop("batch")

    def read_load(self, load: Load) -> DataFrame:
        """Read the rows written by the given load."""
        load_batches = [
            batch for batch in self._batches() if batch.load_name == load.name
        ]
        return self._scan(load_batches).select(self.spec.columns)

    def read_with_load_names(self) -> DataFrame:
        """Read the table with a ``load_name`` column identifying the load that wrote each row."""
        batches = _get_active_batches(self._batches())
        load_names = create_map(
            *(lit(text) for b in batches for text in (b.id, b.load_name))
        )
        load_name = load_names[col("batch")] if batches else lit("")
        return self._scan(batches).select(
            *self.spec.columns, load_name.alias("load_name")
        )

    def read_appended(self) -> DataFrame:
        """Read the rows appended since the table was adopted or last replaced."""
        appends = [
            batch
            for batch in _get_active_batches(self._batches())
            if batch.mode == _APPEND
        ]
        return self._scan(appends).select(self.spec.columns)

    def read_before(self, load: Load) -> DataFrame:
        """Read the table as it was before ``load``, whether or not that load has been published."""
        batches = self._batches()
        names = [batch.load_name for batch in batches]
        prior_batches = (
            batches[: names.index(load.name)] if load.name in names else batches
        )
        return self._scan(_get_active_batches(prior_batches)).select(self.spec.columns)

    def adopt(self, folder: str) -> None:
        """Initialize a new table as a zero-copy reference to the same-named table in ``folder``.

        The source files are read in place and never modified.
        """
        if not self.exists():
            batch_folder = self._new_folder(0)
            (batch_folder / "_origin").create(Location(self.spark, folder).qualified())
            self._publish(batch_folder, _ADOPT, Load())

    def append(
        self, df: DataFrame, load: Load, expected_rows: int | None = None
    ) -> None:
        """Append rows, matching columns by name."""
        self._write(df, load, _APPEND, expected_rows)

    def replace(
        self,
        df: DataFrame,
        load: Load,
        expected_rows: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Replace all rows. The previous version stays readable until the write completes.

        If ``expected_rows`` is given, the written row count is validated before publishing.
        ``partition_by`` lists columns of ``df`` that override the spec's partitioning.
        """
        self._write(df, load, _REPLACE, expected_rows, partition_by)

    def rewrite(
        self,
        df: DataFrame,
        load: Load,
        expected_rows: int | None = None,
        derived: Mapping[str, Column] | None = None,
    ) -> None:
        """Like `replace`, but for rows that span many loads and must be shuffled by partition.

        ``derived`` columns are computed only at write time. This keeps wide values out of the
        shuffle and the sort, neither of which may depend on them.
        """
        partition_by = [self.spec.partition_by] if self.spec.partition_by else []
        self._write(
            self._with_date_partition(df),
            load,
            _REPLACE,
            expected_rows,
            partition_by,
            derived,
        )

    def unused_folders(self) -> list[str]:
        """Return superseded and orphaned batch folders for a retention policy to expire."""
        active = {f"batch={batch.id}" for batch in _get_active_batches(self._batches())}
        names = [name for name in self.location.names() if name.startswith("batch=")]
        return [f"{self.location.uri}/{name}" for name in names if name not in active]

    def _write(
        self,
        df: DataFrame,
        load: Load,
        mode: str,
        expected_rows: int | None,
        partition_by: Sequence[str] = (),
        derived: Mapping[str, Column] | None = None,
    ) -> None:
        prior_batches = self._batches()
        if any(batch.load_name == load.name for batch in prior_batches):
            return
        folder = self._new_folder(len(prior_batches))
        try:
            self._write_files(df, folder.uri, partition_by, derived)
            if expected_rows is not None:
                row_count = self._read_folders([folder.uri]).count()
                if row_count != expected_rows:
                    raise RowCountMismatchError(
                        f"{self.spec.name} got {row_count} of {expected_rows} rows"
                    )
            if self._batches() != prior_batches:
                raise ConcurrentWriteError(
                    f"{self.spec.name} took another load during {load.name}"
                )
        except Exception:
            folder.discard()
            raise
        self._publish(folder, mode, load)

    def _write_files(
        self,
        df: DataFrame,
        folder: str,
        partition_by: Sequence[str],
        derived: Mapping[str, Column] | None,
    ) -> None:
        spec = self.spec
        exprs = {name: col(name) for name in spec.columns} | dict(derived or {})
        extra_columns = [name for name in partition_by if name not in spec.columns]
        columns = [
            *(exprs[f.name].cast(f.type).alias(f.name) for f in spec.fields),
            *extra_columns,
        ]
        if not derived:
            df, columns = df.select(columns), []
        needs_shuffle = bool(partition_by) or not spec.partitioned_by_load
        if spec.partition_by and not partition_by:
            df, partition_by = self._with_date_partition(df), [spec.partition_by]
        write_partitioned(
            df, folder, partition_by, spec.sort_by, needs_shuffle, columns
        )

    def _new_folder(self, batch_number: int) -> UniqueFolder:
        return UniqueFolder(self.location, f"batch={batch_number:08d}")

    def _publish(self, folder: UniqueFolder, mode: str, load: Load) -> None:
        batch_id = folder.name.removeprefix("batch=")
        (self._markers / f"{batch_id}.{mode}.{quote(load.name, safe='')}").create()

    def _batches(self) -> list[_Batch]:
        published = [
            _Batch(*map(unquote, name.split(".", 2))) for name in self._markers.names()
        ]
        return self._unmarked + published

    def _scan(self, batches: Sequence[_Batch]) -> DataFrame:
        """Read batches with a ``batch`` column. Appends share a layout, so they use one scan."""
        append_folders = [
            self._folder(batch) for batch in batches if batch.mode == _APPEND
        ]
        dfs = [self._read_base(batch) for batch in batches if batch.mode != _APPEND]
        if append_folders or not dfs:
            dfs.append(self._read_folders(append_folders))
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            map(self._with_date_partition, dfs),
        )

    def _read_base(self, batch: _Batch) -> DataFrame:
        if batch.mode == _REPLACE:
            return self._read_folders([self._folder(batch)])
        if batch == _PLAIN_FILES_BATCH:
            return self._read_plain().withColumn("batch", lit(batch.id))
        origin = Location(self.spark, f"{self._folder(batch)}/_origin").read_text()
        return read_table(self.spark, origin, self.spec).withColumn(
            "batch", lit(batch.id)
        )

    def _read_plain(self) -> DataFrame:
        df = self.spark.read.schema(self.spec.ddl).parquet(self._plain.uri)
        return df.select(self.spec.columns)

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            columns = [lit(None).cast(f.type).alias(f.name) for f in self.spec.fields]
            return self.spark.range(0).select(*columns, lit("").alias("batch")).limit(0)
        if tuple(folders) not in self._listed:
            self._listed[tuple(folders)] = self._list_folders(folders)
        return self._listed[tuple(folders)]

    def _list_folders(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.spec.ddl}, batch string")
        # By default, Spark's partition discovery launches one task per folder.
        num_tasks = str(parallelism(self.spark))
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks
        }
        with scoped_settings(self.spark, listing_conf):
            return reader.option("basePath", self.location.uri).parquet(*folders)

    def _folder(self, batch: _Batch) -> str:
        return f"{self.location.uri}/batch={batch.id}"

    def _with_date_partition(self, df: DataFrame) -> DataFrame:
        partition_column = self.spec.date_partition
        if partition_column is None:
            return df
        source_column = (
            partition_column if partition_column in df.columns else self.spec.sort_by
        )
        return df.withColumn(partition_column, col(source_column).cast("date"))


class KeyedTable(Table):
    """A table whose appends are upserts: a batch replaces all rows for each key it contains.

    An upsert writes only the changed keys. Reads select the latest batch for each key, so the
    table is compacted after ``max_batches`` upserts to keep reads cheap.
    """

    max_batches = 32

    def read(self) -> DataFrame:
        batches = _get_active_batches(self._batches())
        return self._latest(self._scan(batches)) if len(batches) > 1 else super().read()

    def upsert(self, df: DataFrame, load: Load) -> None:
        self.append(df, load)
        if len(_get_active_batches(self._batches())) > self.max_batches:
            # Compact under a separate load name, so the original still identifies only its changes.
            self.replace(self.read(), Load(f"{load.name}-folded"))

    def _latest(self, df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.spec.key).orderBy(desc("batch"))
        ranked = df.withColumn("_age", rank().over(newest_first))
        return ranked.filter(col("_age") == 1).select(self.spec.columns)


def _get_active_batches(batches: Sequence[_Batch]) -> Sequence[_Batch]:
    """Return the latest full snapshot batch and the appends that follow it."""
    snapshot_indices = [
        index for index, batch in enumerate(batches) if batch.mode != _APPEND
    ]
    return batches[snapshot_indices[-1] :] if snapshot_indices else batches

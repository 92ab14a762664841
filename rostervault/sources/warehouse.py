"""Access to the warehouse tables stored under a root directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rostervault.lineage import Load
from rostervault.model import TableSpec
from rostervault.sources.scratch import create_scratch_folder
from rostervault.sources.tables import Table, open_table, read_table


class Warehouse:
    """A set of tables under one root directory, which queries can also use as a data directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def branch(
        cls,
        spark: SparkSession,
        data_dir: str | None = None,
        specs: Sequence[TableSpec] = (),
    ) -> "Warehouse":
        """Create a warehouse in shared scratch storage, with tables initialized from ``data_dir``.

        Jobs can load into the new warehouse without modifying the source directory.
        """
        warehouse = cls(spark, create_scratch_folder(spark, "warehouse").uri)
        for spec in specs:
            warehouse.table(spec).adopt(data_dir)
        return warehouse

    def table(self, spec: TableSpec) -> Table:
        return open_table(self.spark, self.root, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table as a DataFrame. The table must exist."""
        return read_table(self.spark, self.root, spec)

    def publish(self, name: str, df: DataFrame, load_run: Load, **layout) -> DataFrame:
        """Overwrite a derived table, such as a report, and return its stored contents."""
        table = self.table(TableSpec.of(name, df, **layout))
        table.replace(df, load_run)
        return table.read()

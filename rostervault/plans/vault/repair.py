"""Remove duplicate rows caused by reruns and repeated deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, to_date

from rostervault.lineage import Load
from rostervault.model import LINEAGE_COLUMNS, LINKS_AND_SATELLITES, TableSpec
from rostervault.operators.frames import union_by_name
from rostervault.session import map_concurrently
from rostervault.sources.tables import Table
from rostervault.sources.warehouse import Warehouse


def get_earliest_records(df: DataFrame) -> DataFrame:
    """Deduplicate on the non-lineage columns, keeping the earliest ``load_dt`` (nulls last)."""
    data_cols = [name for name in df.columns if name not in LINEAGE_COLUMNS]
    earliest = F.min(struct(col("load_dt").isNull(), *LINEAGE_COLUMNS))
    return df.groupBy(data_cols).agg(
        *(earliest[name].alias(name) for name in LINEAGE_COLUMNS)
    )


def deduplicate_tables(
    vault: Warehouse, load: Load, specs: Sequence[TableSpec] = LINKS_AND_SATELLITES
) -> DataFrame:
    """Rewrite tables without duplicates; return kept and removed row counts per load date.

    Every distinct record is preserved, and the old files remain until they are explicitly expired.
    """

    def deduplicate_table(table: Table) -> DataFrame:
        original_df = table.read_before(load)
        load_date = to_date("load_dt").alias("load_date")
        table.replace(
            get_earliest_records(original_df).select("*", load_date),
            load,
            partition_by=["load_date"],
        )
        versions_df = union_by_name(
            df.select(load_date, lit(is_new).alias("is_new"))
            for df, is_new in ((original_df, False), (table.read_load(load), True))
        )
        kept_count = count_if("is_new")
        return versions_df.groupBy(
            lit(table.spec.name).alias("table_name"), "load_date"
        ).agg(
            kept_count.alias("rows_kept"),
            (count_if(~col("is_new")) - kept_count).alias("rows_removed"),
        )

    return union_by_name(
        map_concurrently(vault.spark, deduplicate_table, map(vault.table, specs))
    )

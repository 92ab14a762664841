"""Roll back one day's loads from the links and the satellite."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, to_date

from rostervault.lineage import Load
from rostervault.model import (
    ACTIVITY_LINK,
    AUTH_HISTORY,
    LINK_KEY,
    MESSAGE_AUTHORS,
    MESSAGE_GROUPS,
)
from rostervault.operators.frames import union_by_name
from rostervault.operators.narrowing import prefilter_by_keys, with_match_flag
from rostervault.sources.scratch import MaterializedFrame, store
from rostervault.sources.warehouse import Warehouse

# Grouping key for each table's summary. Child tables come first, so a failure leaves no orphans.
_ROW_KEYS = {
    AUTH_HISTORY: LINK_KEY,
    ACTIVITY_LINK: LINK_KEY,
    MESSAGE_GROUPS: "hk_message_id",
    MESSAGE_AUTHORS: "hk_message_id",
}


def roll_back(vault: Warehouse, load_date: date, load: Load) -> DataFrame:
    """Delete the rows loaded on ``load_date``; return row counts by table and key.

    A link row is retained if deleting it would orphan satellite rows from other loads. To resume
    an interrupted rollback, rerun it with the same load name.
    """
    is_faulty = to_date("load_dt").eqNullSafe(lit(load_date))
    original_dfs = {
        spec: vault.table(spec).read_before(load).withColumn("faulty", is_faulty)
        for spec in _ROW_KEYS
    }
    retained_keys = _find_referenced_link_keys(
        original_dfs[ACTIVITY_LINK], original_dfs[AUTH_HISTORY]
    )
    summaries = []
    for spec, key in _ROW_KEYS.items():
        table = vault.table(spec)
        df = original_dfs[spec].withColumn("retained", lit(False))
        if spec == ACTIVITY_LINK:
            df = with_match_flag(original_dfs[spec], retained_keys, key, "retained")
        faulty_keys = store(df.filter("faulty").select(key, "retained"), "withdrawn")
        if faulty_keys.count:
            table.rewrite(df.filter(~col("faulty") | col("retained")), load)
        remaining_df = prefilter_by_keys(table.read(), faulty_keys, [key]).select(
            key, lit(1).alias("remains")
        )
        summaries.append(
            union_by_name([faulty_keys.rows, remaining_df])
            .groupBy(lit(spec.name).alias("table_name"), col(key).alias("row_key"))
            .agg(
                count_if(~col("retained")).alias("rows_removed"),
                count_if("retained").alias("rows_retained"),
                count("remains").alias("rows_after"),
            )
        )
    return union_by_name(summaries).filter(
        col("rows_removed") + col("rows_retained") > 0
    )


def _find_referenced_link_keys(
    link: DataFrame, history: DataFrame
) -> MaterializedFrame:
    """Return keys found only in faulty link rows but referenced by valid satellite rows."""
    faulty_keys = store(
        link.filter("faulty").select(LINK_KEY).distinct(), "faulty-links"
    )

    def get_valid_keys(df: DataFrame) -> DataFrame:
        valid_df = df.filter(~col("faulty")).select(LINK_KEY)
        return prefilter_by_keys(valid_df, faulty_keys, [LINK_KEY]).distinct()

    referenced_keys = faulty_keys.rows.join(
        get_valid_keys(history), LINK_KEY, "left_semi"
    )
    return store(
        referenced_keys.join(get_valid_keys(link), LINK_KEY, "left_anti"),
        "needed-links",
    )

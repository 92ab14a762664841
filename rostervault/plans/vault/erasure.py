"""Erase users from staging, the reject table and the vault.

Tables retain previous versions, so deleting in place would leave the data on disk. The job
therefore writes the remaining rows to a separate warehouse, which never contains an erased row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    split,
    transform,
    when,
)

from rostervault.functions.keys import hash_key
from rostervault.lineage import Load
from rostervault.model import (
    ACTIVITY_LINK,
    AUTH_HISTORY,
    DIALOGS,
    LINK_KEY,
    MESSAGE_AUTHORS,
    MESSAGE_GROUPS,
    REJECTS,
    TRACED_GROUP_LOG,
    USER_HUB,
    TableSpec,
)
from rostervault.operators.frames import union_by_name
from rostervault.operators.narrowing import prefilter_by_keys, with_match_flag
from rostervault.session import map_concurrently
from rostervault.sources.scratch import MaterializedFrame, store
from rostervault.sources.warehouse import Warehouse


def erase(
    requests_df: DataFrame, source: Warehouse, target: Warehouse, load: Load
) -> DataFrame:
    """Copy the eight tables with user data to ``target``, excluding each requested ``user_id``.

    Deletes cascade to history rows with no remaining link row and to message-group links with no
    remaining author. Where an erased user is only the inviter, the inviter is set to null. A table
    is committed only if its row counts reconcile; rerun with the same load name to resume. Returns
    row counts per table. ``source`` is not modified: the caller must delete its files.
    """
    user_ids = store(requests_df.select("user_id").distinct(), "erased-ids")
    hub_keys_df = (
        source.read(USER_HUB).join(user_ids.lookup(), "user_id").select("hk_user_id")
    )
    user_keys = store(
        hub_keys_df.union(user_ids.rows.select(hash_key("user_id"))).distinct(),
        "erased-keys",
    )
    orphaned_links = _find_orphaned_keys(
        source.read(ACTIVITY_LINK), user_keys, LINK_KEY
    )
    orphaned_messages = _find_orphaned_keys(
        source.read(MESSAGE_AUTHORS), user_keys, "hk_message_id"
    )
    # Map each table to a single-column frame of the key values whose rows should be deleted.
    delete_keys = {
        TRACED_GROUP_LOG: user_ids,
        DIALOGS: user_ids,
        USER_HUB: user_ids,
        ACTIVITY_LINK: user_keys,
        MESSAGE_AUTHORS: user_keys,
        AUTH_HISTORY: orphaned_links,
        MESSAGE_GROUPS: orphaned_messages,
        REJECTS: _find_rejects_with_ids(source.table(REJECTS).read(), user_ids),
    }

    def rewrite_table(spec: TableSpec) -> DataFrame:
        (key_column,), table = delete_keys[spec].rows.columns, target.table(spec)
        df = with_match_flag(
            source.table(spec).read(), delete_keys[spec], key_column, "removed"
        )
        if "user_id_from" in spec.columns:
            df = with_match_flag(df, user_ids, "user_id_from", "cleared")
            df = df.withColumn(
                "user_id_from", when(~col("cleared"), col("user_id_from"))
            )
        else:
            df = df.withColumn("cleared", lit(False))
        is_retained = ~col("removed")
        count_exprs = (
            count("*"),
            count_if("removed"),
            count_if(is_retained & col("cleared")),
        )
        rows_before, rows_removed, inviters_cleared = df.agg(*count_exprs).first()
        table.rewrite(
            df.filter(is_retained), load, expected_rows=rows_before - rows_removed
        )
        return table.read().agg(
            lit(spec.name).alias("table_name"),
            lit(rows_before).cast("bigint").alias("rows_before"),
            lit(rows_removed).cast("bigint").alias("rows_removed"),
            count("*").alias("rows_after"),
            lit(inviters_cleared).cast("bigint").alias("inviters_cleared"),
        )

    try:
        return union_by_name(map_concurrently(source.spark, rewrite_table, delete_keys))
    finally:
        for keys in delete_keys.values():
            keys.discard()


def _find_orphaned_keys(
    link_df: DataFrame, user_keys: MaterializedFrame, key: str
) -> MaterializedFrame:
    """Return the values of ``key`` that occur only in the link rows of erased users."""
    flagged_df = with_match_flag(link_df, user_keys, "hk_user_id", "erased")
    affected_keys = store(
        flagged_df.filter("erased").select(key).distinct(), "touched-keys"
    )
    shared_df = (
        prefilter_by_keys(flagged_df.filter(~col("erased")), affected_keys, [key])
        .select(key)
        .distinct()
    )
    orphaned_keys = store(
        affected_keys.rows.join(shared_df, key, "left_anti"), "lost-keys"
    )
    affected_keys.discard()
    return orphaned_keys


def _find_rejects_with_ids(
    rejects_df: DataFrame, user_ids: MaterializedFrame
) -> MaterializedFrame:
    """Return rejected lines where a field's first number is an erased ID, for any common delimiter.

    Fields containing a colon are skipped as timestamps, whose year could be mistaken for an ID.
    """
    fields = F.filter(
        split("rejected_data", r"[,;\t|]"), lambda field: ~field.contains(":")
    )
    candidate_ids = transform(
        fields, lambda f: regexp_extract(f, "[0-9]+", 0).try_cast("bigint")
    )
    candidates_df = rejects_df.select(
        "rejected_data", explode(candidate_ids).alias("user_id")
    )
    return store(
        candidates_df.join(user_ids.lookup(), "user_id").drop("user_id").distinct(),
        "erased-lines",
    )

"""Insert-only vault loads.

Each step appends to one table, atomically and at most once per load name. To resume a job that
was interrupted at any point, rerun it with the same load name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from rostervault.lineage import Load
from rostervault.model import (
    ACTIVITY_LINK,
    AUTH_HISTORY,
    GROUP_HUB,
    MESSAGE_AUTHORS,
    MESSAGE_GROUPS,
    USER_HUB,
    Field,
    TableSpec,
)
from rostervault.operators.frames import union_by_name
from rostervault.operators.increments import new_hub_rows
from rostervault.operators.skew import repeat_rows
from rostervault.plans.vault import increments
from rostervault.plans.vault.increments import Hubs
from rostervault.session import map_concurrently
from rostervault.sources.scratch import held
from rostervault.sources.tables import Table
from rostervault.sources.warehouse import Warehouse

LOAD_SUMMARY = TableSpec(
    "vault_load_accounts",
    (
        Field("hk_group_id", "bigint", "Hash key of the group"),
        Field("links_before", "bigint", "Link rows that the group had before the load"),
        Field("links_added", "bigint", "Link rows that the load added"),
        Field("history_added", "bigint", "Satellite rows that the load added"),
        Field("load_dt", "timestamp_ntz", "Time of the load"),
    ),
    "What each vault load added to each group",
)


def append_new_rows(table: Table, df: DataFrame, load: Load) -> None:
    """Append rows already identified as new, adding lineage columns.

    Comparing against the table leaves many sparse partitions, so rebalance to avoid small files.
    """
    table.append(load.stamp(df.hint("rebalance")), load)


def load_hubs(log: DataFrame, dialogs: DataFrame, vault: Warehouse, load: Load) -> None:
    """Insert the users, inviters, authors and groups that are missing from the hubs."""
    user_hub = vault.table(USER_HUB)
    group_hub = vault.table(GROUP_HUB)
    user_and_inviter_ids = explode(array("user_id", "user_id_from")).alias("user_id")
    user_ids = union_by_name(
        [log.select(user_and_inviter_ids), dialogs.select("user_id")]
    )
    group_ids = union_by_name([log.select("group_id"), dialogs.select("group_id")])
    new_groups = new_hub_rows(group_ids, group_hub.read(), "group_id")
    new_rows = {
        user_hub: new_hub_rows(user_ids, user_hub.read(), "user_id"),
        group_hub: new_groups.withColumn("registration_dt", lit(None)),
    }
    map_concurrently(
        vault.spark, lambda hub: append_new_rows(hub, new_rows[hub], load), new_rows
    )


def load_message_links(
    dialogs: DataFrame, hubs: Hubs, vault: Warehouse, load: Load
) -> None:
    """Link new messages to their authors and, independently, to their groups."""
    authors = vault.table(MESSAGE_AUTHORS)
    groups = vault.table(MESSAGE_GROUPS)
    new_rows = {
        authors: increments.find_new_message_links(
            dialogs, hubs.users, "user_id", authors.read()
        ),
        groups: increments.find_new_message_links(
            dialogs, hubs.groups, "group_id", groups.read()
        ),
    }
    map_concurrently(
        vault.spark, lambda link: append_new_rows(link, new_rows[link], load), new_rows
    )


def load_link(log: DataFrame, hubs: Hubs, vault: Warehouse, load: Load) -> None:
    """Append the log's new user-group pairs to the link."""
    link = vault.table(ACTIVITY_LINK)
    append_new_rows(link, increments.new_links(log, hubs, link.read()), load)


def load_history(
    log: DataFrame, hubs: Hubs, vault: Warehouse, load: Load, idempotent: bool = False
) -> None:
    """Append the events of linked user-group pairs to the satellite.

    By default, duplicates are kept and rows with a null event or timestamp are reinserted on every
    new load. With ``idempotent=True``, each event is stored once.
    """
    link = vault.table(ACTIVITY_LINK).read()
    history = vault.table(AUTH_HISTORY)
    if idempotent:
        new_rows = increments.find_new_distinct_history(log, hubs, link, history.read())
        append_new_rows(history, new_rows, load)
    else:
        event_counts = increments.new_history(log, hubs, link, history.read())
        history.append(load.stamp(repeat_rows(event_counts.drop("hk_group_id"))), load)


def load_increment(
    log: DataFrame, hubs: Hubs, vault: Warehouse, load: Load
) -> DataFrame:
    """Load the link and then the satellite, and return the inserted row counts per group."""
    link, history, summary_table = map(
        vault.table, (ACTIVITY_LINK, AUTH_HISTORY, LOAD_SUMMARY)
    )
    load_link(log, hubs, vault, load)
    if not history.has(load):
        event_counts = increments.new_history(log, hubs, link.read(), history.read())
        with held(event_counts, "new-history", most=F.max("copies")) as new_events:
            # Write the summary first, from the same rows: pairs can share a link key, so a
            # satellite row cannot be attributed to its group once it is stored.
            summary_df = _summarize_increment(
                hubs, link.read_before(load), link.read_load(load), new_events.rows
            )
            summary_table.append(load.stamp(summary_df), load)
            history.append(
                load.stamp(
                    repeat_rows(new_events.rows, new_events.totals["most"] or 0)
                ),
                load,
            )
    return summary_table.read_load(load).drop("load_dt")


def rebuild(log: DataFrame, hubs: Hubs, vault: Warehouse, load: Load) -> None:
    """Fully refresh the link and the satellite from the staged log."""
    link = vault.table(ACTIVITY_LINK)
    link.replace(load.stamp(increments.staged_links(log, hubs)), load)
    history = vault.table(AUTH_HISTORY)
    event_counts = increments.new_history(
        log, hubs, link.read(), history.read().limit(0)
    )
    history.replace(load.stamp(repeat_rows(event_counts.drop("hk_group_id"))), load)


def _summarize_increment(
    hubs: Hubs, existing_links: DataFrame, new_links: DataFrame, new_history: DataFrame
) -> DataFrame:
    count_cols = ["links_before", "links_added", "history_added"]
    counts_df = union_by_name(
        [
            existing_links.select("hk_group_id", lit(1).alias("links_before")),
            new_links.select("hk_group_id", lit(1).alias("links_added")),
            new_history.select("hk_group_id", col("copies").alias("history_added")),
        ]
    )
    totals = counts_df.groupBy("hk_group_id").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    return (
        hubs.groups.select("hk_group_id")
        .join(totals, "hk_group_id", "left")
        .fillna(0, count_cols)
    )

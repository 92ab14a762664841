"""Current-state and point-in-time membership tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from rostervault.functions.events import (
    event_rank,
    is_dated_event,
    is_leave,
    latest_event,
)
from rostervault.lineage import Load
from rostervault.model import HUB_PAIR, LEAVE, LINK_KEY, PAIR, Field, TableSpec
from rostervault.operators.skew import prepare_for_skew_join
from rostervault.plans.vault.increments import Hubs
from rostervault.sources.warehouse import Warehouse

SNAPSHOT_DATES = (
    date(2023, 1, 1),
    date(2023, 4, 1),
    date(2023, 7, 1),
    date(2023, 10, 1),
    date(2024, 1, 1),
)
CURRENT_MEMBERSHIP = TableSpec(
    "current_membership",
    (
        Field("hk_group_id", "bigint", "Hash key of the group"),
        Field("hk_user_id", "bigint", "Hash key of the user"),
        Field("last_event", "string", "The pair's latest event"),
        Field("last_event_dt", "timestamp_ntz", "When that event happened"),
        Field("merge_action", "string", "How the row was last written"),
    ),
    "Each user's latest state in each group",
    key=tuple(HUB_PAIR),
    upserts=True,
)


def point_in_time(
    history: DataFrame, dates: Sequence[date] = SNAPSHOT_DATES
) -> DataFrame:
    """Return each link's latest event before the start of each snapshot date.

    Events are first reduced to the latest per snapshot interval, so each link has at most one
    row per snapshot, and only those rows are forward-filled.
    """
    snapshots = sorted(set(dates))
    event_date = to_date("event_dt")
    snapshot_index = sum((event_date >= snapshot).cast("int") for snapshot in snapshots)
    latest_events = (
        history.filter(is_dated_event("event_dt") & (event_date < snapshots[-1]))
        .groupBy(LINK_KEY, snapshot_index.alias("passed"))
        .agg(
            latest_event("event_dt").alias("event"), F.max("event_dt").alias("event_dt")
        )
    )
    link_window = Window.partitionBy(LINK_KEY).orderBy("passed")
    snapshot_count = lead("passed", default=len(snapshots)).over(link_window) - col(
        "passed"
    )
    covered_dates = F.slice(lit(snapshots), col("passed") + 1, col("lasts_for"))
    return latest_events.withColumn("lasts_for", snapshot_count).select(
        LINK_KEY,
        explode(covered_dates).alias("snapshot_date"),
        "event",
        "event_dt",
        (~is_leave()).alias("is_member"),
    )


def seed_current_membership(
    history: DataFrame, link: DataFrame, warehouse: Warehouse, load: Load
) -> None:
    """Rebuild the current membership table from the vault's history."""
    latest_by_link = _get_latest_events(history, [LINK_KEY], "event_dt").toDF(
        LINK_KEY, "event", "event_dt"
    )
    pairs = link.select(LINK_KEY, *HUB_PAIR).distinct()
    pair_events = prepare_for_skew_join(latest_by_link, LINK_KEY).join(pairs, LINK_KEY)
    states = _get_latest_events(pair_events, HUB_PAIR, "event_dt").withColumn(
        "merge_action", lit("seeded")
    )
    warehouse.table(CURRENT_MEMBERSHIP).replace(states, load)


def merge_current_membership(
    log: DataFrame, hubs: Hubs, warehouse: Warehouse, load: Load
) -> DataFrame:
    """Upsert group-user pairs that are new or have a newer event in the log; ignore stale events.

    Only changed pairs are written. Returns the merged table with this load's merge action per row.
    """
    table = warehouse.table(CURRENT_MEMBERSHIP)
    recency = struct("last_event_dt", event_rank("last_event").alias("rank"))
    existing = table.read().select(*HUB_PAIR, recency.alias("stored"))
    action = when(col("stored").isNull(), "inserted").when(
        recency > col("stored"), "updated"
    )
    changes = (
        hubs.resolve(_get_latest_events(log, PAIR, "datetime"))
        .join(existing, HUB_PAIR, "left")
        .withColumn("merge_action", action)
        .filter(col("merge_action").isNotNull())
    )
    table.upsert(changes, load)

    actions = table.read_load(load).select(*HUB_PAIR, "merge_action")
    merged = table.read().drop("merge_action").join(actions, HUB_PAIR, "left")
    return merged.select(
        "hk_group_id",
        "hk_user_id",
        "last_event",
        "last_event_dt",
        (col("last_event") != LEAVE).alias("is_member"),
        coalesce("merge_action", lit("unchanged")).alias("merge_action"),
    )


def _get_latest_events(
    events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    return (
        events.filter(is_dated_event(time_col))
        .groupBy(*keys)
        .agg(
            latest_event(time_col).alias("last_event"),
            F.max(time_col).alias("last_event_dt"),
        )
    )

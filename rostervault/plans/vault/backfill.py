"""Backfill the link and the satellite by replaying past deliveries in calendar-quarter batches.

Comparing each batch with all earlier ones would scan the growing vault once per batch.
Instead, a single pass over the log assigns each row to the earliest batch that can load it, and
each batch appends only its own rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    replace,
    sort_array,
    struct,
    to_date,
    trunc,
)

from rostervault.functions.events import is_join
from rostervault.functions.keys import hash_key
from rostervault.lineage import Load
from rostervault.model import (
    ACTIVITY_LINK,
    AUTH_HISTORY,
    HISTORY_KEY,
    HUB_PAIR,
    LINK_KEY,
    PAIR,
)
from rostervault.operators.frames import union_by_name
from rostervault.operators.increments import anti_join, distinct_anti_join
from rostervault.plans.vault.increments import Hubs
from rostervault.sources.scratch import store
from rostervault.sources.warehouse import Warehouse

_BATCH_COLUMN = "batch_start"
_LOAD_PREFIX = "backfill-"


def backfill(
    log_df: DataFrame, hubs: Hubs, vault: Warehouse, max_steps: int | None = None
) -> int:
    """Replay the quarters not yet loaded into the vault and return the number of remaining steps.

    Each batch has two steps: the link, then the satellite. Steps are recorded on commit, so the
    next call resumes where this one stopped, whether it crashed or reached ``max_steps``.
    """
    log_df = _with_batch(log_df)
    link = vault.table(ACTIVITY_LINK)
    history = vault.table(AUTH_HISTORY)
    (quarters,) = log_df.agg(
        sort_array(collect_set(_BATCH_COLUMN)).cast("array<string>")
    ).first()
    pending = [
        (q, table)
        for q in quarters
        for table in (link, history)
        if not table.has(_make_batch_load(q))
    ]
    steps = pending[:max_steps]
    if steps:
        replay_df = log_df.filter(
            col(_BATCH_COLUMN).isin({quarter for quarter, _ in steps})
        )
        new_links = store(
            _find_new_links(replay_df, hubs, link.read()), "backfill", [_BATCH_COLUMN]
        )
        events_df = _find_new_events(
            replay_df,
            hubs,
            union_by_name([link.read(), new_links.rows]),
            history.read(),
        )
        increments = {
            link: new_links,
            history: store(events_df, "backfill", [_BATCH_COLUMN]),
        }
        for quarter, table in steps:
            load = _make_batch_load(quarter)
            table.append(
                load.stamp(
                    increments[table].rows.filter(col(_BATCH_COLUMN) == quarter)
                ),
                load,
            )
        for increment in increments.values():
            increment.discard()
    return len(pending) - len(steps)


def get_backfill_progress(log_df: DataFrame, vault: Warehouse) -> DataFrame:
    """Return per-batch counts of staged log rows and of loaded link and satellite rows."""
    batch_start = (
        replace("load_name", lit(_LOAD_PREFIX)).try_cast("date").alias(_BATCH_COLUMN)
    )
    metric_dfs = {"staged_rows": _with_batch(log_df)}
    for name, spec in (("links_added", ACTIVITY_LINK), ("history_added", AUTH_HISTORY)):
        loaded_df = vault.table(spec).read_with_load_names()
        metric_dfs[name] = loaded_df.filter(
            col("load_name").startswith(_LOAD_PREFIX)
        ).select(batch_start)
    combined_df = union_by_name(
        df.select(_BATCH_COLUMN, lit(1).alias(name)) for name, df in metric_dfs.items()
    )
    return combined_df.groupBy(_BATCH_COLUMN).agg(
        *(count(name).alias(name) for name in metric_dfs)
    )


def _with_batch(log_df: DataFrame) -> DataFrame:
    return log_df.withColumn(_BATCH_COLUMN, trunc(to_date("load_dt"), "quarter"))


def _make_batch_load(quarter: str) -> Load:
    return Load(f"{_LOAD_PREFIX}{quarter}")


def _find_new_links(log_df: DataFrame, hubs: Hubs, link_df: DataFrame) -> DataFrame:
    """Return unlinked user-group pairs, each assigned to its earliest batch with a join event."""
    first_joins_df = (
        log_df.filter(is_join())
        .groupBy(PAIR)
        .agg(F.min(_BATCH_COLUMN).alias(_BATCH_COLUMN))
    )
    pairs_df = anti_join(hubs.resolve(first_joins_df), link_df, HUB_PAIR)
    return pairs_df.select(
        hash_key(*HUB_PAIR).alias(LINK_KEY), *HUB_PAIR, _BATCH_COLUMN
    )


def _find_new_events(
    log_df: DataFrame, hubs: Hubs, link_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return new events, each assigned to the earliest batch containing it once its pair is linked.

    Each event gets the lowest inviter ID among its rows in that batch. Existing links have a null
    batch and apply to all batches.
    """
    link_batch = col("linked_in")
    link_df = link_df.select(
        LINK_KEY, *HUB_PAIR, col(_BATCH_COLUMN).alias("linked_in")
    ).distinct()
    events_df = log_df.select(
        *PAIR, "event", col("datetime").alias("event_dt"), "user_id_from", _BATCH_COLUMN
    )
    sort_key = struct(
        _BATCH_COLUMN, col("user_id_from").isNull(), "user_id_from"
    ).alias("first")
    eligible_df = (
        hubs.resolve(events_df.distinct())
        .join(link_df, HUB_PAIR)
        .filter(link_batch.isNull() | (link_batch <= col(_BATCH_COLUMN)))
        .select(*HISTORY_KEY, sort_key)
    )
    new_events_df = distinct_anti_join(eligible_df, history_df, HISTORY_KEY)
    return new_events_df.select(
        *HISTORY_KEY, "first.user_id_from", f"first.{_BATCH_COLUMN}"
    )

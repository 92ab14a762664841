"""Audits that reconcile staging with the vault and compare load batches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_diff,
    explode,
    floor,
    greatest,
    lag,
    lit,
    size,
    struct,
    to_date,
    when,
)

from rostervault.errors import ConstraintViolationError
from rostervault.functions.keys import hash_key
from rostervault.functions.numbers import sum_if
from rostervault.model import HISTORY_KEY, HUB_PAIR, LINK_KEY, LOG_COLUMNS, PAIR
from rostervault.operators.frames import union_by_name
from rostervault.operators.skew import (
    count_copies,
    detect_hot_keys,
    prepare_for_skew_join,
)
from rostervault.plans.vault.increments import Hubs, staged_links
from rostervault.sources.scratch import store

# A row is late if it was loaded more than this many calendar days after its event.
LATE_AFTER_DAYS = 7
LOAD_INTERVAL_DAYS = 7
# Possible outcomes for a staged row in a satellite load, in the order the load checks them.
OUTCOMES = ("unknown_group", "unknown_user", "no_link", "already_stored", "new")


def find_key_collisions(log: DataFrame, hubs: Hubs, link: DataFrame) -> DataFrame:
    """Return every stored or staged pair whose link key collides with that of another pair."""
    staged = store(staged_links(log, hubs), "staged-links").rows
    all_links = union_by_name(
        df.select(LINK_KEY, *HUB_PAIR, lit(is_stored).alias("stored"))
        for df, is_stored in ((link, True), (staged, False))
    )
    user_differs, group_differs = (F.min(name) != F.max(name) for name in HUB_PAIR)
    key_flags = all_links.groupBy(LINK_KEY).agg(
        (user_differs | group_differs).alias("contested")
    )
    colliding_keys = store(
        key_flags.filter("contested").select(LINK_KEY), "contested-keys"
    )
    return (
        all_links.join(colliding_keys.lookup(), LINK_KEY, "left_semi")
        .groupBy(LINK_KEY, *HUB_PAIR)
        .agg(
            bool_or("stored").alias("is_stored"),
            bool_or(~col("stored")).alias("is_staged"),
        )
    )


def assert_no_key_collisions(log: DataFrame, hubs: Hubs, link: DataFrame) -> None:
    """Raise `ConstraintViolationError` if a key collision would drop or misattribute a new pair."""
    if (
        pair_count := find_key_collisions(log, hubs, link)
        .filter(~col("is_stored"))
        .count()
    ):
        raise ConstraintViolationError(
            f"{pair_count} new pairs have the link key of another pair"
        )


def find_hash_key_mismatches(
    df: DataFrame, key_col: str, hash_cols: list[str]
) -> DataFrame:
    """Return stored keys that differ from the hash of ``hash_cols``, with the expected key."""
    keys = df.select(
        col(key_col).alias("stored_key"), hash_key(*hash_cols).alias("expected_key")
    )
    return count_copies(
        keys.filter(col("stored_key") != col("expected_key")), "row_count"
    )


def find_history_duplicates(history: DataFrame) -> DataFrame:
    """Return each duplicated event with its row count and distinct load and inviter counts.

    Duplicates are rare, so they are identified first and the distinct counts run only on them.
    """
    events = history.select(
        struct(*HISTORY_KEY).alias("identity"), "load_dt", "user_id_from"
    )
    duplicates = (
        count_copies(history.select(HISTORY_KEY), "row_count")
        .filter(col("row_count") > 1)
        .select(struct(*HISTORY_KEY).alias("identity"), "row_count")
    )
    # Joining on a struct makes the field comparisons null-safe.
    return (
        events.join(duplicates, "identity")
        .groupBy(
            *(col("identity")[name].alias(name) for name in HISTORY_KEY), "row_count"
        )
        .agg(
            count_distinct("load_dt").alias("load_count"),
            count_distinct("user_id_from").alias("inviter_count"),
        )
    )


def staged_row_outcomes(
    log: DataFrame, hubs: Hubs, link: DataFrame, history: DataFrame
) -> DataFrame:
    """Count the rows and pairs per batch for each of the `OUTCOMES`.

    The link is mapped back to business keys to avoid shuffling hub keys with the log. A linked
    pair is known to be in both hubs, so only unlinked pairs need a hub lookup.
    """
    unknown_group, unknown_user, no_link, already_stored, new = OUTCOMES
    df = count_copies(
        log.select("load_dt", *PAIR, "event", col("datetime").alias("event_dt"))
    )
    # A single-key pair appears once per batch and outcome, so it can be counted without its IDs.
    id_cols = (when(~col("has_one_key"), col(name)).alias(name) for name in PAIR)
    totals = (
        _count_events_by_storage_status(df, _link_keys_by_pair(hubs, link), history)
        .groupBy("load_dt", *id_cols, "stored")
        .agg(
            F.sum("copies").alias("copies"),
            count_if("has_one_key").alias("unnamed_pairs"),
        )
    )
    outcome = (
        when(col("stored"), already_stored)
        .when(~col("stored"), new)
        .when(col("hk_group_id").isNull(), unknown_group)
        .when(col("hk_user_id").isNull(), unknown_user)
        .otherwise(no_link)
    )
    pairs_with_ids = count_if(col("group_id").isNotNull() & col("user_id").isNotNull())
    pair_count = pairs_with_ids + F.sum("unnamed_pairs")
    hub_ids = Hubs(
        _distinct_hub_ids(hubs.users, "user_id"),
        _distinct_hub_ids(hubs.groups, "group_id"),
    )
    return (
        hub_ids.resolve(totals, "left")
        .groupBy("load_dt", outcome.alias("outcome"))
        .agg(F.sum("copies").alias("row_count"), pair_count.alias("pair_count"))
    )


def _link_keys_by_pair(hubs: Hubs, link: DataFrame) -> DataFrame:
    """Return the distinct link keys of each business key pair, with the pair's ``key_count``."""
    pairs = hubs.trace(link.select(LINK_KEY, *HUB_PAIR))
    keys = pairs.groupBy(PAIR).agg(collect_set(LINK_KEY).alias("keys"))
    return prepare_for_skew_join(keys, "user_id").select(
        *PAIR, size("keys").alias("key_count"), explode("keys").alias(LINK_KEY)
    )


def _count_events_by_storage_status(
    df: DataFrame, keys: DataFrame, history: DataFrame
) -> DataFrame:
    """Sum ``copies`` by batch, pair and ``stored`` status, which is null for unlinked pairs.

    A pair with multiple link keys gets one row per event. The event counts as stored only if it
    exists under all of those keys.
    """
    stored = history.select(*HISTORY_KEY, lit(True).alias("found")).dropna().distinct()
    is_linked = col("key_count") > 0
    has_multiple_keys = col("key_count") > 1
    # Unlinked rows need no event columns. A placeholder link key avoids skew on the null key.
    join_keys = {name: when(is_linked, col(name)) for name in ("event", "event_dt")}
    join_keys[LINK_KEY] = coalesce(LINK_KEY, F.hash(*PAIR))
    is_stored = when(is_linked, col("found").isNotNull())
    single_key_status = when(~has_multiple_keys, is_stored).alias("under_one")
    multi_key_event = when(has_multiple_keys, struct("event", "event_dt", "key_count"))
    # The first join fans each row out to one row per link key of its pair.
    fan_out = coalesce("under_several.key_count", lit(1))
    return (
        df.join(keys, PAIR, "left")
        .withColumns(join_keys)
        .join(stored, HISTORY_KEY, "left")
        .groupBy(
            "load_dt", *PAIR, single_key_status, multi_key_event.alias("under_several")
        )
        .agg(bool_and(is_stored).alias("stored"), F.sum("copies").alias("copies"))
        .withColumn("copies", call_function("div", col("copies"), fan_out))
        .withColumn("has_one_key", col("under_one").isNotNull())
        .drop("under_one", "under_several")
    )


def _distinct_hub_ids(hub: DataFrame, business_key: str) -> DataFrame:
    """Deduplicate a hub's business keys to avoid join fan-out; replace the hub key with a flag."""
    hub_key = f"hk_{business_key}"
    ids = hub.dropna(subset=hub_key).select(business_key).distinct()
    return prepare_for_skew_join(ids, business_key).withColumn(hub_key, lit(True))


def reconcile_events(
    log: DataFrame, hubs: Hubs, link: DataFrame, history: DataFrame
) -> DataFrame:
    """Count the distinct events per date found in the log only, the vault only, or both."""
    pairs = hubs.trace(link.select(LINK_KEY, *HUB_PAIR).distinct())
    stored = history.select(HISTORY_KEY).distinct().join(pairs, LINK_KEY)
    stored = stored.withColumnRenamed("event_dt", "datetime")
    events = union_by_name(
        df.select(*PAIR, "event", "datetime", lit(from_log).alias("from_log"))
        for df, from_log in ((log, True), (stored, False))
    )
    in_log = col("in_log")
    in_vault = col("in_vault")
    return (
        events.groupBy(*PAIR, "event", "datetime")
        .agg(
            bool_or("from_log").alias("in_log"),
            bool_or(~col("from_log")).alias("in_vault"),
        )
        .groupBy(to_date("datetime").alias("event_date"))
        .agg(
            count_if(in_log & in_vault).alias("in_both"),
            count_if(~in_vault).alias("log_only"),
            count_if(~in_log).alias("vault_only"),
        )
    )


def profile_late_arrivals(
    log: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Count the late-arriving rows, resent rows and distinct event dates in each batch."""
    df = log.select(*LOG_COLUMNS, "load_dt")
    is_hot = detect_hot_keys(log, PAIR)
    row_counts = count_copies(
        _flag_resent_rows(df if is_hot is None else df.filter(~is_hot))
    )
    if is_hot is not None:
        # Only hot keys can have enough duplicates to justify the extra shuffle of pre-aggregating.
        # Their window partitions then contain at most one row per batch.
        row_counts = union_by_name(
            [row_counts, _flag_resent_rows(count_copies(df.filter(is_hot)))]
        )
    lag_days = date_diff(to_date("load_dt"), "event_date")
    return row_counts.groupBy("load_dt").agg(
        F.sum("copies").alias("row_count"),
        sum_if(col("event_date").isNull(), "copies").alias("undated_rows"),
        sum_if(lag_days > late_after_days, "copies").alias("late_rows"),
        F.max(lag_days).alias("max_lag_days"),
        count_distinct("event_date").alias("event_dates"),
        sum_if(col("resent"), "copies").alias("resent_rows"),
    )


def _flag_resent_rows(df: DataFrame) -> DataFrame:
    """Flag rows seen in an earlier batch as ``resent``, add ``event_date`` and drop log columns."""
    first_load_dt = F.min("load_dt").over(Window.partitionBy(*LOG_COLUMNS))
    return (
        df.withColumn("resent", col("load_dt") > first_load_dt)
        .withColumn("event_date", to_date("datetime"))
        .drop(*LOG_COLUMNS)
    )


def build_load_calendar(
    df: DataFrame, interval_days: int = LOAD_INTERVAL_DAYS
) -> DataFrame:
    """Count rows per ``table_name`` and load date, and the loads missed since the previous one.

    A load counts as missed once it is overdue by at least half an interval.
    """
    window = Window.partitionBy("table_name").orderBy("load_date")
    gap_days = col("days_since_previous")
    missed_loads = greatest(floor(gap_days / interval_days - 0.5), lit(0))
    return (
        df.groupBy("table_name", to_date("load_dt").alias("load_date"))
        .agg(count("*").alias("row_count"))
        .withColumn("previous", lag("load_date").over(window))
        .withColumn("days_since_previous", date_diff("load_date", "previous"))
        .withColumn("missed_loads", missed_loads)
        .drop("previous")
    )

"""Compute incremental vault rows from the staged log and the message feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rostervault.functions.events import is_join
from rostervault.functions.keys import hash_key
from rostervault.model import GROUP_HUB, HISTORY_KEY, HUB_PAIR, LINK_KEY, PAIR, USER_HUB
from rostervault.operators.increments import anti_join, distinct_anti_join, with_hub_key
from rostervault.operators.narrowing import prefilter_by_keys
from rostervault.operators.skew import count_copies
from rostervault.sources.scratch import MaterializedFrame, with_size_bounds, store
from rostervault.sources.tables import read_tables


@dataclass(frozen=True)
class Hubs:
    """The user and group hubs, which map between business keys and hash keys."""

    users: DataFrame
    groups: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Hubs":
        return cls(*read_tables(spark, data_dir, USER_HUB, GROUP_HUB))

    def resolve(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add both hash keys. By default, rows with an unknown user or group are dropped."""
        with_group_df = with_hub_key(df, self.groups, "group_id", how)
        return with_hub_key(with_group_df, self.users, "user_id", how)

    def trace(self, df: DataFrame) -> DataFrame:
        """Add both business keys, dropping rows with an unknown hash key."""
        with_group_df = df.join(
            self.groups.select("hk_group_id", "group_id"), "hk_group_id"
        )
        return with_group_df.join(
            self.users.select("hk_user_id", "user_id"), "hk_user_id"
        )


def with_link_key(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.select(hash_key(*HUB_PAIR).alias(LINK_KEY), *HUB_PAIR)


def staged_links(log_df: DataFrame, hubs: Hubs) -> DataFrame:
    """Return a link row for each distinct pair of known user and known group with a join event."""
    return with_link_key(hubs.resolve(log_df.filter(is_join()).select(PAIR).distinct()))


def new_links(log_df: DataFrame, hubs: Hubs, link_df: DataFrame) -> DataFrame:
    """Return staged link rows whose link key is not yet in the link table for any pair."""
    staged = store(staged_links(log_df, hubs), "staged-links")
    return anti_join(
        staged.rows, prefilter_by_keys(link_df, staged, [LINK_KEY]), [LINK_KEY]
    )


def to_satellite_columns(log_df: DataFrame) -> DataFrame:
    """Select the log columns, renamed to match the satellite."""
    return log_df.select(
        *PAIR, "user_id_from", "event", col("datetime").alias("event_dt")
    )


def linked_pairs(
    log_df: DataFrame, hubs: Hubs, link_df: DataFrame
) -> MaterializedFrame:
    """Return the log's pairs with each matching link key, its ``link_copies`` and ``hk_group_id``.

    Pairs are deduplicated before the hub joins, and only matching link rows are shuffled.
    """
    pairs = with_size_bounds(
        hubs.resolve(log_df.select(PAIR).distinct()), log_df.count(), "pairs"
    )
    link_keys_df = link_df.select(LINK_KEY, *HUB_PAIR)
    if pairs.is_small:
        linked_df = count_copies(
            link_keys_df.join(pairs.lookup(), HUB_PAIR), "link_copies"
        )
    else:
        prefiltered_df = prefilter_by_keys(link_keys_df, pairs, HUB_PAIR)
        linked_df = count_copies(prefiltered_df, "link_copies").join(
            pairs.rows, HUB_PAIR
        )
    return store(linked_df.drop("hk_user_id"), "linked-pairs")


def new_history(
    log_df: DataFrame, hubs: Hubs, link_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return satellite rows for a standard load, with ``hk_group_id`` and a ``copies`` count.

    Each new event of a linked pair counts once per combination of log row and link row. The anti
    join is not null-safe, so rows with a null event or timestamp are returned on every run.
    Duplicates on both sides are counted before the join to avoid row explosion in the shuffles.
    """
    links = linked_pairs(log_df, hubs, link_df)
    copies = (col("copies") * col("link_copies")).alias("copies")
    events_df = count_copies(to_satellite_columns(log_df)).join(links.lookup(), PAIR)
    events_df = events_df.select(*HISTORY_KEY, "user_id_from", "hk_group_id", copies)
    return anti_join(
        events_df, prefilter_by_keys(history_df, links, [LINK_KEY]), HISTORY_KEY
    )


def find_new_distinct_history(
    log_df: DataFrame, hubs: Hubs, link_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return satellite rows for an idempotent load: one per new event, with its lowest inviter ID.

    The anti join is null-safe, so a second run adds no rows.
    """
    links = linked_pairs(log_df, hubs, link_df)
    events_df = to_satellite_columns(log_df).distinct().join(links.lookup(), PAIR)
    existing_df = prefilter_by_keys(history_df, links, [LINK_KEY])
    return distinct_anti_join(
        events_df.select(*HISTORY_KEY, "user_id_from"), existing_df, HISTORY_KEY
    )


def find_new_message_links(
    dialogs_df: DataFrame, hub_df: DataFrame, business_key: str, link_df: DataFrame
) -> DataFrame:
    """Return new links between messages and known authors or groups, per ``business_key``."""
    join_keys = [f"hk_{business_key}", "hk_message_id"]
    matched_df = with_hub_key(
        dialogs_df.select("message_id", business_key), hub_df, business_key
    )
    pairs_df = matched_df.withColumn("hk_message_id", hash_key("message_id")).select(
        join_keys
    )
    return distinct_anti_join(pairs_df, link_df, join_keys)

"""Entry points that run the approximate queries on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rostervault.lineage import Load
from rostervault.model import ACTIVITY_LINK, DIALOGS, GROUP_LOG, HUB_PAIR
from rostervault.operators.bloom import build_filter, probe_filter
from rostervault.operators.similarity import similar_sets
from rostervault.plans.estimates import distinct_counts, distributions
from rostervault.plans.reports.conversion import GroupActivity
from rostervault.plans.vault.increments import Hubs, staged_links
from rostervault.sources.tables import read_table, read_tables
from rostervault.sources.warehouse import Warehouse

MIN_SIMILARITY = 0.5
MIN_SIMILAR_MEMBERS = 10


def approx_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish compact monthly summaries and use them to profile the log per month and overall."""
    summaries = distinct_counts.summarize_months(read_table(spark, data_dir, GROUP_LOG))
    published = Warehouse.branch(spark).publish("log_summaries", summaries, Load())
    return distinct_counts.profile_from_summaries(published)


def approx_group_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's added users, writers and conversion rate from sketches."""
    return distinct_counts.estimate_conversion(GroupActivity.read(spark, data_dir))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily, weekly and monthly active users for each day."""
    return distinct_counts.rolling_active_users(
        *read_tables(spark, data_dir, GROUP_LOG, DIALOGS)
    )


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tenure quantiles by join month for users who left a group."""
    return distributions.estimate_tenure_quantiles(
        read_table(spark, data_dir, GROUP_LOG)
    )


def approx_busiest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitter groups in the log using fixed memory."""
    return distributions.find_heavy_hitter_groups(
        read_table(spark, data_dir, GROUP_LOG)
    )


def approx_similar_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    min_similarity: float = MIN_SIMILARITY,
    min_members: int = MIN_SIMILAR_MEMBERS,
) -> DataFrame:
    """Find group pairs whose member sets have a Jaccard similarity of at least ``min_similarity``."""
    link = read_table(spark, data_dir, ACTIVITY_LINK)
    members = link.select("hk_group_id", "hk_user_id").toDF("set_id", "item")
    pairs = similar_sets(members, min_similarity, min_members)
    return pairs.toDF("hk_group_a", "hk_group_b", "shared_users", "similarity")


def approx_new_pair_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a Bloom filter of the link table and probe it to find definitely new staged pairs."""
    log, link = read_tables(spark, data_dir, GROUP_LOG, ACTIVITY_LINK)
    bloom_filter = Warehouse.branch(spark).publish(
        "link_filter", build_filter(link, HUB_PAIR), Load()
    )
    staged_pairs = staged_links(log, Hubs.read(spark, data_dir)).select(HUB_PAIR)
    return probe_filter(staged_pairs, bloom_filter, HUB_PAIR, "maybe_stored")

"""Recommend groups based on membership history.

Groups are clustered into communities by shared members. A group's score for a user is its share of
all recency-weighted joins, plus its share of its community's joins multiplied by the number of
groups the user has joined in that community.

The ranking within a community is therefore the same for all users, so each community needs only
one sorted candidate list. An additional global list contains every group. If a user has joined n
groups in a list, their top k unjoined groups are among its first n + k entries. This gives the
exact top k over all groups at a cost linear in the number of joins.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    desc,
    explode,
    least,
    lit,
    to_date,
    when,
)

from rostervault.functions.times import timestamp_ntz_literal
from rostervault.operators.communities import item_communities
from rostervault.operators.frames import union_by_name, top_per_key
from rostervault.operators.ranking import with_global_rank
from rostervault.operators.skew import explode_copies
from rostervault.operators.totals import with_group_totals
from rostervault.plans.membership.joins import first_joins
from rostervault.sources.scratch import MaterializedFrame, store

NUM_RECOMMENDATIONS = 5
TRAINING_CUTOFF = date(2024, 3, 1)
# Half-life of the exponential decay applied to join weights.
HALF_LIFE_DAYS = 180
# Pseudo-count added to each community's joins to shrink the noisy shares of small communities.
PRIOR_JOINS = 40


def recommend(
    log: DataFrame, cutoff: date = TRAINING_CUTOFF, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the ``top_k`` highest-scoring groups that each user has not joined."""
    weight = F.pow(0.5, date_diff(lit(cutoff), to_date("joined_at")) / HALF_LIFE_DAYS)
    joins = first_joins(log.filter(col("datetime") < timestamp_ntz_literal(cutoff)))
    joins = joins.select("user_id", "group_id", weight).toDF("owner", "item", "weight")
    joins = store(joins, "joins", weight=F.sum("weight"))
    top_items = select_top_items(joins, item_communities(joins), top_k)
    return top_items.toDF("user_id", "recommendation_rank", "group_id", "score")


def select_top_items(
    joins: MaterializedFrame, communities: MaterializedFrame, top_k: int
) -> DataFrame:
    """Return the ``rank``, ``item`` and ``score`` of the top unjoined items per ``owner``."""
    candidate_lists = _build_candidate_lists(joins, communities)
    joined_count = col("count")
    list_start = col("first_place")
    owner_lists = (
        joins.rows.join(candidate_lists.lookup(), "item")
        .groupBy("owner", list_start, "shelf_length")
        .count()
        .withColumn("copies", least(joined_count + top_k, "shelf_length"))
    )
    candidates = (
        explode_copies(owner_lists, "position")
        .withColumn("place", list_start + col("position") - 1)
        .join(candidate_lists.lookup(), "place")
        .select(
            "owner",
            "item",
            (col("popularity") + joined_count * col("affinity")).alias("score"),
        )
    )
    scored = (
        union_by_name([candidates, joins.rows])
        .groupBy("owner", "item")
        .agg(F.max("score").alias("score"), count("weight").alias("joined"))
        .filter(col("joined") == 0)
    )
    top_items = top_per_key(scored, ["owner"], [desc("score"), "item"], top_k)
    return top_items.select("owner", "rank", "item", "score")


def _build_candidate_lists(
    joins: MaterializedFrame, communities: MaterializedFrame
) -> MaterializedFrame:
    """Rank each item in its community list and the global list; ``place`` indexes all entries."""
    weight = col("weight")
    items = (
        joins.rows.groupBy("item")
        .agg(F.sum(weight).alias("weight"))
        .join(communities.lookup(), "item")
        .withColumn("general", explode(lit([False, True])))
        .select(
            "item",
            "general",
            when(col("general"), 0).otherwise(col("community_id")).alias("shelf"),
            (weight / lit(joins.totals["weight"] or 1.0)).alias("popularity"),
            when(col("general"), 0.0)
            .otherwise(weight / (col("volume") + PRIOR_JOINS))
            .alias("affinity"),
        )
    )
    list_keys = ["general", "shelf"]
    ranked = with_global_rank(items, [*list_keys, desc("popularity"), "item"], "place")
    list_bounds = {"first_place": F.min("place"), "shelf_length": count("*")}
    candidate_lists = with_group_totals(
        ranked, list_keys, communities.count + 1, **list_bounds
    )
    return store(candidate_lists.drop(*list_keys), "shelves")

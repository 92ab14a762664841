"""Analyses of the bipartite user-group membership graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, struct

from rostervault.model import HUB_PAIR
from rostervault.operators.communities import item_communities
from rostervault.operators.frames import union_by_name
from rostervault.operators.graphs import degree_core
from rostervault.operators.totals import with_group_totals
from rostervault.sources.scratch import store

CORE_MIN_GROUPS = 3
CORE_MIN_USERS = 10


def core(
    link: DataFrame, min_groups: int = CORE_MIN_GROUPS, min_users: int = CORE_MIN_USERS
) -> DataFrame:
    """Return the users and groups in the largest subgraph that meets both minimum degrees."""
    memberships = link.select(HUB_PAIR).toDF("user", "group")
    nodes = degree_core(memberships, {"user": min_groups, "group": min_users})
    return nodes.toDF("node_type", "hub_key", "core_degree")


def communities(link: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign each user and group to a community and add that community's user and group counts.

    Groups are connected by shared members and clustered by modularity. Each user is assigned to
    the community where their group count most exceeds the count expected from its size, so
    membership of a very large group carries little weight. The community ID is its minimum
    group key.
    """
    memberships = store(
        link.select(HUB_PAIR).toDF("owner", "item").distinct(), "memberships"
    )
    groups = item_communities(memberships, resolution)

    assigned = memberships.rows.join(groups.lookup(), "item")
    votes = assigned.groupBy("owner", "community_id", "volume").count()
    votes = with_group_totals(
        votes, ["owner"], memberships.count, degree=F.sum("count")
    )
    expected = resolution / max(memberships.count, 1) * col("degree") * col("volume")
    best_community = max_by(
        "community_id", struct(col("count") - expected, "community_id")
    )
    users = votes.groupBy("owner").agg(best_community.alias("community_id"))

    nodes = union_by_name(
        df.select(
            lit(node_type).alias("node_type"), col(key).alias("hub_key"), "community_id"
        )
        for node_type, df, key in (
            ("user", users, "owner"),
            ("group", groups.rows, "item"),
        )
    )
    nodes = store(nodes, "communities")
    is_user = col("node_type") == "user"
    sizes = {
        "community_users": count_if(is_user),
        "community_groups": count_if(~is_user),
    }
    nodes_with_sizes = with_group_totals(
        nodes.rows, ["community_id"], groups.count, **sizes
    )
    return nodes_with_sizes.select(*nodes.rows.columns, *sizes)

"""Entry points that run the graph analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rostervault.model import ACTIVITY_LINK, GROUP_LOG
from rostervault.plans.network import invitations, memberships
from rostervault.sources.tables import read_table


def invitation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each member's invitation chain within a group back to its root user."""
    return invitations.build_invitation_chains(read_table(spark, data_dir, GROUP_LOG))


def invitation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the invitation graph."""
    return invitations.components(read_table(spark, data_dir, GROUP_LOG))


def inviter_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users by PageRank, giving more weight to those who invite successful inviters."""
    return invitations.influence(read_table(spark, data_dir, GROUP_LOG))


def engaged_core(
    spark: SparkSession,
    data_dir: str,
    *,
    min_groups: int = memberships.CORE_MIN_GROUPS,
    min_users: int = memberships.CORE_MIN_USERS,
) -> DataFrame:
    """Find the membership graph's k-core, with separate minimum degrees for users and groups."""
    return memberships.core(
        read_table(spark, data_dir, ACTIVITY_LINK), min_groups, min_users
    )


def user_communities(
    spark: SparkSession, data_dir: str, *, resolution: float = 1.0
) -> DataFrame:
    """Detect communities of users and groups from shared memberships."""
    return memberships.communities(
        read_table(spark, data_dir, ACTIVITY_LINK), resolution
    )

"""Tests that queries expressible in SQL return exactly the same rows as DuckDB."""

import pytest

from rostervault.plans.estimates import queries as estimates
from rostervault.plans.estimates import sql as estimates_sql
from rostervault.plans.landing import queries as landing
from rostervault.plans.membership import queries as membership
from rostervault.plans.membership import sql as membership_sql
from rostervault.plans.network import queries as network
from rostervault.plans.network import sql as network_sql
from rostervault.plans.quality import queries as quality
from rostervault.plans.quality import sql as quality_sql
from rostervault.plans.reports import queries as reports
from rostervault.plans.reports import sql as reports_sql
from rostervault.plans.staging import queries as staging
from rostervault.plans.vault import queries as vault
from tests.support import assert_matches_sql, fetch_sql_rows


def make_case(query, sql, *ignored_columns):
    return pytest.param(query, sql, ignored_columns, id=query.__name__)


ORDERED_REPORTS = [
    make_case(reports.group_conversion, reports_sql.GROUP_CONVERSION),
    make_case(reports.group_conversion_add_only, reports_sql.ADD_ONLY_CONVERSION),
    make_case(reports.top_groups_by_writers, reports_sql.TOP_GROUPS_BY_WRITERS),
    make_case(reports.members_of_oldest_groups, reports_sql.OLDEST_GROUP_MEMBERS),
    make_case(quality.event_distribution, quality_sql.EVENT_DISTRIBUTION),
]
SKEW_HANDLING_CASES = [
    make_case(membership.event_sequence_anomalies, membership_sql.SEQUENCE_ANOMALIES),
    make_case(membership.membership_intervals, membership_sql.MEMBERSHIP_PERIODS),
    make_case(membership.daily_group_membership, membership_sql.DAILY_GROUP_SIZES),
    make_case(
        membership.messages_by_membership_state, membership_sql.MESSAGES_BY_STATE
    ),
    make_case(reports.time_to_first_message, reports_sql.FIRST_MESSAGE_DELAYS),
    make_case(network.invitation_chains, network_sql.INVITATION_CHAINS),
    make_case(network.invitation_components, network_sql.INVITATION_COMPONENTS),
    make_case(estimates.approx_similar_groups, estimates_sql.SIMILAR_GROUPS),
]


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("query, sql, unstated", SKEW_HANDLING_CASES)
def test_skew_handling_paths_match_sql(spark, messy_data, query, sql, unstated):
    assert_matches_sql(query(spark, messy_data), sql, messy_data, unstated)


@pytest.mark.parametrize("query, sql, unstated", ORDERED_REPORTS)
def test_reports_match_sql_row_order(spark, medium_data, query, sql, unstated):
    rows = query(spark, medium_data).drop(*unstated).collect()
    assert list(map(tuple, rows)) == fetch_sql_rows(sql, medium_data)

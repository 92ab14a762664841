"""DuckDB SQL equivalents of the engagement reports."""

from rostervault.functions.sql import percent
from rostervault.plans.membership.sql import FIRST_JOINS

_WRITERS = """
writers AS (
    SELECT DISTINCT hk_group_id, hk_user_id
    FROM l_groups_dialogs JOIN l_user_message USING (hk_message_id)
)"""


def group_counts(link_table: str = "l_user_group_activity") -> str:
    """Build CTEs for per-group ``counts`` and the conversion rates of the ten ``oldest`` groups."""
    return f"""{_WRITERS}, members AS (
    SELECT DISTINCT hk_group_id, hk_user_id FROM {link_table}
), counts AS (
    SELECT hk_group_id, registration_dt,
           (SELECT count(*) FROM members WHERE hk_group_id = hub.hk_group_id) AS joined,
           (SELECT count(*) FROM writers WHERE hk_group_id = hub.hk_group_id) AS wrote,
           (SELECT count(*) FROM members NATURAL JOIN writers WHERE hk_group_id = hub.hk_group_id)
               AS did_both
    FROM h_groups AS hub
), oldest AS (
    SELECT hk_group_id, joined AS cnt_added_users, wrote AS cnt_users_in_group_with_messages,
           {percent("wrote", "joined")} AS group_conversion
    FROM counts ORDER BY registration_dt NULLS LAST, hk_group_id LIMIT 10
)"""


GROUP_CONVERSION = (
    f"WITH {group_counts()} FROM oldest ORDER BY group_conversion DESC, hk_group_id"
)

ADD_ONLY_CONVERSION = f"""
WITH added AS (
    FROM l_user_group_activity
    SEMI JOIN (FROM s_auth_history WHERE event = 'add') USING (hk_l_user_group_activity)
), {group_counts("added")}
FROM oldest ORDER BY group_conversion DESC, hk_group_id
"""

TOP_GROUPS_BY_WRITERS = f"""
WITH {_WRITERS}
SELECT hk_group_id, count(*) AS cnt_users_in_group_with_messages
FROM writers GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

OLDEST_GROUP_MEMBERS = f"""
WITH {group_counts()} SELECT hk_group_id, cnt_added_users FROM oldest ORDER BY 2 DESC, 1
"""

ALL_GROUP_CONVERSION = f"""
WITH {group_counts()}
SELECT hk_group_id, joined AS cnt_added_users, wrote AS cnt_users_in_group_with_messages,
       did_both AS member_writers, wrote - did_both AS outside_writers,
       {percent("wrote", "joined")} AS group_conversion,
       {percent("did_both", "joined")} AS member_conversion
FROM counts
"""

COHORT_CONVERSION = f"""
WITH {group_counts()}
SELECT date_trunc('month', registration_dt)::DATE AS cohort_month, count(*) AS group_count,
       count(*) FILTER (joined > 0 AND wrote = 0) AS silent_groups,
       sum(joined)::BIGINT AS members, sum(wrote)::BIGINT AS writers,
       {percent("sum(wrote)", "sum(joined)")} AS conversion
FROM counts GROUP BY 1
"""

_FIRST_MESSAGE_DELAY_CTES = f"""{FIRST_JOINS}, waits AS (
    SELECT *, (SELECT epoch_us(min(message_ts)) FROM dialogs
               WHERE group_id = joins.group_id AND user_id = joins.user_id
                 AND message_ts >= joined_at) - epoch_us(joined_at) AS wait
    FROM first_joins AS joins
)"""

JOIN_TYPE_CONVERSION = f"""
WITH {_FIRST_MESSAGE_DELAY_CTES}
SELECT date_trunc('month', joined_at)::DATE AS join_month, join_type, count(*) AS joiners,
       count(wait) AS writers, {percent("count(wait)", "count(*)")} AS conversion
FROM waits GROUP BY 1, 2
"""

FIRST_MESSAGE_DELAYS = f"""
WITH {_FIRST_MESSAGE_DELAY_CTES}
SELECT group_id, count(*) AS joiners, count(wait) AS writers,
       count(*) FILTER (wait <= 86400000000) AS within_day,
       median(wait) / 1e6 AS median_wait_seconds
FROM waits GROUP BY 1
"""

TOP_INVITERS = """
WITH inviters AS (
    SELECT group_id, user_id_from, count(DISTINCT user_id) AS invitees,
           count(DISTINCT user_id) FILTER (wrote) AS writing_invitees
    FROM group_log
    LEFT JOIN (SELECT DISTINCT group_id, user_id, true AS wrote FROM dialogs)
         USING (group_id, user_id)
    WHERE event = 'add' AND user_id_from <> user_id GROUP BY 1, 2
)
SELECT group_id,
       (row_number() OVER (PARTITION BY group_id ORDER BY invitees DESC, user_id_from))::INT
           AS inviter_rank,
       user_id_from, invitees, writing_invitees
FROM inviters QUALIFY inviter_rank <= 3
"""

USER_ACTIVITY = """
WITH events AS (
    SELECT hk_user_id, hk_group_id, event
    FROM l_user_group_activity LEFT JOIN s_auth_history USING (hk_l_user_group_activity)
), posts AS (
    SELECT hk_user_id, hk_message_id, hk_group_id
    FROM l_user_message LEFT JOIN l_groups_dialogs USING (hk_message_id)
)
SELECT hk_user_id, user_id, memberships.*, invited.*, written.*
FROM h_users AS hub,
LATERAL (SELECT count(DISTINCT hk_group_id) AS groups_joined,
                count(DISTINCT hk_group_id) FILTER (event = 'create') AS groups_created,
                count(DISTINCT hk_group_id) FILTER (event = 'leave') AS groups_left
         FROM events WHERE hk_user_id = hub.hk_user_id) AS memberships,
LATERAL (SELECT count(DISTINCT hk_l_user_group_activity) AS invitations
         FROM s_auth_history WHERE event = 'add' AND user_id_from = hub.user_id) AS invited,
LATERAL (SELECT count(DISTINCT hk_message_id) AS messages,
                count(DISTINCT hk_group_id) AS groups_written
         FROM posts WHERE hk_user_id = hub.hk_user_id) AS written
"""

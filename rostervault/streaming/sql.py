"""DuckDB reference queries for the streaming jobs' output once all input has been processed."""

from rostervault.functions.sql import EVENT_RANK, IS_JOIN, IS_KNOWN_EVENT, percent
from rostervault.plans.staging.sql import LOADED_LINES
from rostervault.plans.vault.sql import NEW_DISTINCT_HISTORY

STAGED_LINES = f"WITH {LOADED_LINES} FROM loaded"

# Exclude the inviter, because its value depends on which of an event's rows arrives first.
APPENDED_EVENTS = (
    f"SELECT hk_l_user_group_activity, event, event_dt FROM ({NEW_DISTINCT_HISTORY})"
)

DAILY_EVENT_COUNTS = """
SELECT datetime::DATE AS event_date, event, count(*) AS event_count,
       count(user_id_from) AS invited_rows, count(DISTINCT user_id) AS unique_users
FROM group_log GROUP BY 1, 2
"""

CURRENT_MEMBERSHIP = f"""
SELECT group_id, user_id, arg_max(event, (datetime, {EVENT_RANK})) AS last_event,
       max(datetime) AS last_event_dt, last_event <> 'leave' AS is_member,
       min(datetime) FILTER ({IS_JOIN}) AS first_join_dt
FROM group_log WHERE {IS_KNOWN_EVENT} AND datetime IS NOT NULL GROUP BY 1, 2
"""

LIVE_CONVERSION = f"""
SELECT group_id, count(DISTINCT joiner) AS cnt_added_users,
       count(DISTINCT writer) AS cnt_users_in_group_with_messages,
       {percent("count(DISTINCT writer)", "count(DISTINCT joiner)")} AS group_conversion
FROM (SELECT group_id, user_id AS joiner FROM group_log WHERE {IS_JOIN}
      UNION ALL BY NAME
      SELECT group_id, user_id AS writer FROM dialogs WHERE user_id IS NOT NULL)
WHERE group_id IS NOT NULL GROUP BY 1
"""

FIRST_DAY_MESSAGES = f"""
SELECT DISTINCT group_id, user_id, datetime AS joined_at, message_id, message_ts
FROM group_log JOIN dialogs USING (group_id, user_id)
WHERE {IS_JOIN} AND message_ts BETWEEN datetime AND datetime + INTERVAL 24 HOUR
"""

INVITE_BURSTS = """
WITH gaps AS (
    SELECT *, datetime > lag(datetime) OVER (PARTITION BY user_id_from ORDER BY datetime)
                         + INTERVAL 10 MINUTE AS opens
    FROM group_log WHERE event = 'add' AND datetime IS NOT NULL AND user_id_from IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id_from ORDER BY datetime) AS burst
    FROM gaps
)
SELECT user_id_from, min(datetime) AS burst_start, max(datetime) AS burst_end,
       count(DISTINCT user_id) AS invitees, count(DISTINCT group_id) AS group_count
FROM numbered GROUP BY user_id_from, burst HAVING invitees >= 10
"""

"""DuckDB SQL equivalents of the membership analyses."""

from rostervault.functions.sql import EVENT_RANK, IS_JOIN, IS_KNOWN_EVENT, percent

# CTE that selects the first join of each group-user pair.
FIRST_JOINS = f"""
first_joins AS (
    SELECT group_id, user_id, datetime AS joined_at, min(user_id_from) AS inviter,
           CASE WHEN bool_or(event = 'create') THEN 'created'
                WHEN count(user_id_from) > 0 THEN 'invited' ELSE 'unaided' END AS join_type
    FROM (FROM group_log WHERE {IS_JOIN}
          QUALIFY datetime = min(datetime) OVER (PARTITION BY group_id, user_id))
    GROUP BY 1, 2, 3
)"""

_ORDERED = f"""
events AS (
    SELECT DISTINCT group_id, user_id, event, datetime, {EVENT_RANK} AS rank
    FROM group_log WHERE {IS_KNOWN_EVENT} AND datetime IS NOT NULL
), ordered AS (
    SELECT *, lag(event) OVER pair AS event_before, lag(datetime) OVER pair AS time_before
    FROM events WINDOW pair AS (PARTITION BY group_id, user_id ORDER BY datetime, rank)
), effective AS (
    FROM ordered WHERE (event = 'leave') <> (coalesce(event_before, 'leave') = 'leave')
)"""

SEQUENCE_ANOMALIES = f"""
WITH {_ORDERED}
SELECT group_id, user_id, event, datetime,
       CASE WHEN event = 'leave' AND event_before IS NULL THEN 'leave_without_join'
            WHEN event = 'leave' AND event_before = 'leave' THEN 'repeated_leave'
            WHEN event <> 'leave' AND event_before <> 'leave' AND time_before < datetime
                THEN 'repeated_join' END AS anomaly
FROM ordered WHERE anomaly IS NOT NULL
"""

MEMBERSHIP_PERIODS = f"""
WITH {_ORDERED}
SELECT group_id, user_id, ((row_number() OVER pair + 1) // 2)::INT AS period_no,
       datetime AS valid_from, lead(datetime) OVER pair AS valid_to, event AS opened_by
FROM effective WINDOW pair AS (PARTITION BY group_id, user_id ORDER BY datetime, rank)
QUALIFY event <> 'leave'
"""

DAILY_GROUP_SIZES = f"""
WITH {_ORDERED}, days AS (
    SELECT group_id, datetime::DATE AS event_date, count(*) FILTER (event <> 'leave') AS joined,
           count(*) FILTER (event = 'leave') AS departed
    FROM effective GROUP BY 1, 2
)
SELECT *, (sum(joined - departed) OVER (PARTITION BY group_id ORDER BY event_date))::BIGINT
              AS members
FROM days
"""

MESSAGES_BY_STATE = f"""
WITH {_ORDERED}, states AS (
    SELECT group_id, user_id IS NULL OR message_ts IS NULL AS unknown,
           (SELECT arg_max(event, (datetime, rank)) FROM events
            WHERE group_id = messages.group_id AND user_id = messages.user_id
              AND datetime <= message_ts) AS event
    FROM (SELECT DISTINCT * FROM dialogs WHERE group_id IS NOT NULL) AS messages
)
SELECT group_id, count(*) FILTER ({IS_JOIN}) AS by_members,
       count(*) FILTER (event = 'leave') AS by_former_members,
       count(*) FILTER (event IS NULL AND NOT unknown) AS by_outsiders,
       count(*) FILTER (unknown) AS undetermined
FROM states GROUP BY 1
"""

COHORT_RETENTION = f"""
WITH {_ORDERED}, {FIRST_JOINS}, pair_months AS (
    SELECT group_id, user_id, date_trunc('month', joined_at)::DATE AS cohort_month,
           unnest(range(date_diff('month', joined_at, (SELECT max(datetime) FROM events)) + 1))::INT
               AS months_after
    FROM first_joins
), states AS (
    SELECT group_id, user_id, cohort_month, months_after, arg_max(event, (datetime, rank)) AS last
    FROM pair_months JOIN events USING (group_id, user_id)
    WHERE datetime < cohort_month + to_months(months_after + 1) GROUP BY ALL
)
SELECT cohort_month, months_after, count(*) AS cohort_size,
       count(*) FILTER (last <> 'leave') AS retained,
       {percent("retained", "cohort_size")} AS retention
FROM states GROUP BY 1, 2
"""

POINT_IN_TIME = f"""
SELECT hk_l_user_group_activity, snapshot_date, event, event_dt, event <> 'leave' AS is_member
FROM s_auth_history
JOIN (SELECT unnest(['2023-01-01', '2023-04-01', '2023-07-01', '2023-10-01', '2024-01-01'])::DATE
                 AS snapshot_date) ON event_dt < snapshot_date
WHERE {IS_KNOWN_EVENT}
QUALIFY row_number() OVER (PARTITION BY hk_l_user_group_activity, snapshot_date
                           ORDER BY event_dt DESC, {EVENT_RANK} DESC) = 1
"""

MERGED_MEMBERSHIP = f"""
WITH events AS (
    SELECT hk_group_id, hk_user_id, event, event_dt, true AS stored
    FROM s_auth_history JOIN l_user_group_activity USING (hk_l_user_group_activity)
    UNION ALL
    SELECT hk_group_id, hk_user_id, event, datetime, false
    FROM group_log JOIN h_users USING (user_id) JOIN h_groups USING (group_id)
)
SELECT hk_group_id, hk_user_id, event AS last_event, event_dt AS last_event_dt,
       event <> 'leave' AS is_member,
       CASE WHEN stored THEN 'unchanged' WHEN bool_or(stored) OVER pair THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM events WHERE {IS_KNOWN_EVENT} AND event_dt IS NOT NULL
WINDOW pair AS (PARTITION BY hk_group_id, hk_user_id)
QUALIFY row_number() OVER (pair ORDER BY event_dt DESC, {EVENT_RANK} DESC, stored DESC) = 1
"""

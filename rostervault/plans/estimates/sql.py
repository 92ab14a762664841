"""DuckDB queries that compute exact reference values for the estimates."""

from rostervault.functions.sql import IS_JOIN
from rostervault.plans.membership.sql import FIRST_JOINS

EXACT_MONTHLY_PROFILE = """
SELECT coalesce(month, 'all') AS period, count(*) AS total_events,
       count(DISTINCT group_id) AS groups, count(DISTINCT user_id) AS users,
       count(DISTINCT (group_id, user_id)) AS pairs
FROM (SELECT *, coalesce(strftime(datetime, '%Y-%m'), 'undated') AS month FROM group_log)
GROUP BY ROLLUP (month)
"""

EXACT_ACTIVE_USERS = """
WITH activity AS (
    FROM (SELECT user_id, datetime::DATE AS day FROM group_log
          UNION SELECT user_id, message_ts::DATE FROM dialogs)
    WHERE user_id IS NOT NULL
)
SELECT activity_date, count(DISTINCT user_id) FILTER (day = activity_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > activity_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d
FROM (SELECT DISTINCT day AS activity_date FROM activity)
JOIN activity ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY 1
"""

TENURES_BY_MONTH = f"""
WITH {FIRST_JOINS}, stays AS (
    SELECT joined_at, (epoch_us(min(datetime)) - epoch_us(joined_at)) / 1e6 AS seconds
    FROM first_joins JOIN group_log USING (group_id, user_id)
    WHERE event = 'leave' AND datetime >= joined_at GROUP BY group_id, user_id, joined_at
)
SELECT date_trunc('month', joined_at)::DATE AS join_month, list(seconds ORDER BY seconds) AS stays
FROM stays GROUP BY 1
"""

ROWS_PER_GROUP = "SELECT group_id, count(*) AS row_count FROM group_log GROUP BY 1"

SIMILAR_GROUPS = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY hk_group_id) AS size
    FROM (SELECT DISTINCT hk_group_id, hk_user_id FROM l_user_group_activity) QUALIFY size >= 10
)
SELECT a.hk_group_id AS hk_group_a, b.hk_group_id AS hk_group_b, count(*) AS shared_users,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members AS a JOIN members AS b ON a.hk_user_id = b.hk_user_id AND a.hk_group_id < b.hk_group_id
GROUP BY 1, 2, a.size, b.size HAVING similarity >= 0.5
"""

STAGED_PAIRS_STORED = f"""
SELECT hk_user_id, hk_group_id, count(hk_l_user_group_activity) > 0 AS stored
FROM (SELECT hk_user_id, hk_group_id
      FROM group_log JOIN h_users USING (user_id) JOIN h_groups USING (group_id) WHERE {IS_JOIN})
LEFT JOIN l_user_group_activity USING (hk_user_id, hk_group_id)
GROUP BY 1, 2
"""

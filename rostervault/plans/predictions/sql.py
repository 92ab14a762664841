"""DuckDB SQL queries that produce the ground truth for model evaluation."""

from rostervault.functions.sql import IS_JOIN
from rostervault.plans.membership.sql import FIRST_JOINS


def _held_out_labels(events_sql: str, days: int) -> str:
    """Build a query for March to May 2024 joins with their label and historical group rate."""
    return f"""
WITH {FIRST_JOINS}, examples AS (
    SELECT group_id, user_id, joined_at,
           EXISTS (FROM ({events_sql}) WHERE group_id = joins.group_id AND user_id = joins.user_id
                   AND time >= joined_at AND time < joined_at + INTERVAL {days} DAY)::INT AS label
    FROM first_joins AS joins
), training AS (
    FROM examples WHERE joined_at + INTERVAL {days} DAY <= '2024-03-01'
)
SELECT *, coalesce((SELECT avg(label) FROM training WHERE group_id = examples.group_id),
                   (SELECT avg(label) FROM training)) AS group_rate
FROM examples WHERE joined_at >= '2024-03-01' AND joined_at < '2024-06-01'
"""


HELD_OUT_WRITES = _held_out_labels("SELECT *, message_ts AS time FROM dialogs", 14)
HELD_OUT_LEAVES = _held_out_labels(
    "SELECT *, datetime AS time FROM group_log WHERE event = 'leave'", 30
)

JOINS_AROUND_CUTOFF = f"""
WITH {FIRST_JOINS} SELECT user_id, group_id, joined_at < '2024-03-01' AS known FROM first_joins
"""

JOINS_AROUND_FORECAST = f"""
WITH {FIRST_JOINS}
SELECT group_id,
       count(*) FILTER (joined_at::DATE BETWEEN '2024-05-04' AND '2024-05-31') AS recent_joins,
       count(*) FILTER (joined_at::DATE BETWEEN '2024-06-01' AND '2024-06-28') AS coming_joins
FROM first_joins GROUP BY 1 HAVING min(joined_at) < '2024-06-01'
"""

GROUP_FEATURES = f"""
WITH members AS (
    SELECT group_id, user_id, bool_or(event = 'add' AND user_id_from IS NOT NULL) AS invited,
           bool_or(event = 'leave') AS departed
    FROM group_log GROUP BY 1, 2 HAVING bool_or({IS_JOIN})
)
SELECT group_id, count(*) AS members, count(*) FILTER (invited) / count(*) AS invited_share,
       count(*) FILTER (departed) / count(*) AS leave_share, count(wrote) / count(*) AS writer_share
FROM members LEFT JOIN (SELECT DISTINCT group_id, user_id, true AS wrote FROM dialogs)
     USING (group_id, user_id)
GROUP BY 1
"""

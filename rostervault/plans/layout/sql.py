"""DuckDB SQL equivalents of the catalog and layout jobs."""

from rostervault.plans.staging.sql import CLEANED_RAW_LOG
from rostervault.plans.vault.sql import build_loaded_vault_ctes

# Excludes the comments, whose text comes directly from the table definitions.
CATALOG_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, table_name, column_name, ordinal_position AS column_position,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(data_type) END AS data_type,
           filled_rows
    FROM information_schema.columns
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*)
          INTO NAME column_name VALUE filled_rows) USING (column_name)
    WHERE table_name = '{table}'
    """
    for layer, table in (
        ("staging", "group_log"),
        ("dwh", "l_user_group_activity"),
        ("dwh", "s_auth_history"),
    )
)

LOG_PARTITIONS = """
SELECT datetime::DATE AS event_date, count(*) AS row_count,
       count(DISTINCT (group_id, user_id)) AS unique_pairs, count(DISTINCT load_dt) AS deliveries,
       min(datetime) AS earliest_event, max(datetime) AS latest_event
FROM group_log GROUP BY 1
"""

HISTORY_TOTALS = """
SELECT hk_l_user_group_activity, link_rows, count(history.hk_l_user_group_activity) AS history_rows,
       count(*) FILTER (event = 'add') AS add_rows,
       min(event_dt) FILTER (event = 'add') AS first_add_dt
FROM (SELECT hk_l_user_group_activity, count(*) AS link_rows FROM l_user_group_activity GROUP BY 1)
LEFT JOIN s_auth_history AS history USING (hk_l_user_group_activity)
GROUP BY 1, 2
"""

AGE_BUCKETS = """
WITH days AS (
    SELECT 'group_log' AS table_name, datetime::DATE AS day FROM group_log
    UNION ALL SELECT 'l_user_group_activity', load_dt::DATE FROM l_user_group_activity
    UNION ALL SELECT 's_auth_history', load_dt::DATE FROM s_auth_history
), tiers AS (
    SELECT *, CASE WHEN day IS NULL THEN 'undated'
                   WHEN date_diff('year', day, max(day) OVER own) >= 2 THEN 'year'
                   WHEN date_diff('month', day, max(day) OVER own) >= 3 THEN 'month'
                   ELSE 'day' END AS tier
    FROM days WINDOW own AS (PARTITION BY table_name)
)
SELECT table_name, tier, date_trunc(nullif(tier, 'undated'), day)::DATE AS bucket_start,
       count(*) AS row_count, count(DISTINCT day) AS day_count
FROM tiers GROUP BY ALL
"""

# Excludes load_dt, which depends on when the job runs.
SEGMENTED_PAIRS = f"""
WITH staged AS (FROM ({CLEANED_RAW_LOG}) WHERE rejected_reason IS NULL), {build_loaded_vault_ctes("staged")},
own_links AS (FROM all_links JOIN h_users USING (hk_user_id) JOIN h_groups USING (hk_group_id))
SELECT group_id, user_id, count(*) AS staged_rows, 's3' AS load_src,
       (SELECT count(*) FROM own_links AS link
        WHERE (link.group_id, link.user_id) = (pair.group_id, pair.user_id)) AS link_rows,
       (SELECT count(*)
        FROM (SELECT DISTINCT hk_l_user_group_activity, group_id, user_id FROM own_links) AS link
        JOIN all_history USING (hk_l_user_group_activity)
        WHERE (link.group_id, link.user_id) = (pair.group_id, pair.user_id)) AS history_rows
FROM staged AS pair GROUP BY group_id, user_id
"""

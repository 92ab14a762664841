"""DuckDB SQL equivalents of the data quality profiles, checks and audits."""

from rostervault.functions.sql import IS_JOIN, IS_KNOWN_EVENT, hash_key, normalize_nulls

LOG_PROFILE = """
SELECT count(*) AS total_events, count(DISTINCT group_id) AS unique_groups,
       count(DISTINCT user_id) AS unique_users, count(user_id_from) AS invited_users,
       min(datetime) AS earliest_event, max(datetime) AS latest_event
FROM group_log
"""

EVENT_DISTRIBUTION = """
SELECT event, sum(copies)::BIGINT AS event_count, count(*) AS unique_users
FROM (SELECT event, user_id, count(*) AS copies FROM group_log GROUP BY ALL)
GROUP BY ALL ORDER BY event NULLS LAST
"""

NULL_COUNTS = """
SELECT count(*) - count(group_id) AS null_group_id, count(*) - count(user_id) AS null_user_id,
       count(*) - count(event) AS null_event, count(*) - count(datetime) AS null_datetime,
       null_group_id + null_user_id + null_event + null_datetime > 0 AS has_nulls
FROM group_log
"""

MISSING_REQUIRED_FIELDS = f"""
SELECT line_no, list(name ORDER BY name) AS missing_columns
FROM (SELECT line_no, 'group_id' AS name FROM raw_group_log WHERE {normalize_nulls("group_id")} IS NULL
      UNION ALL
      SELECT line_no, 'user_id' FROM raw_group_log WHERE {normalize_nulls("user_id")} IS NULL)
GROUP BY line_no
"""

OVERLONG_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS bad_value,
           length({column})::INT AS value_length, {limit} AS max_length, count(*) AS row_count
    FROM {table} WHERE length({column}) > {limit} GROUP BY {column}
    """
    for table, column, limit in (
        ("raw_group_log", "event", 10),
        ("group_log", "event", 10),
        ("s_auth_history", "event", 10),
        ("group_log", "load_src", 20),
        ("l_user_group_activity", "load_src", 20),
        ("s_auth_history", "load_src", 20),
    )
)

DUPLICATE_LINK_KEYS = """
SELECT hk_l_user_group_activity, count(*) AS row_count,
       count(DISTINCT (hk_user_id, hk_group_id)) AS distinct_pairs,
       min(load_dt) AS first_load_dt, max(load_dt) AS last_load_dt
FROM l_user_group_activity GROUP BY ALL HAVING count(*) > 1
"""

ORPHANS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS constraint_name, {column} AS missing_key, count(*) AS orphan_rows
    FROM {child} ANTI JOIN {parent} USING ({column}) GROUP BY {column}
    """
    for name, child, parent, column in (
        ("link_user", "l_user_group_activity", "h_users", "hk_user_id"),
        ("link_group", "l_user_group_activity", "h_groups", "hk_group_id"),
        (
            "history_link",
            "s_auth_history",
            "l_user_group_activity",
            "hk_l_user_group_activity",
        ),
    )
)

HASH_KEY_MISMATCHES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS stored_key, {hash_key(*input_cols)} AS expected_key,
           count(*) AS row_count
    FROM {table} WHERE stored_key <> expected_key GROUP BY ALL
    """
    for table, key, *input_cols in (
        ("h_users", "hk_user_id", "user_id"),
        ("h_groups", "hk_group_id", "group_id"),
        (
            "l_user_group_activity",
            "hk_l_user_group_activity",
            "hk_user_id",
            "hk_group_id",
        ),
    )
)

LINK_KEY_COLLISIONS = f"""
WITH claims AS (
    SELECT hk_l_user_group_activity, hk_user_id, hk_group_id, true AS stored
    FROM l_user_group_activity
    UNION ALL
    SELECT {hash_key("hk_user_id", "hk_group_id")}, hk_user_id, hk_group_id, false
    FROM group_log JOIN h_users USING (user_id) JOIN h_groups USING (group_id) WHERE {IS_JOIN}
)
SELECT hk_l_user_group_activity, hk_user_id, hk_group_id,
       bool_or(stored) AS is_stored, bool_or(NOT stored) AS is_staged
FROM claims GROUP BY 1, 2, 3
QUALIFY count(*) OVER (PARTITION BY hk_l_user_group_activity) > 1
"""

HISTORY_DUPLICATES = """
SELECT hk_l_user_group_activity, event, event_dt, count(*) AS row_count,
       count(DISTINCT load_dt) AS load_count, count(DISTINCT user_id_from) AS inviter_count
FROM s_auth_history GROUP BY ALL HAVING count(*) > 1
"""

STAGED_ROW_OUTCOMES = """
WITH keys AS (
    SELECT user_id, group_id, hk_l_user_group_activity AS link_key
    FROM l_user_group_activity JOIN h_users USING (hk_user_id) JOIN h_groups USING (hk_group_id)
), unstored AS (
    SELECT DISTINCT group_id, user_id, event, datetime
    FROM group_log AS log JOIN keys USING (group_id, user_id)
    ANTI JOIN s_auth_history AS history ON hk_l_user_group_activity = link_key
         AND history.event = log.event AND event_dt = datetime
)
SELECT load_dt,
       CASE WHEN log.group_id NOT IN (SELECT group_id FROM h_groups) THEN 'unknown_group'
            WHEN log.user_id NOT IN (SELECT user_id FROM h_users) THEN 'unknown_user'
            WHEN NOT EXISTS (FROM keys WHERE user_id = log.user_id AND group_id = log.group_id)
                THEN 'no_link'
            WHEN unstored.user_id IS NULL THEN 'already_stored' ELSE 'new' END AS outcome,
       count(*) AS row_count, count(DISTINCT (log.group_id, log.user_id)) AS pair_count
FROM group_log AS log
LEFT JOIN unstored ON unstored.group_id = log.group_id AND unstored.user_id = log.user_id
     AND unstored.event IS NOT DISTINCT FROM log.event
     AND unstored.datetime IS NOT DISTINCT FROM log.datetime
GROUP BY 1, 2
"""

EVENT_RECONCILIATION = """
WITH staged AS (
    SELECT group_id, user_id, event, datetime FROM group_log
), vault AS (
    SELECT group_id, user_id, event, event_dt
    FROM s_auth_history JOIN l_user_group_activity USING (hk_l_user_group_activity)
    JOIN h_users USING (hk_user_id) JOIN h_groups USING (hk_group_id)
), sides AS (
    SELECT 'both' AS side, datetime FROM (FROM staged INTERSECT FROM vault)
    UNION ALL SELECT 'log', datetime FROM (FROM staged EXCEPT FROM vault)
    UNION ALL SELECT 'vault', event_dt FROM (FROM vault EXCEPT FROM staged)
)
SELECT datetime::DATE AS event_date, count(*) FILTER (side = 'both') AS in_both,
       count(*) FILTER (side = 'log') AS log_only, count(*) FILTER (side = 'vault') AS vault_only
FROM sides GROUP BY ALL
"""

LATE_ARRIVALS = """
SELECT load_dt, count(*) AS row_count, count(*) - count(datetime) AS undated_rows,
       count(*) FILTER (lag > 7) AS late_rows, max(lag)::INT AS max_lag_days,
       count(DISTINCT datetime::DATE) AS event_dates,
       count(*) FILTER (load_dt > first_load) AS resent_rows
FROM (SELECT *, load_dt::DATE - datetime::DATE AS lag, min(load_dt)
             OVER (PARTITION BY group_id, user_id, user_id_from, event, datetime) AS first_load
      FROM group_log)
GROUP BY load_dt
"""

_LOAD_DAYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, load_dt::DATE AS load_date, count(*) AS row_count
    FROM {table} GROUP BY load_date
    """
    for table in (
        "group_log",
        "l_user_group_activity",
        "s_auth_history",
        "l_user_message",
        "l_groups_dialogs",
    )
)
LOAD_CALENDAR = f"""
SELECT *, greatest((days_since_previous + 3) // 7 - 1, 0)::BIGINT AS missed_loads
FROM (SELECT *, (load_date - lag(load_date) OVER (PARTITION BY table_name
                 ORDER BY load_date NULLS FIRST))::INT AS days_since_previous
      FROM ({_LOAD_DAYS}))
"""


def _violation_queries(
    table: str, required_cols: str, key: str = "", **foreign_keys: str
) -> list[str]:
    counts = {
        ("not_null", name): f"count(*) - count({name})"
        for name in required_cols.split(", ")
    }
    counts["max_length", "load_src"] = "count(*) FILTER (length(load_src) > 20)"
    if table in ("group_log", "s_auth_history"):
        counts["max_length", "event"] = "count(*) FILTER (length(event) > 10)"
        counts["allowed_values", "event"] = f"count(*) FILTER (NOT {IS_KNOWN_EVENT})"
    if key:
        counts["primary_key", key] = f"count(*) - count(DISTINCT ({key}))"
    for name, parent in foreign_keys.items():
        parent_keys_sql = f"SELECT {name} FROM {parent}"
        counts["foreign_key", name] = (
            f"count(*) FILTER ({name} NOT IN ({parent_keys_sql}))"
        )
    return [
        f"""SELECT '{table}' AS table_name, '{rule}' AS rule, '{columns}' AS column_names,
                   {count_expr} AS violating_rows FROM {table}"""
        for (rule, columns), count_expr in counts.items()
    ]


CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    _violation_queries("group_log", "group_id, user_id")
    + _violation_queries("h_users", "hk_user_id, user_id", "hk_user_id")
    + _violation_queries("h_groups", "hk_group_id, group_id", "hk_group_id")
    + _violation_queries(
        "l_user_message", "hk_user_id, hk_message_id", "hk_user_id, hk_message_id"
    )
    + _violation_queries(
        "l_groups_dialogs", "hk_group_id, hk_message_id", "hk_group_id, hk_message_id"
    )
    + _violation_queries(
        "l_user_group_activity",
        "hk_l_user_group_activity, hk_user_id, hk_group_id",
        "hk_l_user_group_activity",
        hk_user_id="h_users",
        hk_group_id="h_groups",
    )
    + _violation_queries(
        "s_auth_history",
        "hk_l_user_group_activity",
        hk_l_user_group_activity="l_user_group_activity",
    )
)

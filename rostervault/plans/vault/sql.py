"""DuckDB SQL equivalents of the vault loads, omitting the run timestamp ``load_dt``."""

from datetime import date

from rostervault.functions.sql import IS_JOIN, hash_key
from rostervault.plans.reports.sql import group_counts
from rostervault.plans.staging.sql import LOADED_LINES, REJECTED_LINES


def _build_resolved_ctes(log_table: str = "group_log") -> str:
    return f"""
resolved AS (
    SELECT log.*, hk_user_id, hk_group_id
    FROM {log_table} AS log JOIN h_users USING (user_id) JOIN h_groups USING (group_id)
), pairs AS (
    SELECT {hash_key("hk_user_id", "hk_group_id")} AS hk_l_user_group_activity,
           hk_user_id, hk_group_id
    FROM resolved GROUP BY hk_user_id, hk_group_id HAVING bool_or({IS_JOIN})
), new_links AS (
    FROM pairs ANTI JOIN l_user_group_activity USING (hk_l_user_group_activity)
), all_links AS (
    FROM new_links UNION ALL BY NAME FROM l_user_group_activity
)"""


def _build_new_history_ctes(link_table: str) -> str:
    return f"""
linked AS (
    SELECT hk_l_user_group_activity, user_id_from, event, datetime AS event_dt, hk_group_id
    FROM resolved JOIN {link_table} USING (hk_user_id, hk_group_id)
), new_history AS (
    FROM linked ANTI JOIN s_auth_history USING (hk_l_user_group_activity, event, event_dt)
)"""


def build_loaded_vault_ctes(log_table: str) -> str:
    """Build CTEs for the link (``all_links``) and satellite (``all_history``) after a log load."""
    return f"""{_build_resolved_ctes(log_table)}, {_build_new_history_ctes("all_links")}, all_history AS (
    FROM new_history UNION ALL BY NAME FROM s_auth_history
)"""


NEW_HUB_ROWS = f"""
SELECT hub, business_id, {hash_key("business_id")} AS hash_key, 's3' AS load_src
FROM (SELECT 'h_users' AS hub, user_id AS business_id
      FROM (SELECT user_id FROM group_log UNION SELECT user_id_from FROM group_log
            UNION SELECT user_id FROM dialogs EXCEPT SELECT user_id FROM h_users)
      UNION ALL
      SELECT 'h_groups', group_id
      FROM (SELECT group_id FROM group_log UNION SELECT group_id FROM dialogs
            EXCEPT SELECT group_id FROM h_groups))
WHERE business_id IS NOT NULL
"""

NEW_MESSAGE_LINKS = " UNION ALL ".join(
    f"""
    SELECT '{link}' AS link_table, *, 's3' AS load_src
    FROM (SELECT hk_{column} AS hub_key, {hash_key("message_id")} AS hk_message_id
          FROM dialogs JOIN {hub} USING ({column})
          EXCEPT SELECT hk_{column}, hk_message_id FROM {link})
    """
    for link, hub, column in (
        ("l_user_message", "h_users", "user_id"),
        ("l_groups_dialogs", "h_groups", "group_id"),
    )
)

NEW_LINKS = f"WITH {_build_resolved_ctes()} SELECT *, 's3' AS load_src FROM new_links"

NEW_HISTORY = f"""
WITH {_build_resolved_ctes()}, {_build_new_history_ctes("l_user_group_activity")}
SELECT * EXCLUDE (hk_group_id), 's3' AS load_src FROM new_history
"""

NEW_DISTINCT_HISTORY = f"""
WITH {_build_resolved_ctes()}, {_build_new_history_ctes("l_user_group_activity")}
SELECT hk_l_user_group_activity, min(user_id_from) AS user_id_from, event, event_dt,
       's3' AS load_src
FROM linked ANTI JOIN s_auth_history AS stored
     ON stored.hk_l_user_group_activity = linked.hk_l_user_group_activity
     AND stored.event IS NOT DISTINCT FROM linked.event
     AND stored.event_dt IS NOT DISTINCT FROM linked.event_dt
GROUP BY ALL
"""

INCREMENT_SUMMARY = f"""
WITH {_build_resolved_ctes()}, {_build_new_history_ctes("all_links")}
SELECT hk_group_id,
       (SELECT count(*) FROM l_user_group_activity WHERE hk_group_id = hub.hk_group_id)
           AS links_before,
       (SELECT count(*) FROM new_links WHERE hk_group_id = hub.hk_group_id) AS links_added,
       (SELECT count(*) FROM new_history WHERE hk_group_id = hub.hk_group_id) AS history_added
FROM h_groups AS hub
"""

BACKFILL_BATCHES = f"""
WITH quartered AS (
    SELECT *, date_trunc('quarter', load_dt)::DATE AS batch_start FROM group_log
), {_build_resolved_ctes("quartered")}, links AS (
    SELECT hk_user_id, hk_group_id, min(batch_start) AS linked_in
    FROM resolved WHERE {IS_JOIN} GROUP BY ALL
), history AS (
    SELECT min(batch_start) AS stored_in FROM resolved JOIN links USING (hk_user_id, hk_group_id)
    WHERE batch_start >= linked_in GROUP BY hk_user_id, hk_group_id, event, datetime
)
SELECT batch_start, count(*) AS staged_rows,
       (SELECT count(*) FROM links WHERE linked_in = batch_start) AS links_added,
       (SELECT count(*) FROM history WHERE stored_in = batch_start) AS history_added
FROM quartered GROUP BY batch_start
"""

REBUILT_CONVERSION = f"""
WITH {_build_resolved_ctes()}, {_build_new_history_ctes("pairs")}, {group_counts("pairs")}
SELECT *, (SELECT count(*) FROM linked WHERE hk_group_id = oldest.hk_group_id) AS history_rows
FROM oldest
"""

CONVERSION_AFTER_FILES = f"""
WITH {LOADED_LINES}, listed AS (
    FROM loaded SEMI JOIN file_manifest USING (object_key)
), {_build_resolved_ctes("listed")}, {_build_new_history_ctes("all_links")}, {group_counts("all_links")}, history AS (
    FROM (SELECT hk_l_user_group_activity FROM s_auth_history
          UNION ALL SELECT hk_l_user_group_activity FROM new_history)
    NATURAL JOIN (SELECT DISTINCT hk_l_user_group_activity, hk_group_id FROM all_links)
)
SELECT *, (SELECT count(*) FROM history WHERE hk_group_id = oldest.hk_group_id) AS history_rows
FROM oldest
"""

REMOVED_DUPLICATES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, load_dt::DATE AS load_date,
           count(*) FILTER (copy = 1) AS rows_kept, count(*) FILTER (copy > 1) AS rows_removed
    FROM (SELECT load_dt, row_number() OVER (PARTITION BY {data_cols} ORDER BY load_dt) AS copy
          FROM {table})
    GROUP BY load_date
    """
    for table, data_cols in (
        ("l_user_group_activity", "hk_l_user_group_activity, hk_user_id, hk_group_id"),
        ("s_auth_history", "hk_l_user_group_activity, user_id_from, event, event_dt"),
        ("l_user_message", "hk_user_id, hk_message_id"),
        ("l_groups_dialogs", "hk_group_id, hk_message_id"),
    )
)

NEW_KEYS = """
WITH users AS (SELECT hk_user_id, md5(user_id::VARCHAR) AS new_user FROM h_users),
groups AS (SELECT hk_group_id, md5(group_id::VARCHAR) AS new_group FROM h_groups),
links AS (
    SELECT *, md5(new_user || '|' || new_group) AS new_link
    FROM l_user_group_activity
    LEFT JOIN users USING (hk_user_id) LEFT JOIN groups USING (hk_group_id)
), holders AS (
    SELECT hk_l_user_group_activity, any_value(new_link) AS new_link,
           count(DISTINCT (hk_user_id, hk_group_id)) > 1 AS shared
    FROM links GROUP BY ALL
), keys(table_name, old_key, new_key, shared) AS (
    SELECT 'h_users', *, false FROM users
    UNION ALL SELECT 'h_groups', *, false FROM groups
    UNION ALL SELECT 'l_user_group_activity', hk_l_user_group_activity, new_link, false FROM links
    UNION ALL SELECT 'l_user_message', hk_user_id, new_user, false
    FROM l_user_message LEFT JOIN users USING (hk_user_id)
    UNION ALL SELECT 'l_groups_dialogs', hk_group_id, new_group, false
    FROM l_groups_dialogs LEFT JOIN groups USING (hk_group_id)
    UNION ALL SELECT 's_auth_history', hk_l_user_group_activity, if(shared, NULL, new_link), shared
    FROM s_auth_history LEFT JOIN holders USING (hk_l_user_group_activity)
)
SELECT table_name, old_key, new_key,
       CASE WHEN shared THEN 'ambiguous' WHEN new_key IS NULL THEN 'orphan' ELSE 'rekeyed' END
           AS status,
       count(*) AS row_count
FROM keys GROUP BY ALL
"""

ERASED_ROWS = f"""
WITH ids AS (SELECT DISTINCT user_id FROM erasure_requests),
keys AS (
    SELECT {hash_key("user_id")} FROM ids UNION SELECT hk_user_id FROM h_users NATURAL JOIN ids
), rejects AS ({REJECTED_LINES}),
marks(table_name, removed, cleared) AS (
    SELECT 'group_log', user_id IN (FROM ids), user_id_from IN (FROM ids) FROM group_log
    UNION ALL SELECT 'dialogs', (user_id IN (FROM ids)) IS TRUE, false FROM dialogs
    UNION ALL SELECT 'h_users', user_id IN (FROM ids), false FROM h_users
    UNION ALL SELECT 'l_user_message', hk_user_id IN (FROM keys), false FROM l_user_message
    UNION ALL SELECT 'l_user_group_activity', hk_user_id IN (FROM keys), false
    FROM l_user_group_activity
    UNION ALL SELECT 's_auth_history', hk_l_user_group_activity IN (
        SELECT hk_l_user_group_activity FROM l_user_group_activity
        GROUP BY 1 HAVING bool_and(hk_user_id IN (FROM keys))
    ), user_id_from IN (FROM ids) FROM s_auth_history
    UNION ALL SELECT 'l_groups_dialogs', hk_message_id IN (
        SELECT hk_message_id FROM l_user_message
        GROUP BY 1 HAVING bool_and(hk_user_id IN (FROM keys))
    ), false FROM l_groups_dialogs
    UNION ALL SELECT 'rejects', list_has_any([
        try_cast(regexp_extract(piece, '[0-9]+') AS BIGINT)
        FOR piece IN regexp_split_to_array(rejected_data, '[,;\t|]') IF NOT contains(piece, ':')
    ], (SELECT list(user_id) FROM ids)) IS TRUE, false FROM rejects
    UNION ALL SELECT unnest([
        'group_log', 'dialogs', 'h_users', 'l_user_message', 'l_user_group_activity',
        's_auth_history', 'l_groups_dialogs', 'rejects'
    ]), NULL, NULL
)
SELECT table_name, count(removed) AS rows_before, count(*) FILTER (removed) AS rows_removed,
       count(*) FILTER (NOT removed) AS rows_after,
       count(*) FILTER (cleared AND NOT removed) AS inviters_cleared
FROM marks GROUP BY ALL
"""


def build_rollback_sql(load_date: date) -> str:
    return f"""
WITH stored(table_name, row_key, load_dt) AS (
    SELECT 'l_user_group_activity', hk_l_user_group_activity, load_dt FROM l_user_group_activity
    UNION ALL SELECT 's_auth_history', hk_l_user_group_activity, load_dt FROM s_auth_history
    UNION ALL SELECT 'l_user_message', hk_message_id, load_dt FROM l_user_message
    UNION ALL SELECT 'l_groups_dialogs', hk_message_id, load_dt FROM l_groups_dialogs
), counts AS (
    SELECT table_name, row_key, count(*) FILTER (load_dt::DATE = '{load_date}') AS faulty,
           count(*) AS total
    FROM stored GROUP BY ALL
), judged AS (
    SELECT *, table_name = 'l_user_group_activity' AND faulty = total AND row_key IN (
        SELECT row_key FROM counts WHERE table_name = 's_auth_history' AND total > faulty
    ) AS needed
    FROM counts WHERE faulty > 0
)
SELECT table_name, row_key, if(needed, 0, faulty) AS rows_removed,
       if(needed, faulty, 0) AS rows_retained, total - rows_removed AS rows_after
FROM judged
"""


ROLLED_BACK_ROWS = build_rollback_sql(date(2023, 10, 2))

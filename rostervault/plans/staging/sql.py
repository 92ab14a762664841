"""DuckDB SQL equivalents of the staging jobs, excluding columns that hold the run timestamp."""

from rostervault.functions.sql import (
    DECODED_FILES,
    WHITE_SPACE_CLASS,
    parse_event,
    parse_id,
    parse_timestamp,
    normalize_nulls,
    truncate_text,
    strip,
)

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|'
_UNQUOTED_FIELD = r"""
CASE WHEN starts_with(field, '"')
     THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"', '\1'), '""', '"') ELSE field END"""

# Derives the typed columns and the reject reason from the string columns g, u, f, e and t.
_TYPED_COLUMNS = f"""
{parse_id("g")} AS group_id, {parse_id("u")} AS user_id, {parse_id("f")} AS user_id_from,
{parse_event("e")} AS event, {parse_timestamp("t")} AS datetime,
CASE WHEN malformed THEN 'field_count'
     WHEN (g IS NOT NULL AND group_id IS NULL) OR (u IS NOT NULL AND user_id IS NULL)
          OR (f IS NOT NULL AND user_id_from IS NULL) THEN 'bad_integer'
     WHEN g IS NULL OR u IS NULL THEN 'missing_key'
     WHEN t IS NOT NULL AND datetime IS NULL THEN 'bad_timestamp' END AS rejected_reason"""

_SPLIT_LINES = rf"""{DECODED_FILES}, lines AS (
    SELECT object_key, generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS line
    FROM (SELECT object_key, regexp_split_to_array(text, '\r?\n') AS pieces FROM decoded)
), split AS MATERIALIZED (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)*') THEN list_transform(
               regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1),
               lambda field: {normalize_nulls(_UNQUOTED_FIELD)}) END AS fields
    FROM lines WHERE line <> ''
)"""

# CTEs for ``parsed`` (all data lines) and ``loaded`` (the lines that are staged).
LOADED_LINES = f"""{_SPLIT_LINES}, parsed AS MATERIALIZED (
    SELECT object_key, line_no, line, {_TYPED_COLUMNS}
    FROM (SELECT *, fields[1] AS g, fields[2] AS u, fields[3] AS f, fields[4] AS e, fields[5] AS t,
                 len(fields) IS DISTINCT FROM 5 AS malformed
          FROM split WHERE line_no > 1)
), loaded AS (
    SELECT object_key, line_no, group_id, user_id, user_id_from, event, datetime FROM parsed
    QUALIFY rejected_reason IS NULL
        AND count(rejected_reason) OVER (PARTITION BY object_key) <= 10000
)"""

STAGED_ROWS = f"""
WITH {LOADED_LINES}
SELECT group_id, user_id, user_id_from, event, datetime, 's3' AS load_src FROM loaded
"""

STAGED_LISTED_LINES = f"""
WITH {LOADED_LINES}
SELECT * FROM loaded WHERE object_key IN (SELECT object_key FROM file_manifest)
"""

ROWS_BY_HEADER = f"""
WITH {_SPLIT_LINES}, headers AS (
    SELECT object_key, list_transform(fields, lambda name: lower(name)) AS names,
           ['datetime', 'event', 'group_id', 'user_id', 'user_id_from'] AS wanted
    FROM split WHERE line_no = 1
), picked AS (
    SELECT object_key, line_no, false AS malformed,
           fields[list_position(names, 'group_id')] AS g,
           fields[list_position(names, 'user_id')] AS u,
           fields[list_position(names, 'user_id_from')] AS f,
           fields[list_position(names, 'event')] AS e,
           fields[list_position(names, 'datetime')] AS t
    FROM split JOIN headers USING (object_key)
    WHERE line_no > 1 AND len(fields) = len(names)
      AND list_sort(list_filter(names, lambda name: list_contains(wanted, name))) = wanted
)
SELECT * EXCLUDE (rejected_reason) FROM (SELECT object_key, line_no, {_TYPED_COLUMNS} FROM picked)
WHERE rejected_reason IS NULL
"""

REJECTED_LINES = f"""
WITH {LOADED_LINES}
SELECT object_key, line_no, line AS rejected_data, rejected_reason
FROM parsed WHERE rejected_reason IS NOT NULL
"""

FILE_RECONCILIATION = f"""
WITH {LOADED_LINES}, counts AS (
    SELECT object_key, count(line_no) AS source_rows, count(rejected_reason) AS bad
    FROM decoded LEFT JOIN parsed USING (object_key) GROUP BY ALL
)
SELECT object_key, source_rows,
       CASE WHEN bad > 10000 THEN 0 ELSE source_rows - bad END AS loaded_rows, bad AS rejected_rows,
       CASE WHEN bad > 10000 THEN source_rows - bad ELSE 0 END AS withheld_rows,
       CASE WHEN source_rows = 0 THEN 'no_data' WHEN bad > 10000 THEN 'refused' ELSE 'loaded' END
           AS status
FROM counts
"""

CLEANED_RAW_LOG = f"""
SELECT line_no, {_TYPED_COLUMNS}
FROM (SELECT line_no, false AS malformed, {normalize_nulls("group_id")} AS g, {normalize_nulls("user_id")} AS u,
             {normalize_nulls("user_id_from")} AS f, {normalize_nulls("event")} AS e, {normalize_nulls("datetime")} AS t
      FROM raw_group_log)
"""

UNKNOWN_EVENTS = f"""
SELECT {truncate_text("normal")} AS event_value, count(*) AS row_count,
       count(DISTINCT event) AS spellings, min(line_no) AS first_line_no
FROM (SELECT *, lower({strip("event")}) AS normal FROM raw_group_log)
WHERE normal NOT IN ('', 'create', 'add', 'leave') GROUP BY ALL
"""

SCRUBBED_TIMESTAMPS = f"""
SELECT line_no, scrubbed, {parse_timestamp(strip("scrubbed"))} AS parsed
FROM (SELECT line_no, regexp_replace(coalesce({strip("datetime")}, ''),
                                     '[^0-9:.{WHITE_SPACE_CLASS}-]', '', 'g') AS scrubbed
      FROM raw_group_log)
"""

EXPORTED_LINES = f"""
SELECT concat(group_id, ',', user_id, ',', user_id_from, ',', {parse_event(strip("event"))}, ',',
              strftime(datetime, '%Y-%m-%d %H:%M:%S.%f')) AS line
FROM group_log
"""

REFRESH_ATTEMPTS = f"""
WITH cleaned AS ({CLEANED_RAW_LOG}), attempts AS (
    SELECT *, (attempt - 1) * rejected_rows AS max_rejects,
           rejected_rows <= max_rejects AS published
    FROM (SELECT unnest([1, 2]) AS attempt, count(rejected_reason) AS rejected_rows FROM cleaned)
), states AS (
    SELECT false AS published, count(*) AS staged_rows, max(datetime) AS latest_event FROM group_log
    UNION ALL
    SELECT true, count(*), max(datetime) FROM cleaned WHERE rejected_reason IS NULL
)
SELECT attempt, max_rejects, rejected_rows, published, staged_rows, latest_event
FROM attempts JOIN states USING (published)
"""

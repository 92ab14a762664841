"""DuckDB SQL equivalents of the landing jobs."""

from rostervault.functions.sql import (
    DECODED_FILES,
    divide_to_two_decimals,
    truncate_text,
    strip,
)

FILE_VERIFICATION = f"""
WITH {DECODED_FILES}, split AS (
    SELECT *, string_split(text, chr(10)) AS pieces FROM decoded
), files AS (
    SELECT *, CASE WHEN pieces[-1] = '' THEN array_pop_back(pieces) ELSE pieces END AS lines
    FROM split
)
SELECT object_key, filename, size,
       CASE WHEN size IS NULL THEN 'missing' WHEN size = 0 THEN 'empty' ELSE 'verified' END
           AS status,
       coalesce(expected_size <> 0 AND expected_size <> size, false) AS size_mismatch,
       CASE WHEN size > 0 THEN encoding END AS encoding,
       CASE WHEN size > 0 THEN list_transform(lines[1:10], lambda line: {strip("line")}) END
           AS first_10_lines
FROM file_manifest LEFT JOIN files USING (object_key)
"""

LANDING_SUMMARY = f"""
WITH {DECODED_FILES}, files AS (
    SELECT size, CASE WHEN size = 0 THEN 'empty' ELSE encoding END AS kind,
           object_key NOT IN (SELECT object_key FROM file_manifest) AS unlisted
    FROM decoded
)
SELECT coalesce(kind, 'all') AS encoding, count(*) AS total_files,
       count(*) FILTER (unlisted) AS unlisted_files, coalesce(sum(size), 0)::BIGINT AS total_size,
       {divide_to_two_decimals("coalesce(sum(size), 0)", "1048576")} AS total_mib,
       {divide_to_two_decimals("max(size)", "1024")} AS largest_kib
FROM files GROUP BY ROLLUP (kind)
"""

HEADER_AUDIT = f"""
WITH {DECODED_FILES}, headers AS (
    SELECT object_key, {strip("split_part(text, chr(10), 1)")} AS line FROM decoded WHERE size > 0
), named AS (
    SELECT *, string_split(line, ',') AS pieces,
           list_transform(pieces, lambda piece: lower({strip("replace(piece, chr(34), '')")}))
               AS names,
           ['group_id', 'user_id', 'user_id_from', 'event', 'datetime'] AS expected
    FROM headers
)
SELECT object_key, {truncate_text("line")} AS preview, len(pieces)::INT AS field_count,
       CASE WHEN len(pieces) > 1 THEN pieces[1:5] END AS header_fields,
       CASE WHEN names = expected THEN 'expected'
            WHEN list_sort(names) = list_sort(expected) THEN 'reordered'
            WHEN regexp_full_match(names[1], '[0-9]+') THEN 'data' ELSE 'other' END AS verdict
FROM named
"""

DUPLICATE_FILES = """
SELECT object_key, arrived_at,
       first(object_key) OVER (PARTITION BY content ORDER BY arrived_at, object_key)
           AS original_key,
       length(hex(content)) // 2 AS size
FROM log_files WHERE content <> ''::BLOB
QUALIFY object_key <> original_key
"""

TRANSCODED_FILES = f"""
WITH {DECODED_FILES}
SELECT object_key, encoding AS source_encoding, size AS source_size, strlen(text) AS utf8_size,
       md5(text) AS utf8_md5
FROM decoded
"""

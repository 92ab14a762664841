"""DuckDB SQL equivalents of the column functions, used by the reference queries in tests."""

from rostervault.functions.encoding import CP1251_CHARACTERS, LATIN1_CHARACTERS

WHITE_SPACE_CLASS = r"\t-\r\x{85}\p{Z}"
EVENT_RANK = "list_position(['create', 'add', 'leave'], event)"
IS_JOIN = "event IN ('add', 'create')"
IS_KNOWN_EVENT = "event IN ('add', 'create', 'leave')"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$', '', 'g')"


def normalize_nulls(text: str) -> str:
    return f"nullif(nullif(nullif(nullif({strip(text)}, ''), 'NA'), 'NULL'), 'NaN')"


def truncate_text(text: str) -> str:
    return f"CASE WHEN length({text}) > 200 THEN left({text}, 200) || '...' ELSE {text} END"


def parse_event(text: str) -> str:
    return (
        f"CASE WHEN lower({text}) IN ('create', 'add', 'leave') THEN lower({text}) END"
    )


def parse_id(text: str, suffix: str = r"(\.0)?") -> str:
    return f"try_cast(regexp_extract({text}, '^([+-]?[0-9]+){suffix}$', 1) AS BIGINT)"


def parse_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?"
    return (
        f"CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%' "
        f"THEN try_cast(left({text}, 26) AS TIMESTAMP) END"
    )


def hash_key(*columns: str) -> str:
    return f"('0x' || left(md5(concat_ws('|', {', '.join(columns)})), 15))::BIGINT"


def divide_to_two_decimals(numerator: str, denominator: str) -> str:
    return f"((200 * {numerator} + {denominator}) // (2 * {denominator}))::DOUBLE / 100"


def percent(part: str, total: str) -> str:
    return f"CASE WHEN {total} > 0 THEN {divide_to_two_decimals(f'100 * {part}', total)} ELSE 0 END"


# CTEs ending in ``decoded``, which returns each file's size, encoding and text.
DECODED_FILES = f"""
readings AS MATERIALIZED (
    SELECT object_key, length(hex(content)) // 2 AS size, try(decode(content)) AS utf8,
           hex(content) AS digits
    FROM log_files
), single_byte AS (
    SELECT object_key, size, utf8, CASE WHEN utf8 IS NULL THEN array_to_string(list_transform(
               regexp_extract_all(digits, '..'), lambda pair: chr(('0x' || pair)::INT)), '')
           END AS latin1
    FROM readings
), decoded AS (
    SELECT object_key, size,
           CASE WHEN utf8 IS NOT NULL THEN 'utf-8'
                WHEN contains(latin1, chr(152)) THEN 'latin-1' ELSE 'cp1251' END AS encoding,
           CASE WHEN starts_with(utf8, chr(65279)) THEN substr(utf8, 2)
                WHEN utf8 IS NOT NULL THEN utf8
                WHEN contains(latin1, chr(152)) THEN latin1
                ELSE translate(latin1, decode(unhex('{LATIN1_CHARACTERS.encode().hex()}')),
                               decode(unhex('{CP1251_CHARACTERS.encode().hex()}'))) END AS text
    FROM single_byte
)"""

"""Strict parsers from text to typed values. Invalid input returns null."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    timestamp_add,
    try_to_timestamp,
    unix_micros,
    when,
)

from rostervault.functions.text import strip
from rostervault.functions.times import timestamp_ntz_literal

# Casts alone are too lenient: they accept padding, date-only values and time zone offsets.
_INTEGER = r"\A([+-]?[0-9]++)\z"
_WHOLE_NUMBER = r"\A([+-]?[0-9]++)(?:\.0)?\z"
_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,9})?\z"
# Reject trailing letters, a leading AM/PM and extra digits: they could change the meaning.
_WRAPPED_TIMESTAMP = (
    r"(?is)\A(?!.*\b[ap]\.?m\b)\P{N}*+(\d[\d:. T-]*\d)[^\p{L}\p{N}]*+\z"
)
_NON_TIMESTAMP_CHARS = r"[^0-9\-:.\p{IsWhite_Space}]"


def parse_id(text: Column, allow_point_zero: bool = True) -> Column:
    """Parse an exact 64-bit integer. DataFrame exports write nullable IDs as ``7.0``."""
    pattern = _WHOLE_NUMBER if allow_point_zero else _INTEGER
    return regexp_extract(text, pattern, 1).try_cast("bigint")


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` (or ``T``-separated), truncating to microseconds."""
    return when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def parse_timestamp_as(text: Column, pattern: str) -> Column:
    """A time written in a Spark datetime pattern, such as ``dd.MM.yyyy HH:mm``."""
    # Only the time-zone-aware parser returns null on invalid input. Parse as UTC so that the
    # session time zone and its DST gaps do not affect the result.
    utc_timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    return timestamp_add(
        "MICROSECOND",
        unix_micros(utc_timestamp),
        timestamp_ntz_literal(date(1970, 1, 1)),
    )


def unwrap_timestamp(text: Column) -> Column:
    """Strip brackets and leading words from a timestamp. Return "" if other content is present."""
    return regexp_extract(text, _WRAPPED_TIMESTAMP, 1)


def scrub_timestamp(text: Column) -> Column:
    """Remove non-timestamp characters. Null input returns an empty string."""
    return regexp_replace(coalesce(strip(text), lit("")), _NON_TIMESTAMP_CHARS, "")

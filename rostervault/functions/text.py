"""Trim, normalize and truncate text columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, length, lit, lower, substring, when

# Code points with the Unicode White_Space property. Spark's trim removes only U+0020.
_WHITE_SPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODE_POINTS))
# Placeholders that exporters write for missing values.
NULL_MARKERS = ("", "NA", "NULL", "NaN")
PREVIEW_LENGTH = 200


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize(text: Column | str) -> Column:
    """Trim whitespace and convert to lowercase."""
    return lower(strip(text))


def null_if_in(text: Column, null_markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace values in ``null_markers`` with null."""
    return when(~text.isin(*null_markers), text)


def null_unless_in(text: Column, allowed: Sequence[str]) -> Column:
    """Replace values not in ``allowed`` with null."""
    return when(text.isin(*allowed), text)


def truncate_text(
    text: Column, max_length: int = PREVIEW_LENGTH, ellipsis: str = "..."
) -> Column:
    """Truncate text for display, appending ``ellipsis`` if it exceeds ``max_length``."""
    truncated = concat(substring(text, 1, max_length), lit(ellipsis))
    return when(length(text) > max_length, truncated).otherwise(text)

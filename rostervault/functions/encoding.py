"""Detect and decode the supported log file encodings: UTF-8, cp1251 and Latin-1."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import contains, lit, substr, translate, when

UTF8 = "utf-8"
CP1251 = "cp1251"
LATIN1 = "latin-1"
BYTE_ORDER_MARK = chr(0xFEFF)

UNDEFINED_IN_CP1251 = b"\x98"
_HIGH_BYTES = bytes(range(0x80, 0x100)).replace(UNDEFINED_IN_CP1251, b"")
# Spark decodes cp1251 only under a legacy session setting. cp1251 and Latin-1 both match ASCII
# below 0x80, so decoding as Latin-1 and remapping the rest gives the same result in any session.
LATIN1_CHARACTERS = _HIGH_BYTES.decode(LATIN1)
CP1251_CHARACTERS = _HIGH_BYTES.decode(CP1251)


def is_utf8(data: Column) -> Column:
    return F.is_valid_utf8(data.cast("string"))


def is_cp1251(data: Column) -> Column:
    return ~contains(data, lit(UNDEFINED_IN_CP1251))


def choose_encoding(is_valid_utf8: Column, is_valid_cp1251: Column) -> Column:
    """Return the first valid encoding: UTF-8, cp1251, then Latin-1, which accepts any bytes."""
    return when(is_valid_utf8, UTF8).when(is_valid_cp1251, CP1251).otherwise(LATIN1)


def detect_encoding(data: Column) -> Column:
    """Detect the encoding of a binary value from its full contents."""
    return choose_encoding(is_utf8(data), is_cp1251(data))


def decode(data: Column, encoding: Column) -> Column:
    """Decode a binary column using a per-row encoding."""
    return remap_cp1251_characters(decode_provisional(data, encoding), encoding)


def decode_provisional(data: Column, encoding: Column) -> Column:
    """Decode bytes, treating cp1251 as Latin-1. This is the cheap first step of `decode`."""
    return when(encoding == UTF8, data.cast("string")).otherwise(
        F.decode(data, "ISO-8859-1")
    )


def remap_cp1251_characters(provisional_text: Column, encoding: Column) -> Column:
    """Fix cp1251 text decoded as Latin-1 (the expensive step of `decode`). Safe on substrings."""
    cyrillic = translate(provisional_text, LATIN1_CHARACTERS, CP1251_CHARACTERS)
    return when(encoding == CP1251, cyrillic).otherwise(provisional_text)


def drop_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)

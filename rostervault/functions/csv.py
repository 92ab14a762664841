"""Split CSV lines with optionally double-quoted fields, where quotes are escaped by doubling.

``from_csv`` silently repairs unclosed quotes and needs the field count up front. To account for
every line, the loader must detect unclosed quotes and wrong field counts, so it splits by regex.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'


def split_fields(line: Column, delimiter: str = ",") -> Column:
    """Split a line into fields, preserving quotes. Return null if a quote is unclosed."""
    sep = re.escape(delimiter)
    field_pattern = rf'"{_QUOTED_TEXT}"[^{sep}]*+|(?!")[^{sep}]*+'
    terminated_line = concat(line, lit(delimiter))
    return when(~line.contains('"'), split(line, sep)).when(
        terminated_line.rlike(rf"\A(?:(?:{field_pattern}){sep})*+\z"),
        regexp_extract_all(terminated_line, lit(f"({field_pattern}){sep}")),
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Fields that do not start with a quote are unchanged."""
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1")
    unescaped = replace(unquoted, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)

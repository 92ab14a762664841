"""Parse CSV lines and string columns into typed rows, tagging invalid rows with a reject reason."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    length,
    lit,
    lower,
    size,
    struct,
    transform,
    when,
)

from rostervault.functions import values
from rostervault.functions.csv import split_fields, unquote
from rostervault.functions.text import (
    NULL_MARKERS,
    normalize,
    null_if_in,
    null_unless_in,
    strip,
)
from rostervault.model import Field
from rostervault.operators.frames import prevent_inlining

REASON = "rejected_reason"
# Set on rows whose line could not be split into the expected fields.
MALFORMED = "_malformed"


@dataclass(frozen=True)
class CsvFormat:
    """CSV dialect and parsing options for a source. The defaults match the regular deliveries."""

    # The first line is skipped ("skip"), defines the column order ("names"), or is data ("none").
    header: Literal["skip", "names", "none"] = "skip"
    # Candidate delimiters. Each line uses the first one that yields the expected field count.
    delimiters: str = ","
    null_words: Sequence[str] = NULL_MARKERS
    # Cleaning trims values, accepts IDs such as 7.0, and lowercases enum fields, nulling any
    # value outside the allowed set. When disabled, values must match exactly.
    clean: bool = True
    # Fallback Spark datetime patterns for timestamps not formatted as yyyy-MM-dd HH:mm:ss.
    time_patterns: Sequence[str] = ()
    # Whether to retry unparseable timestamps after stripping extraneous surrounding characters.
    scrub_times: bool = False


DEFAULT_FORMAT = CsvFormat()
EXACT_FORMAT = CsvFormat(header="none", null_words=("",), clean=False)
LENIENT_FORMAT = CsvFormat(delimiters=",;\t|", scrub_times=True)


def parse_fields(
    df: DataFrame, fields: Sequence[Field], csv: CsvFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Cast the string columns in ``fields`` and add ``rejected_reason`` (null for valid rows).

    The reason is the first of ``field_count``, ``bad_integer``, ``missing_key``,
    ``bad_timestamp`` and ``too_long`` that applies. Invalid values become null.
    """
    raw_cols = {field.name: col(f"_text_{field.name}") for field in fields}
    output_cols = [name for name in df.columns if name != MALFORMED]
    is_malformed = col(MALFORMED) if MALFORMED in df.columns else lit(False)
    if csv.clean:
        df = df.withColumns({name: strip(name) for name in raw_cols})
    df = df.withColumns(
        {f"_text_{n}": null_if_in(col(n), csv.null_words) for n in raw_cols}
    )
    df = df.withColumns({f.name: _cast_field(raw_cols[f.name], f, csv) for f in fields})

    def detect_cast_failures(data_type: str) -> list[Column]:
        names = [field.name for field in fields if field.type == data_type]
        return [raw_cols[name].isNotNull() & col(name).isNull() for name in names]

    reject_rules = {
        "field_count": [is_malformed],
        "bad_integer": detect_cast_failures("bigint"),
        "missing_key": [
            raw_cols[field.name].isNull() for field in fields if field.required
        ],
        "bad_timestamp": detect_cast_failures("timestamp_ntz"),
        "too_long": [length(f.name) > f.max_length for f in fields if f.max_length],
    }
    reasons = [
        when(reduce(or_, checks), reason)
        for reason, checks in reject_rules.items()
        if checks
    ]
    return df.select(*output_cols, prevent_inlining(coalesce(*reasons)).alias(REASON))


def parse_by_position(
    lines: DataFrame, fields: Sequence[Field], csv: CsvFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Parse each ``line`` by position, expecting exactly the given fields in order."""
    positions = [lit(index) for index in range(len(fields))]
    return _parse_lines(lines, fields, csv, positions, lit(len(fields)))


def header_layout(
    first_line: Column, fields: Sequence[Field], csv: CsvFormat = DEFAULT_FORMAT
) -> Column:
    """Return a header's column count and field positions, or null if a field is missing or repeated."""
    expected_names = [field.name for field in fields]

    def build_layout(names: Column) -> Column:
        positions = array(
            *(array_position(names, name).cast("int") - 1 for name in expected_names)
        )
        match_count = size(F.filter(names, lambda name: name.isin(expected_names)))
        is_valid = (match_count == len(expected_names)) & (array_min(positions) >= 0)
        return when(
            is_valid, struct(size(names).alias("width"), positions.alias("places"))
        )

    candidate_headers = [
        transform(transform(split_fields(first_line, delimiter), unquote), normalize)
        for delimiter in csv.delimiters
    ]
    return get(array_compact(transform(array(*candidate_headers), build_layout)), 0)


def positional_layout(fields: Sequence[Field]) -> Column:
    """Return the `header_layout` of a file that contains exactly these fields in order."""
    positions = lit(list(range(len(fields))))
    return struct(lit(len(fields)).alias("width"), positions.alias("places"))


def parse_by_header(
    lines: DataFrame, fields: Sequence[Field], csv: CsvFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Parse each ``line`` using its file's `header_layout`, read from the ``header`` column.

    Lines from a file without a valid header are rejected with reason ``field_count``.
    """
    positions = [col("header.places")[index] for index in range(len(fields))]
    return _parse_lines(lines, fields, csv, positions, col("header.width")).drop(
        "header"
    )


def split_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed rows into valid rows and rejected rows with their reason."""
    is_rejected = col(REASON).isNotNull()
    return parsed.filter(~is_rejected).drop(REASON), parsed.filter(is_rejected)


def _parse_lines(
    lines: DataFrame,
    fields: Sequence[Field],
    csv: CsvFormat,
    positions: Sequence[Column],
    width: Column,
) -> DataFrame:
    *candidates, fallback = (
        split_fields(col("line"), delimiter) for delimiter in csv.delimiters
    )
    valid_splits = [when(array_size(tokens) == width, tokens) for tokens in candidates]
    tokenized = lines.withColumn("_fields", coalesce(*valid_splits, fallback))
    raw_cols = {
        f.name: unquote(get("_fields", position))
        for f, position in zip(fields, positions)
    }
    is_malformed = ~coalesce(array_size("_fields") == width, lit(False))
    extracted = tokenized.withColumns({**raw_cols, MALFORMED: is_malformed}).drop(
        "_fields"
    )
    return parse_fields(extracted, fields, csv)


def _cast_field(text: Column, field: Field, csv: CsvFormat) -> Column:
    if field.type == "bigint":
        return values.parse_id(text, allow_point_zero=csv.clean)
    if field.type == "timestamp_ntz":
        fallbacks = [
            values.parse_timestamp_as(text, pattern) for pattern in csv.time_patterns
        ]
        if csv.scrub_times:
            fallbacks.append(values.parse_timestamp(values.unwrap_timestamp(text)))
        return coalesce(values.parse_timestamp(text), *fallbacks)
    if field.type == "string":
        return (
            null_unless_in(lower(text), field.allowed)
            if csv.clean and field.allowed
            else text
        )
    raise ValueError(f"there is no parser for {field.name} of type {field.type}")

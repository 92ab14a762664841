"""Spark expressions for processing a text's matches and spans in near-linear time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    call_function,
    coalesce,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    lit,
    log2,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluated once. Spark lambdas would recompute it per element."""
    return transform(array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, doubling the stride at each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    last_step = log2(greatest(array_size(values), lit(1))).cast("int")
    return aggregate(sequence(lit(0), last_step), values, scan_step)


def replace_spans(
    text: Column, spans: Column, marker: Callable[[Column], Column]
) -> Column:
    """Replace each ``start``/``end`` span in the text with its marker.

    Overlapping spans are merged and replaced with the marker of the span that starts first.
    """

    def rebuild_text(chars: Column, replacements: Column, max_ends: Column) -> Column:
        def build_segment(replacement: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            prefix = array_join(
                F.slice(chars, prev_end + 1, replacement["start"] - prev_end), ""
            )
            return when(
                replacement["start"] >= prev_end, concat(prefix, replacement["marker"])
            )

        suffix = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(replacements, build_segment), ""), suffix)

    def apply_replacements(replacements: Column) -> Column:
        max_ends = prefix_scan(replacements["end"], greatest)
        return bind(
            split(text, ""),
            lambda chars: bind(
                max_ends, lambda e: rebuild_text(chars, replacements, e)
            ),
        )

    def to_replacement(span: Column) -> Column:
        bounds = (span[name].cast("int").alias(name) for name in ("start", "end"))
        return struct(*bounds, marker(span).alias("marker"))

    sorted_replacements = sort_array(transform(spans, to_replacement))
    return when(
        array_size(spans) > 0, bind(sorted_replacements, apply_replacements)
    ).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as a ``kind:start:end,kind:start:end`` string."""
    parts = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(parts, ",")

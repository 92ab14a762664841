"""Detect and redact personal data (PII) using fixed rules and bootstrapped context patterns.

Rules match email addresses, IP addresses, card numbers and phone numbers, which serve as seeds.
The surrounding words form lexical patterns, and a pattern is trusted when most of the distinct
values it matches are known PII. Its remaining values are then labeled as PII and provide evidence
for further patterns (Brin, 1998; Agichtein and Gravano, 2000). For example, "call me on" can
generalize from international phone numbers to local ones, which no rule covers.

All logic uses native Spark expressions. Texts are parsed once; iterations read only the graph.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    exists,
    explode,
    forall,
    format_string,
    greatest,
    inline,
    isnotnull,
    least,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from rostervault.llm.rows import row_key, store_with_arrays, with_lookup
from rostervault.llm.spans import bind, replace_spans, prefix_scan
from rostervault.operators.frames import prevent_inlining, union_by_name
from rostervault.sources.scratch import MaterializedFrame, store

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "identifier")
MIN_CONFIDENCE = 0.75

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflow on long runs.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_RULES = {
    "email": rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Candidate identifiers: alphanumeric groups joined by separators, or a user handle.
_GROUP = "[A-Za-z]{0,12}+[0-9][A-Za-z0-9]*+"
_CODE = rf"(?:[A-Z]{{1,4}}-|\()?{_GROUP}(?:\)?[ ._/-]{_GROUP})*+"
_CANDIDATE = rf"(?<![A-Za-z0-9])(?:{_CODE}|@\w{{3,}}+)"
_MIN_DIGITS = 5

_CONTEXT_CHARS = 48
_WORD_SEPARATOR = r"[^\p{L}\p{N}\n]{1,4}+"
_WORDS_BEFORE = (
    rf"(?<!\p{{L}})(?:(\p{{L}}++){_WORD_SEPARATOR})?(\p{{L}}++){_WORD_SEPARATOR}\z"
)
_WORDS_AFTER = rf"\A{_WORD_SEPARATOR}(\p{{L}}++)(?:{_WORD_SEPARATOR}(\p{{L}}++))?"


def find_personal_data(
    docs: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add ``personal_data``: (``kind``, ``start``, ``end``) spans, ordered by `KINDS`, then start.

    Rule-based spans may overlap each other. An ``identifier`` is any mention of a value discovered
    by the patterns anywhere in the corpus, provided it overlaps no rule-based span. Null and empty
    texts have no spans. Duplicate rows and texts get the same spans and do not affect confidence.
    """
    spans = _find_spans_by_row(docs, min_confidence).lookup()
    return with_lookup(
        docs,
        row_key(),
        spans,
        lambda row: {"personal_data": coalesce(row["spans"], array())},
    )


def redact_personal_data(
    docs: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Replace PII spans in ``text`` with placeholders such as ``<EMAIL>``. Null text stays null."""

    def format_placeholder(span: Column) -> Column:
        return format_string("<%S>", span["kind"])

    def redact(row: Column) -> dict[str, Column]:
        return {"text": replace_spans(col("text"), row["spans"], format_placeholder)}

    return with_lookup(
        docs, row_key(), _find_spans_by_row(docs, min_confidence).lookup(), redact
    )


def discover_values(
    edges: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> MaterializedFrame:
    """Return each ``value`` bootstrapped from the pattern-value graph, with its ``confidence``.

    ``edges`` has columns ``pattern``, ``value`` and ``is_seed``. A pattern's confidence is
    sum(confidence) / (count + 1) over its distinct values, where seeds have confidence 1. A new
    value inherits the confidence of its best trusted pattern, so confidence decays with each
    iteration. Iteration stops when no new values are discovered.
    """
    graph = store(
        edges.groupBy("pattern", "value").agg(F.max("is_seed").alias("seed")),
        "patterns",
    )
    counts = count("*").alias("size"), count_if("seed").alias("seeds")
    # Prune patterns too small to reach the threshold even if all but one of their values are known.
    can_reach_threshold = (col("size") - 1) >= min_confidence * (col("size") + 1)
    patterns = store(
        graph.rows.groupBy("pattern").agg(*counts).filter(can_reach_threshold),
        "pattern-sizes",
    )
    candidates = store(
        graph.rows.filter(~col("seed")).join(patterns.lookup(), "pattern"), "unknown"
    )
    graph.discard()

    # Decimal sums are order-independent, which keeps task retries deterministic.
    decimal_type = "decimal(7, 6)"
    support = F.max("seeds") + coalesce(F.sum("confidence"), lit(0))
    score = (support / (F.max("size") + 1)).cast(decimal_type).alias("confidence")
    empty_df = candidates.rows.select(
        "value", lit(0).cast(decimal_type).alias("confidence")
    ).limit(0)
    known = store(empty_df, "discovered")
    while True:
        scores = (
            candidates.rows.join(known.lookup(), "value", "left")
            .groupBy("pattern")
            .agg(score)
        )
        trusted = store(
            scores.filter(col("confidence") >= min_confidence), "trusted-patterns"
        )
        matches_by_value = candidates.rows.join(trusted.lookup(), "pattern").groupBy(
            "value"
        )
        new_values = matches_by_value.agg(F.max("confidence")).join(
            known.lookup(), "value", "left_anti"
        )
        previous = known
        known = store(known.rows.union(new_values), "discovered")
        previous.discard()
        trusted.discard()
        if known.count == previous.count:
            return known


def _find_spans_by_row(docs: DataFrame, min_confidence: float) -> MaterializedFrame:
    mentions = store(_extract_mentions(docs), "mentions").rows
    is_seed = col("kind") != "identifier"
    edges = mentions.select(
        explode("patterns").alias("pattern"), "value", is_seed.alias("is_seed")
    )
    discovered = discover_values(edges, min_confidence).lookup()
    pii_mentions = union_by_name(
        [
            mentions.filter(is_seed),
            mentions.filter(~is_seed).join(discovered, "value", "left_semi"),
        ]
    )
    rank = array_position(lit(list(KINDS)), col("kind")).alias("rank")
    sorted_spans = sort_array(collect_set(struct(rank, "kind", "start", "end")))
    spans = transform(sorted_spans, lambda span: span.dropFields("rank")).alias("spans")
    return store_with_arrays(
        pii_mentions.groupBy("row").agg(spans), "personal-spans", spans=64
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract seeds and candidates that overlap no seed, with their ``row`` and ``patterns``."""
    validators = {
        "email": isnotnull,
        "ip": _is_ip,
        "card": _is_card,
        "phone": _is_phone,
    }
    seeds = [
        _find_valid_matches(kind, pattern, validators[kind])
        for kind, pattern in _RULES.items()
    ]
    all_mentions = sort_array(
        concat(*seeds, _find_valid_matches("identifier", _CANDIDATE, _is_candidate))
    )
    return (
        docs.filter(col("text").rlike("[0-9@]"))
        .select("text", prevent_inlining(row_key()).alias("row"))
        .select("row", inline(bind(all_mentions, _drop_overlapping_candidates)))
        .select(
            "row",
            "kind",
            "start",
            "end",
            "value",
            _context_patterns().alias("patterns"),
        )
    )


def _find_valid_matches(
    kind: str, pattern: str, is_valid: Callable[[Column], Column]
) -> Column:
    """Return valid leftmost matches, with offsets from a prefix sum of gap and match lengths."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_mention(end: Column, i: Column) -> Column:
            return struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                lit(kind).alias("kind"),
                values[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return F.filter(
            transform(prefix_scan(lengths, add), build_mention),
            lambda m: is_valid(m["value"]),
        )

    def locate_if_any_valid(values: Column) -> Column:
        mentions = bind(
            split("text", pattern), lambda gaps: locate_matches(values, gaps)
        )
        return when(exists(values, lambda v: is_valid(v)), mentions).otherwise(array())

    return bind(regexp_extract_all("text", lit(pattern), 0), locate_if_any_valid)


def _drop_overlapping_candidates(mentions: Column) -> Column:
    """Drop candidates that overlap a seed. ``mentions`` must be sorted by start offset."""

    def get_seed_offsets(field: str) -> Column:
        return transform(mentions, lambda m: when(m["kind"] != "identifier", m[field]))

    max_seed_ends = prefix_scan(get_seed_offsets("end"), greatest)
    next_seed_starts = reverse(prefix_scan(reverse(get_seed_offsets("start")), least))
    seed_bounds = arrays_zip(
        max_seed_ends.alias("reached"), next_seed_starts.alias("upcoming")
    )

    def null_if_overlapping(mention: Column, bounds: Column) -> Column:
        overlaps = (bounds["reached"] > mention["start"]) | (
            bounds["upcoming"] < mention["end"]
        )
        return when((mention["kind"] == "identifier") & overlaps, None).otherwise(
            mention
        )

    return array_compact(zip_with(mentions, seed_bounds, null_if_overlapping))


def _context_patterns() -> Column:
    """Build one- and two-word context patterns, with "_" as the placeholder for the mention."""

    def extract_word(context_col: str, pattern: str, group: int) -> Column:
        return nullif(regexp_extract(lower(context_col), pattern, group), lit(""))

    second_prev_word, prev_word = (
        extract_word("before", _WORDS_BEFORE, group) for group in (1, 2)
    )
    next_word, second_next_word = (
        extract_word("after", _WORDS_AFTER, group) for group in (1, 2)
    )
    placeholder, space = lit("_"), lit(" ")
    templates = (
        (prev_word, placeholder),
        (second_prev_word, space, prev_word, placeholder),
        (prev_word, placeholder, next_word),
        (placeholder, next_word, space, second_next_word),
    )
    return array_compact(array(*(concat(*parts) for parts in templates)))


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, pos: Column) -> Column:
        weighted = digit.cast("int") * (pos % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return when(length(_digits(value)).between(16, 19), passes_luhn).otherwise(False)


def _is_phone(value: Column) -> Column:
    return length(_digits(value)).between(8, 15)


def _is_candidate(value: Column) -> Column:
    return value.startswith("@") | (length(_digits(value)) >= _MIN_DIGITS)

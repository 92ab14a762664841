"""Detect secrets in text using regex rules and token efficiency.

A BPE vocabulary has long tokens for natural language and code but none for random strings, so a key
needs a token for every one or two characters. Digests and identifiers can tokenize just as poorly
without being secret. Digests are recognized by format and excluded from the token-efficiency test.
Identifier-like strings are scored on their letters only, with a stricter threshold.
"""

import re
from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, transform

from rostervault.llm.rows import text_or_empty, with_struct_fields
from rostervault.llm.spans import replace_spans
from rostervault.llm.vocabularies import Vocabulary
from rostervault.llm.workers import row_udf

RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "random")

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, value_start: int>>"
# Pre-tokenization that the rank files expect before BPE merging.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_SECRET_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}

# Public values that look random: MD5 and SHA digests, UUIDs, ULIDs, integrity hashes, content ids.
_KNOWN_FORMAT = re.compile(
    r"""(?i: (?:0x)? (?=[0-9a-f]+$) (?:.{32}|.{40}|.{56}|.{64}|.{96}|.{128})
           | (?:.*[/_-])? [0-9a-f]{8} (?:-[0-9a-f]{4}){3} -[0-9a-f]{12} (?:[/_-].*)?
           | (?:md5|sha1|sha256|sha384|sha512) -.+ )
        | [0-7][0-9A-HJKMNP-TV-Z]{25}
        | Qm[1-9A-HJ-NP-Za-km-z]{44}""",
    re.VERBOSE,
)
# Labels that precede a digest or embedded data, matched within the lookback window.
_PUBLIC_LABEL = re.compile(
    r"(?i)(?:md5|sha-?\d+|checksum|digest|commit|etag|;base64)\W{1,4}\Z"
)
_LABEL_LOOKBACK_CHARS = 16
# An identifier or path segment: a number, or single-case or camel-case words with a short number.
_NAME_PART = re.compile(
    r"\d*|(?:[A-Z]{1,39}|[A-Z]?[a-z]{1,39}+|[a-z]{0,39}+(?:\d{0,2}[A-Z][a-z]{2,39}+)++)\d{0,4}"
)
_NAME_SEPARATOR = re.compile("[+/_-]")
_NAME_DIGITS = 4
# Words in an identifier. Shorter ones are often abbreviations, which tokenize as poorly as keys.
_NAME_WORD = re.compile("[A-Z]{4,}|[A-Za-z][a-z]{3,}")


@dataclass(frozen=True)
class TokenEfficiencyThresholds:
    """Thresholds below which a string of at least ``min_length`` characters is flagged as random.

    ``letters_per_token`` applies to identifier-like strings. Long words score about 2 or more.
    """

    min_length: int = 20
    chars_per_token: float = 2.0
    letters_per_token: float = 1.9


def find_secrets(
    docs: DataFrame,
    ranks_path: str,
    test: TokenEfficiencyThresholds = TokenEfficiencyThresholds(),
) -> DataFrame:
    """Add ``secrets``: spans of ``kind``, ``start``, ``end`` and ``value_start``, in text order.

    Rules match assignments to names such as ``password``, access key ids and long hexadecimal
    strings. The token-efficiency test uses the tiktoken rank file at ``ranks_path`` to add
    ``random`` strings that no rule covers. Spans with the same start follow the order of `KINDS`.
    Null and empty texts have no spans, and duplicate rows get identical spans.
    """
    return with_struct_fields(
        docs, struct(_detect_secrets(docs, ranks_path, test).alias("secrets"))
    )


def redact_secrets(
    docs: DataFrame,
    ranks_path: str,
    test: TokenEfficiencyThresholds = TokenEfficiencyThresholds(),
    marker: str = "<SECRET>",
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``. For assignments, only the value is replaced.

    No rows or columns are added or removed. Null texts and texts without secrets are unchanged.
    """
    spans = _detect_secrets(docs, ranks_path, test)
    value_spans = transform(
        spans, lambda span: span.withField("start", span["value_start"])
    )
    redacted = replace_spans(col("text"), value_spans, lambda _: lit(marker))
    return with_struct_fields(docs, struct(redacted.alias("text")))


def _detect_secrets(
    docs: DataFrame, ranks_path: str, test: TokenEfficiencyThresholds
) -> Column:
    vocabulary = Vocabulary.read(docs.sparkSession, ranks_path)
    return row_udf(partial(_scan, vocabulary=vocabulary, test=test), _SPANS_SCHEMA)(
        text_or_empty()
    )


def _scan(
    text: str, vocabulary: Vocabulary, test: TokenEfficiencyThresholds
) -> list[tuple]:
    assignments = (
        match
        for match in _ASSIGNMENT.finditer(text)
        if len(match[1]) >= _MIN_ASSIGNED_VALUE_LENGTH
    )
    spans = [("assign", *match.span(), match.start(1)) for match in assignments]
    for kind, pattern in _SECRET_PATTERNS.items():
        spans += [
            (kind, *match.span(), match.start()) for match in pattern.finditer(text)
        ]

    covered = bytearray(len(text))
    for _, start, end, _ in spans:
        covered[start:end] = b"\1" * (end - start)
    for start, end in _find_random_strings(text, vocabulary, test):
        if not all(covered[start:end]):
            spans.append(("random", start, end, start))
    return sorted(spans, key=lambda span: span[1])


def _find_random_strings(
    text: str, vocabulary: Vocabulary, test: TokenEfficiencyThresholds
) -> Iterator[tuple[int, int]]:
    charset = "[A-Za-z0-9+/_-]"
    for match in re.finditer(
        f"(?<!{charset})({charset}{{{test.min_length},}}+)={{0,2}}", text
    ):
        value, start = match[1], match.start()
        has_public_label = _PUBLIC_LABEL.search(
            text, max(start - _LABEL_LOOKBACK_CHARS, 0), start
        )
        is_public = has_public_label or _KNOWN_FORMAT.fullmatch(value)
        if not is_public and _is_random(value, vocabulary, test):
            yield match.span()


def _is_random(
    value: str, vocabulary: Vocabulary, test: TokenEfficiencyThresholds
) -> bool:
    if not all(map(_NAME_PART.fullmatch, _NAME_SEPARATOR.split(value))):
        return len(value) / _token_count(value, vocabulary) < test.chars_per_token
    # Also score each long word separately so that a readable prefix cannot mask a key.
    words = _NAME_WORD.findall(value)
    groups = [[word] for word in words if len(word) >= test.min_length]
    if words and sum(map(len, words)) >= test.min_length - _NAME_DIGITS:
        groups.append(words)
    return any(
        _letters_per_token(group, vocabulary) < test.letters_per_token
        for group in groups
    )


def _letters_per_token(words: list[str], vocabulary: Vocabulary) -> float:
    """Return letters per token, lowercasing and space-prefixing words to match prose tokens."""
    return sum(map(len, words)) / _token_count(
        " ".join(["", *words]).lower(), vocabulary
    )


def _token_count(value: str, vocabulary: Vocabulary, chunk_size: int = 1_024) -> int:
    """Count tokens in chunks, because BPE merging takes quadratic time on an unbroken string."""
    encode = vocabulary.build(_build_encoding).encode_ordinary
    return sum(
        len(encode(value[i : i + chunk_size])) for i in range(0, len(value), chunk_size)
    )


def _build_encoding(rank_file: bytes) -> tiktoken.Encoding:
    entries = map(bytes.split, rank_file.splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

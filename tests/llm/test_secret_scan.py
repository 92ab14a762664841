"""All keys, tokens and passwords in this module are synthetic test data."""

import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from rostervault.llm.corpus import BYTE_LEVEL_RANKS
from rostervault.llm.queries import secret_spans
from rostervault.llm.secret_scan import find_secrets, redact_secrets
from rostervault.llm.vocabularies import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    digest,
    documents,
    generate_random_texts,
    listed,
    read_texts,
    write_corpus,
)

# Each rule is (regex, capture group to measure, minimum group length).
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_secret_kinds(spark, texts):
    rows_by_id = collect_by_doc_id(
        find_secrets(documents(spark, texts), vocabulary_path(BYTE_LEVEL_RANKS))
    )
    return [
        [span.kind for span in rows_by_id[doc_id].secrets]
        for doc_id in range(len(texts))
    ]


def test_rules_match_reference_regexes(spark, medium_data, tmp_path):
    fragments = [
        *" =:\"'😀x",
        "Token",
        "toKen",
        "API_key",
        "passwd",
        "AKIA",
        "Q7" * 4,
        "0af" * 4,
    ]
    corpus_texts = list(read_texts(medium_data).values())
    texts = [
        *corpus_texts,
        *EDGE_CASE_TEXTS,
        *generate_random_texts(0, fragments, 3_000),
    ]
    rows_by_id = collect_by_doc_id(
        secret_spans(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    )
    for doc_id, text in enumerate(texts):
        spans, row = find_reference_spans(text), rows_by_id[doc_id]
        assert row.base_sha256 == digest(listed(spans)), text
        assert listed(spans) == ",".join(
            s for s in row.spans.split(",") if "random" not in s
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in RULES
        )
    assert not any(rows_by_id[doc_id].n_random for doc_id in range(len(corpus_texts)))


def test_detects_random_strings_without_keywords(spark):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(ascii_letters + digits + "+/", k=n))
        for n in [24, 40, 64] * 100
    ]
    detected_kinds = detect_secret_kinds(
        spark, [f"then use {key} to log in" for key in [*keys, "".join(keys) * 20]]
    )
    assert detected_kinds.count(["random"]) >= 0.98 * len(detected_kinds)
    assert detected_kinds[-1] == ["random"]


def test_distinguishes_single_case_keys_from_long_words(spark):
    rng = random.Random(0)
    key_formats = [[20], [28], [39], [5] * 5, [16] * 3]
    keys = [
        rng.choice("-_").join(
            "".join(rng.choices(alphabet, k=n)) for n in segment_lengths
        )
        + suffix
        for segment_lengths in key_formats
        for alphabet in (ascii_lowercase, ascii_uppercase)
        for suffix in ["", "2024"] * 50
    ]
    words = [
        "zweitausendvierundzwanzig",
        "kraftfahrzeughaftpflichtversicherung",
        "a_b_c_d" * 6,
    ]
    words += [word.upper() for word in words]
    detected_kinds = detect_secret_kinds(
        spark, [*keys, "production_service_xkqzvwjmhgtpbdfrlcnysuqk", *words]
    )
    for offset in range(0, len(keys), 100):
        assert detected_kinds[offset : offset + 100].count(["random"]) >= 85
    assert detected_kinds[len(keys) :] == [["random"]] + [[]] * len(words)


def test_digests_and_identifiers_are_not_flagged(spark):
    non_secrets = [
        "AbstractSingletonProxyFactoryBean",
        "get_user_by_id_v2_with_retry",
        "/usr/lib/x86_64/libssl3/engines",
        "Donaudampfschifffahrtsgesellschaft",
        "123E4567-E89B-12D3-A456-426614174000",
        "9233A8ECF7C5B09FE5949719B6B82BC439E9329B",
        "sha384-oqVuAfXRKap7fdgcCY5uykM6+R9GqQ8K/uxy9rx7HNQlGYl1kPzQho1wx4JwY8wC",
        "checksum: oqVuAfXRKap7fdgcCY5uykM6R9GqQ8K",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "12345678901234567890123",
        "-" * 80,
    ]
    assert detect_secret_kinds(spark, non_secrets) == [[]] * len(non_secrets)


def test_redaction_removes_all_secrets_and_preserves_key_names(spark):
    text = f'😀 token = "{"0a1b" * 10}", AKIA{"Z9" * 8} and xK9mQ2vL7pR4tY8wB3nZ6cJ1.'
    ranks_path = vocabulary_path(BYTE_LEVEL_RANKS)
    (row,) = find_secrets(
        redact_secrets(documents(spark, [text]), ranks_path), ranks_path
    ).collect()
    assert (row.text, row.secrets) == (
        '😀 token = "<SECRET>", <SECRET> and <SECRET>.',
        [],
    )

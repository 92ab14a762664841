"""All addresses and numbers in this module are synthetic test data."""

import re

import pytest

from rostervault.llm.personal_data import (
    discover_values,
    find_personal_data,
    redact_personal_data,
)
from rostervault.llm.queries import personal_data_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    digest,
    documents,
    generate_random_texts,
    listed,
    uses_python_udf,
    read_texts,
    write_corpus,
)
from tests.support import make_df


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(digits):
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda v: all(int(octet) <= 255 for octet in v.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 16 <= len(extract_digits(v)) <= 19 and passes_luhn(extract_digits(v)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= len(extract_digits(v)) <= 15),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_rules_match_reference_regexes(spark, medium_data, tmp_path):
    fragments = [
        *"@.-+ _(😀\n",
        "a",
        "b.c",
        "1",
        "00",
        "255",
        "256",
        "1.2.",
        "4111 1111 1111 1111",
        "+1 5",
    ]
    texts = [
        *read_texts(medium_data).values(),
        *EDGE_CASE_TEXTS,
        *generate_random_texts(0, fragments, 3_000),
        "a@b.c_d@e.f 0001.2.3.4 99999999999.1.1.1 1.2.3.4.5.6.7.8",
    ]
    report_df = personal_data_spans(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert not uses_python_udf(report_df)
    rows_by_id = collect_by_doc_id(report_df)
    for doc_id, text in enumerate(texts):
        spans, row = find_reference_spans(text), rows_by_id[doc_id]
        assert row.base_sha256 == digest(listed(spans)), text
        assert row.spans.startswith(listed(spans))
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in RULES
        )


def test_scales_to_long_runs_and_many_spans_without_stack_overflow(spark):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " 1",
        "me@x" + ".y" * 100_000,
    ]
    rows_by_id = collect_by_doc_id(
        find_personal_data(documents(spark, [*texts, "at 10.0.0.1, " * 20_000]))
    )
    assert [len(rows_by_id[doc_id].personal_data) for doc_id in range(5)] == [
        0,
        0,
        0,
        1,
        20_000,
    ]
    assert tuple(rows_by_id[4].personal_data[-1]) == (
        "ip",
        13 * 19_999 + 3,
        13 * 19_999 + 11,
    )


def test_bootstraps_unseen_identifiers_from_seed_patterns(spark):
    local_numbers = [f"020 7946 09{n}0" for n in range(8)]
    texts = [
        "Her pager 55501234, thanks",
        f"{local_numbers[0]}",
        "Order 88812345 has shipped",
        *(f"Please call me on +44 20 7946 0{n:03} today" for n in range(100)),
        *(f"Please call me on {number} today" for number in local_numbers),
        *(f"Her pager {number}, thanks" for number in local_numbers),
        *(f"Order {70_000_000 + n} has shipped" for n in range(20)),
        *["Order +44 20 7946 0001 has shipped"] * 500,
    ]
    redacted = collect_by_doc_id(
        redact_personal_data(documents(spark, texts), min_confidence=0.7)
    )
    assert redacted[0].text == "Her pager <IDENTIFIER>, thanks"
    assert redacted[1].text == "<IDENTIFIER>"
    assert redacted[2].text == texts[2]
    assert redacted[3].text == "Please call me on <PHONE> today"


@pytest.mark.usefixtures("as_if_huge")
def test_confidence_decays_with_each_iteration(spark):
    edges = [("first", f"seed {n}", 1) for n in range(17)] + [
        ("first", "a", 0),
        ("first", "b", 0),
    ]
    edges += [("second", value, 0) for value in "abc"] + [
        ("third", value, 0) for value in "cd"
    ]
    edges_df = make_df(spark, edges, "pattern string, value string, is_seed bigint")
    discovered = discover_values(
        edges_df.withColumn("is_seed", edges_df.is_seed == 1), min_confidence=0.4
    )
    assert {v: float(c) for v, c in discovered.rows.collect()} == {
        "a": 0.85,
        "b": 0.85,
        "c": 0.425,
    }


def test_overlapping_spans_are_redacted_together(spark):
    (row,) = redact_personal_data(
        documents(spark, ["😀 bob@10.1.2.3 or 10.0.0.1😀"])
    ).collect()
    assert row.text == "😀 <EMAIL> or <IP>😀"

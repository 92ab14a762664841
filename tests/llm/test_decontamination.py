import re
from collections import defaultdict

import duckdb
import pytest

from rostervault.llm.decontamination import drop_contaminated, remove_contaminated_spans
from rostervault.llm.queries import benchmark_contamination
from rostervault.llm.sql import BENCHMARK_CONTAMINATION
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    digest,
    documents,
    generate_random_texts,
    generate_prose,
    uses_python_udf,
    read_texts,
    write_corpus,
)
from tests.support import to_multiset, make_df


def words(text):
    lowercase_text = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text))


def compute_brute_force_report(docs, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(words(text)) - 9, 1) if words(text) else 0):
            item_ids_by_ngram[words(text)[start : start + 10]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        tokens, matched_positions, matched_ids = words(text), set(), set()
        for start, size in (
            (i, n) for n in ngram_sizes for i in range(len(tokens) - n + 1)
        ):
            if tokens[start : start + size] in item_ids_by_ngram:
                matched_positions.update(range(start, start + size))
                matched_ids.update(
                    item_ids_by_ngram[tokens[start : start + size]] - {None}
                )
        serialized_ids = ",".join(sorted(map(str, matched_ids)))
        yield doc_id, len(tokens), len(matched_positions), len(matched_ids), digest(
            serialized_ids
        ), bool(matched_positions)


def run_sql_report(data_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(BENCHMARK_CONTAMINATION).fetchall()


def test_report_matches_brute_force_on_stored_documents(spark, medium_data):
    tables = (
        read_texts(medium_data, table).items() for table in ("documents", "benchmark")
    )
    expected = list(compute_brute_force_report(*tables))
    report_df = benchmark_contamination(spark, medium_data)
    assert any(row[-1] for row in expected)
    assert (
        to_multiset(report_df)
        == to_multiset(expected)
        == to_multiset(run_sql_report(medium_data))
    )
    assert not uses_python_udf(report_df)


@pytest.mark.parametrize("is_huge", [False, True])
def test_report_matches_brute_force_on_edge_cases(spark, tmp_path, request, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    question = generate_prose(1, 25)
    items = [
        (9, question),
        (10, question),
        (10, "b a"),
        (None, "c c c"),
        (3, None),
        (4, "?!"),
    ]
    items += [(5, "ÉTÉ straße"), (6, "a b " * 8), (7, "😀")]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(1, ["a ", "B,", "c_", "é", "\n"], 300, length=40),
        *(
            f"{generate_prose(2, num_prefix_words)} {question.upper()}"
            for num_prefix_words in (0, 235, 247, 256, 500)
        ),
        " ".join(question.split()[:9]),
    ]
    data_dir = write_corpus(tmp_path, documents=enumerate(texts), benchmark=items)
    expected = to_multiset(compute_brute_force_report(enumerate(texts), items))
    assert (
        to_multiset(benchmark_contamination(spark, data_dir))
        == expected
        == to_multiset(run_sql_report(data_dir))
    )


def test_empty_benchmark_reports_no_contamination(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, "some words")])
    assert to_multiset(benchmark_contamination(spark, data_dir)) == to_multiset(
        [(1, 2, 0, 0, digest(""), False)]
    )


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = make_df(
        spark, [(1, "what is the capital of France")], SCHEMAS["benchmark"]
    )
    docs_df = documents(
        spark, ["- Quiz: What is the capital of France? Paris.", "the capital", None]
    )
    cleaned_df = remove_contaminated_spans(docs_df, benchmark_df, window=4)
    assert to_multiset(cleaned_df) == to_multiset(
        [(0, "- Quiz: Paris."), (1, "the capital"), (2, None)]
    )
    assert to_multiset(
        drop_contaminated(docs_df, benchmark_df, window=4)
    ) == to_multiset([(1, "the capital"), (2, None)])

"""Test every operator on nulls, duplicates, long texts, empty tables and column name conflicts."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import lit

from rostervault.llm import (
    corpus,
    decontamination,
    personal_data,
    secret_scan,
    toxicity,
)
from rostervault.llm.fingerprints import fingerprint
from rostervault.llm.passages import remove_repeated_passages
from rostervault.llm.pieces import encode_pieces
from rostervault.llm.simhash import drop_near_duplicates
from rostervault.llm.vocabularies import vocabulary_path
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, SCHEMAS, generate_prose
from tests.support import to_multiset, make_df

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, generate_prose(1, 120_000)),
    (21, generate_prose(2, 60)),
    (21, generate_prose(2, 60)),
    (22, generate_prose(3, 60)),
    (22, generate_prose(4, 60)),
    (None, generate_prose(5, 60)),
    (None, None),
]
# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
    fingerprint rank count row hash words first width gram kind start end value spans term toxic
    seed place holder block chain score ids secrets personal_data passages n_words
    _fields0 _wanted0 _OFFERED0 _found0 _listed0 _rank0 with.dot
""".split()


def bind_benchmark(operator):
    def apply(docs_df):
        return operator(
            docs_df,
            make_df(
                docs_df.sparkSession, [(1, generate_prose(9, 20))], SCHEMAS["benchmark"]
            ),
        )

    return apply


def bind_vocabulary(operator, name):
    return lambda docs_df: operator(docs_df, vocabulary_path(name))


# Each operator and the output columns it adds. None of them should modify or drop the test rows.
OPERATORS = {
    "fingerprint": (
        lambda df: df.withColumn("fingerprint", fingerprint(df.text)),
        {"fingerprint"},
    ),
    "find_personal_data": (personal_data.find_personal_data, {"personal_data"}),
    "redact_personal_data": (personal_data.redact_personal_data, set()),
    "find_contamination": (
        bind_benchmark(decontamination.find_contamination),
        {"n_words", "hit_words", "item_ids"},
    ),
    "drop_contaminated": (bind_benchmark(decontamination.drop_contaminated), set()),
    "remove_spans": (bind_benchmark(decontamination.remove_contaminated_spans), set()),
    "find_secrets": (
        bind_vocabulary(secret_scan.find_secrets, corpus.BYTE_LEVEL_RANKS),
        {"secrets"},
    ),
    "redact_secrets": (
        bind_vocabulary(secret_scan.redact_secrets, corpus.BYTE_LEVEL_RANKS),
        set(),
    ),
    "score_toxicity": (
        partial(toxicity.score_toxicity, model=toxicity.ToxicityModel()),
        {"clauses", "severity", "score"},
    ),
    "drop_toxic": (partial(toxicity.drop_toxic, model=toxicity.ToxicityModel()), set()),
    "remove_repeated_passages": (
        remove_repeated_passages,
        {"passages", "times_copied"},
    ),
    "encode_pieces": (
        bind_vocabulary(encode_pieces, corpus.PIECE_MODEL),
        {"ids", "parity", "round_trip"},
    ),
}


def make_df_with_conflicting_columns(spark, rows):
    return make_df(spark, rows, DOCUMENTS_SCHEMA).select(
        "*", *(lit(n).alias(n) for n in CONFLICTING_COLUMNS)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_unrelated_columns(spark, name):
    operator, output_cols = OPERATORS[name]
    result_df = operator(make_df_with_conflicting_columns(spark, ROWS))
    assert sorted(result_df.columns) == sorted(
        {"doc_id", "text", *CONFLICTING_COLUMNS, *output_cols}
    )
    rows = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(ROWS)
    assert all(
        row[column] == column
        for row in rows
        for column in set(CONFLICTING_COLUMNS) - output_cols
    )
    assert all(
        row[column] not in (None, column) for row in rows for column in output_cols
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    operator, output_cols = OPERATORS[name]
    result_df = operator(make_df(spark, [], DOCUMENTS_SCHEMA))
    assert set(result_df.columns) == {"doc_id", "text", *output_cols}
    assert result_df.collect() == []


def test_deduplicates_identical_rows_and_texts_without_words(spark):
    docs_df = make_df_with_conflicting_columns(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    dropped_blank_rows = {
        (1, EDGE_CASE_TEXTS[1]),
        (2, EDGE_CASE_TEXTS[2]),
        (None, None),
    }
    assert to_multiset(deduplicated_df) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in set(ROWS) - dropped_blank_rows
    )
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []

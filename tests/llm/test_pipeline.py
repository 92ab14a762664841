"""The insult and password in this module are synthetic test data."""

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from tests.llm.support import SCHEMAS, collect_by_doc_id, generate_prose, write_corpus
from tests.support import to_multiset, make_df

QUESTION = generate_prose(1, 15)
TEXTS = [
    f"{generate_prose(2, 3_000)} You idiot.",
    generate_prose(2, 3_000),
    f"{generate_prose(2, 3_000)} more",
    f"{generate_prose(3, 40)} {QUESTION}",
    f"{generate_prose(4, 40)} password=hunter2hunter2",
    generate_prose(5, 100_000),
    None,
    "",
]
ROWS = [
    (n, text, "en", None, text and len(text) or None) for n, text in enumerate(TEXTS)
]


@pytest.fixture
def folder(tmp_path):
    return write_corpus(tmp_path, documents=ROWS, benchmark=[(1, QUESTION)])


def test_each_stage_consumes_previous_stage_output(spark, folder):
    result = collect_by_doc_id(run(spark, folder))
    assert sorted(result) == [1, 4, 5, 6]
    assert result[4].text.endswith(" password=<SECRET>")
    assert all(row.n_chars == (row.text and len(row.text)) for row in result.values())
    assert all(row.parity and row.round_trip for row in result.values())
    assert [row.n_tokens > 0 for _, row in sorted(result.items())] == [
        True,
        True,
        True,
        False,
    ]


@pytest.mark.parametrize(
    ("stage", "dropped"),
    list(zip(dict(STAGES).values(), [[0], [1, 2, 4, 7], [3], [], []])),
    ids=dict(STAGES),
)
def test_stage_preserves_edge_case_rows_and_colliding_columns(
    spark, folder, stage, dropped
):
    rows = [*ROWS, ROWS[4], (None, generate_prose(6, 30))]
    colliding_cols = {
        name: lit(name) for name in ("toxic", "score", "rank", "row", "_length0")
    }
    docs_df = make_df(spark, rows, SCHEMAS["documents"]).withColumns(colliding_cols)
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    assert stage is STAGES[-1][1] or result_df.columns == docs_df.columns
    expected = to_multiset((row[0], *colliding_cols) for row in rows) - to_multiset(
        (n, *colliding_cols) for n in dropped
    )
    assert to_multiset(result_df, "doc_id", *colliding_cols) == expected


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path)).collect() == []

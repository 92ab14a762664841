"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import make_arrow_table, make_df, get_physical_plan

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
SCHEMAS = {
    "documents": f"{DOCUMENTS_SCHEMA}, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, toxic bigint",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\nthree",
    "İstanbul ÉTÉ Straße K ſ",
    "a b   c\u0085 d　\n e\x1c f",
    "😀 𝔘nicode 中文。テスト 😀😀",
    "nul\x00byte, it's 12.5%!\r\n\r\n",
    "x" * 5_000,
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate a text of random words. Different seeds produce almost no words in common."""
    rng = random.Random(seed)
    syllables = [a + b for a in "bdfgklmnprstvz" for b in "aeiou"]
    return " ".join("".join(rng.choices(syllables, k=4)) for _ in range(num_words))


def generate_random_texts(
    seed: int, fragments: Sequence[str], count: int, length: int = 30
) -> list[str]:
    """Generate ``count`` texts by concatenating randomly chosen fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(length))) for _ in range(count)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(list(tables.get(name, ())), ddl),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_texts(data_dir: str, table_name: str = "documents") -> dict[int, str]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table["text"].to_pylist()))


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row for row in rows}


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def listed(spans: Iterable[tuple]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


def uses_python_udf(df: DataFrame) -> bool:
    plan = get_physical_plan(df)
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))

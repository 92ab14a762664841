"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a SparkSession, the output of the previous stage, and the data directory, which
also contains the ``labels`` and ``benchmark`` tables. All stages except the last preserve the
input columns, regardless of their names. Every stage processes text without truncation, treats
null text as empty, and returns an empty DataFrame for empty input.

Run it with ``spark-submit corpus_pipeline.py <data folder> <output folder>``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from rostervault.llm import corpus
from rostervault.llm.decontamination import drop_contaminated
from rostervault.llm.pieces import encode_pieces
from rostervault.llm.rows import unique_column_name
from rostervault.llm.secret_scan import redact_secrets
from rostervault.llm.simhash import drop_near_duplicates
from rostervault.llm.toxicity import drop_toxic, fit_toxicity
from rostervault.llm.vocabularies import vocabulary_path
from rostervault.session import build_session
from rostervault.sources.scratch import scratch_scope, store


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents and all their duplicates. Rows with null or empty text are kept.

    The model is trained on the documents in ``sf_dir``, since those are what the labels refer to.
    """
    training_data = corpus.read_corpus_table(
        spark, sf_dir
    ), corpus.read_training_labels(spark, sf_dir)
    return drop_toxic(docs, fit_toxicity(*training_data))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (lowest ID) per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word n-gram with the benchmark. Rows with null text are kept."""
    return drop_contaminated(docs, corpus.read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. Other rows are unchanged."""
    ranks_path = vocabulary_path(corpus.BYTE_LEVEL_RANKS)
    if "n_chars" not in docs.columns:
        return redact_secrets(docs, ranks_path)
    original_length_col = unique_column_name(docs, "length")
    redacted = redact_secrets(
        docs.withColumn(original_length_col, length("text")), ranks_path
    )
    n_chars = when(
        length("text") != col(original_length_col), length("text")
    ).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).drop(original_length_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ``ids``, ``n_tokens`` and the validation columns ``parity`` and ``round_trip``.

    Existing columns with these names are overwritten. Null or empty text produces no token IDs.
    """
    encoded = encode_pieces(docs, vocabulary_path(corpus.PIECE_MODEL))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = corpus.read_corpus_table(spark, sf_dir)
    previous = None
    for name, stage in STAGES:
        materialized = store(stage(spark, docs, sf_dir), name)
        if previous:
            previous.discard()
        docs, previous = materialized.rows, materialized
    return docs


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    with scratch_scope():
        run(build_session(), data_dir).write.parquet(output)

"""Queries that run the corpus operators on the full tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    crc32,
    format_string,
    length,
    sha2,
    size,
    sort_array,
)

from rostervault.llm import corpus, personal_data, secret_scan
from rostervault.llm.corpus import read_corpus_table
from rostervault.llm.decontamination import find_contamination
from rostervault.llm.passages import remove_repeated_passages
from rostervault.llm.pieces import encode_pieces
from rostervault.llm.rows import text_or_empty
from rostervault.llm.simhash import find_near_duplicate_groups
from rostervault.llm.spans import format_spans
from rostervault.llm.token_files import read_token_files, write_token_files
from rostervault.llm.toxicity import fit_toxicity, score_toxicity
from rostervault.llm.vocabularies import vocabulary_path
from rostervault.sources.scratch import create_scratch_folder


def packed_token_index(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str = "", end_id: int = 2
) -> DataFrame:
    """Write the corpus as bit-packed token files and read them back into a per-document index."""
    output_dir = create_scratch_folder(spark, "tokens").uri
    tokenizer_path = vocabulary_path(corpus.BYTE_LEVEL_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, data_dir), output_dir, tokenizer_path, end_id
    )
    tokens_df = read_token_files(spark, output_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans: rule matches and identifiers found from their contexts."""
    spans_df = personal_data.find_personal_data(read_corpus_table(spark, data_dir))
    return _build_span_report(
        spans_df, "personal_data", personal_data.RULE_KINDS, "identifier"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the benchmark items matched."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def secret_spans(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str = ""
) -> DataFrame:
    """Report each document's secret spans: rule matches and random-looking strings."""
    ranks_path = vocabulary_path(corpus.BYTE_LEVEL_RANKS, tokenizer_dir)
    spans_df = secret_scan.find_secrets(read_corpus_table(spark, data_dir), ranks_path)
    return _build_span_report(spans_df, "secrets", secret_scan.RULE_KINDS, "random")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a grammar model fitted on the training split."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_toxicity(docs, corpus.read_training_labels(spark, data_dir))
    return score_toxicity(docs, model).select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        _array_size("clauses").alias("n_clauses"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents and report their locations."""
    docs = read_corpus_table(spark, data_dir).withColumn(
        "length", length(text_or_empty())
    )
    return remove_repeated_passages(docs.select("doc_id", "text", "length")).select(
        "doc_id",
        ((size("passages") > 0) | (col("times_copied") > 0)).alias("shares_passage"),
        _array_size("passages").alias("n_passages"),
        (col("length") - length(text_or_empty())).cast("long").alias("n_removed_chars"),
        array_distinct(sort_array("passages.source_id")).alias("source_doc_ids"),
        "passages",
        "text",
    )


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str = ""
) -> DataFrame:
    """Return each document's piece ids, with ``sentencepiece`` parity and round-trip checks."""
    model_path = vocabulary_path(corpus.PIECE_MODEL, tokenizer_dir)
    encoded_df = encode_pieces(read_corpus_table(spark, data_dir), model_path)
    return encoded_df.select(
        "doc_id", "ids", _array_size("ids").alias("n_tokens"), "parity", "round_trip"
    )


def _array_size(array_col: Column | str) -> Column:
    return size(array_col).cast("long")


def _build_span_report(
    df: DataFrame, spans: str, rule_kinds: Sequence[str], extra_kind: str
) -> DataFrame:
    """Report span counts by kind, a digest of the rule-based spans, and all spans formatted."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return df.select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in rule_kinds),
        sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(col(spans)).alias("spans"),
        _array_size(filter_by_kind(extra_kind)).alias(f"n_{extra_kind}"),
    )

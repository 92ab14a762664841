"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The grammar is defined in `abuse_grammar`. Labelled data is used to learn a lexicon of insulting
words and stems, and the severity threshold for a toxic document. Scores depend only on the text.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    col,
    collect_set,
    concat,
    count_distinct,
    count_if,
    explode,
    floor,
    length,
    lit,
    log2,
    pmod,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from rostervault.llm.abuse_grammar import (
    COMMON_INSULTS,
    SPARK_WORD_PATTERN,
    STEM_LENGTH,
    STEM_MARK,
    find_abusive_clauses,
)
from rostervault.llm.rows import text_or_empty, with_struct_fields
from rostervault.llm.spans import bind
from rostervault.llm.workers import row_udf
from rostervault.sources.scratch import held, store

MAX_EXAMPLES = 100_000

_RESULT_SCHEMA = (
    "struct<clauses: array<struct<start: int, end: int, pattern: string, weight: double>>,"
    " severity: double, score: double>"
)
_MIN_PRECISION = 0.8
_MIN_TEXTS = 2
_MIN_LEADERS = 6
# Number of bins per doubling in the log-scale severity histogram.
_STEPS = 4
_SAMPLE_SLOTS = 1 << 40


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for insulting terms, and the severity threshold that maps to a score of 0.5."""

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(COMMON_INSULTS, 1.0)
    )
    midpoint: float = 1.0


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the matched ``clauses``, their total weight as ``severity``, and a ``score`` from 0 to 1.

    Scores of 0.5 or higher are toxic. Null and empty texts score 0, long texts are not truncated,
    and duplicate rows get the same score.
    """
    return with_struct_fields(docs, _toxicity_column(model))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below 0.5, unchanged. Null and empty texts are kept."""
    return docs.filter(_toxicity_column(model)["score"] < 0.5)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on labels with columns ``doc_id`` and ``toxic`` (0 or 1).

    Larger label sets are downsampled to about ``max_examples`` by hashing the id, which bounds the
    size of the broadcast labels and the collected lexicon. Labels with nulls or no matching
    document are ignored, and conflicting labels resolve to toxic. If there are no labels, the
    default model is returned.
    """
    valid_labels = labels.select("doc_id", "toxic").dropna()
    fraction = max_examples / max(valid_labels.count(), 1)
    sampled_labels = valid_labels.filter(
        pmod(xxhash64("doc_id"), lit(_SAMPLE_SLOTS)) < fraction * _SAMPLE_SLOTS
    )
    doc_labels = sampled_labels.groupBy("doc_id").agg(
        (F.max("toxic").cast("int") == 1).alias("toxic")
    )
    with held(doc_labels, "labels") as sample:
        labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
            sample.lookup(), "doc_id"
        )
        with held(labelled.drop("doc_id"), "examples") as examples:
            insults = _learn_toxic_terms(examples.rows)
            return ToxicityModel(insults, _fit_midpoint(examples.rows, insults))


def _toxicity_column(model: ToxicityModel) -> Column:
    return row_udf(partial(_score_text, model=model), _RESULT_SCHEMA)(text_or_empty())


def _score_text(text: str, model: ToxicityModel) -> tuple:
    clauses = find_abusive_clauses(text, model.insults)
    severity = sum((clause.weight for clause in clauses), 0.0)
    return clauses, severity, severity / (severity + model.midpoint)


def _explode_terms() -> Column:
    """Explode the text into one row per distinct word or stem."""

    def with_stems(words: Column) -> Column:
        long_words = F.filter(words, lambda word: length(word) > STEM_LENGTH)
        stems = transform(
            long_words, lambda w: concat(w[1:STEM_LENGTH], lit(STEM_MARK))
        )
        return array_union(words, stems)

    words = regexp_extract_all(F.lower("text"), lit(SPARK_WORD_PATTERN), 0)
    return explode(bind(array_distinct(words), with_stems)).alias("term")


def _learn_toxic_terms(examples: DataFrame) -> dict[str, float]:
    """Return weights for terms that predict toxicity and common insults the labels don't reject.

    Rare words can appear only in toxic texts by chance, especially if those texts are duplicated.
    Each toxic text therefore counts only toward its most predictive term (the ``leader`` column).
    A term is selected if it is the top term often enough, or if it co-occurs with many distinct
    top terms, a count that duplicates cannot inflate.
    """
    toxic = col("toxic")
    clean = col("clean")
    is_common = col("term").isin(COMMON_INSULTS)
    term_counts = (
        examples.select("toxic", _explode_terms())
        .groupBy("term")
        .agg(count_if(toxic).alias("toxic"), count_if(~toxic).alias("clean"))
    )

    def meets_thresholds(doc_count: Column) -> Column:
        return (doc_count >= _MIN_TEXTS) & (
            doc_count >= _MIN_PRECISION * (doc_count + clean)
        )

    weighted_terms = term_counts.withColumn("weight", toxic / (toxic + clean + 1))
    terms = store(weighted_terms.filter(meets_thresholds(toxic) | is_common), "terms")
    is_rejected = is_common & (clean > toxic + _MIN_TEXTS)
    rejected_terms = {row.term for row in terms.rows.filter(is_rejected).collect()}
    top_term = F.max(struct(is_common, "weight", "term"))["term"].alias("leader")
    terms_by_text = (
        examples.filter(toxic)
        .select(xxhash64("text").alias("digest"), "text")
        .select("digest", _explode_terms())
        .join(terms.lookup().filter(~is_rejected), "term")
        .groupBy("digest")
        .agg(top_term, collect_set("term").alias("terms"))
    )
    top_term_count = count_if(col("term") == col("leader")).alias("led")
    selected_terms = (
        terms_by_text.select("leader", explode("terms").alias("term"))
        .groupBy("term")
        .agg(top_term_count, count_distinct("leader").alias("leaders"))
        .join(terms.lookup(), "term")
        .filter(meets_thresholds(col("led")) | (col("leaders") >= _MIN_LEADERS + clean))
    )
    learned_weights = dict(selected_terms.select("term", "weight").collect())
    return learned_weights | dict.fromkeys(
        sorted(set(COMMON_INSULTS) - rejected_terms), 1.0
    )


def _fit_midpoint(examples: DataFrame, insults: Mapping[str, float]) -> float:
    """Find the severity threshold with the fewest misclassifications, closest to 1 on ties."""
    matched = score_toxicity(examples, ToxicityModel(insults)).filter(
        col("severity") > 0
    )
    histogram = (
        matched.groupBy(floor(log2("severity") * _STEPS), "toxic").count().collect()
    )
    bins = sorted({bin_id for bin_id, _, _ in histogram})
    if not bins:
        return ToxicityModel.midpoint
    gap_midpoints = [(lower + 1 + upper) / 2 for lower, upper in zip(bins, bins[1:])]
    thresholds = [min(bins[0] - 2 * _STEPS, 0), *gap_midpoints, max(bins[-1] + 1, 0)]

    def count_errors(threshold: float) -> int:
        return sum(
            count
            for bin_id, toxic, count in histogram
            if toxic != (bin_id >= threshold)
        )

    return 2 ** (min(thresholds, key=lambda t: (count_errors(t), abs(t))) / _STEPS)

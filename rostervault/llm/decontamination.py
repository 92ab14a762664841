"""Detect and remove benchmark contamination in training documents using only Spark expressions.

The benchmark's word n-grams are hashed and the hash set is broadcast. Every document window is
probed map-side, so only hits are shuffled. Each hit is then verified against the n-gram text.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A non-empty
benchmark item shorter than the window size is treated as a single, shorter window.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from rostervault.llm.rows import (
    row_key,
    store_with_arrays,
    text_or_empty,
    with_lookup,
    anti_join,
)
from rostervault.llm.spans import bind
from rostervault.operators.bloom import build_filter, probe_filter
from rostervault.operators.skew import fits_broadcast
from rostervault.sources.scratch import MaterializedFrame, store

WINDOW_WORDS = 10

# Java regex checks a list of single characters in one lookup, but checks ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
# Scan texts in overlapping segments so that exploded window rows don't each carry the full text.
_SEGMENT_WORDS = 256


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (contaminated word indices) and the matching ``item_ids``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Both arrays are sorted, with ids
    sorted as strings. Null and empty texts have no words in either input. Items with a null id
    still match but are not listed, ids are deduplicated, and duplicate documents get the same
    result.
    """
    hits = _hits(docs, benchmark, window)
    return with_lookup(
        docs.withColumn(
            "n_words", regexp_count(text_or_empty(), lit(_WORD)).cast("long")
        ),
        row_key(),
        hits.lookup(),
        lambda hit: {
            name: coalesce(hit[name], array()) for name in ("hit_words", "item_ids")
        },
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows with no benchmark match, unchanged. Null and empty texts are retained."""
    contaminated_keys = store(
        _find_verified_matches(docs, benchmark, window).select("row").distinct(),
        "benchmark-leaks",
    )
    return anti_join(docs, row_key(), contaminated_keys.lookup())


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated words and their trailing separators from ``text``, keeping all rows."""
    hits = _hits(docs, benchmark, window)

    def clean_text(hit: Column) -> dict[str, Column]:
        def drop_hit_words(tokens: Column) -> Column:
            clean_indices = array_except(
                sequence(lit(0), size(tokens) - 1), hit["hit_words"]
            )
            return array_join(transform(clean_indices, lambda idx: tokens[idx]), "")

        leading_separators = regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
        tokens = regexp_extract_all("text", lit(f"{_WORD}[{_SEPARATORS}]*"), 0)
        cleaned = concat(leading_separators, bind(tokens, drop_hit_words))
        return {"text": when(hit.isNull(), col("text")).otherwise(cleaned)}

    return with_lookup(docs, row_key(), hits.lookup(), clean_text)


def _hits(docs: DataFrame, benchmark: DataFrame, window: int) -> MaterializedFrame:
    """Aggregate and materialize ``hit_words`` and ``item_ids`` for each contaminated ``row``."""
    spans = collect_set(struct("first", "width"))
    word_indices = transform(
        spans, lambda s: sequence(s["first"], s["first"] + s.width - 1)
    )
    hits_by_row = (
        _find_verified_matches(docs, benchmark, window)
        .groupBy("row")
        .agg(
            sort_array(array_distinct(flatten(word_indices))).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return store_with_arrays(hits_by_row, "benchmark-hits", hit_words=4, item_ids=64)


def _find_verified_matches(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return each occurrence of a benchmark n-gram, with its ``row`` key and ``item_id``."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    ngram = concat_ws(" ", "window").alias("gram")
    items = benchmark.select(col("item_id").cast("string"), _words())
    item_width = array_remove(array(least(size("words"), lit(window))), 0)
    ngrams = store(
        _explode_windows(items, "item_id", item_width)
        .select("hash", ngram, "width", "item_id")
        .distinct(),
        "benchmark-grams",
        widths=collect_set("width"),
    )
    doc_words = docs.select(row_key().alias("row"), _words())
    candidates = _prefilter_windows(
        _explode_windows(doc_words, "row", _int_array(ngrams.totals["widths"])), ngrams
    )
    return candidates.select("row", "first", ngram).join(
        ngrams.lookup().drop("hash"), "gram"
    )


def _prefilter_windows(windows: DataFrame, ngrams: MaterializedFrame) -> DataFrame:
    """Filter windows by benchmark hash, using a Bloom filter if the set is too big to broadcast."""
    hashes = ngrams.rows.select("hash")
    if fits_broadcast(hashes, ngrams.count):
        return windows.join(broadcast(hashes), "hash", "left_semi")
    bloom_filter = store(build_filter(hashes, ["hash"]), "benchmark-filter").rows
    return probe_filter(windows, bloom_filter, ["hash"], "suspect").filter("suspect")


def _words() -> Column:
    lowercased = translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD), 0).alias("words")


def _explode_windows(df: DataFrame, key: str, widths: Column) -> DataFrame:
    """Explode ``words`` into sliding windows of each width, with a ``first`` index and ``hash``."""
    width = col("width")
    inner_offset = col("inner")
    last_start = size("words") - width
    offsets = when(last_start >= 0, sequence(lit(0), last_start, lit(_SEGMENT_WORDS)))
    segments = transform(
        offsets, lambda n: F.slice("words", n + 1, _SEGMENT_WORDS + width - 1)
    )
    return (
        df.select(key, "words", explode(widths).alias("width"))
        .select(key, "width", posexplode(segments).alias("number", "stretch"))
        .withColumn("hashes", transform("stretch", lambda word: xxhash64(word)))
        .select("*", explode(sequence(lit(0), size("stretch") - width)).alias("inner"))
        .select(
            key,
            "width",
            (col("number") * _SEGMENT_WORDS + inner_offset).alias("first"),
            F.slice("stretch", inner_offset + 1, width).alias("window"),
            xxhash64(F.slice("hashes", inner_offset + 1, width)).alias("hash"),
        )
    )


def _int_array(values: Sequence[int]) -> Column:
    return lit(sorted(values)).cast("array<int>")

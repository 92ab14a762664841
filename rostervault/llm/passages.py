"""Detect near-duplicate passages across documents using seed-chain-align.

1. Every word n-gram is a seed. Seeds are short enough that each passage has one with no edits.
2. Each seed is joined to its first occurrence in the corpus. A passage in n documents therefore
   yields n matches instead of n², and each copy is compared with the occurrence that is kept.
3. Matches are chained per document pair (`chaining`), which filters out spurious hits.
4. Only the words around each chain are fetched and aligned.
5. The first document containing a seed may cover too little of a passage, so segments with
   uncovered seeds are searched against all earlier documents that share their seeds (`stretches`).
   These are read from an inverted index (`holders`), earliest first, until coverage cannot grow.

Words are split on whitespace and compared in lowercase. "Earlier" means a smaller ID.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from itertools import groupby, islice
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    element_at,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from rostervault.functions.keys import hash_bucket
from rostervault.llm.chaining import Match, align_chain, find_collinear_chains
from rostervault.llm.holders import (
    InvertedIndex,
    postings_per_key,
    group_pages_by_query,
)
from rostervault.llm.parcels import Batches, iter_rows
from rostervault.llm.rows import (
    store_with_arrays,
    text_or_empty,
    with_struct_fields,
    with_lookup,
)
from rostervault.llm.seeds import map_shared_seeds, factorize
from rostervault.llm.spans import replace_spans
from rostervault.llm.stretches import (
    PassageRule,
    Piece,
    PassageSearch,
    merge_diagonal_hits,
    uncovered_word_mask,
)
from rostervault.llm.workers import int_array_udf, row_udf
from rostervault.operators.frames import union_by_name
from rostervault.session import SHUFFLE_CLEANUP_SETTINGS, parallelism, scoped_settings
from rostervault.sources.scratch import MaterializedFrame, held, store

MIN_WORDS = 50
SEED_WORDS = 5
MIN_IDENTITY = 0.8

_CANDIDATE_REGIONS_SCHEMA = """
    doc_id long, stretch array<int>, repeat array<int>, source_id long, chain_no int,
    chain array<struct<place: int, source_place: int, width: int>>
"""
_BLOCKS_SCHEMA = "array<struct<block: int, offset: int, text: string>>"
_PASSAGE_FIELDS = """
    start: int, end: int, source_start: int, source_end: int, n_words: int, identity: double
"""
_ALIGNMENTS_SCHEMA = f"array<struct<{_PASSAGE_FIELDS}, place: int>>"
_BOUNDS_SCHEMA = (
    "array<struct<start: int, end: int, is_open: boolean, known: array<array<int>>>>"
)
_SEGMENT_FIELDS = "offset: int, size: int, text: binary, known: array<array<int>>"
_SEGMENTS_SCHEMA = f"array<struct<{_SEGMENT_FIELDS}, is_open: boolean>>"
_PENDING_SEGMENT_FIELDS = f"doc_id: long, number: long, since: long, {_SEGMENT_FIELDS}"
_CANDIDATES_SCHEMA = f"struct<{_PENDING_SEGMENT_FIELDS}, source_ids: array<long>, starts: array<int>, ends: array<int>>"
_SEARCH_RESULT_SCHEMA = f"struct<{_PENDING_SEGMENT_FIELDS}, n_keys: int, source_id: long, {_PASSAGE_FIELDS}>"
# Approximate bytes per task: source text to index, and open segment text to search for.
_SHARD_BYTES = 12 << 20
_OPEN_SHARD_BYTES = 16 << 20
_HITS_PER_BUCKET = 1 << 21
_CANDIDATES_PER_SHARD = 1 << 17
# Initial page size in postings per seed, and its maximum growth factor per iteration.
_FIRST_PAGE, _PAGE_GROWTH = 16, 8
# The page size grows while an iteration's hits stay within max(this limit, total source bytes).
_HITS_PER_ITERATION = 1 << 26
_ROWS_PER_BATCH = 256
_CHAIN_KEY = ["doc_id", "source_id", "chain_no"]
# Count words in a sample of the texts: short words yield more seeds than the byte size suggests.
_SAMPLED_SHARE, _USUAL_WORD_BYTES = 1 / 32, 6
_BLOCK_WORDS = 32
_BLOCK = re.compile(rf"(?:\S++\s*+){{1,{_BLOCK_WORDS}}}")
_WORD = re.compile(r"\S+")


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    seed_words: int = SEED_WORDS,
    min_identity: float = MIN_IDENTITY,
) -> DataFrame:
    """Return one row per passage in ``doc_id`` that aligns with one in an earlier ``source_id``.

    The other columns are ``start``, ``end``, ``source_start``, ``source_end``, ``n_words`` and
    ``identity``, defined as matches / (matches + edits). A passage starts and ends with a seed of
    ``seed_words`` words, or fewer if edits could break every seed of that width. Nested passages
    are dropped, and for identical spans only the one from the earliest source is kept.

    Null, empty and short texts yield no passages. Duplicate rows count as one document. Null IDs
    and IDs with conflicting texts are excluded. Other input columns are ignored.
    """
    if not 0 < seed_words <= min_words or not 0 < min_identity <= 1:
        raise ValueError(
            "seeds must fit into a passage, and the identity must be from 0 to 1"
        )
    texts = docs.select("doc_id", text_or_empty().alias("text")).where(
        col("doc_id").isNotNull()
    )
    seed_words, least_seeds = _choose_seed_params(min_words, seed_words, min_identity)
    rule = PassageRule(min_words, seed_words, min_identity)
    with scoped_settings(docs.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        passages = _find_with_surrogate_ids(
            texts, partial(_find_all_passages, rule=rule, least_seeds=least_seeds)
        )
    window = Window.partitionBy("doc_id").orderBy(
        "start", desc("end"), *passages.columns
    )
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new = col("end") > coalesce(prev_max_end, lit(0))
    return passages.withColumn("is_new", is_new).where("is_new").drop("is_new")


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    seed_words: int = SEED_WORDS,
    min_identity: float = MIN_IDENTITY,
) -> DataFrame:
    """Remove passages found by `find_repeated_passages` from ``text``, keeping first occurrences.

    All rows are preserved. Adds ``passages``, the sorted list of removed passages, and
    ``times_copied``, the number of passages later documents copied from it. Null text stays null.
    """
    passages = store(
        find_repeated_passages(docs, min_words, seed_words, min_identity), "passages"
    ).rows
    passage = struct(*passages.drop("doc_id", "source_id").columns, "source_id").alias(
        "passage"
    )
    copies_and_sources = union_by_name(
        [
            passages.select("doc_id", passage),
            passages.select(passages.source_id.alias("doc_id")),
        ]
    )
    per_document = copies_and_sources.groupBy("doc_id").agg(
        sort_array(collect_set("passage")).alias("passages"),
        count_if(col("passage").isNull()).alias("times_copied"),
    )

    def build_output_columns(document: Column) -> dict[str, Column]:
        return {
            "text": replace_spans(col("text"), document["passages"], lambda _: lit("")),
            "passages": coalesce(document["passages"], array()),
            "times_copied": coalesce(document["times_copied"], lit(0)),
        }

    removals = store_with_arrays(per_document, "passage-cuts", passages=80)
    return with_lookup(docs, col("doc_id"), removals.lookup(), build_output_columns)


def _choose_seed_params(
    min_words: int, seed_words: int, min_identity: float
) -> tuple[int, int]:
    """Return the largest seed width (up to ``seed_words``) and seed count every passage retains."""
    min_matches = min_words * min_identity - 1e-9
    max_runs = min_words * (1 - min_identity) + 1
    width = min(seed_words, ceil(min_matches / max_runs))
    return width, ceil(min_matches - max_runs * (width - 1))


def _find_with_surrogate_ids(
    texts: DataFrame, find_passages: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find passages using order-preserving long surrogate IDs, then restore the original IDs."""
    id_type = texts.schema["doc_id"].dataType
    id_cols = ("doc_id", "source_id")
    if isinstance(id_type, IntegralType):
        passages = find_passages(texts.withColumn("doc_id", col("doc_id").cast("long")))
        return passages.withColumns(
            {id_col: col(id_col).cast(id_type) for id_col in id_cols}
        )
    id_map = texts.select(col("doc_id").alias("given")).distinct().orderBy("given")
    id_map = store(
        id_map.withColumn("number", monotonically_increasing_id()), "ids"
    ).lookup()
    keyed_texts = texts.toDF("given", "text").join(id_map, "given")
    passages = find_passages(keyed_texts.select(col("number").alias("doc_id"), "text"))
    for id_col in id_cols:
        restored = passages.withColumnRenamed(id_col, "number").join(
            id_map.toDF(id_col, "number"), "number"
        )
        passages = restored.select(passages.columns)
    return passages


def _find_all_passages(
    texts: DataFrame, rule: PassageRule, least_seeds: int
) -> DataFrame:
    """Find all repeated passages, including nested ones."""
    text_hash = xxhash64("text")
    is_sampled = hash_bucket(["doc_id"], round(1 / _SAMPLED_SHARE)) == 0
    estimated_words = when(
        is_sampled, regexp_count("text", lit(_WORD.pattern)) / _SAMPLED_SHARE
    )
    doc_stats = texts.groupBy("doc_id").agg(
        (F.min(text_hash) != F.max(text_hash)).alias("several"),
        F.sum(octet_length("text")).alias("bytes"),
        F.sum(estimated_words).alias("words"),
    )
    effective_bytes = greatest(
        F.sum("bytes"), F.ceil(F.sum("words") * _USUAL_WORD_BYTES)
    )
    with held(doc_stats, "versions", bytes=effective_bytes) as stored_stats:
        ambiguous_ids = store(
            stored_stats.rows.where("several").select("doc_id"), "ambiguous-ids"
        )
    regions = map_shared_seeds(
        texts.join(ambiguous_ids.lookup(), "doc_id", "left_anti"),
        rule.seed_words,
        stored_stats.totals["bytes"] or 0,
        partial(_find_candidate_regions, rule=rule, least_seeds=least_seeds),
        StructType.fromDDL(_CANDIDATE_REGIONS_SCHEMA),
    )
    regions = store(regions, "leads")
    chains = regions.rows.where(col("chain_no").isNotNull()).select(
        *_CHAIN_KEY, "chain"
    )
    align = partial(_align, min_words=rule.min_words, min_identity=rule.min_identity)
    passage_cols = inline(row_udf(align, _ALIGNMENTS_SCHEMA)("chain", "own", "source"))
    excerpts = _with_excerpts(chains, texts, margin=rule.min_words)
    alignments = store(
        excerpts.select("doc_id", "source_id", passage_cols), "alignments"
    ).rows
    segments = _build_segments(texts, regions.rows, alignments, rule)
    regions.discard()
    additional_passages = list(_search_remaining_sources(segments, rule))
    segments.discard()
    return union_by_name([alignments.drop("place"), *additional_passages])


def _with_excerpts(chains: DataFrame, texts: DataFrame, margin: int) -> DataFrame:
    """Add ``own`` and ``source`` columns with the text blocks around each chain.

    Each text is split once, however many chains use it, and only the required blocks are shuffled.
    """

    def build_block_requests(id_col: str, pos_field: str) -> DataFrame:
        first = col("chain")[0]
        last = element_at("chain", -1)
        word_range = (
            greatest(first[pos_field] - margin, lit(0)),
            last[pos_field] + last["width"] + margin,
        )
        blocks = sequence(*((pos / _BLOCK_WORDS).cast("int") for pos in word_range))
        return chains.select(*_CHAIN_KEY, col(id_col), explode(blocks)).toDF(
            *_CHAIN_KEY, "holder", "block"
        )

    def collect_blocks(id_col: str) -> Column:
        block = struct("block", "offset", "text")
        return sort_array(collect_set(when(col("holder") == col(id_col), block)))

    requests = union_by_name(
        [
            build_block_requests("doc_id", "place"),
            build_block_requests("source_id", "source_place"),
        ]
    )
    requests_by_doc = requests.groupBy("holder").agg(
        collect_set("block").alias("blocks")
    )
    requests_by_doc = store_with_arrays(requests_by_doc, "wanted-blocks", blocks=8)
    blocks = (
        texts.toDF("holder", "text")
        .join(requests_by_doc.lookup(), "holder")
        .select(
            "holder", inline(row_udf(_extract_blocks, _BLOCKS_SCHEMA)("text", "blocks"))
        )
    )
    return (
        union_by_name([chains, requests.join(blocks, ["holder", "block"])])
        .repartition(*_CHAIN_KEY)
        .groupBy(_CHAIN_KEY)
        .agg(
            F.first("chain", ignorenulls=True).alias("chain"),
            collect_blocks("doc_id").alias("own"),
            collect_blocks("source_id").alias("source"),
        )
    )


def _build_segments(
    texts: DataFrame, regions: DataFrame, alignments: DataFrame, rule: PassageRule
) -> MaterializedFrame:
    """Materialize the ``text`` and ``offset`` of segments that may contain a passage or its source.

    ``is_open`` marks segments that may duplicate earlier documents beyond their ``known`` passages.
    ``text`` is compressed, and ``size`` is its uncompressed length in bytes.
    """
    spans = regions.where(col("chain_no").isNull()).select(
        "doc_id", "stretch", "repeat"
    )
    passage = array("place", col("place") + col("n_words")).alias("passage")
    span_cols = "stretch", "repeat", "passage"
    bounds = int_array_udf(_compute_segment_bounds, _BOUNDS_SCHEMA)(*span_cols)
    per_document = (
        union_by_name([spans, alignments.select("doc_id", passage)])
        .repartition(parallelism(texts.sparkSession), "doc_id")
        .groupBy("doc_id")
        .agg(
            *(flatten(sort_array(collect_list(name))).alias(name) for name in span_cols)
        )
    )
    bounds_by_doc = with_struct_fields(
        per_document, struct(bounds.alias("bounds"))
    ).select("doc_id", "bounds")
    bounds_by_doc = store_with_arrays(
        bounds_by_doc.where(F.size("bounds") > 0), "stretch-bounds", bounds=80
    )
    segment_cols = inline(
        row_udf(_extract_segments, _SEGMENTS_SCHEMA)("text", "bounds")
    )
    segments = texts.join(bounds_by_doc.lookup(), "doc_id").select(
        "doc_id", segment_cols
    )
    segments = segments.withColumn("number", monotonically_increasing_id())
    open_bytes = F.sum(when(col("is_open"), col("size")))
    return store(segments, "stretches", open_bytes=open_bytes)


def _search_remaining_sources(
    segments: MaterializedFrame, rule: PassageRule
) -> Iterator[DataFrame]:
    """Yield passages that open segments share with any earlier segment, already aligned or not.

    Each iteration compares a segment with the candidates in the next page of its seeds' postings.
    It stays pending while a later source could still match. Identical sources are deduplicated.
    """
    segments_df = segments.rows
    open_bytes = segments.totals["open_bytes"]
    if not open_bytes:
        return
    first_occurrences = segments_df.groupBy("size", "text").agg(
        F.min(struct("doc_id", "offset")).alias("first"),
        F.max(when(col("is_open"), col("doc_id"))).alias("last_asker"),
    )
    first_occurrences = first_occurrences.select(
        "first.*", "size", "text", "last_asker"
    )
    with held(first_occurrences, "source-stretches", bytes=F.sum("size")) as sources:
        source_bytes = sources.totals["bytes"]
        extract_keys = partial(_keys, rule=rule)
        index = InvertedIndex(
            sources.rows, extract_keys, source_bytes // _SHARD_BYTES + 1
        )
        pending = segments_df.where("is_open").withColumn(
            "since", lit(None).cast("long")
        )
        page_size, n_keys = _FIRST_PAGE, open_bytes // _USUAL_WORD_BYTES
        while True:
            pending = pending.select(_parse_field_names(_PENDING_SEGMENT_FIELDS))
            candidates = _with_candidates(pending, index, page_size, n_keys, rule)
            results = _search_candidates(candidates, sources.rows, open_bytes, rule)
            candidates.discard()
            passages = results.rows.where(col("source_id").isNotNull())
            yield passages.select(
                "doc_id", "source_id", *_parse_field_names(_PASSAGE_FIELDS)
            )
            open_bytes, n_keys = results.totals["open_bytes"], results.totals["keys"]
            if not open_bytes:
                break
            pending = results.rows.where(col("source_id").isNull())
            max_page_size = max(source_bytes, _HITS_PER_ITERATION) // n_keys
            page_size = max(page_size, min(page_size * _PAGE_GROWTH, max_page_size))
        index.discard()


def _with_candidates(
    pending: DataFrame, index: InvertedIndex, page: int, n_keys: int, rule: PassageRule
) -> MaterializedFrame:
    """Add the next candidate ``source_ids`` and ``since``, the ID to resume from if more remain."""
    # Use an odd count to avoid skew: IDs across partitions differ by multiples of a power of two.
    buckets = (
        max(parallelism(pending.sparkSession), n_keys * page // _HITS_PER_BUCKET) | 1
    )
    queries = pending.withColumns(
        {"bucket": col("number") % buckets, "is_late": lit(True)}
    )
    pages_and_queries = union_by_name([index.pages(pending, page, buckets), queries])
    choose = partial(_choose_candidates, page=page, rule=rule)
    candidates = _map_buckets(
        pages_and_queries, buckets, ["is_late"], choose, _CANDIDATES_SCHEMA
    )
    return store(candidates, "candidates", pairs=F.sum(array_size("source_ids")))


def _search_candidates(
    candidates: MaterializedFrame,
    sources: DataFrame,
    open_bytes: int,
    rule: PassageRule,
) -> MaterializedFrame:
    """Return passages found in the candidates, plus pending segments with a null ``source_id``.

    Each source is replicated to and read by every shard that has it as a candidate, so the shard
    count is kept as low as the data size and the number of cores allow.
    """
    n_shards = open_bytes // _OPEN_SHARD_BYTES
    n_shards += (candidates.totals["pairs"] or 0) // _CANDIDATES_PER_SHARD
    n_shards = max(sources.sparkSession.sparkContext.defaultParallelism, n_shards) | 1
    queries = candidates.rows.withColumn("bucket", col("number") % n_shards)
    source_buckets = queries.select(
        explode(array_distinct("source_ids")).alias("doc_id"), "bucket"
    )
    source_buckets = source_buckets.groupBy("doc_id").agg(
        collect_set("bucket").alias("buckets")
    )
    source_buckets = store_with_arrays(source_buckets, "wanted-sources", buckets=8)
    replicated_sources = sources.join(source_buckets.lookup(), "doc_id").select(
        "doc_id", "offset", "size", "text", explode("buckets").alias("bucket")
    )
    sort_cols = [col("number").isNull(), "doc_id", "offset"]
    search = partial(_search_shard, rule=rule)
    results = _map_buckets(
        union_by_name([queries, replicated_sources]),
        n_shards,
        sort_cols,
        search,
        _SEARCH_RESULT_SCHEMA,
    )
    results = store(
        results, "other-holders", open_bytes=F.sum("size"), keys=F.sum("n_keys")
    )
    source_buckets.discard()
    return results


def _map_buckets(
    df: DataFrame,
    buckets: int,
    sort_cols: list[Column | str],
    func: Callable[[Iterator[dict]], Iterator[dict]],
    result_type: str,
) -> DataFrame:
    """Partition by ``bucket`` and apply ``func`` to a sorted iterator of each bucket's rows."""
    schema = StructType.fromDDL(result_type)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for _, bucket in groupby(iter_rows(batches), itemgetter("bucket")):
            results = func(bucket)
            while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    partitioned_df = df.repartitionById(buckets, col("bucket").cast("int"))
    sorted_df = partitioned_df.sortWithinPartitions("bucket", *sort_cols)
    return sorted_df.mapInArrow(process_partition, schema)


def _parse_field_names(fields: str) -> list[str]:
    return StructType.fromDDL(f"struct<{fields}>").names


def _find_candidate_regions(
    doc_ids: np.ndarray,
    places: np.ndarray,
    source_ids: np.ndarray,
    source_places: np.ndarray,
    rule: PassageRule,
    least_seeds: int,
) -> Iterator[dict]:
    """Yield candidate regions from the shared seeds of a batch of documents.

    Each row has a ``stretch`` (a potential source), a ``repeat`` (a potential passage), or a
    ``chain`` of seeds with the document they first occur in. Matches with too few seeds to form a
    passage on their own are handled by `_search_remaining_sources`.
    """
    (doc_codes, unique_ids), is_repeat = factorize(doc_ids), doc_ids != source_ids
    seeds = doc_codes << 32 | places
    for span_col, selected_seeds, min_span in (
        ("stretch", seeds, rule.min_source_words),
        ("repeat", seeds[is_repeat], rule.min_words),
    ):
        if len(selected_seeds):
            spans = np.stack(rule.stretches(np.sort(selected_seeds), min_span), axis=1)
            span_doc_codes, spans = np.divmod(spans, 1 << 32)
            for doc_id, span in zip(
                unique_ids[span_doc_codes[:, 0]].tolist(), spans.tolist()
            ):
                yield {"doc_id": doc_id, span_col: span}

    pair_keys = doc_codes << 32 | factorize(source_ids)[0]
    order = np.flatnonzero(is_repeat)
    order = order[pair_keys[order].argsort()]
    starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
    sizes = np.diff(starts, append=len(order))
    places = places[order]
    extents = np.maximum.reduceat(places, starts) - np.minimum.reduceat(places, starts)
    is_candidate = (sizes >= least_seeds) & (
        extents + rule.seed_words >= rule.min_words
    )
    hits = (source_places[order] - places << 32) + places
    for start, size in zip(starts[is_candidate], sizes[is_candidate]):
        pair = {"doc_id": doc_ids[order[start]], "source_id": source_ids[order[start]]}
        matches = merge_diagonal_hits(hits[start : start + size], rule.seed_words)
        for chain_no, chain in enumerate(
            find_collinear_chains(matches, rule.min_words)
        ):
            yield {**pair, "chain_no": chain_no, "chain": chain}


def _compute_segment_bounds(*flat_spans: np.ndarray) -> list[tuple]:
    segments, repeats, known = (spans.reshape(-1, 2).tolist() for spans in flat_spans)
    n_words = max((end for _, end in segments), default=0)
    bounds = []
    needs_search = ~uncovered_word_mask(n_words, repeats) & uncovered_word_mask(
        n_words, known
    )
    for start, end in segments:
        is_open = bool(needs_search[start:end].any())
        overlapping = (
            [a - start, b - start] for a, b in known if a < end and b > start
        )
        bounds.append((start, end, is_open, list(overlapping) if is_open else []))
    return bounds


def _extract_segments(text: str, bounds: list[dict]) -> list[tuple]:
    document = _Excerpt.of(text)
    codec = pa.Codec("zstd", 1)
    segments = []
    for segment in bounds:
        start, end = document.span(segment["start"], segment["end"])
        raw = text[start:end].encode()
        compressed = codec.compress(raw, asbytes=True)
        segments.append(
            (start, len(raw), compressed, segment["known"], segment["is_open"])
        )
    return segments


def _decompress_text(stretch: dict) -> str:
    return pa.decompress(
        stretch["text"], stretch["size"], "zstd", asbytes=True
    ).decode()


def _keys(stretch: dict, rule: PassageRule) -> np.ndarray:
    return Piece.of(_decompress_text(stretch), rule).distinct_keys


def _build_search(stretch: dict, rule: PassageRule) -> PassageSearch:
    return PassageSearch(
        Piece.of(_decompress_text(stretch), rule), stretch["known"], rule
    )


def _choose_candidates(
    bucket: Iterable[dict], page: int, rule: PassageRule
) -> Iterator[dict]:
    """Yield segments with candidates or unread postings. Posting pages must precede segments."""
    pages = {}
    for is_query, rows in groupby(bucket, itemgetter("is_late")):
        if not is_query:
            pages = group_pages_by_query(rows)
            continue
        for row in rows:
            if row["number"] in pages:
                search = _build_search(row, rule)
                postings_limit = postings_per_key(page, len(search.whole.distinct_keys))
                candidates, row["since"] = search.candidates(
                    *pages[row["number"]], postings_limit
                )
                row["source_ids"], row["starts"], row["ends"] = candidates
                if candidates.size or row["since"] is not None:
                    yield row


def _search_shard(shard: Iterable[dict], rule: PassageRule) -> Iterator[dict]:
    """Yield the passages found in a shard, followed by the segments that are still pending.

    The input must list open segments first, then sources from earliest to latest.
    """
    searches = []
    candidates_by_source = defaultdict(list)
    for row in shard:
        if row["number"] is None:
            yield from _find_source_passages(
                row, candidates_by_source[row["doc_id"]], searches, rule
            )
            continue
        for source_id, *span in zip(*map(row.pop, ("source_ids", "starts", "ends"))):
            candidates_by_source[source_id].append((len(searches), *span))
        searches.append((row, _build_search(row, rule)))
    for row, search in searches:
        if row["since"] is not None and search.is_open():
            yield {
                **row,
                "known": search.known,
                "n_keys": len(search.whole.distinct_keys),
            }


def _find_source_passages(
    source: dict,
    candidates: list[tuple],
    searches: list[tuple[dict, PassageSearch]],
    rule: PassageRule,
) -> Iterator[dict]:
    def to_char_span(stretch: dict, start: int, end: int) -> tuple[int, int]:
        text = _decompress_text(stretch)
        from_start = text.split(maxsplit=start)[-1]
        after_end = "".join(text.split(maxsplit=end)[end:])
        up_to_end = text[: len(text) - len(after_end)].rstrip()
        return stretch["offset"] + len(text) - len(from_start), stretch["offset"] + len(
            up_to_end
        )

    spans = defaultdict(list)
    for search_idx, start, end in candidates:
        if searches[search_idx][1].is_open(start, end):
            spans[search_idx].append((start, end))
    source_piece = Piece.of(_decompress_text(source), rule) if spans else None
    for search_idx in spans:
        row, search = searches[search_idx]
        for alignment in search.passages(source_piece, spans[search_idx]):
            start, end = to_char_span(row, alignment.start, alignment.end)
            source_start, source_end = to_char_span(
                source, alignment.source_start, alignment.source_end
            )
            yield {
                "doc_id": row["doc_id"],
                "source_id": source["doc_id"],
                "start": start,
                "end": end,
                "source_start": source_start,
                "source_end": source_end,
                "n_words": alignment.end - alignment.start,
                "identity": alignment.identity,
            }


def _extract_blocks(text: str, numbers: list[int]) -> list[tuple]:
    requested = set(numbers)
    blocks = islice(_BLOCK.finditer(text), max(numbers) + 1)
    return [
        (n, block.start(), block[0]) for n, block in enumerate(blocks) if n in requested
    ]


class _Excerpt:
    """Consecutive blocks of a text."""

    def __init__(self, blocks: list[dict]):
        self._blocks = blocks
        self.first_word = blocks[0]["block"] * _BLOCK_WORDS

    @classmethod
    def of(cls, text: str, offset: int = 0) -> "_Excerpt":
        blocks = enumerate(_BLOCK.finditer(text))
        return cls(
            [
                {"block": n, "offset": offset + b.start(), "text": b[0]}
                for n, b in blocks
            ]
        )

    @cached_property
    def words(self) -> list[str]:
        return "".join(block["text"] for block in self._blocks).lower().split()

    def span(self, start: int, end: int) -> tuple[int, int]:
        """Convert a word range in this excerpt to character offsets in the full text."""
        return self._word_span(start)[0], self._word_span(end - 1)[1]

    def _word_span(self, word_idx: int) -> tuple[int, int]:
        block_idx, pos_in_block = divmod(word_idx, _BLOCK_WORDS)
        block = self._blocks[block_idx]
        if "spans" not in block:
            block["spans"] = [match.span() for match in _WORD.finditer(block["text"])]
        start, end = block["spans"][pos_in_block]
        return block["offset"] + start, block["offset"] + end


def _align(
    chain: list[dict],
    own: list[dict],
    source: list[dict],
    min_words: int,
    min_identity: float,
) -> list[tuple]:
    """Return the passages aligned along a chain, each with the position of its first word."""
    doc_excerpt = _Excerpt(own)
    source_excerpt = _Excerpt(source)
    matches = [
        Match(
            m["place"] - doc_excerpt.first_word,
            m["source_place"] - source_excerpt.first_word,
            m["width"],
        )
        for m in chain
    ]
    passages = []
    for alignment in align_chain(
        doc_excerpt.words, source_excerpt.words, matches, min_words, min_identity
    ):
        spans = *doc_excerpt.span(alignment.start, alignment.end), *source_excerpt.span(
            alignment.source_start, alignment.source_end
        )
        start_word = doc_excerpt.first_word + alignment.start
        passages.append(
            (*spans, alignment.end - alignment.start, alignment.identity, start_word)
        )
    return passages

import random

import pytest

from rostervault.llm import chaining, stretches
from rostervault.llm.chaining import (
    Match,
    align_chain,
    _MaxFenwickTree,
    find_collinear_chains,
)
from rostervault.llm.passages import remove_repeated_passages, find_repeated_passages
from rostervault.llm.queries import deduplicated_passages
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    documents,
    generate_prose,
    read_texts,
)
from tests.support import to_multiset, make_df, collect_stage_metrics


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(words, seed, interval):
    """Apply one random substitution, insertion or deletion per `interval` words."""
    rng, result = random.Random(seed), []
    for position, word in enumerate(words):
        is_edit = position % interval == interval // 2
        result += (
            rng.choice([[f"new{seed}"], [word, f"new{seed}"], []])
            if is_edit
            else [word]
        )
    return result


@pytest.mark.parametrize("seed", range(20))
def test_fenwick_tree_scores_match_quadratic_recurrence(seed):
    rng = random.Random(seed)
    matches = sorted(
        Match(*rng.choices(range(400), k=2), rng.randint(1, 30)) for _ in range(60)
    )
    expected = []
    for match in matches:
        candidate_scores = [0.0]
        for predecessor, score in zip(matches, expected):
            min_offset = max(predecessor.width - chaining._OVERLAP, 1)
            gaps = [match[axis] - predecessor[axis] - min_offset for axis in (0, 1)]
            if min(gaps) >= 0:
                candidate_scores.append(score - chaining._GAP_COST * sum(gaps))
        expected.append(match.width + max(candidate_scores))
    assert _MaxFenwickTree(matches)[0] == pytest.approx(expected)


def test_chains_preserve_order_and_drop_spurious_matches():
    seeds = [(n, 500 + n, 5) for n in (0, 10, 20, 30)] + [
        (n, n - 90, 5) for n in (100, 115, 130)
    ]
    chains = find_collinear_chains([*seeds, (15, 3, 5), (900, 77, 5)], min_span=25)
    positions = [[match.place for match in chain] for chain in chains]
    assert positions == [[0, 10, 20, 30], [100, 115, 130]]


@pytest.mark.parametrize("seed", range(20))
def test_alignment_edit_count_equals_span_edit_distance(seed):
    passage = generate_prose(seed, 120).split()
    words = [*"abc", *apply_random_edits(passage, seed, 9), *"def"]
    source = [*"uvwxyz", *passage]
    (alignment,) = align_chain(
        words, source, [Match(words.index(passage[54]), 60, 3)], 50, 0.8
    )
    spans = (
        words[alignment.start : alignment.end],
        source[alignment.source_start : alignment.source_end],
    )
    assert alignment.edits == edit_distance(*spans)
    assert len(spans[1]) >= 108 and alignment.identity >= 0.8


def test_short_alignments_merge_across_insertion():
    source = generate_prose(1, 80).split()
    words = [*source[:40], *generate_prose(2, 15).split(), *source[40:]]
    (alignment,) = align_chain(
        words, source, [Match(5, 5, 5), Match(70, 55, 5)], 50, 0.8
    )
    assert alignment == (0, 95, 0, 80, 80, 15)


@pytest.mark.usefixtures("as_if_huge")
def test_exact_and_fuzzy_duplicates_resolve_to_earliest_document(spark, monkeypatch):
    monkeypatch.setattr("rostervault.llm.passages._SAMPLED_SHARE", 0.5)
    exact = generate_prose(1, 50)
    fuzzy = generate_prose(2, 200)
    short = generate_prose(3, 49)
    texts = [
        f"😀 {generate_prose(4, 70)} {exact} {generate_prose(5, 33)}\n{fuzzy} {generate_prose(6, 20)} {short}"
    ]
    texts += [
        f"{generate_prose(10 + n, n)}\n\n{exact.upper()}  {generate_prose(200 + n, 9)}"
        for n in range(100)
    ]
    texts += [
        " ".join(apply_random_edits(fuzzy.split(), 7, 12)),
        f"{short} {generate_prose(8, 30)}",
    ]
    passages = collect_by_doc_id(find_repeated_passages(documents(spark, texts)))
    assert sorted(passages) == list(range(1, 102))
    assert {row.source_id for row in passages.values()} == {0}
    for doc_id in range(1, 101):
        row = passages[doc_id]
        assert texts[doc_id][row.start : row.end] == exact.upper()
        assert texts[0][row.source_start : row.source_end] == exact
    assert passages[101].n_words > 180 and 0.9 < passages[101].identity < 0.95


def test_deduplication_keeps_only_first_occurrence(spark):
    passage = generate_prose(1, 60)
    rows = [(1, f"a {passage} b"), (2, f"c {passage} d {passage} e"), (3, "la " * 900)]
    rows += [
        (4, "la " * 700),
        (5, passage),
        (5, passage),
        (6, passage),
        (6, "?"),
        (None, passage),
    ]
    result = remove_repeated_passages(make_df(spark, rows, DOCUMENTS_SCHEMA)).collect()
    expected = [rows[0], (2, "c d e"), rows[2], (4, ""), (5, ""), (5, ""), *rows[-3:]]
    assert to_multiset((r.doc_id, r.text.split()) for r in result) == to_multiset(
        (doc_id, text.split()) for doc_id, text in expected
    )
    assert {row.times_copied for row in result if row.doc_id == 1} == {3}


def test_finds_duplicate_when_earlier_fragments_contain_all_its_seeds(spark):
    words = generate_prose(1, 56).split()
    fragments = [
        " ".join(
            [generate_prose(20 + n, 30), *words[n : n + 48], generate_prose(40 + n, 30)]
        )
        for n in range(9)
    ]
    passage = " ".join(words)
    passages_df = find_repeated_passages(
        documents(spark, [*fragments, passage, f"a {passage}"])
    )
    assert to_multiset(passages_df, "doc_id", "source_id").keys() == {(10, 9)}
    assert tuple(passages_df.selectExpr("min(start)", "max(end)").first()) == (
        2,
        2 + len(passage),
    )


@pytest.mark.parametrize("every", [5, 10])
def test_finds_all_fuzzy_duplicates_just_above_min_length(spark, every):
    originals = [generate_prose(length, length).split() for length in range(51, 81)]
    # Synthetic edits: replace words at a fixed interval, leaving the last four unchanged.
    copies = [
        ["new" if n % every == 4 else word for n, word in enumerate(words[:-4])]
        + words[-4:]
        for words in originals
    ]
    passages_df = find_repeated_passages(
        documents(spark, map(" ".join, originals + copies))
    )
    expected = to_multiset((30 + n, n, 51 + n) for n in range(30))
    assert to_multiset(passages_df, "doc_id", "source_id", "n_words") == expected


@pytest.mark.parametrize("shard_bytes", [1_000, 1 << 20])
def test_fuzzy_duplicate_resolves_to_source_despite_earlier_and_later_fragments(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr("rostervault.llm.passages._SHARD_BYTES", shard_bytes)
    words = generate_prose(1, 56).split()
    fragments = [
        " ".join(
            [
                generate_prose(100 + n, 30),
                *words[n % 9 :][:48],
                generate_prose(200 + n, 30),
            ]
        )
        for n in range(54)
    ]
    # Replace the middle word so that no 50-word window matches exactly.
    edited_copy = " ".join([*words[:28], "new", *words[29:]])
    texts = [*fragments[:27], " ".join(words), *fragments[27:], edited_copy]
    passages_df = find_repeated_passages(documents(spark, texts))
    assert to_multiset(
        passages_df, "doc_id", "source_id", "start", "end"
    ) == to_multiset([(55, 27, 0, len(edited_copy))])


def test_finds_exact_duplicate_when_source_is_also_a_duplicate(spark):
    texts, expected = [], []
    for n in range(0, 60, 3):
        prefix = generate_prose(n, 30).split()
        words = generate_prose(n + 1, 55).split()
        texts += map(" ".join, [prefix + words[:48], prefix + words, words])
        expected += [(n + 1, n, 78), (n + 2, n + 1, 55)]
    passages_df = find_repeated_passages(documents(spark, texts))
    assert to_multiset(passages_df, "doc_id", "source_id", "n_words") == to_multiset(
        expected
    )


def test_finds_all_duplicate_windows_in_texts_with_shared_lines(spark):
    rng = random.Random(0)
    lines = [generate_prose(n, rng.randint(5, 30)) for n in range(8)]
    texts = [" ".join(rng.choices(lines, k=rng.randint(3, 12))) for _ in range(150)]
    removed_by_doc = [set() for _ in texts]
    seen = set()
    for row in find_repeated_passages(documents(spark, texts)).collect():
        word_offset = len(texts[row.doc_id][: row.start].split())
        removed_by_doc[row.doc_id].update(range(word_offset, word_offset + row.n_words))
    for text, removed_positions in zip(texts, removed_by_doc):
        words = text.split()
        windows = [tuple(words[n : n + 50]) for n in range(len(words) - 49)]
        assert all(
            removed_positions >= set(range(n, n + 50))
            for n, w in enumerate(windows)
            if w in seen
        )
        seen.update(windows)


def test_corpus_deduplication_removes_repeated_ngrams(spark, medium_data):
    texts = read_texts(medium_data)
    result = collect_by_doc_id(deduplicated_passages(spark, medium_data))

    def hash_ngrams(text, width):
        words = text.lower().split()
        return {
            hash(tuple(words[n : n + width])) for n in range(len(words) - width + 1)
        }

    seen_long, seen_short = set(), set()
    for doc_id, text in sorted(texts.items()):
        assert not hash_ngrams(result[doc_id].text, 50) & seen_long
        if not hash_ngrams(text, 10) & seen_short:
            assert result[doc_id].text == text
        seen_long |= hash_ngrams(text, 50)
        seen_short |= hash_ngrams(text, 10)
    assert sum(row.n_passages > 0 for row in result.values()) > 50


def test_shuffle_and_scratch_bytes_per_word_are_bounded(spark):
    docs_df = documents(spark, [generate_prose(n, 2_000) for n in range(300)]).coalesce(
        1
    )
    stages = collect_stage_metrics(
        spark, lambda: find_repeated_passages(docs_df).collect()
    )
    assert (
        0 < sum(s.shuffleWriteBytes() + s.outputBytes() for s in stages) < 13 * 600_000
    )


@pytest.mark.parametrize(
    "new_id",
    [
        "int(doc_id - 3)",
        "(doc_id - 15) * 600000000000000000",
        "format_string('d%02d', doc_id)",
    ],
)
def test_passages_are_independent_of_id_type_and_partitioning(
    spark, monkeypatch, new_id
):
    monkeypatch.setattr("rostervault.llm.seeds._BUCKET_BYTES", 1_000)
    monkeypatch.setattr("rostervault.llm.passages._OPEN_SHARD_BYTES", 500)
    texts = []
    for n in range(0, 30, 3):
        prefix = generate_prose(n, 30).split()
        words = generate_prose(n + 1, 55).split()
        texts += map(" ".join, [prefix + words[:48], prefix + words, words])
    docs_df = (
        documents(spark, texts).selectExpr(f"{new_id} AS doc_id", "text").repartition(2)
    )
    ids = sorted(collect_by_doc_id(docs_df))
    passages_df = find_repeated_passages(docs_df)
    expected = [
        (ids[n], ids[n - 1], 78 if n % 3 == 1 else 55) for n in range(30) if n % 3
    ]
    assert to_multiset(passages_df, "doc_id", "source_id", "n_words") == to_multiset(
        expected
    )
    assert passages_df.schema["source_id"].dataType == docs_df.schema["doc_id"].dataType


def generate_overlapping_texts(count):
    """Generate texts from shared lines and single-word runs, so each seed occurs in many texts."""
    rng = random.Random(1)
    lines = [generate_prose(n, rng.randint(5, 30)) for n in range(12)] + [
        "la " * 30,
        "lo " * 21,
    ]
    return [" ".join(rng.choices(lines, k=rng.randint(3, 9))) for _ in range(count)]


def test_passages_and_sources_are_independent_of_shard_and_page_size(
    spark, monkeypatch
):
    docs_df = documents(spark, generate_overlapping_texts(80))
    monkeypatch.setattr("rostervault.llm.passages._FIRST_PAGE", 1_000)
    expected = to_multiset(find_repeated_passages(docs_df).collect())
    monkeypatch.setattr("rostervault.llm.passages._FIRST_PAGE", 2)
    monkeypatch.setattr("rostervault.llm.passages._SHARD_BYTES", 10_000)
    assert len(expected) > 40
    assert to_multiset(find_repeated_passages(docs_df).collect()) == expected


def test_source_is_shuffled_only_to_shards_with_candidate_duplicates(
    spark, monkeypatch
):
    texts = [generate_prose(1_000 + n // 2, 1_000) for n in range(100)]
    for n in range(0, 30, 3):
        prefix = generate_prose(n, 30).split()
        words = generate_prose(n + 1, 55).split()
        texts += map(" ".join, [prefix + words[:48], prefix + words, words])
    docs_df = documents(spark, texts).coalesce(1)

    def measure_shuffle_bytes():
        stages = collect_stage_metrics(
            spark, lambda: find_repeated_passages(docs_df).collect()
        )
        return sum(stage.shuffleWriteBytes() for stage in stages)

    baseline_bytes = measure_shuffle_bytes()
    monkeypatch.setattr("rostervault.llm.passages._OPEN_SHARD_BYTES", 200)
    assert 0 < measure_shuffle_bytes() < 1.1 * baseline_bytes


@pytest.mark.parametrize("seed", range(10))
def test_seeds_and_extensions_match_naive_search_on_repetitive_texts(seed):
    rng = random.Random(seed)
    texts = [
        " ".join(rng.choices(generate_overlapping_texts(2), k=3)) for _ in range(2)
    ]
    words, source = (stretches.word_hashes(text) for text in texts)
    ngrams, source_ngrams = (
        stretches.ngram_hashes(hashes, 4) for hashes in (words, source)
    )
    hits = [(a, b, 4) for a, b in zip(*(ngrams[:, None] == source_ngrams).nonzero())]
    matches = stretches._find_seed_matches(ngrams, source_ngrams, 4)
    assert matches == list(chaining.merge_overlapping_seeds(hits))
    words, source = words.tolist(), source.tolist()
    cache = chaining._ExtensionCache(words, source, 4.0)
    for position, source_position, _ in matches:
        for stop in (len(words), min(position + 9, len(words))):
            expected, _ = chaining._extend_alignment(
                words, source, position, source_position, stop, 4.0
            )
            assert cache.at(position, source_position, stop) == expected


def test_word_hashes_are_independent_of_whitespace_type():
    spaces = [*filter(str.isspace, map(chr, range(0x110000)))]
    hashes = stretches.word_hashes("Été".join(spaces)).tolist()
    assert hashes == stretches.word_hashes("été").tolist() * (len(spaces) - 1)

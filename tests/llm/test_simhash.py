import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from rostervault.llm.queries import simhash_components
from rostervault.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from rostervault.sources.scratch import store
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_prose,
    read_texts,
    write_corpus,
)
from tests.support import to_multiset, make_df


def plain_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [xxh64_intdigest(b" ".join(words[n : n + 4]), 42) for n in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src].update(components[dst])
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints):
    pairs = combinations(fingerprints, 2)
    return (
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 4
    )


def test_components_match_brute_force(spark, small_data, tmp_path):
    words = generate_prose(0, 600).split()
    prefixes = [" ".join(words[: 400 + 4 * step]) for step in range(50)]
    texts = [
        *read_texts(small_data).values(),
        *EDGE_CASE_TEXTS,
        *prefixes,
        generate_prose(1, 70_000),
    ]
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    component_ids = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    result_df = simhash_components(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert to_multiset(result_df) == to_multiset(
        (n, f"{fingerprints[n]:016x}", component_ids[n]) for n in fingerprints
    )


@pytest.mark.parametrize(
    ("bucket_limit", "chance_size"), [(2_048, 128), (16, 128), (2_048, 0.001)]
)
def test_splitting_buckets_or_adding_blocks_preserves_components(
    spark, monkeypatch, bucket_limit, chance_size
):
    monkeypatch.setattr("rostervault.llm.simhash._CHANCE_BUCKET_SIZE", chance_size)
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [*rng.sample(range(63), 25), 63]
    bit_flips = (rng.sample(variable_bits, rng.randrange(9)) for _ in range(700))
    fingerprints = {
        (base_fingerprint ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
    }
    stored = store(
        make_df(spark, [(value,) for value in fingerprints], "fingerprint bigint"),
        "prints",
    )
    edges = find_near_duplicate_edges(stored, bucket_limit=bucket_limit).collect()
    expected = reference_connected_components(
        fingerprints,
        find_near_duplicate_pairs({value: value for value in fingerprints}),
    )
    assert 10 < len(set(expected.values())) < len(fingerprints) - 100
    assert reference_connected_components(fingerprints, edges) == expected


@pytest.mark.usefixtures("as_if_huge")
def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_prose(2, 2_000)
    other_text = generate_prose(3, 50)
    rows = [(n, text) for n in range(-2, 300)] + [
        (-5, f"{text} more"),
        (None, text),
        (None, other_text),
    ]
    docs_df = make_df(spark, rows + [(-5, f"{text} more")], DOCUMENTS_SCHEMA)
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        [(-5, f"{text} more"), (None, other_text)]
    )
    assert to_multiset(find_near_duplicate_groups(docs_df), "component_id") == {
        (-5,): 305,
        (None,): 1,
    }


def test_empty_input_returns_no_components(spark, tmp_path):
    assert simhash_components(spark, write_corpus(tmp_path)).collect() == []

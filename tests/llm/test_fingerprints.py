from os.path import commonprefix

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from rostervault.llm.fingerprints import (
    longest_common_extension,
    compare_texts,
    prefix_hash_array,
    spans_equal,
)
from rostervault.llm.prefix_hashes import BASE, PRIME, PrefixHashes
from tests.llm.support import generate_prose
from tests.support import make_df

TEXTS = st.text("ab\x00😀\U0010ffff", max_size=24)
POSITIONS = st.integers(-2, 26)


def test_prefix_hashes_match_reference_polynomial_hash():
    text = generate_prose(0, 16_000) + "\U0010ffff" * 70_000
    expected, power = [0], 1
    for char in text:
        expected.append((expected[-1] + (ord(char) + 1) * power) % PRIME)
        power = power * BASE % PRIME
    assert PrefixHashes.of(text).prefixes.tolist() == expected


@settings(max_examples=500, deadline=None, database=None)
@given(TEXTS, TEXTS, POSITIONS, POSITIONS, st.integers(-1, 6))
def test_span_equality_and_extensions_match_string_comparison(
    left, right, i, j, length
):
    left_hashes = PrefixHashes.of(left)
    right_hashes = PrefixHashes.of(right)
    in_bounds = 0 <= i <= len(left) and 0 <= j <= len(right)
    forward_length = len(commonprefix([left[i:], right[j:]])) if in_bounds else 0
    backward_length = (
        len(commonprefix([left[:i][::-1], right[:j][::-1]])) if in_bounds else 0
    )
    assert left_hashes.extension(i, right_hashes, j) == forward_length
    assert left_hashes.extension(i, right_hashes, j, step=-1) == backward_length
    assert left_hashes.span_equals(i, right_hashes, j, length) == (
        in_bounds and 0 <= length <= forward_length
    )


def test_similarity_is_common_prefix_and_suffix_ratio(spark):
    long_text = generate_prose(1, 50_000)
    cases = [
        ("abcdefgh", "abcdefgh", 1.0),
        ("abcdefgh", "abcdefXY", 0.75),
        ("abcdefgh", "abXdefgh", 0.875),
        ("aaaa", "aaaaaaaa", 0.5),
        ("abc", "xyz", 0.0),
        (None, "", 1.0),
        ("\x00", None, 0.0),
        (long_text, long_text + long_text, 0.5),
    ]
    pairs_df = make_df(spark, cases, "one string, other string, expected double")
    for row in pairs_df.select(
        "expected", compare_texts(pairs_df.one, other=pairs_df.other)
    ).collect():
        expected, (base_fingerprint, comparison) = row
        assert comparison.likeness == expected
        assert (base_fingerprint == comparison.fingerprint) == (expected == 1)


def test_stored_hash_arrays_support_comparison_without_source_text(spark, tmp_path):
    cases = [
        ("the 😀 quick fox", 4, "a 😀 quick dog", 2),
        ("abc", 1, "abc", 9),
        (None, 0, "", 0),
        ("abc", None, "abc", 0),
    ]
    texts_df = make_df(spark, cases, "left string, i bigint, right string, j bigint")
    hashes_df = texts_df.withColumns(
        {side: prefix_hash_array(col(side)) for side in ("left", "right")}
    )
    hashes_df.coalesce(1).write.parquet(str(tmp_path / "arrays"))
    input_cols = [col(name) for name in ("left", "i", "right", "j")]
    result_df = spark.read.parquet(str(tmp_path / "arrays")).select(
        longest_common_extension(*input_cols),
        spans_equal(*input_cols, lit(8)),
        spans_equal(*input_cols, lit(9)),
    )
    assert (
        list(map(tuple, result_df.collect()))
        == [(8, True, False)] + [(0, False, False)] * 3
    )

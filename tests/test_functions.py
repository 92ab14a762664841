import csv
import io
import random
from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import array, col, transform

from rostervault.functions import encoding
from rostervault.functions.csv import split_fields, unquote
from rostervault.functions.keys import hash_key
from rostervault.functions.numbers import KIB, percent, bytes_to_unit
from rostervault.functions.text import truncate_text, strip
from rostervault.functions.times import seconds_between, time_bucket
from rostervault.functions.values import parse_id, parse_timestamp
from tests.support import make_df

VALUE_COLUMN = "value"


def evaluate_expression(spark, values, expression, data_type="string"):
    """Return a dict mapping each input value to the expression's result."""
    df = make_df(spark, [(value,) for value in values], f"{VALUE_COLUMN} {data_type}")
    return dict(df.select(VALUE_COLUMN, expression).collect())


def test_hash_key_ignores_integer_width_but_not_order(spark):
    ids = spark.sql("SELECT 1 AS a, 2 AS b, 1L AS long_a, 2L AS long_b")
    keys = ids.select(
        hash_key("a", "b"), hash_key("long_a", "long_b"), hash_key("b", "a")
    ).first()
    assert keys[0] == keys[1] == 803212940100111215 != keys[2]


def test_percent_rounds_exact_quotient_half_up(spark):
    expected = {
        (1, 32): 3.13,
        (201, 20000): 1.01,
        (2, 1): 200.0,
        (5, 0): 0.0,
        (0, 7): 0.0,
    }
    expected[(201 * 10**13 - 1, 2 * 10**17)] = 1.0
    df = make_df(spark, expected, "part bigint, whole bigint")
    result = df.select("part", "whole", percent("part", "whole")).collect()
    assert {(part, whole): value for part, whole, value in result} == expected


def test_bytes_to_unit_rounds_half_up(spark):
    expected = {0: 0, 128: 0.13, 1024: 1}
    assert (
        evaluate_expression(spark, expected, bytes_to_unit(VALUE_COLUMN, KIB), "bigint")
        == expected
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    zero_width, ideographic = chr(0x200B), chr(0x3000)
    expected = {
        f"\t\xa0 a b{ideographic}\r\n": "a b",
        f"{zero_width}a": f"{zero_width}a",
        " ": "",
    }
    assert evaluate_expression(spark, expected, strip(VALUE_COLUMN)) == expected


def test_truncate_text_counts_code_points(spark):
    expected = {"👋👋": "👋👋", "👋👋👋": "👋👋...", None: None}
    assert (
        evaluate_expression(spark, expected, truncate_text(col(VALUE_COLUMN), 2))
        == expected
    )


def test_parse_id_returns_exact_integer_or_null(spark):
    expected = {"7": 7, "7.0": 7, "+007": 7, "-7": -7, "9007199254740993.0": 2**53 + 1}
    expected |= {str(-(2**63)): -(2**63), "0" * 30 + "1": 1}
    expected |= dict.fromkeys(
        ["7.5", "7.", "7.00", " 7", "7\n", "1e3", "x", "", "-", str(2**63)]
    )
    assert evaluate_expression(spark, expected, parse_id(col(VALUE_COLUMN))) == expected


def test_parse_timestamp_accepts_only_valid_complete_timestamps(spark):
    expected = {
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00.999999999": datetime(2024, 3, 10, 2, 30, 0, 999999),
    }
    expected |= dict.fromkeys(
        ["2023-02-29 00:00:00", "2024-01-01 24:00:00", "2024-01-01"]
    )
    expected |= dict.fromkeys(
        ["2024-1-1 1:1:1", "2024-01-01 00:00:00Z", "0000-01-01 00:00:00"]
    )
    assert (
        evaluate_expression(spark, expected, parse_timestamp(col(VALUE_COLUMN)))
        == expected
    )


def test_durations_and_time_buckets_ignore_dst_transitions(spark):
    times = [(datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 4, 0, 0, 5))]
    df = make_df(spark, times, "a timestamp_ntz, b timestamp_ntz")
    hours = time_bucket("b", 3600) - time_bucket("a", 3600)
    assert df.select(seconds_between("a", "b"), hours).first() == (
        Decimal("10800.000005"),
        3,
    )


def test_split_fields_round_trips_csv_writer_output(spark):
    rng, expected = random.Random(1), {}
    for _ in range(400):
        fields = ["".join(rng.choices('a,"\\ я', k=rng.randrange(5))) for _ in range(3)]
        line = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(line, quoting=quoting, lineterminator="").writerow(fields)
        expected[line.getvalue()] = fields
    expected['"' + 'a""' * 50_000 + '",b'] = ['a"' * 50_000, "b"]
    expected |= {'a,say "hi",b': ["a", 'say "hi"', "b"], 'a,"b,c': None, 'a,"b""': None}
    assert (
        evaluate_expression(
            spark, expected, transform(split_fields(col(VALUE_COLUMN)), unquote)
        )
        == expected
    )


def test_decode_matches_python_for_all_byte_values(spark):
    all_bytes = bytes(range(256))
    samples = {"я👋".encode(): "utf-8", b"": "utf-8", all_bytes: "latin-1"}
    samples |= {all_bytes.replace(b"\x98", b""): "cp1251", b"\xed\xa0\x80": "cp1251"}
    detected = encoding.detect_encoding(col(VALUE_COLUMN))
    encoding_and_text = array(detected, encoding.decode(col(VALUE_COLUMN), detected))
    expected = {data: [name, data.decode(name)] for data, name in samples.items()}
    assert evaluate_expression(spark, samples, encoding_and_text, "binary") == expected

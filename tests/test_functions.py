"""Tests for column expressions, checked against hand-computed values and Python's built-in parsers."""

import csv
import itertools
import math
import random
import sys
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import parsing, rounding, text
from tallyhouse.functions.columns import alias_sql
from tallyhouse.functions.csv_fields import header_names, split_fields
from tallyhouse.functions.places import district_number, full_prefecture_name
from tests.odd_snapshot import BYTE_ORDER_MARK, WIDE_SPACE
from tests.support import to_csv_line, make_df, collect_rows, setting


def apply_column_function(spark, function, inputs):
    df = make_df(spark, "text string", [(value,) for value in inputs])
    return dict(
        collect_rows(df.select("text", function(F.col("text")).alias("result")))
    )


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    scale = 10**places
    return math.copysign(math.floor(abs(value) * scale + Fraction(1, 2)), value) / scale


def test_whitespace_constant_covers_all_unicode_whitespace():
    assert text.WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    inputs = [f"{space}𠮷{space}田{space}{space}" for space in text.WHITE_SPACE] + [
        "",
        " ",
        BYTE_ORDER_MARK,
        "、あ",
    ]
    assert apply_column_function(spark, text.strip, inputs) == {
        value: value.strip() for value in inputs
    }


def test_whitespace_removal_preserves_other_characters(spark):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if not 0xD800 <= code_point < 0xE000
    )
    (remaining_chars,) = apply_column_function(
        spark, text.without_white_space, [all_chars]
    ).values()
    assert set(all_chars) - set(remaining_chars) == set(text.WHITE_SPACE)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_decimal_matches_python_float(spark, ansi):
    def parse_with_python(value):
        try:
            number = float(value.replace(",", ""))
        except ValueError:
            return None
        return None if math.isnan(number) else number

    inputs = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("1２.,_e-d", repeat=length)
    ]
    inputs += [
        "+45",
        "0x1F",
        "1f",
        "12 3",
        "nan",
        "NaN",
        "inf",
        "+INF",
        "-Infinity",
        "infinit",
        "1e999",
        "9" * 400,
    ]
    inputs += [f"{WIDE_SPACE}7.5\t", "7\0"]
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert apply_column_function(spark, parsing.parse_decimal, inputs) == {
            value: parse_with_python(value) for value in inputs
        }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_parsing_and_truncation_respect_int64_range(spark, ansi):
    expected_integers = {
        "-０７": -7,
        "1_000": 1000,
        "1.0": None,
        "1e1": None,
        "1,000": None,
        str(2**63): None,
    }
    expected_integers[str(2**63 - 1)] = 2**63 - 1
    expected_truncated = {
        "45.9": 45,
        "-1.9": -1,
        "0": 0,
        "1e30": None,
        str(2**63): None,
        str(-(2**63)): -(2**63),
    }
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert (
            apply_column_function(spark, parsing.parse_whole, expected_integers)
            == expected_integers
        )
        assert (
            apply_column_function(
                spark,
                lambda value: parsing.truncate(parsing.parse_decimal(value)),
                expected_truncated,
            )
            == expected_truncated
        )


def test_parse_flag(spark):
    expected = {
        "1": True,
        "1.0": True,
        "true": True,
        "0": False,
        "0.0": False,
        "false": False,
    }
    expected |= dict.fromkeys(["yes", "True", "2", "", None])
    assert apply_column_function(spark, parsing.parse_flag, expected) == expected


def test_split_fields_round_trips_python_csv_writer_output(spark):
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices('a𠮷 ,"\\', k=rng.randrange(4))) for _ in range(3)]
        for _ in range(500)
    ]
    rows += [['",' * 50_000, "x"], ['"'] * 5_000]
    expected = {to_csv_line(row): row for row in rows} | {
        "": [""],
        '"a","b"': ["a", "b"],
    }
    assert apply_column_function(spark, split_fields, expected) == expected
    assert all(
        next(csv.reader([line])) == row for line, row in expected.items() if line
    )


def test_split_fields_returns_null_for_malformed_lines(spark):
    malformed_lines = ['"open', 'a"b', '"a"b', ' "a"', '"a" ,b', '"""', 'a,"b""']
    assert apply_column_function(spark, split_fields, malformed_lines) == dict.fromkeys(
        malformed_lines
    )


def test_header_names(spark):
    expected = {
        f'{BYTE_ORDER_MARK}"a,b", c{WIDE_SPACE}': ["a,b", "c"],
        "": None,
        None: None,
        'a"': None,
    }
    assert apply_column_function(spark, header_names, expected) == expected


def test_full_prefecture_name_adds_missing_suffix(spark):
    expected = {
        "東京": "東京都",
        "京都": "京都府",
        "大阪": "大阪府",
        "岩手": "岩手県",
        "北海道": "北海道",
        None: None,
    }
    assert apply_column_function(spark, full_prefecture_name, expected) == expected


def test_district_number_zero_pads_without_truncating(spark):
    expected = {
        "東京1区": "01",
        "東京１２区": "12",
        "東京123区": "123",
        "003区": "003",
        "2の3区4区": "03",
        "東京区": None,
    }
    assert apply_column_function(spark, district_number, expected) == expected


def test_rounded_percent_matches_exact_arithmetic(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-60, 60)
        for denominator in (-800, 3, 160, 2000, 4000)
    ]
    pairs.append((2**62, 2**63 - 1))
    ratios_df = make_df(spark, "a bigint, b bigint", [*pairs, (1, 0), (None, 1)])
    expected = [
        (round_half_away_from_zero(Fraction(100 * a, b), 2),) for a, b in pairs
    ] + [(None,), (None,)]
    assert (
        collect_rows(ratios_df.selectExpr(rounding.rounded_percent("a", "b")))
        == expected
    )


def test_rounded_mean_matches_exact_arithmetic(spark):
    rng = random.Random(2)
    groups = [
        [f"{rng.randrange(-2000, 10000) / 100}" for _ in range(2)] for _ in range(300)
    ]
    groups += [
        ["10.01", "10.02"],
        ["10.00499", "10.00501"],
        ["10.004999"],
        ["50000.005"],
        ["1e30", "5"],
    ]
    rows = [
        (key, float(value)) for key, values in enumerate(groups) for value in values
    ]
    sum_exprs = map(F.expr, alias_sql(rounding.mean_sums("x")))
    aggregated_df = (
        make_df(spark, "key int, x double", [*rows, (-1, None)])
        .groupBy("key")
        .agg(*sum_exprs)
    )
    expected = {
        key: round_half_away_from_zero(
            sum(Fraction(Decimal(value)) for value in values) / len(values), 2
        )
        for key, values in enumerate(groups)
    }
    actual = dict(
        collect_rows(aggregated_df.selectExpr("key", rounding.rounded_mean("x")))
    )
    assert actual.pop(-1) is None
    assert actual == pytest.approx(expected, rel=1e-15, abs=0)

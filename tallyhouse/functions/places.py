"""Parse and normalize prefecture names, district labels and district codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import ASCII_DIGITS, FULL_WIDTH_DIGITS, empty_to_null

_DIGIT = "[0-9０-９]"


def full_prefecture_name(name: Column) -> Column:
    """Return ``name`` with its official suffix, which published results often omit."""
    return (
        F.when(name == "東京", "東京都")
        # 京都 itself ends in a suffix character, so it must be handled before the suffix check.
        .when(name.isin("大阪", "京都"), F.concat(name, F.lit("府")))
        .when(F.substring(name, -1, 1).isin("都", "道", "府", "県"), name)
        .otherwise(F.concat(name, F.lit("県")))
    )


def district_number(label: Column) -> Column:
    """Extract the number before 区 in a label such as 東京１区 as two or more ASCII digits, or null if absent."""
    raw_number = F.regexp_extract(label, f"(?<!{_DIGIT})({_DIGIT}++)区", 1)
    digits = F.translate(raw_number, FULL_WIDTH_DIGITS, ASCII_DIGITS)
    return empty_to_null(F.regexp_replace(digits, r"\A(?=.\z)", "0"))


def extract_prefecture(label: Column) -> Column:
    """Extract the prefecture name from a label such as 東京１区, or null if there is no match."""
    return empty_to_null(F.regexp_extract(label, rf"\A([^0-9０-９]++){_DIGIT}++区", 1))


def normalize_district_code(code: Column) -> Column:
    """Convert a district code to ASCII digits and zero-pad its number to two digits, dropping extra leading zeros."""
    ascii_code = F.translate(code, FULL_WIDTH_DIGITS, ASCII_DIGITS)
    padded = F.regexp_replace(ascii_code, r"-(?=[0-9]\z)", "-0")
    return F.regexp_replace(padded, r"-(?=[0-9]++\z)0+(?=..)", "-")

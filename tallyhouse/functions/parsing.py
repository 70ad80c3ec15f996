"""Parse numbers and boolean flags from manually edited text.

Parsers return null for invalid input, with ANSI mode on or off. Text is validated with a regex
before casting, because Spark's built-in casts also accept values such as ``1d``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import ASCII_DIGITS, FULL_WIDTH_DIGITS, strip

# Accepted string representations of true and false.
_FLAG_VALUES = "map('1', true, '1.0', true, 'true', true, '0', false, '0.0', false, 'false', false)"

_DIGITS = "[0-9]++(?:_[0-9]++)*+"
_INTEGER_NUMBER = f"[+-]?{_DIGITS}"
_FINITE_NUMBER = (
    rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE]{_INTEGER_NUMBER})?"
)
_DECIMAL_NUMBER = f"[+-]?(?:{_FINITE_NUMBER}|(?i:inf|infinity))"

# Fast path: nearly all numbers match these patterns and are cast without normalization.
_PLAIN_INTEGER = r"\A[0-9]++\z"
_PLAIN_DECIMAL = r"\A[0-9]++\.?[0-9]*+\z"

_BIGINT_LIMIT = float(2**63)


def parse_decimal(text: Column) -> Column:
    """Parse a double from text such as ``50,000``, ``１２``, ``1_000``, ``.5``, ``1e3`` or ``-inf``."""
    normalized = _normalize_for_cast(text, _DECIMAL_NUMBER, ignored=",")
    return (
        F.when(text.rlike(_PLAIN_DECIMAL), text)
        .otherwise(normalized)
        .try_cast("double")
    )


def parse_whole(text: Column) -> Column:
    """Parse an optionally signed integer as a bigint; ``1.0``, ``1e1`` and ``1,000`` return null."""
    return (
        F.when(text.rlike(_PLAIN_INTEGER), text)
        .otherwise(_normalize_for_cast(text, _INTEGER_NUMBER))
        .try_cast("bigint")
    )


def _normalize_for_cast(text: Column, pattern: str, ignored: str = "") -> Column:
    """Normalize ``text`` for a numeric cast, or return null if it does not match ``pattern``."""
    ascii_text = F.translate(strip(text), FULL_WIDTH_DIGITS + ignored, ASCII_DIGITS)
    return F.replace(F.regexp_substr(ascii_text, F.lit(rf"\A{pattern}\z")), F.lit("_"))


def parse_flag(value: Column) -> Column:
    """Parse a boolean from a 1/0 flag stored as a trimmed string, a number or a boolean."""
    return F.try_element_at(F.expr(_FLAG_VALUES), value.cast("string"))


def any_infinite(numbers: Column | str) -> Column:
    """Check whether an array of doubles contains positive or negative infinity."""
    return F.array_contains(numbers, math.inf) | F.array_contains(numbers, -math.inf)


def finite_or_null(number: Column) -> Column:
    """Return ``number`` if it is finite, otherwise null."""
    return F.when(F.abs(number) < math.inf, number)


def truncate(number: Column) -> Column:
    """Truncate a double toward zero, or return null if the result would overflow a bigint."""
    return F.when(
        (number >= -_BIGINT_LIMIT) & (number < _BIGINT_LIMIT), number.cast("bigint")
    )

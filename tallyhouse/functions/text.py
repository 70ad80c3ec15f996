"""Normalize whitespace, character width and missing values in Japanese text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace in code point order. By default, Spark's trim removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same characters as a regex. Uses a Unicode category because Java tests listed characters one at a time.
_WHITE_SPACE_PATTERN = r"[\p{Z}\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85]"

ASCII_DIGITS = "0123456789"
FULL_WIDTH_DIGITS = "０１２３４５６７８９"

_ASCII_FORMS = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH_FORMS = "".join(map(chr, range(0xFF01, 0xFF5F)))


def sql_text(value: str) -> str:
    """Quote and escape ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_sql(text: str) -> str:
    """Build the equivalent of :func:`strip` for a SQL expression."""
    return f"btrim({text}, {sql_text(WHITE_SPACE)})"


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array literal from ``values`` in one JVM call rather than one per element."""
    return F.expr(f"array({', '.join(map(sql_text, values))})")


def without_white_space(text: Column | str) -> Column:
    """Remove all whitespace so that differently spaced names compare equal."""
    return F.regexp_replace(text, _WHITE_SPACE_PATTERN, "")


def to_half_width(text: Column | str) -> Column:
    """Convert full-width letters, digits and symbols to ASCII."""
    return F.translate(text, _FULL_WIDTH_FORMS, _ASCII_FORMS)


def percent_decode(path: Column) -> Column:
    """Decode ``%xx`` escapes, preserving plus signs. Return ``path`` unchanged if any escape is invalid."""
    decoded = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(path.contains("%"), decoded), path)

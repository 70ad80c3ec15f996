"""Parse CSV lines into fields.

Spark's CSV reader silently repairs stray quotes and drops blank lines, whereas a load must
account for every line. Lines are therefore read as text and split here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import strip

_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_UNQUOTED_FIELD = '[^",]*+'
# Matches one well-formed field.
FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_FIELD})'
_BYTE_ORDER_MARK = "\ufeff"


def split_fields(line: Column) -> Column:
    """Split ``line`` into an array of unquoted fields, or return null if it is malformed CSV.

    Fields containing a comma or a quote must be quoted, with embedded quotes escaped by doubling.
    """
    # A line cannot contain a newline, so it is safe to use one as a temporary delimiter.
    delimited = F.regexp_replace(
        F.concat(F.lit(","), line),
        f',(?:"({_QUOTED_CONTENT})"|({_UNQUOTED_FIELD}))',
        "\n$1$2",
    )
    unescaped = F.replace(F.substr(delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"),
        F.split(unescaped, "\n"),
    )


def header_names(header_line: Column) -> Column:
    """Return the trimmed column names, or null if the header is missing, empty or malformed."""
    col_names = split_fields(
        F.regexp_replace(header_line, rf"\A{_BYTE_ORDER_MARK}", "")
    )
    return F.when(header_line != "", F.transform(col_names, strip))

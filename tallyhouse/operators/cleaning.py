"""Transformations that clean record fields and parse them into typed columns.

Each transformation is row-wise, so it works in both batch and streaming and never shuffles.
Columns missing from the input are skipped, so all datasets can share the same code. Expressions
repeated for every field are SQL strings, which reach the JVM in one call rather than dozens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.functions import parsing, text
from tallyhouse.functions.columns import evaluate_once

# Counts may contain commas or a fractional part; identifiers must be plain integers.
COUNT_COLUMNS = ("votes", "age", "previous", "pr_wins", "rank")
PERCENTAGE_COLUMNS = ("vshare",)
IDENTIFIER_COLUMNS = ("dist_no", "election_year")
NUMERIC_COLUMNS = (*COUNT_COLUMNS, *PERCENTAGE_COLUMNS, *IDENTIFIER_COLUMNS)
FLAG_COLUMNS = ("win_smd", "win_pr", "duplicate", "dup")
# Case-sensitive strings that represent a missing value in a landed file.
NULL_MARKERS = ("", "NA", "nan", "None")

# The rejection reason column and its possible values. It is null for valid rows.
REASON_COLUMN = "reason"
MALFORMED = "malformed"
INFINITE_NUMBER = "infinite_number"
MISSING_KEY = "missing_key"
YEAR_MISMATCH = "other_year"
# The struct column holding the details to retain for a rejected row. It is also null for valid rows.
REJECT_COLUMN = "reject"


def _existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    return [name for name in names if name in df.columns]


def strip_fields(df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Trim whitespace from ``fields`` and convert empty strings to null."""
    return df.withColumns(
        {
            name: F.expr(f"nullif({text.strip_sql(name)}, '')")
            for name in _existing_columns(df, fields)
        }
    )


def parse_numbers(df: DataFrame) -> DataFrame:
    """Parse the numeric fields, and set ``reason`` where a count is infinite.

    Unparseable values become null without rejecting the row. An existing reason is preserved.
    """
    count_cols, percentage_cols, identifier_cols = (
        _existing_columns(df, names)
        for names in (COUNT_COLUMNS, PERCENTAGE_COLUMNS, IDENTIFIER_COLUMNS)
    )

    def parse_columns(names: list[str], parser: Callable[[Column], Column]) -> Column:
        return F.transform(
            F.array(*(F.col(name).cast("string") for name in names)), parser
        )

    # One loop per field type keeps the generated code short. With one copy of the parser per
    # field, it grows too long for the JVM to compile and runs at half speed.
    parsed = F.struct(
        parse_columns(count_cols, parsing.parse_decimal).alias("counts"),
        parse_columns(percentage_cols, parsing.parse_decimal).alias("percentages"),
        parse_columns(identifier_cols, parsing.parse_whole).alias("identifiers"),
    )
    infinite_reason = F.when(parsing.any_infinite("_parsed.counts"), INFINITE_NUMBER)
    column_exprs = (
        {
            name: parsing.truncate(F.get("_parsed.counts", i))
            for i, name in enumerate(count_cols)
        }
        | {
            name: parsing.finite_or_null(F.get("_parsed.percentages", i))
            for i, name in enumerate(percentage_cols)
        }
        | {
            name: F.get("_parsed.identifiers", i)
            for i, name in enumerate(identifier_cols)
        }
        | {
            REASON_COLUMN: F.coalesce(
                *_existing_columns(df, [REASON_COLUMN]), infinite_reason
            )
        }
    )
    return (
        df.withColumn("_parsed", evaluate_once(parsed))
        .withColumns(column_exprs)
        .drop("_parsed")
    )


def nullify_missing_values(
    df: DataFrame, fields: Iterable[str], null_markers: Iterable[str] = NULL_MARKERS
) -> DataFrame:
    """Replace ``null_markers`` with null in the string columns among ``fields``."""
    markers_sql = ", ".join(map(text.sql_text, null_markers))
    return df.withColumns(
        {
            name: F.expr(f"IF({name} IN ({markers_sql}), NULL, {name})")
            for name in _existing_columns(df, fields)
            if isinstance(df.schema[name].dataType, StringType)
        }
    )


def parse_flags(df: DataFrame) -> DataFrame:
    """Parse the 1/0 flags as booleans; any other value becomes null."""
    return df.withColumns(
        {
            name: parsing.parse_flag(F.col(name))
            for name in _existing_columns(df, FLAG_COLUMNS)
        }
    )


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows with no rejection reason, dropping the ``reason`` column."""
    return df.filter(F.col(REASON_COLUMN).isNull()).drop(REASON_COLUMN)


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rejected rows, with their rejection reason."""
    return df.filter(F.col(REASON_COLUMN).isNotNull())


def with_reject_details(df: DataFrame, *source_cols: Column | str) -> DataFrame:
    """Add a ``reject`` struct holding each rejected row's ``source_cols`` and rejection reason."""
    return df.withColumn(
        REJECT_COLUMN,
        F.when(F.isnotnull(REASON_COLUMN), F.struct(*source_cols, REASON_COLUMN)),
    )


def extract_reject_details(df: DataFrame) -> DataFrame:
    """Return the fields that :func:`with_reject_details` recorded for the rejected rows."""
    return filter_rejected(df).select(f"{REJECT_COLUMN}.*")

"""Common column expressions shared by the jobs and reports."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key."""
    return [column.alias(name) for name, column in columns.items()]


def alias_sql(expressions: Mapping[str, str]) -> list[str]:
    """Alias each SQL expression with its mapping key."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(
        operator.and_, (F.col(col_name).isNotNull() for col_name in col_names)
    )


def is_true(col_name: str) -> Column:
    """Check whether a boolean column is true, treating null as false."""
    return F.col(col_name).eqNullSafe(True)


def is_elected() -> Column:
    """Check whether a candidate won a district or party-list seat."""
    return is_true("win_smd") | is_true("win_pr")


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def valid_votes() -> Column:
    """Return the votes column with invalid negative counts replaced by null."""
    return F.when(F.col("votes") >= 0, F.col("votes"))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as an unrounded percentage, or null if the denominator is 0."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator * 100.0, denominator)


def evaluate_once(expression: Column) -> Column:
    """Evaluate ``expression`` once per row, even if downstream filters reference it.

    Catalyst inlines a column's expression into each filter that it pushes down, which multiplies
    the cost of parsing. A generator acts as a pushdown barrier for filters on its output.
    """
    return F.explode(F.array(expression))

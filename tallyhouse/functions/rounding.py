"""Ratios and means rounded half away from zero using exact decimal arithmetic.

Rounding a floating-point mean would make published metrics depend on row order. These functions
take and return SQL strings, so that catalog views and DataFrames share one definition.
"""

from __future__ import annotations

_FIXED_POINT_SCALE = 10_000
# Percentages and ages beyond this limit are data entry errors and could overflow the fixed-point sum.
_MAX_FIXED_POINT_VALUE = 10_000


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Build SQL for ``numerator / denominator`` as a rounded double; null if the denominator is 0."""
    exact_ratio = f"try_divide(CAST({numerator} AS DECIMAL(38, 16)), {denominator})"
    return f"CAST(round({exact_ratio}, {decimals}) AS DOUBLE)"


def rounded_percent(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded to two decimal places; null if the denominator is 0."""
    return rounded_ratio(f"CAST({numerator} AS DECIMAL(19, 0)) * 100", denominator, 2)


def mean_sums(column: str) -> dict[str, str]:
    """Return the additive aggregates, by name, that :func:`rounded_mean` needs for a column of small numbers.

    Values are summed as fixed-point integers in units of 1/10,000, which is exact and much cheaper than
    a decimal per row. The remainder, normally zero, is summed as a double, so no value overflows.
    """
    value = f"CAST({column} AS DOUBLE)"
    scaled = f"CAST(rint({value} * {_FIXED_POINT_SCALE}) AS BIGINT)"
    fixed_point = f"IF(abs({value}) < {_MAX_FIXED_POINT_VALUE}, {scaled}, 0)"
    return {
        f"{column}_ticks": f"sum({fixed_point})",
        f"{column}_rest": f"sum({value} - {fixed_point} / {_FIXED_POINT_SCALE})",
        f"{column}_count": f"count({column})",
    }


def rounded_mean(column: str, decimals: int = 2) -> str:
    """Build SQL for the rounded mean of a column from its :func:`mean_sums` aggregates."""
    fixed_point_sum, remainder_sum, count = mean_sums(column)
    total = f"CAST({fixed_point_sum} AS DECIMAL(19, 0)) / {_FIXED_POINT_SCALE}"
    total += f" + try_cast({remainder_sum} AS DECIMAL(30, 12))"
    overflow_fallback = f"round(try_divide({fixed_point_sum} / {_FIXED_POINT_SCALE} + {remainder_sum}, {count}), {decimals})"
    return f"coalesce({rounded_ratio(total, count, decimals)}, {overflow_fallback})"

"""Estimate the effect of incumbency on vote share."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null, alias_sql
from tallyhouse.operators.candidacies import get_candidacies_by_contest
from tallyhouse.operators.groups import GroupAggregates
from tallyhouse.schema import FORMER_MEMBER, INCUMBENT, NEWCOMER, PARTY_KEY

_PREDICTORS = ("incumbent", "former", "field")
# Predictors are treated as collinear when the determinant of their correlation matrix is below this value.
_SINGULARITY_TOLERANCE = 1e-10


def incumbency_effect(facts: DataFrame) -> DataFrame:
    """Estimate, per election, the percentage-point advantage of incumbents and former members over newcomers.

    Fits reported vote share by least squares on party fixed effects, two status indicators and the
    uniform share (100 / candidates). Demeaning within parties absorbs any number of fixed effects
    (Frisch-Waugh-Lovell theorem), leaving three normal equations per election. The effects are
    null when that system is singular.
    """
    candidacies, contests = get_candidacies_by_contest(
        facts, "party_normalized", "status", "vshare"
    )
    status = F.col("status")
    observations = (
        contests.annotate(candidacies, GroupAggregates(candidates=F.count("*")))
        .filter(
            all_not_null("party_normalized", "vshare")
            & status.isin(NEWCOMER, INCUMBENT, FORMER_MEMBER)
        )
        .withColumns(
            {
                "incumbent": (status == INCUMBENT).cast("double"),
                "former": (status == FORMER_MEMBER).cast("double"),
                "field": 100.0 / F.col("candidates"),
            }
        )
    )
    # Use an exact 0 for columns that are constant within a party to avoid floating-point noise.
    cross_products = {
        _product_column_name(
            a, b
        ): f"IF(min({a}) < max({a}) AND min({b}) < max({b}), covar_pop({a}, {b}) * count(*), 0)"
        for a, b in combinations_with_replacement((*_PREDICTORS, "vshare"), 2)
    }
    normal_equations = (
        observations.groupBy(*PARTY_KEY)
        .agg(
            F.count("*").alias("observations"), *map(F.expr, alias_sql(cross_products))
        )
        .groupBy("election_year")
        .agg(*(F.sum(name).alias(name) for name in ("observations", *cross_products)))
    )

    determinant = _determinant(_PREDICTORS)
    is_nonsingular = f"{determinant} > {_SINGULARITY_TOLERANCE} * {' * '.join(_product_column_name(name, name) for name in _PREDICTORS)}"

    def solve_by_cramers_rule(predictor: str) -> str:
        numerator = _determinant(
            tuple("vshare" if name == predictor else name for name in _PREDICTORS)
        )
        return f"IF({is_nonsingular}, try_divide({numerator}, {determinant}), NULL) AS {predictor}_effect"

    return normal_equations.selectExpr(
        "election_year", "observations", *map(solve_by_cramers_rule, _PREDICTORS)
    )


def _product_column_name(a: str, b: str) -> str:
    """Return the column name for the sum of cross-products of two demeaned variables."""
    return "_times_".join(sorted((a, b)))


def _determinant(columns: tuple[str, ...]) -> str:
    """Build the SQL for the determinant of the 3x3 cross-product matrix of the predictors and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_product_column_name(row, column) for column in columns] for row in _PREDICTORS
    )
    return f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g}))"

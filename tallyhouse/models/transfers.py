"""Vote transfers between parties across two elections, estimated from district results."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null
from tallyhouse.models.profiles import get_largest_parties, build_vote_profiles
from tallyhouse.operators.candidacies import get_candidacies_with_votes
from tallyhouse.schema import DOUBLE, STRING, LONG, struct_of
from tallyhouse.session import checkpoint, create_small_df

OTHER_PARTY = "(other)"

_SCHEMA = struct_of(
    from_party=STRING, to_party=STRING, rate=DOUBLE, districts_used=LONG
)


def vote_transfer_estimates(
    facts: DataFrame, earlier: int = 2021, later: int = 2024, parties: int = 6
) -> DataFrame:
    """Estimate vote transfer rates between the largest parties, with the rest grouped as one.

    This is a constrained ecological regression: rates are non-negative, sum to 1 per source party,
    and predict the districts' later vote shares from the earlier ones with least squared error.
    Spark aggregates all districts into a Gram matrix whose size depends only on ``parties``.
    """
    candidacies = checkpoint(get_candidacies_with_votes(facts, earlier, later))
    top_parties = [
        party
        for party in get_largest_parties(candidacies, parties)
        if party != OTHER_PARTY
    ]
    party_groups = [*top_parties, OTHER_PARTY]
    party = F.col("party_normalized")
    relabelled_df = candidacies.withColumn(
        "party_normalized",
        F.when(party.isin(top_parties), party).otherwise(OTHER_PARTY),
    )

    def get_year_profile(year: int) -> Column:
        return F.max(F.when(F.col("election_year") == year, F.col("profile")))

    gram_rows = (
        build_vote_profiles(relabelled_df, party_groups)
        .groupBy("district_code")
        .agg(F.concat(get_year_profile(earlier), get_year_profile(later)).alias("both"))
        .filter(all_not_null("both"))
        .select("both", F.posexplode("both").alias("index", "fraction"))
        .groupBy("index")
        .agg(
            F.count("*").alias("districts"),
            F.array(
                *(
                    F.sum(F.col("fraction") * F.col("both")[i])
                    for i in range(2 * len(party_groups))
                )
            ).alias("sums"),
        )
        .collect()
    )
    if not gram_rows:
        return create_small_df(facts.sparkSession, [], _SCHEMA)

    rates = fit_transfer_rates(np.array([row["sums"] for row in sorted(gram_rows)]))
    pair_rates = zip(
        product(party_groups, party_groups), rates.ravel().tolist(), strict=True
    )
    return create_small_df(
        facts.sparkSession,
        [(*pair, rate, gram_rows[0]["districts"]) for pair, rate in pair_rates],
        _SCHEMA,
    )


def fit_transfer_rates(gram_matrix: np.ndarray, max_steps: int = 200_000) -> np.ndarray:
    """Return the row-stochastic ``R`` that minimises ``|X R - Y|^2``, given the Gram matrix of ``[X Y]``.

    Runs accelerated projected gradient descent with a step size per row, until the duality gap
    shows that the error is within a relative tolerance of 1e-6 of the minimum. Raises
    ``ArithmeticError`` if the fit does not converge within ``max_steps``.
    """
    size = len(gram_matrix) // 2
    xx = gram_matrix[:size, :size]
    xy = gram_matrix[:size, size:]
    yy = gram_matrix[size:, size:]
    step_sizes = 1 / np.maximum(xx.sum(axis=1, keepdims=True), np.finfo(float).tiny)
    rates = lookahead = np.eye(size)
    momentum = 0
    for _ in range(max_steps):
        gradient = xx @ rates - xy
        squared_error = np.trace(yy) + np.sum(rates * (gradient - xy))
        if (
            2 * (np.sum(gradient * rates) - gradient.min(axis=1).sum())
            <= 1e-6 * squared_error + 1e-9
        ):
            return rates
        next_rates = _project_onto_simplex(
            lookahead - step_sizes * (xx @ lookahead - xy)
        )
        should_restart = (
            np.sum((lookahead - next_rates) * (next_rates - rates) / step_sizes) > 0
        )
        momentum = 0 if should_restart else momentum + 1
        rates, lookahead = next_rates, next_rates + momentum / (momentum + 3) * (
            next_rates - rates
        )
    raise ArithmeticError(f"the transfer rates did not settle in {max_steps} steps")


def _project_onto_simplex(matrix: np.ndarray) -> np.ndarray:
    """Project each row onto the probability simplex, so that it is non-negative and sums to 1."""
    excess = np.cumsum(-np.sort(-matrix, axis=1), axis=1) - 1
    threshold = np.max(
        excess / np.arange(1, matrix.shape[1] + 1), axis=1, keepdims=True
    )
    return np.maximum(matrix - threshold, 0)

"""Bradley-Terry party ratings, fitted on head-to-head results between candidates."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.operators.meetings import party_meetings
from tallyhouse.session import checkpoint
from tallyhouse.sources.scratch import ScratchStorage

log = logging.getLogger(__name__)

_HISTORY_SIZE = 5
_MAX_STEP_SIZE = 2.0
_CONVERGENCE_TOLERANCE = 1e-5


def party_strength_ratings(facts: DataFrame, max_passes: int = 500) -> DataFrame:
    """Estimate each party's strength, normalised to 1 for the party with the most decided matchups.

    A party beats another with probability ``s / (s + s')``. Every party is also given one win and
    one loss against a dummy party, so that an unbeaten party's rating stays finite.

    Scores and ratings stay distributed regardless of data size. The likelihood is maximised with
    vector-free L-BFGS (Chen, Wang and Zhou, 2014), which collects only a few dozen inner products
    per iteration. Raises ``ArithmeticError`` if the fit does not converge within ``max_passes``.
    """
    with ScratchStorage(facts.sparkSession) as scratch:
        scores = scratch.store("scores", _scores(facts))
        party_totals = scores.groupBy("party").agg(
            F.expr("sum(won + lost) AS duels"), F.expr("sum(won) AS duels_won")
        )
        ratings = checkpoint(
            party_totals.join(
                _fit_ratings(_with_dummy_party(scores), scratch, max_passes), "party"
            )
        )
    reference_party = ratings.orderBy(F.desc("duels"), "party").first()
    strength = F.exp(
        F.col("rating") - (reference_party["rating"] if reference_party else 0.0)
    ).alias("strength")
    return ratings.select(
        F.expr("substr(party, 2) AS party_normalized"), "duels", "duels_won", strength
    )


def _scores(facts: DataFrame) -> DataFrame:
    """Count wins and losses per party and rival. Names are prefixed to reserve the empty string for the dummy."""
    return (
        party_meetings(facts)
        .groupBy(F.expr("'+' || party_a AS a"), F.expr("'+' || party_b AS b"))
        .agg(F.sum("a_ahead").alias("a_won"), F.sum("b_ahead").alias("b_won"))
        .filter("a_won + b_won > 0")
        .selectExpr(
            "stack(2, a, b, a_won, b_won, b, a, b_won, a_won) AS (party, rival, won, lost)"
        )
    )


def _with_dummy_party(scores: DataFrame) -> DataFrame:
    """Add one win and one loss against a dummy party for every party.

    The dummy's rating is fitted too: only differences matter, and fixing it would slow convergence.
    """
    parties = scores.select("party").distinct()
    return scores.union(
        parties.selectExpr("stack(2, party, '', 1L, 1L, '', party, 1L, 1L)")
    )


def _fit_ratings(
    scores: DataFrame, scratch: ScratchStorage, max_passes: int
) -> DataFrame:
    """Fit the model and return each party's log strength as ``rating``."""
    scores = scratch.store("games", scores)
    initial_ratings = scores.select("party").distinct().withColumn("rating", F.lit(0.0))
    history = dict.fromkeys(
        ("steps", "changes"), F.array_repeat(F.lit(0.0), _HISTORY_SIZE)
    )
    state = scratch.store(
        "state_0", _with_derivatives(initial_ratings, scores).withColumns(history)
    )
    stats = _compute_inner_products(state)
    accepted_steps = 0
    step_size = 1.0
    for iteration in range(max_passes):
        if (stats["largest_push"] or 0) < _CONVERGENCE_TOLERANCE:
            log.info("the ratings settled in %d passes", iteration)
            return state.select("party", "rating")
        trial_state = scratch.store(
            f"state_{(accepted_steps + 1) % 2}",
            _take_lbfgs_step(state, scores, stats, step_size),
        )
        trial_stats = _compute_inner_products(trial_state)
        if trial_stats["likelihood"] >= stats["likelihood"] * (1 + 1e-12):
            state = trial_state
            stats = trial_stats
            accepted_steps = accepted_steps + 1
            step_size = 1.0
        else:
            step_size /= 2
    raise ArithmeticError(f"the ratings did not settle in {max_passes} passes")


def _with_derivatives(ratings: DataFrame, scores: DataFrame) -> DataFrame:
    """Add each party's log ``likelihood`` term, and the gradient (``slope``) and ``curvature`` for its rating."""
    party_ratings = ratings.select("party", "rating")
    derivatives = (
        scores.join(party_ratings.toDF("rival", "rival_rating"), "rival")
        .join(party_ratings, "party")
        .withColumn("edge", F.expr("rating - rival_rating"))
        .selectExpr("*", "1 / (1 + exp(-edge)) AS wins", "1 / (1 + exp(edge)) AS loses")
        .groupBy("party")
        .agg(
            F.expr("sum(won * ln(wins)) AS likelihood"),
            F.expr("sum(won * loses - lost * wins) AS slope"),
            F.expr("sum((won + lost) * wins * loses) AS curvature"),
        )
    )
    return ratings.join(derivatives, "party")


def _compute_inner_products(state: DataFrame) -> Row:
    def build_array_sql(template: str) -> str:
        return f"array({', '.join(template.format(i=i) for i in range(_HISTORY_SIZE))})"

    return state.selectExpr(
        "sum(likelihood) AS likelihood",
        "max(abs(slope / curvature)) AS largest_push",
        build_array_sql("sum(steps[{i}] * slope)") + " AS step_slope",
        build_array_sql("sum(changes[{i}] * slope / curvature)") + " AS change_push",
        build_array_sql(build_array_sql("sum(steps[{{i}}] * changes[{i}])"))
        + " AS step_change",
        build_array_sql(
            build_array_sql("sum(changes[{{i}}] * changes[{i}] / curvature)")
        )
        + " AS change_change",
    ).first()


def _take_lbfgs_step(
    state: DataFrame, scores: DataFrame, stats: Row, step_size: float
) -> DataFrame:
    """Update the ratings with the two-loop recursion, and prepend the step and gradient change to the history."""
    step_change = np.array(stats["step_change"])
    change_change = np.array(stats["change_change"])
    valid_indices = np.flatnonzero(step_change.diagonal() > 0)
    change_weights, step_weights = np.zeros((2, _HISTORY_SIZE))
    for i in valid_indices:
        change_weights[i] = (
            stats["step_slope"][i] - step_change[i] @ change_weights
        ) / step_change[i, i]
    for i in valid_indices[::-1]:
        inner_product = (
            stats["change_push"][i]
            - change_change[i] @ change_weights
            + step_change[:, i] @ step_weights
        )
        step_weights[i] = change_weights[i] - inner_product / step_change[i, i]

    def weighted_sum_sql(column: str, weights: np.ndarray) -> str:
        return " + ".join(
            f"{column}[{i}] * {weight!r}D" for i, weight in enumerate(weights.tolist())
        )

    direction = f"(slope - ({weighted_sum_sql('changes', change_weights)})) / curvature + {weighted_sum_sql('steps', step_weights)}"
    updated_state = state.selectExpr(
        "party",
        f"greatest(least(({direction}) * {step_size!r}D, {_MAX_STEP_SIZE}D), -{_MAX_STEP_SIZE}D) AS step",
        "rating + step AS rating",
        "slope AS former_slope",
        "steps",
        "changes",
    )
    history = {
        "steps": F.slice(F.array_prepend("steps", F.col("step")), 1, _HISTORY_SIZE),
        "changes": F.slice(
            F.array_prepend("changes", F.expr("former_slope - slope")), 1, _HISTORY_SIZE
        ),
    }
    return (
        _with_derivatives(updated_state, scores)
        .withColumns(history)
        .drop("step", "former_slope")
    )

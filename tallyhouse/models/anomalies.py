"""Outlier detection for contests with likely data-entry errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns, percent
from tallyhouse.operators.candidacies import get_contest_votes
from tallyhouse.schema import CONTEST_KEY
from tallyhouse.session import broadcast_if_small, checkpoint

# Maps each monitored measure to its source column.
_MEASURES = {"votes": "votes_cast", "turnout": "turnout_pct"}
# With fewer elections, a district's median cannot distinguish outliers from typical values.
_MIN_ELECTIONS = 3
# Converts median absolute deviation to standard deviation for normally distributed data.
_MAD_TO_SIGMA = 1.4826
# Prevents changes of a few percent from being flagged when nearly all districts are stable.
_MIN_SIGMA = 0.02


def unusual_contests(
    facts: DataFrame, electorates: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Return contests with anomalous votes or turnout and their ``reasons``, most extreme first.

    The expected value is the district's baseline adjusted for that election's national swing.
    Both are log-scale medians, so they are robust to the outliers being detected.
    A contest is flagged when its robust z-score against the expected value exceeds ``threshold``
    in magnitude. Invalid values, such as negative votes, are always flagged.
    """
    contest_votes = get_contest_votes(facts, electorates).withColumn(
        "turnout_pct", percent("votes_cast", "registered_voters")
    )
    scored_df = _with_scores(contest_votes)
    checks = {
        "negative_votes": F.col("least_votes") < 0,
        "no_votes": F.col("votes_cast") == 0,
        "more_votes_than_voters": F.col("votes_cast") > F.col("registered_voters"),
        **{
            f"{measure}_too_high": F.col(f"{measure}_score") > threshold
            for measure in _MEASURES
        },
        **{
            f"{measure}_too_low": F.col(f"{measure}_score") < -threshold
            for measure in _MEASURES
        },
    }
    return (
        scored_df.select(
            *CONTEST_KEY,
            F.concat_ws(
                ",",
                *(F.when(condition, reason) for reason, condition in checks.items()),
            ).alias("reasons"),
            *("votes_cast", "expected_votes", "votes_score"),
            *("registered_voters", "turnout_pct", "expected_turnout", "turnout_score"),
        )
        .filter("reasons != ''")
        .orderBy(
            F.greatest(F.abs("votes_score"), F.abs("turnout_score")).desc(),
            *CONTEST_KEY,
        )
    )


def _with_scores(contest_votes: DataFrame) -> DataFrame:
    """Add each measure's expected value and robust z-score, using median polish over districts and elections."""
    window = Window.partitionBy("district_code")

    def subtract_district_median(value: Column) -> Column:
        return F.when(
            F.count(value).over(window) >= _MIN_ELECTIONS,
            value - F.median(value).over(window),
        )

    def with_election_medians(df: DataFrame, values: dict[str, Column]) -> DataFrame:
        medians = {
            name: F.percentile_approx(value, 0.5) for name, value in values.items()
        }
        checkpointed_df = checkpoint(df)
        return checkpointed_df.join(
            broadcast_if_small(
                checkpointed_df.groupBy("election_year").agg(*alias_columns(medians))
            ),
            "election_year",
        )

    df = contest_votes.withColumns(
        {m: subtract_district_median(F.log(column)) for m, column in _MEASURES.items()}
    )
    df = with_election_medians(df, {f"{m}_swing": F.col(m) for m in _MEASURES})
    df = df.withColumns(
        {m: subtract_district_median(F.col(m) - F.col(f"{m}_swing")) for m in _MEASURES}
    )
    # Exclude zeros from the spread: a district's median election has a residual of 0 by construction.
    df = with_election_medians(
        df, {f"{m}_spread": F.when(F.col(m) != 0, F.abs(m)) for m in _MEASURES}
    )
    sigmas = {
        m: F.greatest(F.col(f"{m}_spread") * _MAD_TO_SIGMA, F.lit(_MIN_SIGMA))
        for m in _MEASURES
    }
    return df.withColumns(
        {f"expected_{m}": F.col(column) / F.exp(m) for m, column in _MEASURES.items()}
        | {f"{m}_score": F.col(m) / sigmas[m] for m in _MEASURES}
    )

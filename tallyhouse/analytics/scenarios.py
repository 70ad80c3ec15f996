"""What-if scenarios for district seats. Duplicate loads do not affect the results.

Each seat is assigned to the candidate with the most votes; the win flags are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.candidacies import get_candidacies, get_candidacies_with_votes
from tallyhouse.operators.groups import repartition_unless_skewed
from tallyhouse.schema import CONTEST_KEY, move_year_last


def uniform_swing_projection(
    facts: DataFrame, year: int = 2024, swings: Sequence[int] = range(-5, 6)
) -> DataFrame:
    """Project each party's seats if it gained ``swing`` points from its strongest rival in every district.

    A negative swing transfers points to the rival. A tie wins no seat, and an unopposed party keeps its seat.
    """
    year_facts = repartition_unless_skewed(
        facts.filter(F.col("election_year") == year), ["district_code"]
    )
    rank_window = Window.partitionBy("district_code").orderBy(F.desc("best"))
    district_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_votes, second_votes = (
        F.nth_value("best", rank).over(district_window) for rank in (1, 2)
    )
    rival_votes = F.when(F.col("best") < first_votes, first_votes).otherwise(
        second_votes
    )

    def build_seat_count_sql(swing: int) -> str:
        # Each point of swing changes the margin by two points.
        return f"count_if(lead IS NULL OR 100 * lead + 2 * {swing:d} * all_votes > 0)"

    def build_outcome(swing: int) -> Column:
        seats_sql = build_seat_count_sql(swing)
        return F.expr(
            f"struct({swing:d}L AS swing, {seats_sql} AS seats, {seats_sql} - {build_seat_count_sql(0)} AS seat_change)"
        )

    return (
        get_candidacies_with_votes(year_facts, year)
        .groupBy("district_code", "party_normalized")
        .agg(F.max("votes").alias("best"), F.sum("votes").alias("votes"))
        .withColumns(
            {
                "lead": F.col("best") - rival_votes,
                "all_votes": F.sum("votes").over(district_window),
            }
        )
        .filter(all_not_null("party_normalized"))
        .groupBy("party_normalized")
        .agg(
            F.count("*").alias("districts_contested"),
            F.array(*map(build_outcome, swings)).alias("outcomes"),
        )
        .select("party_normalized", "districts_contested", F.inline("outcomes"))
    )


def split_vote_losses(facts: DataFrame) -> DataFrame:
    """Count the seats each pair of parties lost to vote splitting, by election and winning party.

    A contest counts if the second- and third-place candidates, from two other parties, had more
    combined votes than the winner. ``joint_lead`` is the sum of those margins.
    """
    rank_window = Window.partitionBy(*move_year_last(CONTEST_KEY)).orderBy(
        F.desc("votes"), "name"
    )
    candidate = F.struct(F.col("party_normalized").alias("party"), "votes")
    return (
        get_candidacies(
            repartition_unless_skewed(facts, CONTEST_KEY), "party_normalized", "votes"
        )
        .filter("votes > 0")
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place <= 3")
        .withColumns(
            {
                "second": F.lead(candidate, 1).over(rank_window),
                "third": F.lead(candidate, 2).over(rank_window),
            }
        )
        .withColumn("joint_lead", F.expr("second.votes + third.votes - votes"))
        .filter(
            "joint_lead > 0 AND second.party != third.party AND party_normalized NOT IN (second.party, third.party)"
        )
        .groupBy(
            "election_year",
            F.least("second.party", "third.party").alias("party_a"),
            F.greatest("second.party", "third.party").alias("party_b"),
            F.col("party_normalized").alias("winning_party"),
        )
        .agg(F.count("*").alias("seats_lost"), F.sum("joint_lead").alias("joint_lead"))
    )

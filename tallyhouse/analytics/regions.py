"""Turnout and representation by area. Duplicate loads do not affect the results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import is_true, null_to_zero, percent, valid_votes
from tallyhouse.operators.candidacies import get_candidacies, get_contest_votes
from tallyhouse.operators.groups import repartition_unless_skewed
from tallyhouse.schema import CONTEST_KEY, PARTY_KEY
from tallyhouse.session import broadcast_if_small, checkpoint


def district_turnout(facts: DataFrame, electorates: DataFrame) -> DataFrame:
    """Compute turnout as a percentage of registered voters for each contest, alongside national turnout."""
    voters = F.when(F.col("registered_voters") > 0, F.col("registered_voters"))
    districts = checkpoint(
        get_contest_votes(facts, electorates)
        .drop("least_votes")
        .withColumn("turnout_pct", percent("votes_cast", voters))
    )
    has_turnout = F.col("turnout_pct").isNotNull()
    national_turnout = percent(
        F.sum(F.when(has_turnout, F.col("votes_cast"))),
        F.sum(F.when(has_turnout, voters)),
    )
    turnout_by_election = districts.groupBy("election_year").agg(
        national_turnout.alias("national_turnout_pct")
    )
    return districts.join(broadcast_if_small(turnout_by_election), "election_year")


def urban_rural_support(facts: DataFrame, electorates: DataFrame) -> DataFrame:
    """Return each party's candidates, seats and vote share by area type (urban, mixed, rural or unknown)."""
    area_key = ["election_year", "area_type"]
    return (
        get_candidacies(
            repartition_unless_skewed(facts, CONTEST_KEY),
            "party_normalized",
            "win_smd",
            "votes",
        )
        .join(electorates.select(*CONTEST_KEY, "area_type"), CONTEST_KEY, "left")
        .fillna({"area_type": "unknown"})
        .groupBy(*area_key, "party_normalized")
        .agg(
            F.count("*").alias("candidates"),
            F.count_if("win_smd").alias("winners"),
            null_to_zero(F.sum(valid_votes())).alias("total_votes"),
        )
        .withColumn(
            "vote_share_pct",
            percent(
                "total_votes", F.sum("total_votes").over(Window.partitionBy(*area_key))
            ),
        )
    )


def seat_vote_gap(facts: DataFrame) -> DataFrame:
    """Compare each party's district seat share with its vote share, nationally and per prefecture."""
    votes = F.when(F.col("votes") > 0, F.col("votes")).otherwise(0)
    area_level = F.when(F.grouping("prefecture_code") == 1, "nation").otherwise(
        "prefecture"
    )
    area_key = ["election_year", "area_level", "prefecture_code"]
    totals = (
        get_candidacies(
            facts, "prefecture_code", "party_normalized", "win_smd", "votes"
        )
        .groupingSets(
            [PARTY_KEY, [*PARTY_KEY, "prefecture_code"]], *PARTY_KEY, "prefecture_code"
        )
        .agg(
            area_level.alias("area_level"),
            F.count_if("win_smd").alias("seats"),
            F.sum(votes).alias("total_votes"),
            null_to_zero(F.sum(F.when(~is_true("win_smd"), votes))).alias(
                "losing_votes"
            ),
        )
        .filter("area_level = 'nation' OR prefecture_code IS NOT NULL")
    )
    area_window = Window.partitionBy(*area_key)
    return totals.select(
        *area_key,
        "party_normalized",
        "seats",
        "total_votes",
        "losing_votes",
        percent("seats", F.sum("seats").over(area_window)).alias("seat_share_pct"),
        percent("total_votes", F.sum("total_votes").over(area_window)).alias(
            "vote_share_pct"
        ),
    ).withColumn("seat_bonus", F.col("seat_share_pct") - F.col("vote_share_pct"))


def representation_indices(facts: DataFrame) -> DataFrame:
    """Compute each election's fragmentation and disproportionality, nationally and per prefecture.

    The effective number of parties (Laakso and Taagepera, 1979) is the inverse sum of squared
    shares. ``disproportionality`` is the least-squares index (Gallagher, 1991), in percentage points.
    Candidates without a party count as one group.
    """

    def sum_of_squares(column: str) -> Column:
        return F.sum(F.col(column) * F.col(column))

    return (
        seat_vote_gap(facts)
        .groupBy("election_year", "area_level", "prefecture_code")
        .agg(
            F.count("*").alias("parties"),
            (100**2 / sum_of_squares("vote_share_pct")).alias(
                "effective_parties_by_votes"
            ),
            (100**2 / sum_of_squares("seat_share_pct")).alias(
                "effective_parties_by_seats"
            ),
            F.sqrt(sum_of_squares("seat_bonus") / 2).alias("disproportionality"),
            percent(F.sum("losing_votes"), F.sum("total_votes")).alias(
                "losing_votes_pct"
            ),
        )
    )


def vote_weight_disparity(facts: DataFrame, electorates: DataFrame) -> DataFrame:
    """Measure malapportionment of district seats across prefectures, based on registered voters.

    ``disparity`` is a prefecture's voters per seat divided by the election's minimum, and ``fair_seats``
    is its proportional share of all seats. Each contest in the fact table counts as one seat. Contests
    without a known voter count and electorate rows without a matching contest are excluded.
    """
    election_window = Window.partitionBy("election_year")
    voters = F.col("registered_voters")
    voters_per_seat = F.col("voters_per_seat")
    seats_per_voter = F.sum("seats").over(election_window) / F.sum(voters).over(
        election_window
    )
    return (
        electorates.filter(voters > 0)
        .join(facts.select(*CONTEST_KEY).distinct(), CONTEST_KEY, "left_semi")
        .groupBy(
            "election_year",
            F.substring_index("district_code", "-", 1).alias("prefecture_code"),
        )
        .agg(F.count("*").alias("seats"), F.sum(voters).alias("registered_voters"))
        .withColumn("voters_per_seat", voters / F.col("seats"))
        .withColumns(
            {
                "disparity": voters_per_seat
                / F.min(voters_per_seat).over(election_window),
                "fair_seats": voters * seats_per_voter,
            }
        )
    )

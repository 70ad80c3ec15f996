"""District-level standings, swings and winning streaks. Duplicate loads do not affect the results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null, percent
from tallyhouse.operators.candidacies import (
    get_candidacies_by_contest,
    get_seat_holders,
    get_candidacies_with_votes,
)
from tallyhouse.operators.groups import (
    SkewAwareGroups,
    Rank,
    GroupAggregates,
    repartition_unless_skewed,
)
from tallyhouse.schema import CANDIDATE_KEY
from tallyhouse.session import broadcast_if_small


def contest_standings(facts: DataFrame) -> DataFrame:
    """Return each candidate's rank, vote share and vote gap to the leader within their contest.

    Tied candidates share a rank. The reported vote share and the win flags are ignored.
    """
    candidacies, contest_groups = get_candidacies_by_contest(
        facts, "party_normalized", "votes"
    )
    aggregates = GroupAggregates(
        candidates=F.count("*"), top_votes=F.max("votes"), all_votes=F.sum("votes")
    )
    return contest_groups.annotate(
        candidacies, Rank("place", by="votes"), aggregates
    ).select(
        *CANDIDATE_KEY,
        "party_normalized",
        "votes",
        "candidates",
        "place",
        (F.col("top_votes") - F.col("votes")).alias("votes_behind"),
        percent("votes", "all_votes").alias("vote_share_pct"),
    )


def seat_flips(facts: DataFrame, earlier: int = 2021, later: int = 2024) -> DataFrame:
    """Classify each district seat as ``held`` or ``flipped`` between two elections, with both winners.

    The outcome is ``unknown`` if the district lacks a single winner with a known party in either election.
    """
    holders = get_seat_holders(_partition_by_district(facts, earlier, later))
    pivot_columns = [
        F.max(_value_in_year(year, column)).alias(f"{label}_{year}")
        for year in (earlier, later)
        for label, column in (("winner", "winner"), ("party", "holder"))
    ]
    same_party = F.col(f"party_{earlier}") == F.col(f"party_{later}")
    outcome = (
        F.when(same_party, "held").when(~same_party, "flipped").otherwise("unknown")
    )
    return (
        holders.groupBy("district_code")
        .agg(*pivot_columns)
        .withColumn("outcome", outcome)
    )


def district_swing(
    facts: DataFrame, earlier: int = 2021, later: int = 2024
) -> DataFrame:
    """Return each party's vote share swing per district it contested in both elections, and its mean swing."""
    years = (earlier, later)
    district_window = Window.partitionBy("district_code")
    swings = (
        get_candidacies_with_votes(_partition_by_district(facts, *years), *years)
        .groupBy("district_code", "party_normalized")
        .agg(
            *(
                F.sum(_value_in_year(year, "votes")).alias(f"votes_{year}")
                for year in years
            )
        )
        .select(
            "district_code",
            "party_normalized",
            *(
                percent(f"votes_{y}", F.sum(f"votes_{y}").over(district_window)).alias(
                    f"share_{y}"
                )
                for y in years
            ),
        )
        .withColumn("swing", F.col(f"share_{later}") - F.col(f"share_{earlier}"))
        .filter(all_not_null("party_normalized", "swing"))
    )
    party_groups = SkewAwareGroups(
        facts.filter(F.col("election_year") == later), ["party_normalized"]
    )
    return party_groups.annotate(
        swings, GroupAggregates(party_mean_swing=F.avg("swing"))
    )


def stronghold_streaks(facts: DataFrame) -> DataFrame:
    """Find streaks of two or more consecutive elections in which the same party won a district."""
    election_offsets = (
        facts.filter(all_not_null(*CANDIDATE_KEY))
        .agg(F.sort_array(F.collect_set("election_year"), asc=False).alias("years"))
        .select(F.posexplode("years").alias("elections_ago", "election_year"))
    )
    # Gaps and islands: within a streak, elections_ago falls as win_number rises, so their sum is constant.
    win_number = F.row_number().over(
        Window.partitionBy("district_code", "holder").orderBy("election_year")
    )
    return (
        get_seat_holders(repartition_unless_skewed(facts, ["district_code"]))
        .filter(all_not_null("holder"))
        .join(broadcast_if_small(election_offsets), "election_year")
        .withColumn("streak", F.col("elections_ago") + win_number)
        .groupBy("district_code", F.col("holder").alias("party_normalized"), "streak")
        .agg(
            F.min("election_year").alias("first_year"),
            F.max("election_year").alias("last_year"),
            F.count("*").alias("elections"),
            (F.min("elections_ago") == 0).alias("ongoing"),
        )
        .filter("elections >= 2")
        .select(
            "district_code",
            "first_year",
            "last_year",
            "party_normalized",
            "elections",
            "ongoing",
        )
    )


def _partition_by_district(facts: DataFrame, *years: int) -> DataFrame:
    return repartition_unless_skewed(
        facts.filter(F.col("election_year").isin(*years)), ["district_code"]
    )


def _value_in_year(year: int, column: str) -> Column:
    return F.when(F.col("election_year") == year, F.col(column))

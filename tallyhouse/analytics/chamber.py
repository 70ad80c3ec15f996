"""Chamber membership and composition, combining district and party-list winners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import is_true, percent
from tallyhouse.functions.text import without_white_space
from tallyhouse.operators.candidacies import get_candidacies
from tallyhouse.operators.enrichment import resolve_alias
from tallyhouse.schema import BLOCK_KEY, CONTEST_KEY, PARTY_KEY
from tallyhouse.session import checkpoint

ROUTES = ("district", "revived", "list_only")

_PERSON_KEY = [*BLOCK_KEY, "party_normalized", "plain_name"]


def get_elected_members(
    facts: DataFrame,
    pr_candidates: DataFrame,
    electorates: DataFrame,
    aliases: DataFrame,
) -> DataFrame:
    """Return one row per elected member and election, with the ``route`` by which they won their seat.

    List winners are matched to district candidates on block, party and name, ignoring whitespace.
    The route is ``district`` if they also won their district, ``revived`` if they lost it, and
    ``list_only`` if there is no match. Duplicate input rows do not affect the result.
    """

    def normalize_join_keys(df: DataFrame, party_column: str) -> DataFrame:
        resolved = resolve_alias(df, aliases, party_column, "party_normalized")
        return resolved.withColumn("plain_name", without_white_space("name"))

    # Checkpoint so AQE can split a skewed contest in the join, which it cannot do directly on an aggregate.
    candidacies = checkpoint(
        normalize_join_keys(
            get_candidacies(facts, "party_normalized", "win_smd"), "party_normalized"
        )
    )
    candidacies = candidacies.join(
        electorates.select(*CONTEST_KEY, "block"), CONTEST_KEY, "left"
    )
    district_results = candidacies.groupBy(*_PERSON_KEY).agg(
        F.bool_or(is_true("win_smd")).alias("won_district")
    )
    list_winners = (
        normalize_join_keys(
            pr_candidates.filter("win_pr AND election_year IS NOT NULL"), "party"
        )
        .groupBy(*_PERSON_KEY)
        .agg(F.min("name").alias("name"))
        .join(district_results, _PERSON_KEY, "left")
        .filter("won_district IS NOT TRUE")
        .withColumn("route", F.expr("IF(won_district IS NULL, 'list_only', 'revived')"))
    )
    district_winners = candidacies.filter("win_smd").withColumn(
        "route", F.lit("district")
    )
    members = district_winners.unionByName(list_winners, allowMissingColumns=True)
    return members.select(
        "election_year", "name", "party_normalized", "route", "district_code", "block"
    )


def chamber_composition(members: DataFrame) -> DataFrame:
    """Count each party's seats by route and flag majorities, given the output of :func:`get_elected_members`."""
    route_counts = [
        F.count_if(F.col("route") == route).alias(f"{route}_seats") for route in ROUTES
    ]
    seats = members.groupBy(*PARTY_KEY).agg(
        *route_counts, F.count("*").alias("total_seats")
    )
    chamber_sizes = seats.groupBy("election_year").agg(
        F.sum("total_seats").alias("chamber")
    )
    return seats.join(chamber_sizes, "election_year").select(
        *seats.columns,
        percent("total_seats", "chamber").alias("seat_share_pct"),
        F.expr("2 * total_seats > chamber AS majority"),
    )

"""Per-contest vote fractions of the largest parties, used as input to the district models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null, null_to_zero
from tallyhouse.schema import CONTEST_KEY


def get_largest_parties(candidacies: DataFrame, num_parties: int) -> list[str]:
    """Return the top ``num_parties`` parties by total votes, breaking ties by name."""
    totals = (
        candidacies.filter(all_not_null("party_normalized"))
        .groupBy("party_normalized")
        .agg(F.sum("votes").alias("votes"))
    )
    return [
        party
        for party, _ in totals.orderBy(F.desc("votes"), "party_normalized").take(
            num_parties
        )
    ]


def build_vote_profiles(candidacies: DataFrame, parties: Sequence[str]) -> DataFrame:
    """Return each contest's ``total_votes`` and a ``profile`` array with the vote fraction of each of ``parties``."""
    total = F.sum("votes")
    fractions = [
        null_to_zero(F.sum(F.when(F.col("party_normalized") == party, F.col("votes"))))
        / total
        for party in parties
    ]
    return candidacies.groupBy(*CONTEST_KEY).agg(
        total.alias("total_votes"),
        F.array(*fractions).cast("array<double>").alias("profile"),
    )

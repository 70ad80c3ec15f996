"""Party-list vote reports and comparisons with district votes. Duplicate loads do not affect the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null, is_true, percent
from tallyhouse.operators.candidacies import (
    get_candidacies,
    get_candidacies_by_contest,
    get_party_list_tallies,
    get_party_list_tallies_by_block,
)
from tallyhouse.operators.enrichment import resolve_alias, with_block
from tallyhouse.operators.groups import SkewAwareGroups, Rank, GroupAggregates
from tallyhouse.schema import BLOCK_KEY, CANDIDATE_KEY, PARTY_KEY
from tallyhouse.session import checkpoint


def pr_block_support(pr_parties: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each party's list vote share per block and the change since it last contested that block."""
    tallies, block_groups = get_party_list_tallies_by_block(pr_parties, aliases)
    history_window = Window.partitionBy("block", "party_normalized").orderBy(
        "election_year"
    )
    return (
        block_groups.annotate(tallies, GroupAggregates(block_votes=F.sum("votes")))
        .select(*tallies.columns, percent("votes", "block_votes").alias("support_pct"))
        .withColumns(
            {
                "previous_year": F.lag("election_year").over(history_window),
                "support_change": F.col("support_pct")
                - F.lag("support_pct").over(history_window),
            }
        )
    )


def smd_vs_pr_votes(
    facts: DataFrame, pr_parties: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Compare each party's district votes with its list votes in every election."""
    unresolved_totals = (
        get_candidacies(facts, "party_normalized", "votes")
        .filter(all_not_null("party_normalized"))
        .groupBy(*PARTY_KEY)
        .agg(F.sum("votes").alias("votes"))
    )
    district_totals = (
        resolve_alias(
            unresolved_totals, aliases, "party_normalized", "party_normalized"
        )
        .groupBy(*PARTY_KEY)
        .agg(F.sum("votes").alias("smd_votes"))
    )
    list_totals = (
        get_party_list_tallies(pr_parties, aliases)
        .groupBy(*PARTY_KEY)
        .agg(F.sum("votes").alias("pr_votes"))
    )
    election_window = Window.partitionBy("election_year")
    return (
        district_totals.join(list_totals, PARTY_KEY, "full")
        .fillna(0, ["smd_votes", "pr_votes"])
        .withColumns(
            {
                "vote_gap": F.col("pr_votes") - F.col("smd_votes"),
                "smd_share_pct": percent(
                    "smd_votes", F.sum("smd_votes").over(election_window)
                ),
                "pr_share_pct": percent(
                    "pr_votes", F.sum("pr_votes").over(election_window)
                ),
            }
        )
    )


def best_loser_ranking(facts: DataFrame, electorates: DataFrame) -> DataFrame:
    """Rank defeated dual candidates per party and block by their votes relative to the district leader's.

    Candidates who share a list position are awarded list seats in this order.
    """
    candidacies, contest_groups = get_candidacies_by_contest(
        facts, "party_normalized", "votes", "duplicate", "win_smd", "win_pr"
    )
    defeated = (
        contest_groups.annotate(candidacies, GroupAggregates(top_votes=F.max("votes")))
        .filter(
            F.col("duplicate") & ~is_true("win_smd") & all_not_null("party_normalized")
        )
        .filter("votes >= 0 AND top_votes > 0")
    )
    output_columns = [*CANDIDATE_KEY, "block", "party_normalized", "votes"]
    losers = checkpoint(
        with_block(defeated, electorates).select(
            *output_columns,
            percent("votes", "top_votes").alias("loser_ratio"),
            is_true("win_pr").alias("revived"),
        )
    )
    party_list_groups = SkewAwareGroups(losers, [*BLOCK_KEY, "party_normalized"])
    ranked = party_list_groups.annotate(losers, Rank("loser_rank", by="loser_ratio"))
    return ranked.select(*output_columns, "loser_ratio", "loser_rank", "revived")

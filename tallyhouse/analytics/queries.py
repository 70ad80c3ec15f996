"""Query entry points that run each report or summary against a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    contests,
    estimates,
    parties,
    party_lists,
    people,
    regions,
    reports,
    scenarios,
    summaries,
)
from tallyhouse.analytics.summaries import PARTY_SUMMARY, PREFECTURE_SUMMARY, Summary
from tallyhouse.operators import meetings
from tallyhouse.plans.workspace import Workspace
from tallyhouse.sources import snapshot


def _publish(spark: SparkSession, data_dir: str, summary: Summary) -> str:
    """Publish a summary of the snapshot's fact table to a new namespace and return the namespace."""
    workspace = Workspace(spark, data_dir)
    workspace.attach_facts()
    summary.publish(spark, workspace.namespace)
    return workspace.namespace


def party_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidates, seats, votes and win rate per party and election."""
    return reports.party_performance(snapshot.read_facts(spark, data_dir))


def prefecture_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each winning party's seat and vote share per prefecture and election."""
    return reports.prefecture_shares(snapshot.read_facts(spark, data_dir))


def election_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's change in candidates, seats and votes from 2021 to 2024."""
    return reports.election_comparison(snapshot.read_facts(spark, data_dir))


def closest_contests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 closest contests, latest election first."""
    return reports.closest_contests(snapshot.read_facts(spark, data_dir))


def party_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the view of seats, votes and candidate profile per party and election."""
    return PARTY_SUMMARY.published(spark, _publish(spark, data_dir, PARTY_SUMMARY))


def prefecture_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the view of each party's results per prefecture and election."""
    return PREFECTURE_SUMMARY.published(
        spark, _publish(spark, data_dir, PREFECTURE_SUMMARY)
    )


def party_ranking(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Rank parties by seats won in the given election."""
    return summaries.party_ranking(
        spark, _publish(spark, data_dir, PARTY_SUMMARY), year
    )


def prefecture_drilldown(
    spark: SparkSession, data_dir: str, year: int = 2024, prefecture: str = "東京都"
) -> DataFrame:
    """Return party results for the given prefecture and election."""
    namespace = _publish(spark, data_dir, PREFECTURE_SUMMARY)
    prefecture_codes = snapshot.table(spark, data_dir, "prefecture_codes")
    return summaries.prefecture_drilldown(
        spark, namespace, prefecture_codes, year, prefecture
    )


def winners_by_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count district winners and sum their votes per party and election."""
    return parties.winners_by_party(snapshot.read_facts(spark, data_dir))


def winner_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age distribution of each election's winners."""
    return parties.winner_ages(snapshot.read_facts(spark, data_dir))


def win_rate_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rates for newcomers, incumbents and former members."""
    return parties.win_rate_by_status(snapshot.read_facts(spark, data_dir))


def seat_route_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each party's district winners and its district losers elected through the list."""
    return parties.seat_route_split(snapshot.read_facts(spark, data_dir))


def leading_party_by_prefecture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading party per prefecture and election."""
    tables = snapshot.tables(spark, data_dir, "districts", "prefecture_codes")
    return parties.leading_party_by_prefecture(*tables)


def party_vote_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's votes and national vote share across elections."""
    return parties.party_vote_trend(snapshot.read_facts(spark, data_dir))


def endorsement_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute candidate counts, votes and win rates per endorser, endorsed party and election."""
    tables = snapshot.tables(spark, data_dir, "districts", "party_aliases")
    return parties.endorsement_results(*tables)


def contest_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's rank, vote share and vote gap to the leader."""
    return contests.contest_standings(snapshot.read_facts(spark, data_dir))


def seat_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify district seats as held or flipped from 2021 to 2024."""
    return contests.seat_flips(snapshot.read_facts(spark, data_dir))


def district_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's swing per district from 2021 to 2024."""
    return contests.district_swing(snapshot.read_facts(spark, data_dir))


def stronghold_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find districts won by the same party in consecutive elections."""
    return contests.stronghold_streaks(snapshot.read_facts(spark, data_dir))


def party_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return head-to-head results for each pair of parties that ran in the same contest."""
    return meetings.party_meetings(snapshot.read_facts(spark, data_dir))


def district_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnout per district and election."""
    tables = snapshot.tables(spark, data_dir, "districts", "electorates")
    return regions.district_turnout(*tables)


def urban_rural_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return party support in urban, mixed and rural districts."""
    tables = snapshot.tables(spark, data_dir, "districts", "electorates")
    return regions.urban_rural_support(*tables)


def seat_vote_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each party's seat share with its vote share, nationally and per prefecture."""
    return regions.seat_vote_gap(snapshot.read_facts(spark, data_dir))


def representation_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each election's fragmentation and disproportionality, nationally and per prefecture."""
    return regions.representation_indices(snapshot.read_facts(spark, data_dir))


def vote_weight_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each prefecture's registered voters per seat with the best-represented prefecture's."""
    return regions.vote_weight_disparity(
        *snapshot.tables(spark, data_dir, "districts", "electorates")
    )


def uniform_swing_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each party's 2024 district seats under uniform swings of up to five points."""
    return scenarios.uniform_swing_projection(snapshot.read_facts(spark, data_dir))


def split_vote_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seats that pairs of parties lost to vote splitting."""
    return scenarios.split_vote_losses(snapshot.read_facts(spark, data_dir))


def pr_block_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's list vote share per block and its change between elections."""
    tables = snapshot.tables(spark, data_dir, "pr_parties", "party_aliases")
    return party_lists.pr_block_support(*tables)


def smd_vs_pr_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each party's district votes with its list votes."""
    tables = snapshot.tables(
        spark, data_dir, "districts", "pr_parties", "party_aliases"
    )
    return party_lists.smd_vs_pr_votes(*tables)


def best_loser_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank defeated dual candidates per party and block, narrowest defeat first."""
    tables = snapshot.tables(spark, data_dir, "districts", "electorates")
    return party_lists.best_loser_ranking(*tables)


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate candidate vote quantiles per party and election."""
    return estimates.approx_vote_quantiles(snapshot.read_facts(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct candidates and districts per party."""
    return estimates.approx_distinct_counts(snapshot.read_facts(spark, data_dir))


def link_candidate_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each candidacy to a person using entity resolution."""
    return people.link_candidate_identities(snapshot.read_facts(spark, data_dir))


def candidate_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each person's candidacies, wins, party changes and comebacks."""
    return people.candidate_careers(snapshot.read_facts(spark, data_dir))

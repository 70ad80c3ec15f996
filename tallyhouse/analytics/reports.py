"""The four standard reports. They do not deduplicate the fact table, so duplicate rows are counted."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.summaries import PARTY_SUMMARY
from tallyhouse.functions.columns import alias_sql
from tallyhouse.functions.rounding import rounded_mean, rounded_percent, rounded_ratio
from tallyhouse.schema import CONTEST_KEY, PARTY_KEY, move_year_last
from tallyhouse.session import checkpoint

_PREFECTURE_KEY = ["election_year", "prefecture", "prefecture_code"]

# A function that returns the party summary totals, grouped by the given columns.
_TotalsBy = Callable[..., DataFrame]


def build_standard_reports(
    facts: DataFrame, earlier: int = 2021, later: int = 2024
) -> dict[str, DataFrame]:
    """Return all four reports by name. Party totals are rolled up from one small, checkpointed aggregate."""
    base_totals = checkpoint(
        _make_totals_by(facts)(*_PREFECTURE_KEY, "party_normalized")
    )

    def totals_by(*group_cols: str) -> DataFrame:
        return base_totals.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in PARTY_SUMMARY.totals)
        )

    return {
        "party_performance": _party_performance(totals_by),
        "prefecture_shares": _prefecture_shares(totals_by, facts),
        "election_comparison": _election_comparison(totals_by, earlier, later),
        "closest_contests": closest_contests(facts),
    }


def _make_totals_by(facts: DataFrame) -> _TotalsBy:
    return lambda *group_cols: replace(PARTY_SUMMARY, key=group_cols).totals_of(facts)


def party_performance(facts: DataFrame) -> DataFrame:
    """Aggregate candidates, seats, votes and win rate by party and election.

    ``total_winners`` is the sum of district and list wins, so unlike in the party summary a row
    with both flags counts twice.
    """
    return _party_performance(_make_totals_by(facts))


def _party_performance(totals_by: _TotalsBy) -> DataFrame:
    measures = {
        "total_candidates": "candidates",
        "smd_winners": "district_wins",
        "pr_winners": "list_wins",
        "total_winners": "district_wins + list_wins",
        "total_votes": "votes_sum",
        "avg_vote_share": rounded_mean("vshare"),
        "avg_age": rounded_mean("age", 1),
        "smd_win_rate": rounded_percent("district_wins", "candidates"),
        "votes_per_candidate": rounded_ratio("votes_sum", "candidates", 0),
    }
    return (
        totals_by(*PARTY_KEY)
        .selectExpr(*PARTY_KEY, *alias_sql(measures))
        .orderBy(F.desc("election_year"), F.desc("total_votes"), "party_normalized")
    )


def prefecture_shares(facts: DataFrame) -> DataFrame:
    """Compute each winning party's seat and vote share by prefecture and election.

    Totals are grouped by prefecture name but joined on its code, so a prefecture with two spellings
    in one election fans out the join and shows each party against both totals.
    """
    return _prefecture_shares(_make_totals_by(facts), facts)


def _prefecture_shares(totals_by: _TotalsBy, facts: DataFrame) -> DataFrame:
    key = [*_PREFECTURE_KEY, "party_normalized"]
    party_totals = totals_by(*key).selectExpr(
        *key, "candidates", "district_wins AS winners", "votes_sum AS total_votes"
    )
    prefecture_totals = facts.groupBy(*_PREFECTURE_KEY).agg(
        F.count_distinct("district_code").alias("total_districts"),
        F.sum("votes").alias("area_votes"),
    )
    share_exprs = {
        "seat_share_pct": rounded_percent("winners", "total_districts"),
        "vote_share_pct": rounded_percent("total_votes", "area_votes"),
    }
    return (
        party_totals.filter("winners > 0")
        .join(
            prefecture_totals.drop("prefecture"), ["election_year", "prefecture_code"]
        )
        .selectExpr(*party_totals.columns, "total_districts", *alias_sql(share_exprs))
        .orderBy(
            F.desc("election_year"),
            "prefecture_code",
            F.desc("winners"),
            "party_normalized",
        )
    )


def election_comparison(
    facts: DataFrame, earlier: int = 2021, later: int = 2024
) -> DataFrame:
    """Compare each party's candidates, district seats and votes between two elections.

    Null parties do not represent a single party, so they are listed per election and never joined.
    """
    return _election_comparison(_make_totals_by(facts), earlier, later)


def _election_comparison(totals_by: _TotalsBy, earlier: int, later: int) -> DataFrame:
    def get_year_totals(year: int) -> DataFrame:
        measures = {
            f"candidates_{year}": "candidates",
            f"winners_{year}": "district_wins",
            f"votes_{year}": "votes_sum",
        }
        party_totals = totals_by(*PARTY_KEY).filter(F.col("election_year") == year)
        return party_totals.selectExpr("party_normalized", *alias_sql(measures))

    change_exprs = {
        "seat_change": f"winners_{later} - winners_{earlier}",
        "vote_change": f"votes_{later} - votes_{earlier}",
    }
    pct_change_exprs = {
        "seat_change_pct": rounded_percent("seat_change", f"winners_{earlier}"),
        "vote_change_pct": rounded_percent("vote_change", f"votes_{earlier}"),
    }
    return (
        get_year_totals(earlier)
        .join(get_year_totals(later), "party_normalized", "full")
        .fillna(0)
        .selectExpr("*", *alias_sql(change_exprs))
        .selectExpr("*", *alias_sql(pct_change_exprs))
        .orderBy(F.desc(f"winners_{later}"), "party_normalized")
    )


def closest_contests(
    facts: DataFrame, limit: int = 50, year: int | None = None
) -> DataFrame:
    """Return the contests with the smallest margin between first and second place, latest election first.

    Candidates are ranked by votes, not by the winner flag. A contest is excluded unless its top two
    rows are different candidates with the same prefecture and district labels, so a duplicated
    first-place row excludes it.
    """
    if year is not None:
        facts = facts.filter(F.col("election_year") == year)
    label_cols = ["prefecture", "district"]
    rank_window = Window.partitionBy(*move_year_last(CONTEST_KEY)).orderBy(
        F.desc("votes"), "name", "party_normalized", *label_cols
    )
    # Spark also applies this rank limit before the shuffle, so no task receives all rows of a large contest.
    top_two = facts.withColumn("place", F.row_number().over(rank_window)).filter(
        "place <= 2"
    )
    runner_up = F.lead(F.struct(*label_cols, "name", "party_normalized", "votes")).over(
        rank_window
    )
    output_exprs = {
        "first_place_name": "name",
        "first_place_party": "party_normalized",
        "first_place_votes": "votes",
        "second_place_name": "runner_up.name",
        "second_place_party": "runner_up.party_normalized",
        "second_place_votes": "runner_up.votes",
        "vote_margin": "votes - runner_up.votes",
        "margin_pct": rounded_percent(
            "votes - runner_up.votes", "votes + runner_up.votes"
        ),
    }
    return (
        top_two.withColumn("runner_up", runner_up)
        .filter("name != runner_up.name AND runner_up.votes IS NOT NULL")
        .filter(
            "prefecture <=> runner_up.prefecture AND district <=> runner_up.district"
        )
        .selectExpr(
            "election_year", *label_cols, "district_code", *alias_sql(output_exprs)
        )
        .orderBy(F.desc("election_year"), "vote_margin", "district_code")
        .limit(limit)
    )

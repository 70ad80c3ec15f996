"""Party and candidate performance reports. As in the standard reports, input rows are not deduplicated.

All window functions here run on data pre-aggregated to one row per party.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import (
    all_not_null,
    is_elected,
    is_true,
    null_to_zero,
    percent,
)
from tallyhouse.functions.text import strip
from tallyhouse.operators.enrichment import resolve_alias
from tallyhouse.schema import PARTY_KEY

_ENDORSER_SEPARATOR = "・"


def winners_by_party(facts: DataFrame) -> DataFrame:
    """Count district winners and sum their votes per party and election."""
    return (
        facts.filter("win_smd")
        .groupBy(*PARTY_KEY)
        .agg(F.count("*").alias("winners"), F.sum("votes").alias("total_votes"))
        .orderBy(F.desc("election_year"), F.desc("winners"), "party_normalized")
    )


def winner_ages(facts: DataFrame) -> DataFrame:
    """Group each election's winners into ten-year age bands, with the mean age per band and per election."""
    age_band = F.try_subtract("age", F.pmod("age", F.lit(10)))
    age_sum = F.sum(F.col("age").cast("decimal(19, 0)")).cast("double")
    band_totals = (
        facts.filter(is_elected())
        .groupBy("election_year", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("winners"),
            age_sum.alias("age_sum"),
            F.count("age").alias("ages"),
        )
    )
    election_window = Window.partitionBy("election_year")
    return band_totals.select(
        "election_year",
        "age_band",
        "winners",
        percent("winners", F.sum("winners").over(election_window)).alias("share_pct"),
        F.try_divide("age_sum", "ages").alias("band_mean_age"),
        F.try_divide(
            F.sum("age_sum").over(election_window), F.sum("ages").over(election_window)
        ).alias("year_mean_age"),
    )


def win_rate_by_status(facts: DataFrame) -> DataFrame:
    """Compute district and overall win rates for newcomers, incumbents and former members."""
    return (
        facts.groupBy("election_year", "status")
        .agg(
            F.count("*").alias("candidates"),
            F.count_if("win_smd").alias("smd_winners"),
            F.count_if(is_elected()).alias("total_winners"),
        )
        .withColumns(
            {
                "smd_win_rate": percent("smd_winners", "candidates"),
                "overall_win_rate": percent("total_winners", "candidates"),
            }
        )
    )


def seat_route_split(facts: DataFrame) -> DataFrame:
    """Count each party's district winners and its district losers elected through the list (``revived``).

    ``rescue_pct`` is the percentage of the party's defeated dual candidates who won a list seat.
    """
    lost_district = ~is_true("win_smd")
    is_dual_loser = lost_district & F.col("duplicate")
    district_wins = F.count_if("win_smd")
    revivals = F.count_if(lost_district & F.col("win_pr"))
    return (
        facts.groupBy(*PARTY_KEY)
        .agg(
            district_wins.alias("smd_winners"),
            revivals.alias("revived"),
            percent(revivals, district_wins + revivals).alias("revived_pct"),
            F.count_if(is_dual_loser).alias("dual_losers"),
            percent(
                F.count_if(is_dual_loser & F.col("win_pr")), F.count_if(is_dual_loser)
            ).alias("rescue_pct"),
        )
        .filter("smd_winners + revived > 0")
    )


def leading_party_by_prefecture(facts: DataFrame, prefectures: DataFrame) -> DataFrame:
    """Return the party with the most district seats per prefecture and election, breaking ties by votes."""
    area_key = ["election_year", "prefecture_code"]
    rank_window = Window.partitionBy(*area_key).orderBy(
        F.desc("winners"), F.desc("total_votes"), "party_normalized"
    )
    return (
        facts.filter(all_not_null(*area_key, "party_normalized"))
        .groupBy(*area_key, "party_normalized")
        .agg(
            F.count_if("win_smd").alias("winners"),
            null_to_zero(F.sum("votes")).alias("total_votes"),
        )
        .withColumns(
            {
                "place": F.row_number().over(rank_window),
                "seat_lead": F.col("winners") - F.lead("winners").over(rank_window),
            }
        )
        .filter("place = 1")
        .join(prefectures, "prefecture_code", "left")
        .select(
            *area_key,
            "prefecture_name",
            "party_normalized",
            "winners",
            "total_votes",
            "seat_lead",
        )
    )


def party_vote_trend(facts: DataFrame) -> DataFrame:
    """Compare each party's district votes and national vote share with the previous election it contested."""
    history_window = Window.partitionBy("party_normalized").orderBy("election_year")
    national_votes = F.sum("total_votes").over(Window.partitionBy("election_year"))

    def diff_from_previous(column: str) -> Column:
        return F.col(column) - F.lag(column).over(history_window)

    return (
        facts.filter(all_not_null("election_year"))
        .groupBy(*PARTY_KEY)
        .agg(F.sum("votes").alias("total_votes"))
        .withColumn("vote_share_pct", percent("total_votes", national_votes))
        .withColumns(
            {
                "previous_year": F.lag("election_year").over(history_window),
                "vote_change": diff_from_previous("total_votes"),
                "share_change": diff_from_previous("vote_share_pct"),
            }
        )
    )


def endorsement_results(facts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compute candidate counts, votes and win rates per endorser, endorsed party and election.

    Rows are pre-aggregated by endorser list, so each distinct list is split only once.
    Endorsers are deduplicated within each list after alias resolution.
    """
    metric_columns = ["candidates", "winners", "total_votes"]
    endorsements = (
        facts.filter(all_not_null("recommended"))
        .groupBy(*PARTY_KEY, "recommended")
        .agg(
            F.count("*").alias("candidates"),
            F.count_if("win_smd").alias("winners"),
            F.sum("votes").alias("total_votes"),
        )
        .withColumn("list_digest", F.sha2("recommended", 256))
        .withColumn("written", F.explode(F.split("recommended", _ENDORSER_SEPARATOR)))
        .withColumn("written", strip("written"))
        .filter("written != ''")
    )
    return (
        resolve_alias(endorsements, aliases, "written", "endorser")
        .select(*PARTY_KEY, "list_digest", "endorser", *metric_columns)
        .distinct()
        .groupBy("election_year", "endorser", "party_normalized")
        .agg(
            F.sum("candidates").alias("candidates"),
            F.sum("winners").alias("winners"),
            percent(F.sum("winners"), F.sum("candidates")).alias("win_rate"),
            F.sum("total_votes").alias("total_votes"),
        )
    )

"""Seat apportionment using the D'Hondt method."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.groups import SkewAwareGroups, RowNumber, GroupAggregates


def with_dhondt_seats(
    tallies: DataFrame, areas: SkewAwareGroups, party_col: str, seats_col: str
) -> DataFrame:
    """Add the D'Hondt allocation as ``due_seats`` to a DataFrame with one row per area and party.

    ``seats_col`` holds the area's number of seats. The largest quotients ``votes / 1``,
    ``votes / 2``, ... win one seat each. Ties are broken by votes descending, then by party name
    ascending.

    With ``P`` parties sharing ``S`` seats, a party with vote share ``f`` wins at least
    ``floor(f * S)`` seats and at most ``floor(f * (S + P))``. Only the quotients between those
    bounds are ranked: at most two per party on average, regardless of the number of seats.
    """
    positive_votes = F.when(F.col("votes") > 0, F.col("votes"))
    seat_bound_sql = (
        "IF(votes > 0, CAST(votes AS DECIMAL(19, 0)) * ({}) DIV area_votes, 0)".format
    )
    bounds_df = areas.annotate(
        tallies,
        GroupAggregates(
            area_votes=F.sum(positive_votes), parties=F.count(positive_votes)
        ),
    ).withColumns(
        {
            "sure": F.expr(seat_bound_sql(seats_col)),
            "most": F.expr(seat_bound_sql(f"{seats_col} + parties")),
        }
    )
    quotients_df = (
        areas.annotate(bounds_df, GroupAggregates(sure_seats=F.sum("sure")))
        .withColumn(
            "divisor",
            F.explode_outer(F.expr("IF(most > sure, sequence(sure + 1, most), NULL)")),
        )
        .withColumn(
            "quotient", F.col("votes").cast("decimal(38, 19)") / F.col("divisor")
        )
    )
    wins_seat = F.isnotnull("divisor") & (
        F.col("turn") <= F.col(seats_col) - F.col("sure_seats")
    )
    return (
        areas.annotate(
            quotients_df,
            RowNumber("turn", [F.desc("quotient"), F.desc("votes"), party_col]),
        )
        .groupBy(*tallies.columns)
        .agg((F.max("sure") + F.count_if(wins_seat)).alias("due_seats"))
    )

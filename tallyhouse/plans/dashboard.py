"""Dashboard data built from the published views and saved reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import parties, summaries
from tallyhouse.sources.results import ResultFolder
from tallyhouse.sources.tables import read_table


def build_dashboard_panels(
    spark: SparkSession,
    namespace: str,
    results_folder: str,
    prefectures: DataFrame,
    year: int = 2024,
    prefecture: str = "東京都",
) -> DataFrame:
    """Union the five dashboard panels into a common schema. Works in any session with storage access.

    ``ranking``, ``drilldown`` and ``map`` reflect each load immediately; ``trend`` and ``contests``
    show the latest export to ``results_folder``. ``year`` filters only ``ranking`` and ``drilldown``,
    and ``prefecture`` only ``drilldown``.
    """

    def build_panel(
        name: str,
        df: DataFrame,
        place_expr: str,
        seats_expr: str,
        party_expr: str = "party_normalized",
        votes_expr: str = "total_votes",
    ) -> DataFrame:
        return df.selectExpr(
            f"'{name}' AS panel",
            "election_year",
            f"string({place_expr}) AS place",
            f"{party_expr} AS party_normalized",
            f"bigint({seats_expr}) AS seats",
            f"{votes_expr} AS votes",
        )

    report_store = ResultFolder(spark, results_folder)
    drilldown = summaries.prefecture_drilldown(
        spark, namespace, prefectures, year, prefecture
    )
    leading_parties = parties.leading_party_by_prefecture(
        read_table(spark, namespace), prefectures
    )
    panels = [
        build_panel(
            "ranking",
            summaries.party_ranking(spark, namespace, year),
            "NULL",
            "total_winners",
        ),
        build_panel(
            "trend", report_store.read("party_performance"), "NULL", "total_winners"
        ),
        build_panel("drilldown", drilldown, "prefecture", "winners"),
        build_panel("map", leading_parties, "prefecture_code", "winners"),
        build_panel(
            "contests",
            report_store.read("closest_contests"),
            "district_code",
            "NULL",
            "first_place_party",
            "vote_margin",
        ),
    ]
    return reduce(DataFrame.union, panels)

"""Party and prefecture summaries used by the dashboards. Duplicate rows are counted.

Measures are defined as SQL strings because catalog views require SQL. The DataFrame functions
and the materialized summary use the same expressions, which keeps all three consistent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_sql
from tallyhouse.functions.places import full_prefecture_name
from tallyhouse.functions.rounding import mean_sums, rounded_mean, rounded_percent
from tallyhouse.functions.text import strip
from tallyhouse.schema import PARTY_KEY
from tallyhouse.sources import catalog
from tallyhouse.sources.tables import read_table


@dataclass(frozen=True)
class Summary:
    """A grouped summary in two steps: aggregated ``totals``, and ``measures`` derived from them."""

    name: str
    key: Sequence[str]
    totals: Mapping[str, str]
    measures: Mapping[str, str]

    def totals_of(self, facts: DataFrame) -> DataFrame:
        """Compute the unrounded totals for each group."""
        return facts.groupBy(*self.key).agg(*map(F.expr, alias_sql(self.totals)))

    def of(self, facts: DataFrame) -> DataFrame:
        """Aggregate ``facts`` and derive the summary measures."""
        return self.totals_of(facts).selectExpr(*self.key, *alias_sql(self.measures))

    def publish(
        self, spark: SparkSession, namespace: str, fact_table: str = "districts"
    ) -> str:
        """Create or replace the summary view and return its name. The view reflects later loads."""
        key_sql = ", ".join(self.key)
        table_name = catalog.qualify_name(namespace, fact_table)
        totals_sql = f"SELECT {key_sql}, {', '.join(alias_sql(self.totals))} FROM {table_name} GROUP BY {key_sql}"
        view_name = catalog.qualify_name(namespace, self.name)
        catalog.publish_view(
            spark,
            view_name,
            f"SELECT {key_sql}, {', '.join(alias_sql(self.measures))} FROM ({totals_sql})",
        )
        return view_name

    def published(self, spark: SparkSession, namespace: str) -> DataFrame:
        """Read the published view. If it is not in the catalog, register the fact table and the view first."""
        view_name = catalog.qualify_name(namespace, self.name)
        if not spark.catalog.tableExists(view_name):
            read_table(spark, namespace)
            self.publish(spark, namespace)
        return spark.table(view_name)


PARTY_SUMMARY = Summary(
    name="party_summary",
    key=PARTY_KEY,
    # Every total is a count or a sum, so totals are additive across loads.
    totals={
        "candidates": "count(*)",
        "district_wins": "count_if(win_smd)",
        "list_wins": "count_if(win_pr)",
        "elected": "count_if(win_smd OR win_pr)",
        "dual_candidates": "count_if(duplicate)",
        "votes_sum": "sum(votes)",
        **mean_sums("age"),
        **mean_sums("previous"),
        **mean_sums("vshare"),
    },
    measures={
        "total_candidates": "candidates",
        "smd_winners": "district_wins",
        "pr_winners": "list_wins",
        "total_winners": "elected",
        "total_votes": "votes_sum",
        "avg_vote_share": rounded_mean("vshare"),
        "avg_candidate_age": rounded_mean("age", 1),
        "avg_previous_wins": rounded_mean("previous", 1),
        "duplicate_rate": rounded_percent("dual_candidates", "candidates"),
        "smd_win_rate": rounded_percent("district_wins", "candidates"),
    },
)

PREFECTURE_SUMMARY = Summary(
    name="prefecture_summary",
    key=["election_year", "prefecture", "prefecture_code", "party_normalized"],
    totals={
        "candidates": "count(*)",
        "district_wins": "count_if(win_smd)",
        "votes_sum": "sum(votes)",
        "districts": "count(DISTINCT district_code)",
        **mean_sums("vshare"),
    },
    measures={
        "candidates": "candidates",
        "winners": "district_wins",
        "total_votes": "votes_sum",
        "avg_vote_share": rounded_mean("vshare"),
        "districts_contested": "districts",
    },
)


def party_ranking(spark: SparkSession, namespace: str, year: int = 2024) -> DataFrame:
    """Return the published party summary for one election, sorted by seats descending."""
    parties = PARTY_SUMMARY.published(spark, namespace).filter(
        F.col("election_year") == year
    )
    return parties.orderBy(F.desc("total_winners"), "party_normalized")


def prefecture_drilldown(
    spark: SparkSession,
    namespace: str,
    prefectures: DataFrame,
    year: int = 2024,
    prefecture: str = "東京都",
) -> DataFrame:
    """Return party results for one prefecture and election from the published prefecture view.

    The prefecture name may have surrounding whitespace or omit its suffix. Its code is looked up
    first so the filter is pushed down through the view to the scan. An unknown prefecture returns no rows.
    """
    lookup_row = prefectures.filter(
        F.col("prefecture_name") == full_prefecture_name(strip(F.lit(prefecture)))
    ).first()
    code = F.lit(lookup_row and lookup_row["prefecture_code"])
    return (
        PREFECTURE_SUMMARY.published(spark, namespace)
        .filter((F.col("election_year") == year) & (F.col("prefecture_code") == code))
        .orderBy(F.desc("winners"), "party_normalized", "prefecture")
    )

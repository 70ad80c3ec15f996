"""Third stage: publish the summary views, save the reports and write derived tables."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics import chamber, reports
from tallyhouse.analytics.summaries import PARTY_SUMMARY, PREFECTURE_SUMMARY
from tallyhouse.functions.columns import alias_sql
from tallyhouse.operators.merging import build_revision_history
from tallyhouse.schema import FACTS_SCHEMA
from tallyhouse.session import create_small_df
from tallyhouse.sources import catalog
from tallyhouse.sources.results import ResultFolder
from tallyhouse.sources.tables import LoadId, StoredTable, read_table

log = logging.getLogger(__name__)


def publish_views(spark: SparkSession, namespace: str) -> dict[str, str]:
    """Create or replace both summary views over ``<namespace>.districts`` and return their qualified names."""
    return {
        view.name: view.publish(spark, namespace)
        for view in (PARTY_SUMMARY, PREFECTURE_SUMMARY)
    }


def export_reports(
    spark: SparkSession,
    namespace: str,
    results_folder: str,
    file_format: str = "csv",
    earlier_year: int = 2021,
    later_year: int = 2024,
) -> DataFrame:
    """Publish both summary views over ``<namespace>.districts`` and save the four reports.

    The export fails fast, and replaces the previous reports only after all four are saved.
    Reads back all six outputs and returns the row count, column count and vote total of each.
    """
    facts = read_table(spark, namespace)
    views = publish_views(spark, namespace)
    report_dfs = reports.build_standard_reports(facts, earlier_year, later_year)
    report_store = ResultFolder(spark, results_folder)
    log.info("saved the reports in %s", report_store.save(report_dfs, file_format))

    vote_columns = {
        "election_comparison": f"votes_{later_year}",
        "closest_contests": "first_place_votes",
    }

    def compute_stats(name: str, kind: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(name).alias("output_name"),
            F.lit(kind).alias("kind"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).cast("bigint").alias("column_count"),
            F.sum(vote_columns.get(name, "total_votes")).alias("vote_total"),
        )

    output_stats = [
        compute_stats(name, "view", spark.table(view)) for name, view in views.items()
    ]
    output_stats += [
        compute_stats(name, "report", report_store.read(name)) for name in report_dfs
    ]
    return reduce(DataFrame.unionByName, output_stats)


def store_revision_history(records: DataFrame, table_name: str) -> DataFrame:
    """Write and return the revision history of each candidate's result in conformed ``records``."""
    return _write_and_read_back(build_revision_history(records), table_name)


def store_chamber(
    table_name: str,
    facts: DataFrame,
    pr_candidates: DataFrame,
    electorates: DataFrame,
    aliases: DataFrame,
) -> DataFrame:
    """Write the elected members table and return each party's total seats in the chamber."""
    members = chamber.get_elected_members(facts, pr_candidates, electorates, aliases)
    return chamber.chamber_composition(_write_and_read_back(members, table_name))


def _write_and_read_back(df: DataFrame, table_name: str) -> DataFrame:
    table = StoredTable(df.sparkSession, table_name, df.schema.toNullable())
    table.replace(df)
    return table.read()


class StoredPartySummary:
    """``<namespace>.stored_party_summary``, which absorbs each load without rereading the facts.

    The table keeps the unrounded totals beside the published measures, so its means and rates are
    always those of all underlying rows.
    """

    def __init__(self, spark: SparkSession, namespace: str) -> None:
        table_name = catalog.qualify_name(namespace, "stored_party_summary")
        empty_summary = _with_measures(
            PARTY_SUMMARY.totals_of(create_small_df(spark, [], FACTS_SCHEMA))
        )
        self._table = StoredTable(spark, table_name, empty_summary.schema.toNullable())

    def read(self) -> DataFrame:
        return self._table.read().select(*PARTY_SUMMARY.key, *PARTY_SUMMARY.measures)

    def rebuild(self, facts: DataFrame) -> None:
        """Recompute and overwrite the summary from the full fact table."""
        self._table.replace(_with_measures(PARTY_SUMMARY.totals_of(facts)))

    def add_load(self, new_facts: DataFrame, load_name: str) -> None:
        """Merge newly appended rows into the summary. Does nothing if ``load_name`` was already applied."""
        new_totals = PARTY_SUMMARY.totals_of(new_facts)
        merged_totals = (
            new_totals.unionByName(self._table.read().select(*new_totals.columns))
            .groupBy(*PARTY_SUMMARY.key)
            .agg(*(F.sum(name).alias(name) for name in PARTY_SUMMARY.totals))
        )
        self._table.replace(_with_measures(merged_totals), LoadId(load_name))


def _with_measures(totals: DataFrame) -> DataFrame:
    return totals.selectExpr("*", *alias_sql(PARTY_SUMMARY.measures))

"""Queries that run the batch jobs on a snapshot. Each uses a fresh workspace and returns its stored output."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.queries import conform_candidates
from tallyhouse.plans import (
    dashboard,
    landing,
    loading,
    publishing,
    register,
    stages,
    upkeep,
)
from tallyhouse.plans.ledger import FileLedger
from tallyhouse.plans.workspace import Workspace
from tallyhouse.schema import DISTRICTS, PR_CANDIDATES, PR_PARTIES, Dataset
from tallyhouse.sources import raw_zone, snapshot
from tallyhouse.sources.results import ResultFolder
from tallyhouse.sources.tables import StoredTable

log = logging.getLogger(__name__)


def _load(
    workspace: Workspace, dataset: Dataset, write_method: str = "batch"
) -> StoredTable:
    report = loading.load(
        workspace.spark,
        workspace.restore_raw_zone(dataset),
        workspace.name(dataset.name),
        write_method,
        dataset,
        workspace.lookups,
        workspace.stream,
    )
    return report.table


def land_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every source file in a raw zone and return the status of each."""
    workspace = Workspace(spark, data_dir)
    landing_results = landing.land_sources(
        spark, workspace.restore_sources(), workspace.raw_folder
    )
    return landing.build_landing_report(spark, landing_results).drop("path")


def scan_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed district files as string columns, with each row's file name and landing time."""
    pattern = Workspace(spark, data_dir).restore_raw_zone()
    return raw_zone.with_archive_names(raw_zone.scan(spark, pattern))


def load_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed district files into a new fact table in one batch."""
    return _load(Workspace(spark, data_dir), DISTRICTS).read()


def load_districts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed district files into a new fact table as a restartable stream."""
    return _load(Workspace(spark, data_dir), DISTRICTS, "stream").read()


def load_pr_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed party-list results into a new table."""
    return _load(Workspace(spark, data_dir), PR_PARTIES).read()


def load_pr_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed party-list entries into a new table."""
    return _load(Workspace(spark, data_dir), PR_CANDIDATES).read()


def load_aligned_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the district source files with columns aligned by name, then load them."""
    workspace = Workspace(spark, data_dir)
    manifest = [
        source
        for source in workspace.restore_sources()
        if source.data_type == DISTRICTS.name
    ]
    landing.land_sources(spark, manifest, workspace.raw_folder, align_columns=True)
    pattern = raw_zone.file_pattern(workspace.raw_folder)
    return loading.load(
        spark, pattern, workspace.name(DISTRICTS.name), lookups=workspace.lookups
    ).table.read()


def replay_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed district files, repair and replay the rejected lines, and return the recovered rows."""
    workspace = Workspace(spark, data_dir)
    return upkeep.replay_rejected_lines(_load(workspace, DISTRICTS), workspace.lookups)


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both summary views, save the four reports and return statistics for each output."""
    workspace = Workspace(spark, data_dir)
    workspace.attach_facts()
    return publishing.export_reports(
        spark, workspace.namespace, workspace.results_folder
    )


def refresh_dashboard(
    spark: SparkSession, data_dir: str, year: int = 2024, prefecture: str = "東京都"
) -> DataFrame:
    """Export reports, load new data into a copy of the fact table, re-export and return the dashboard panels."""
    workspace = Workspace(spark, data_dir)
    common_args = (spark, workspace.namespace, workspace.results_folder)
    workspace.copy_facts()
    publishing.export_reports(*common_args)
    _load(workspace, DISTRICTS)
    publishing.export_reports(*common_args)
    return dashboard.build_dashboard_panels(
        *common_args, workspace.read("prefecture_codes"), year, prefecture
    )


def load_electorates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the voter register and reconcile its entries with the contests in the fact table."""
    workspace = Workspace(spark, data_dir)
    workspace.attach_facts()
    return register.load_electorates(
        spark, snapshot.table_path(data_dir, "electorates"), workspace.namespace
    )


def chamber_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the elected members table and return each party's total seats in the chamber."""
    tables = snapshot.tables(
        spark, data_dir, "districts", "pr_candidates", "electorates", "party_aliases"
    )
    return publishing.store_chamber(Workspace(spark, data_dir).name("members"), *tables)


def retract_load(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2021, 2024)
) -> DataFrame:
    """Load all landed files into a copy of the fact table, then retract the latest file for each of ``years``."""
    workspace = Workspace(spark, data_dir)
    workspace.copy_facts()
    table = _load(workspace, DISTRICTS)
    loaded_files = raw_zone.with_archive_names(
        FileLedger(table).loaded().withColumn("path", F.col("file_name"))
    )
    latest_file_exprs = [
        F.max_by(
            "path",
            F.when(
                raw_zone.is_archived_file_of(DISTRICTS, year), loaded_files.file_name
            ),
        )
        for year in years
    ]
    files_to_retract = [
        path for path in loaded_files.agg(*latest_file_exprs).first() if path
    ]
    for file_name, rows_removed in upkeep.retract_load(
        table, files_to_retract, workspace.lookups
    ).collect():
        log.info("removed %d rows of %s", rows_removed, file_name)
    return table.read()


def sources_to_party_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages on the source files and return the saved party report."""
    workspace = Workspace(spark, data_dir)
    stages.run_all_stages(
        spark,
        workspace.restore_sources(),
        workspace.raw_folder,
        workspace.namespace,
        workspace.results_folder,
        workspace.lookups,
    )
    return ResultFolder(spark, workspace.results_folder).read("party_performance")


def repair_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the fact table by result key and return it."""
    table = Workspace(spark, data_dir).copy_facts()
    upkeep.repair_duplicates(table)
    return table.read()


def append_new_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed results missing from a copy of the fact table and return the appended rows."""
    workspace = Workspace(spark, data_dir)
    return upkeep.append_new_results(
        workspace.copy_facts(), workspace.read("raw_candidates"), workspace.lookups
    )


def upsert_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each candidate's latest landed record into a copy of the fact table and return the table."""
    workspace = Workspace(spark, data_dir)
    return upkeep.upsert_results(
        workspace.copy_facts(), workspace.read("raw_candidates"), workspace.lookups
    )


def reload_election_year(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Reload one election in a copy of the fact table; return yearly row and vote totals before and after."""
    workspace = Workspace(spark, data_dir)
    workspace.restore_raw_zone(year=year)
    return upkeep.reload_election_year(
        workspace.copy_facts(), workspace.raw_folder, year, workspace.lookups
    )


def renormalize_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the party aliases to a copy of the fact table and return the names that changed."""
    workspace = Workspace(spark, data_dir)
    return upkeep.renormalize_parties(
        workspace.copy_facts(), workspace.read("party_aliases")
    )


def repair_district_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize or rebuild district codes in a copy of the fact table and return the codes that changed."""
    workspace = Workspace(spark, data_dir)
    return upkeep.repair_district_codes(
        workspace.copy_facts(), workspace.read("prefecture_codes")
    )


def result_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the revision history of each candidate's reported result."""
    table_name = Workspace(spark, data_dir).name("result_history")
    return publishing.store_revision_history(
        conform_candidates(spark, data_dir), table_name
    )


def refresh_party_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the party summary from the fact table, then update it incrementally with the landed records."""
    workspace = Workspace(spark, data_dir)
    summary = publishing.StoredPartySummary(spark, workspace.namespace)
    summary.rebuild(workspace.read("districts"))
    summary.add_load(conform_candidates(spark, data_dir), "raw_candidates")
    return summary.read()

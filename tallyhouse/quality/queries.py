"""Entry points that run each data quality check and audit on a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.queries import conform_candidates
from tallyhouse.plans.workspace import Workspace
from tallyhouse.quality import (
    consistency,
    dry_runs,
    duplicates,
    landed_files,
    load_checks,
    published_files,
    sampling,
    spellings,
)
from tallyhouse.sources import snapshot


def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header and field count problems in each source file."""
    tables = snapshot.tables(spark, data_dir, "source_files", "source_lines")
    return published_files.validate_sources(*tables)


def infer_source_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each source file."""
    tables = snapshot.tables(spark, data_dir, "source_files", "source_lines")
    return published_files.infer_source_schemas(*tables)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the raw district lines that fail validation."""
    workspace = Workspace(spark, data_dir)
    return landed_files.quarantine_bad_lines(
        workspace.read("raw_lines"), workspace.results_folder
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the line counts of every raw file for a load of the district dataset."""
    return landed_files.load_reconciliation(
        snapshot.table(spark, data_dir, "raw_lines")
    )


def unmapped_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return party names missing from the alias table, with suggested matches."""
    tables = snapshot.tables(spark, data_dir, "raw_candidates", "party_aliases")
    return spellings.unmapped_parties(*tables)


def load_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's row count."""
    return load_checks.row_count(snapshot.read_facts(spark, data_dir))


def preview_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten rows of the fact table."""
    return load_checks.preview(snapshot.read_facts(spark, data_dir))


def code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the first ten prefecture and code combinations."""
    return load_checks.code_coverage(snapshot.read_facts(spark, data_dir))


def candidates_by_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 candidate counts by party, latest election first."""
    return load_checks.candidates_by_party(snapshot.read_facts(spark, data_dir))


def missing_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows missing a prefecture or district code."""
    return load_checks.missing_code_audit(snapshot.read_facts(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts, distinct counts and min/max statistics per election and column."""
    return load_checks.column_profile(snapshot.read_facts(spark, data_dir))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequently duplicated results."""
    return duplicates.duplicate_audit(snapshot.read_facts(spark, data_dir))


def duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates inflate each party's totals."""
    return duplicates.duplicate_impact(snapshot.read_facts(spark, data_dir))


def conflicting_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidates stored with conflicting votes or parties."""
    return duplicates.conflicting_results(snapshot.read_facts(spark, data_dir))


def contest_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contests with inconsistent winner flags, votes or vote shares."""
    return consistency.contest_integrity_audit(snapshot.read_facts(spark, data_dir))


def dual_candidacy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return district candidates whose flags conflict with the party lists."""
    table_names = ("districts", "pr_candidates", "electorates", "party_aliases")
    return consistency.dual_candidacy_audit(
        *snapshot.tables(spark, data_dir, *table_names)
    )


def pr_seat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return party list tallies whose reported seats differ from the D'Hondt allocation."""
    tables = snapshot.tables(spark, data_dir, "pr_parties", "party_aliases")
    return consistency.pr_seat_audit(*tables)


def list_winner_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return party list entries whose win flag conflicts with the list's ranking and seat count."""
    table_names = (
        "districts",
        "pr_candidates",
        "pr_parties",
        "electorates",
        "party_aliases",
    )
    return consistency.list_winner_audit(
        *snapshot.tables(spark, data_dir, *table_names)
    )


def upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored values that upserting the raw records would change, fill or clear."""
    return dry_runs.upsert_preview(
        snapshot.read_facts(spark, data_dir), conform_candidates(spark, data_dir)
    )


def sample_contests_for_review(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Sample 2% of the contests in each prefecture and election, and save their rows."""
    workspace = Workspace(spark, data_dir)
    facts = workspace.read("districts")
    return sampling.sample_contests_for_review(
        facts, workspace.results_folder, seed=seed
    )

"""Queries that run individual cleaning and conforming steps on a snapshot."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import cleaning, conform, enrichment, tidying
from tallyhouse.plans.workspace import Workspace
from tallyhouse.schema import DISTRICTS
from tallyhouse.sources import snapshot
from tallyhouse.sources.results import ResultFolder

log = logging.getLogger(__name__)

_FIELDS = DISTRICTS.landed_schema.names


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.table(spark, data_dir, "raw_candidates")


def tidy_district_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and tag the district source files for all years, and union them by column name."""
    return tidying.union_sources(
        *snapshot.tables(spark, data_dir, "source_files", "source_lines")
    )


def clean_candidate_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim fields and parse numbers in landed records, saving the IDs of rejected records."""
    records = _read_raw_records(spark, data_dir).drop("landed_at")
    # Only count columns can cause a rejection, so the report does not read the other fields.
    counts = records.select(
        "record_id", *(name for name in _FIELDS if name in cleaning.COUNT_COLUMNS)
    )
    rejects = cleaning.filter_rejected(conform.clean_fields(counts)).select(
        "record_id", cleaning.REASON_COLUMN
    )
    report_store = ResultFolder(spark, Workspace(spark, data_dir).results_folder)
    report_path = report_store.save({"rejected_records": rejects})
    if rejected_count := report_store.read("rejected_records").count():
        log.warning(
            "%d records were rejected; they are listed in %s",
            rejected_count,
            report_path,
        )
    return cleaning.filter_accepted(conform.clean_fields(records))


def normalize_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and canonical party name for each landed record."""
    records = cleaning.strip_fields(_read_raw_records(spark, data_dir), ["party"])
    normalized = enrichment.with_canonical_party(
        records, snapshot.table(spark, data_dir, "party_aliases")
    )
    return normalized.select("record_id", "party_original", "party_normalized")


def add_district_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prefecture code and district code for each landed record."""
    records = cleaning.strip_fields(
        _read_raw_records(spark, data_dir), ["prefecture", "district"]
    )
    enriched = enrichment.with_place_codes(
        records, snapshot.table(spark, data_dir, "prefecture_codes")
    )
    return enriched.select(
        "record_id", "prefecture", "district", "prefecture_code", "district_code"
    )


def normalize_nulls_and_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert null markers to nulls and 1/0 flags to booleans in landed records."""
    records = cleaning.strip_fields(
        _read_raw_records(spark, data_dir).drop("landed_at"), _FIELDS
    )
    return cleaning.nullify_missing_values(cleaning.parse_flags(records), _FIELDS)


def conform_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform landed records to the fact table schema."""
    return cleaning.filter_accepted(
        conform.conform(
            _read_raw_records(spark, data_dir), snapshot.lookups(spark, data_dir)
        )
    )

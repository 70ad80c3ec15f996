"""End-to-end pipeline that runs all three stages, from source files to saved reports.

The stages share data only through storage. After an interruption, each can be run independently
with :func:`land_sources`, :func:`load` or :func:`export_reports`.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.landing import FAILED, LandingResult, land_sources
from tallyhouse.plans.loading import LoadReport, load
from tallyhouse.plans.publishing import export_reports
from tallyhouse.schema import DISTRICTS
from tallyhouse.sources import catalog
from tallyhouse.sources.files import escape_glob
from tallyhouse.sources.lookups import Lookups
from tallyhouse.sources.published import Source

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """The results of each stage of a pipeline run."""

    landings: list[LandingResult]
    load: LoadReport
    outputs: DataFrame


def run_all_stages(
    spark: SparkSession,
    manifest: Sequence[Source],
    raw_folder: str,
    namespace: str,
    results_folder: str,
    lookups: Lookups | None = None,
    align_columns: bool = False,
) -> RunReport:
    """Land the sources in ``manifest``, load the district files landed by this run, and export the reports."""
    fact_table = catalog.qualify_name(namespace, DISTRICTS.name)
    landing_results = land_sources(
        spark, manifest, raw_folder, align_columns=align_columns
    )
    landed_paths = [
        escape_glob(result.path)
        for result in landing_results
        if result.path and result.data_type == DISTRICTS.name
    ]
    load_report = load(spark, landed_paths, fact_table, lookups=lookups)
    output_stats = export_reports(spark, namespace, results_folder)

    failed_source_ids = [
        result.source_id for result in landing_results if result.status == FAILED
    ]
    if failed_source_ids or load_report.rejected_lines:
        log.warning(
            "failed sources: %s; %d lines in %s",
            failed_source_ids,
            load_report.rejected_lines,
            load_report.rejects.name,
        )
    return RunReport(landing_results, load_report, output_stats)

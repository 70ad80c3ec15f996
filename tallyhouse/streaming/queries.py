"""Streaming queries over a snapshot's raw records. Each returns its output table once the input is consumed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.workspace import Workspace
from tallyhouse.streaming import monitor, results, standings


def _run_stream(
    spark: SparkSession, data_dir: str, start: Callable[..., StreamingQuery]
) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    table_name = workspace.name("live")
    start(
        workspace.stream_records(), table_name, workspace.lookups, workspace.stream
    ).awaitTermination()
    return spark.table(table_name)


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming results with duplicates removed."""
    return _run_stream(spark, data_dir, results.start_deduplication)


def stream_latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each candidate."""
    return _run_stream(spark, data_dir, results.start_latest_results)


def stream_party_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seat and vote totals per party, based on each candidate's latest record."""
    return _run_stream(spark, data_dir, standings.start_party_tally).drop(
        "candidates_counted"
    )


def stream_contest_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leader, runner-up and vote margin for each contest."""
    return _run_stream(spark, data_dir, standings.start_contest_leaders)


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of received, rejected and incomplete records."""
    return _run_stream(spark, data_dir, monitor.start_ingest_monitor)

"""Hourly data quality metrics for the raw record feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.cleaning import REASON_COLUMN
from tallyhouse.operators.conform import conform
from tallyhouse.sources.lookups import Lookups
from tallyhouse.sources.tables import KeyedTable
from tallyhouse.streaming import runner
from tallyhouse.streaming.runner import StreamOptions

# Maps each metric name to the column whose nulls it counts among accepted records.
_NULL_COUNT_COLUMNS = {
    "without_prefecture_code": "prefecture_code",
    "without_district_code": "district_code",
    "without_party": "party_normalized",
    "without_votes": "votes",
}


def hourly_counts(records: DataFrame, lookups: Lookups) -> DataFrame:
    """Count records received, rejected, and accepted with null codes, party or votes, per UTC landing hour."""
    is_accepted = F.col(REASON_COLUMN).isNull()
    return (
        conform(records, lookups)
        .groupBy(F.window("landed_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(~is_accepted).alias("rejected"),
            *(
                F.count_if(is_accepted & F.col(column).isNull()).alias(metric)
                for metric, column in _NULL_COUNT_COLUMNS.items()
            ),
        )
    )


def start_ingest_monitor(
    records: DataFrame, table_name: str, lookups: Lookups, options: StreamOptions
) -> StreamingQuery:
    """Upsert the :func:`hourly_counts` of a stream, updating an hour when late records arrive.

    The state is only one row per hour, so no watermark is needed and late records are never dropped.
    """
    counts_df = hourly_counts(records, lookups)
    table = KeyedTable(
        records.sparkSession, table_name, counts_df.schema.toNullable(), ["hour_start"]
    )
    return runner.start_stateful(
        counts_df, table, options, runner.SMALL_STATE_SETTINGS, "update"
    )

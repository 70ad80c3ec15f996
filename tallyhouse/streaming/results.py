"""Streaming jobs that store deduplicated results or the latest record for each candidate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.operators.cleaning import REJECT_COLUMN, filter_accepted
from tallyhouse.operators.conform import conform, conform_for_upsert
from tallyhouse.operators.merging import (
    get_latest_and_rejected_records,
    pre_deduplicate,
)
from tallyhouse.plans.upkeep import get_rejected_records_table
from tallyhouse.schema import (
    ARRIVAL_ORDER,
    CANDIDATE_KEY,
    CONFORMED_RECORDS_SCHEMA,
    FACTS_SCHEMA,
    RESULT_KEY,
)
from tallyhouse.sources.lookups import Lookups
from tallyhouse.sources.tables import KeyedTable, LoadId, StoredTable
from tallyhouse.streaming import runner
from tallyhouse.streaming.runner import StreamOptions


def start_deduplication(
    records: DataFrame, table_name: str, lookups: Lookups, options: StreamOptions
) -> StreamingQuery:
    """Append deduplicated results from a stream of raw records, however late the duplicates arrive.

    The state store retains every result key, because a watermark would let late duplicates through.
    """
    table = StoredTable(records.sparkSession, table_name, FACTS_SCHEMA)
    accepted_df = filter_accepted(conform(records, lookups)).select(*FACTS_SCHEMA.names)
    deduplicated_df = pre_deduplicate(accepted_df, RESULT_KEY).dropDuplicates(
        RESULT_KEY
    )
    return runner.start_stateful(
        deduplicated_df, table, options, runner.LARGE_STATE_SETTINGS, "append"
    )


def start_latest_results(
    records: DataFrame, table_name: str, lookups: Lookups, options: StreamOptions
) -> StreamingQuery:
    """Upsert each candidate's latest record into a table as counts, final results and recounts arrive.

    Records that are rejected or do not identify a candidate go to ``<table_name>_rejected_records``.
    """
    table = get_latest_records_table(
        records.sparkSession, table_name, FACTS_SCHEMA.names
    )
    rejects_table = get_rejected_records_table(table)

    def write_batch(batch: DataFrame, load_id: LoadId) -> None:
        table.append_sorting_out(
            get_latest_and_rejected_records(conform_for_upsert(batch, lookups)),
            REJECT_COLUMN,
            rejects_table,
            load_id,
        )

    return runner.start(records, write_batch, options)


def get_latest_records_table(
    spark: SparkSession, table_name: str, columns: Sequence[str]
) -> KeyedTable:
    """Return a keyed table that stores ``columns`` from each candidate's latest record.

    Records are ordered by landing time rather than write time, so a late-arriving older record has no effect.
    """
    selected_columns = {*ARRIVAL_ORDER, *CANDIDATE_KEY, *columns}
    schema = StructType(
        [field for field in CONFORMED_RECORDS_SCHEMA if field.name in selected_columns]
    )
    return KeyedTable(spark, table_name, schema, CANDIDATE_KEY, ARRIVAL_ORDER)

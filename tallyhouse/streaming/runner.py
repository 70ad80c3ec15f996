"""Helpers for starting streaming queries with exactly-once output across restarts."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.schema import RAW_RECORDS_SCHEMA
from tallyhouse.sources.files import StoragePath
from tallyhouse.sources.tables import LoadId, StoredTable

# RocksDB keeps state on disk, so it can exceed the heap; changelog checkpointing makes commits incremental.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the keys for the progress report would cost an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Every batch commits one state store per shuffle partition, and a cluster can have thousands of partitions.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}
# Let AQE coalesce a small cached batch, which would otherwise write one file per shuffle partition.
_STATELESS_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
# A stateful batch has one partition per state store, regardless of its row count.
_ROWS_PER_WRITING_TASK = 100_000

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint, trigger and rate limit options for a stream.

    A stream resumes where it stopped when it is given the same ``checkpoint`` folder, which must
    be on shared storage. Without an ``interval``, such as ``"1 minute"``, it stops once the available
    input is consumed. Each batch is limited to ``max_files`` files if set, otherwise to ``max_bytes``.
    """

    checkpoint: str
    interval: str | None = None
    max_files: int | None = None
    max_bytes: int = 256 * 2**30

    def source_options(self) -> dict[str, str]:
        """Return file source options that apply the rate limit and prevent old files from being skipped."""
        if self.max_files:
            return {"maxFileAge": "36500d", "maxFilesPerTrigger": str(self.max_files)}
        return {"maxFileAge": "36500d", "maxBytesPerTrigger": str(self.max_bytes)}


def stream_records(spark: SparkSession, path: str, options: StreamOptions) -> DataFrame:
    """Stream raw records from Parquet files arriving at ``path``, a folder or glob pattern."""
    return (
        spark.readStream.schema(RAW_RECORDS_SCHEMA)
        .options(**options.source_options())
        .parquet(path)
    )


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, LoadId], object],
    options: StreamOptions,
) -> StreamingQuery:
    """Run ``write_batch`` on each micro-batch of a stateless stream.

    After a failure Spark replays the last batch. The replay has the same load id, so a stored
    table can detect and skip the duplicate write.
    """
    with _start_lock, _override_settings(stream_df.sparkSession, _STATELESS_SETTINGS):
        return _build_stream_writer(stream_df, write_batch, options).start()


def start_stateful(
    stream_df: DataFrame,
    table: StoredTable,
    options: StreamOptions,
    state_settings: Mapping[str, str],
    output_mode: str,
) -> StreamingQuery:
    """Append each micro-batch of a stateful stream to ``table`` exactly once.

    ``state_settings`` is :data:`LARGE_STATE_SETTINGS` or :data:`SMALL_STATE_SETTINGS`.
    """

    def write_batch(batch: DataFrame, load_id: LoadId) -> None:
        with cached(batch):
            # The count also updates the state store when the batch was already written before a restart.
            num_partitions = batch.count() // _ROWS_PER_WRITING_TASK + 1
            table.append(batch.coalesce(num_partitions), load_id)

    with _start_lock, _override_settings(stream_df.sparkSession, state_settings):
        return _build_stream_writer(stream_df, write_batch, options).start(
            outputMode=output_mode
        )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse across several actions, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def _build_stream_writer(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, LoadId], object],
    options: StreamOptions,
) -> DataStreamWriter:
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = (
            StoragePath(stream_df.sparkSession, options.checkpoint) / "metadata"
        ).read_json()["id"]
        write_batch(batch, LoadId(query_id, batch_id))

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .option("checkpointLocation", options.checkpoint)
    )


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, so that a stream copies them when it starts."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

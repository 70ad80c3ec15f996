"""Tests that streaming output is unaffected by batch boundaries, late records and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import crosscheck
from tallyhouse.schema import FACTS_SCHEMA, RAW_RECORDS_SCHEMA, RESULT_KEY
from tallyhouse.sources import snapshot
from tallyhouse.sources.files import VersionedFolders
from tallyhouse.streaming import monitor, results, standings
from tallyhouse.streaming.runner import StreamOptions, stream_records
from tests.support import (
    assert_same_rows,
    timestamp_at_hour,
    make_record,
    collect_rows,
    run_sql,
    stop_at,
    write_parquet,
)


class FileStreamHarness:
    """Writes records to a source directory and runs a restartable streaming query over it."""

    def __init__(self, spark, folder, namespace, lookups):
        self.spark, self.lookups = spark, lookups
        self.inbox = folder / "inbox"
        self.table = f"{namespace}.live"
        self.options = StreamOptions(str(folder / "checkpoint"), max_files=1)

    def send(self, *records):
        write_parquet(
            self.inbox / f"{len(list(self.inbox.glob('*')))}.parquet",
            list(records),
            RAW_RECORDS_SCHEMA,
        )

    def run(self, start_query):
        records_df = stream_records(self.spark, str(self.inbox), self.options)
        start_query(
            records_df, self.table, self.lookups, self.options
        ).awaitTermination()
        return self.spark.table(self.table)

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash just after the batch was written."""
        commits_dir = Path(self.options.checkpoint) / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ]:
            path.unlink()


@pytest.fixture
def feed(spark, tmp_path, namespace, lookups):
    return FileStreamHarness(spark, tmp_path, namespace, lookups)


def run_with_crash_and_redelivery(feed, snapshot_dir, start_query):
    """Stream a snapshot's records in three randomized batches, simulating a crash and a redelivery."""
    records = pq.read_table(
        snapshot.table_path(snapshot_dir, "raw_candidates")
    ).to_pylist()
    random.Random(3).shuffle(records)
    feed.lookups = snapshot.lookups(feed.spark, snapshot_dir)
    feed.send(*records[0::3])
    feed.send(*records[1::3])
    with stop_at(VersionedFolders, "finish", call=2):
        feed.run(start_query)
    feed.run(start_query)
    feed.forget_last_commit()
    feed.send(*records[2::3])
    return feed.run(start_query)


@pytest.mark.parametrize(
    ("name", "start"),
    [
        ("stream_latest_results", results.start_latest_results),
        ("stream_party_tally", standings.start_party_tally),
        ("stream_contest_leaders", standings.start_contest_leaders),
        ("stream_ingest_monitor", monitor.start_ingest_monitor),
    ],
)
def test_streaming_output_matches_batch_sql(feed, odd_dir, name, start):
    columns, expected = run_sql(odd_dir, crosscheck.statement(name))
    assert_same_rows(
        collect_rows(run_with_crash_and_redelivery(feed, odd_dir, start), *columns),
        expected,
    )


def test_deduplication_keeps_one_input_row_per_result_key(feed, odd_dir):
    def get_result_key(row):
        return tuple(row[FACTS_SCHEMA.names.index(column)] for column in RESULT_KEY)

    _, records = run_sql(odd_dir, crosscheck.statement("conform_candidates"))
    input_rows = {row[2:] for row in records}
    stored_rows = collect_rows(
        run_with_crash_and_redelivery(feed, odd_dir, results.start_deduplication)
    )
    assert set(stored_rows) <= input_rows
    assert_same_rows(
        map(get_result_key, stored_rows), set(map(get_result_key, input_rows))
    )


def test_ignores_stale_records_and_quarantines_invalid_records(spark, feed):
    feed.send(make_record(1, 5, "A", 50), make_record(2, 5, "B", "inf"))
    feed.send(make_record(3, 1, "A", 10), make_record(4, 5, None, 1))
    assert collect_rows(
        feed.run(results.start_latest_results), "record_id", "votes"
    ) == [(1, 50)]
    rejected_rows = collect_rows(
        spark.table(f"{feed.table}_rejected_records"), "record_id", "reason"
    )
    assert sorted(rejected_rows) == [(2, "infinite_number"), (4, "missing_key")]


def test_correction_retracts_previous_values_from_party_tally(feed):
    def run_party_tally():
        return sorted(
            collect_rows(
                feed.run(standings.start_party_tally),
                "party_normalized",
                "smd_winners",
                "total_votes",
            )
        )

    feed.send(
        make_record(1, 1, "A", 50, party="X", win_smd=1),
        make_record(2, 1, "B", 40, party="Y"),
    )
    assert run_party_tally() == [("X", 1, 50), ("Y", 0, 40)]
    feed.send(
        make_record(3, 2, "A", None, party="X"),
        make_record(4, 2, "B", 45, party="Z", win_smd=1),
    )
    assert run_party_tally() == [("X", 0, None), ("Z", 1, 45)]


def test_downward_correction_can_rerank_leaders_and_remove_contest(feed):
    def run_contest_leaders():
        leaders_df = feed.run(standings.start_contest_leaders)
        return sorted(
            collect_rows(
                leaders_df,
                "first_place_name",
                "second_place_name",
                "vote_margin",
                "updated_at",
            )
        )

    feed.send(
        make_record(1, 1, "A", 50),
        make_record(2, 1, "B", 40),
        make_record(3, 1, "C", 35),
        make_record(4, 1, "L", 9, district="2区"),
    )
    assert run_contest_leaders() == [
        ("A", "B", 10, timestamp_at_hour(1)),
        ("L", None, None, timestamp_at_hour(1)),
    ]
    feed.send(make_record(5, 2, "A", 1), make_record(6, 2, "L", None, district="2区"))
    assert run_contest_leaders() == [("B", "C", 5, timestamp_at_hour(2))]


def test_small_batch_writes_one_file_regardless_of_state_store_count(feed):
    feed.send(
        *(make_record(record_id, 1, f"n{record_id}", 5) for record_id in range(50))
    )
    assert len(feed.run(results.start_deduplication).inputFiles()) == 1


def test_starting_stream_preserves_session_config(spark, feed):
    original_conf = spark.conf.getAll
    feed.send(make_record(1, 1, "A", 50))
    feed.run(monitor.start_ingest_monitor)
    assert spark.conf.getAll == original_conf

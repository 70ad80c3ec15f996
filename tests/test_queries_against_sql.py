"""Tests that every query with a reference SQL statement matches the DuckDB result exactly."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse import crosscheck
from tallyhouse.named_queries import QUERIES
from tallyhouse.operators.groups import HOT_GROUP_ROWS_SETTING
from tallyhouse.sources import snapshot
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    setting,
    write_parquet,
)

CROSSCHECKED_QUERIES = [name for name in QUERIES if name in crosscheck.names()]

WINDOWED_QUERIES = [
    "contest_standings",
    "contest_integrity_audit",
    "party_head_to_head",
    "best_loser_ranking",
    "district_swing",
    "link_candidate_identities",
    "candidate_careers",
    "result_revision_history",
    "conflicting_results",
    "stronghold_streaks",
    "list_winner_audit",
    "split_vote_losses",
    "pr_seat_audit",
    "pr_block_support",
]


def submit_queries_concurrently(spark, snapshot_dir, names, queries=QUERIES):
    """Return a (columns, rows) future per query name. Running small queries serially would leave most cores idle."""

    def run_query(name):
        result_df = queries[name](spark, snapshot_dir)
        return result_df.columns, collect_rows(result_df)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in names}


def assert_matches_sql(future, snapshot_dir, name):
    columns, rows = future.result()
    expected_columns, expected_rows = run_sql(snapshot_dir, crosscheck.statement(name))
    assert expected_rows, "the snapshot gives this query nothing to return"
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.fixture(scope="module")
def on_sample(spark, small_dir):
    return submit_queries_concurrently(spark, small_dir, CROSSCHECKED_QUERIES)


@pytest.fixture(scope="module")
def on_odd_rows(spark, odd_dir):
    return submit_queries_concurrently(spark, odd_dir, CROSSCHECKED_QUERIES)


@pytest.fixture(scope="module")
def with_hot_groups(spark, odd_dir):
    with setting(spark, HOT_GROUP_ROWS_SETTING, 4):
        return submit_queries_concurrently(spark, odd_dir, WINDOWED_QUERIES)


@pytest.mark.parametrize("name", CROSSCHECKED_QUERIES)
def test_matches_sql_on_sample_snapshot(on_sample, small_dir, name):
    assert_matches_sql(on_sample[name], small_dir, name)


@pytest.mark.parametrize("name", CROSSCHECKED_QUERIES)
def test_matches_sql_on_edge_cases(on_odd_rows, odd_dir, name):
    assert_matches_sql(on_odd_rows[name], odd_dir, name)


@pytest.mark.parametrize("name", WINDOWED_QUERIES)
def test_matches_sql_with_low_skew_threshold(with_hot_groups, odd_dir, name):
    assert_matches_sql(with_hot_groups[name], odd_dir, name)


def test_every_query_handles_empty_tables(spark, tmp_path):
    for table, schema in snapshot.TABLE_SCHEMAS.items():
        write_parquet(tmp_path / f"{table}.parquet", [], schema)
    futures = submit_queries_concurrently(spark, str(tmp_path), QUERIES)
    row_counts = {name: len(future.result()[1]) for name, future in futures.items()}
    assert {name: count for name, count in row_counts.items() if count} == {
        "export_reports": 6,
        "load_row_count": 1,
    }

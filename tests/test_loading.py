"""Tests for batch and streaming ingestion of landed files."""

import os
from pathlib import Path

import pytest

from tallyhouse.plans.loading import load
from tallyhouse.schema import FACTS_SCHEMA
from tallyhouse.sources import catalog
from tallyhouse.sources.files import VersionedFolders
from tallyhouse.streaming.runner import StreamOptions
from tests.support import (
    HEADER,
    collect_column,
    make_landed_line,
    collect_rows,
    stop_at,
    write_lines,
)

# Deliberately invalid lines, mapped to their expected rejection reasons.
BAD_LINES = {
    "": "malformed",
    "cut,off": "malformed",
    make_landed_line("X", "inf"): "infinite_number",
}


@pytest.fixture
def pattern(tmp_path):
    write_lines(
        tmp_path / "election_2024_districts_1.csv",
        HEADER,
        make_landed_line("A", "50,000"),
        *BAD_LINES,
    )
    write_lines(
        tmp_path / "election_2024_districts_2.csv",
        HEADER,
        *[make_landed_line("B", 7, election_year=2021)] * 2,
    )
    write_lines(
        tmp_path / "election_2024_districts_3.csv.tmp",
        HEADER,
        make_landed_line("unfinished"),
    )
    write_lines(tmp_path / "election_2024_pr_parties_1.csv", "block", "北")
    return f"{tmp_path}/election_*_districts_*.csv"


@pytest.fixture
def stream(tmp_path):
    return StreamOptions(str(tmp_path / "checkpoint"), max_files=1)


@pytest.mark.parametrize("write_method", ["batch", "stream"])
def test_every_data_line_is_loaded_or_rejected_with_reason(
    spark, namespace, pattern, stream, write_method
):
    report = load(spark, pattern, f"{namespace}.districts", write_method, stream=stream)

    loaded_df = spark.table(f"{namespace}.districts")
    assert loaded_df.schema == FACTS_SCHEMA
    assert sorted(
        collect_rows(
            loaded_df,
            "name",
            "votes",
            "district_code",
            "party_normalized",
            "election_year",
        )
    ) == [
        ("A", 50000, "13-01", "自由民主党", 2024),
        *[("B", 7, "13-01", "自由民主党", 2021)] * 2,
    ]
    rejected_df = spark.table(f"{namespace}.districts_rejected_lines")
    assert dict(collect_rows(rejected_df, "line", "reason")) == BAD_LINES
    assert {Path(name).name for name in collect_column(rejected_df, "file_name")} == {
        "election_2024_districts_1.csv"
    }
    assert (report.table_rows, report.rejected_lines) == (3, 3)


def test_batch_reload_appends_duplicate_rows(spark, namespace, pattern):
    assert [
        load(spark, pattern, f"{namespace}.districts").table_rows for _ in range(2)
    ] == [3, 6]


def test_stream_ingests_each_file_once_regardless_of_age(
    spark, namespace, pattern, stream, tmp_path
):
    def run_stream():
        return load(
            spark, pattern, f"{namespace}.districts", "stream", stream=stream
        ).table_rows

    assert [run_stream(), run_stream()] == [3, 3]
    os.utime(
        write_lines(
            tmp_path / "election_1990_districts_19900101_000000.csv",
            HEADER,
            make_landed_line(),
        ),
        (1, 1),
    )
    assert run_stream() == 4


@pytest.mark.parametrize(
    "step",
    [(VersionedFolders, "finish", 2), (catalog, "publish_view", 4)],
    ids=lambda s: s[1],
)
def test_restarted_stream_loads_each_line_exactly_once(
    spark, namespace, pattern, stream, step
):
    with stop_at(*step):
        load(spark, pattern, f"{namespace}.districts", "stream", stream=stream)
    report = load(spark, pattern, f"{namespace}.districts", "stream", stream=stream)
    assert (report.table_rows, report.rejected_lines) == (3, 3)


def test_invalid_options_raise_before_namespace_is_created(spark, namespace, pattern):
    with pytest.raises(ValueError, match="write method"):
        load(spark, pattern, f"{namespace}.districts", "inserts")
    with pytest.raises(ValueError, match="checkpoint"):
        load(spark, pattern, f"{namespace}.districts", "stream")
    assert not spark.catalog.databaseExists(namespace)

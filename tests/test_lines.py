"""Tests for reading files as lines and restoring files from archived lines."""

import gzip

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.sources import raw_zone
from tallyhouse.sources.lines import drop_header_lines, read_lines, restore_files
from tests.support import (
    collect_column,
    make_df,
    timestamp_at_hour,
    collect_rows,
    setting,
    write_lines,
)

LINES_SCHEMA = "file_name string, line_no bigint, line string"


def test_drops_one_header_per_file_regardless_of_partitioning_or_compression(
    spark, tmp_path
):
    large_file_lines = [f"line {index}" for index in range(400)]
    write_lines(tmp_path / "large.csv", "header", *large_file_lines)
    write_lines(tmp_path / "blank_header.csv", "", "header", "", " ")
    write_lines(tmp_path / "header_only.csv", "header")
    (tmp_path / "windows.csv").write_bytes(b"header\r\nlast without a line end")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"header\npacked\n"))
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", 500),
        setting(spark, "spark.sql.files.openCostInBytes", 1),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 3),
    ):
        lines = collect_column(
            drop_header_lines(read_lines(spark, f"{tmp_path}/*")), "line"
        )
    assert sorted(lines) == sorted(
        [*large_file_lines, "header", "", " ", "last without a line end", "packed"]
    )


def test_archive_round_trips_through_multiple_part_files(spark, tmp_path):
    files = {
        "large.csv": [f"行{index % 7}" for index in range(900)],
        "a b+%41:[1].csv": ["h", ""],
        "bare.csv": ["h"],
    }
    archive = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        restore_files(make_df(spark, LINES_SCHEMA, archive[::-1]), str(tmp_path))
    assert len(list((tmp_path / "large.csv").glob("part-*"))) > 1
    assert len(list(tmp_path.iterdir())) == len(files)

    with setting(spark, "spark.sql.files.maxPartitionBytes", 200):
        restored_rows = collect_rows(raw_zone.read_as_archive(spark, str(tmp_path)))
    assert sorted(restored_rows) == sorted(
        (f"raw/{name}", line_no, line) for name, line_no, line in archive
    )


def test_restore_files_preserves_all_lines_when_header_is_missing(spark, tmp_path):
    restore_files(
        make_df(spark, LINES_SCHEMA, [("a.csv", 2, "first"), ("a.csv", 9, "second")]),
        str(tmp_path),
    )
    assert collect_column(
        drop_header_lines(read_lines(spark, f"{tmp_path}/*.csv")), "line"
    ) == ["first", "second"]


def test_restore_files_prevents_path_traversal(spark, tmp_path):
    restore_files(
        make_df(spark, LINES_SCHEMA, [("a/../../escaped.csv", 1, "h")]),
        str(tmp_path / "raw"),
    )
    assert [path.name for path in tmp_path.iterdir()] == ["raw"]


def test_read_lines_allows_unmatched_glob_but_raises_on_missing_file(
    spark, tmp_path, caplog
):
    assert read_lines(spark, f"{tmp_path}/*.csv").count() == 0
    assert "no file matches" in caplog.text
    assert (
        read_lines(
            spark, [f"{tmp_path}/*.tsv", write_lines(tmp_path / "a.csv", "header")]
        ).count()
        == 1
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_lines(spark, f"{tmp_path}/missing.csv")


def test_parses_landing_time_from_file_name(spark):
    names = [
        raw_zone.file_name(2024, "districts", timestamp_at_hour(3.5), version)
        for version in (1, 2)
    ]
    assert names[0] == "election_2024_districts_20250401_033000.csv"
    df = make_df(
        spark,
        "name string",
        [(name,) for name in [*names, "x_20250230_000000.csv", "x.csv"]],
    )
    assert collect_rows(df.select(raw_zone.parse_landing_time("name"))) == [
        (timestamp_at_hour(3.5),),
        (timestamp_at_hour(3.5),),
        (None,),
        (None,),
    ]

"""Tests for landing published source files in the raw zone."""

import csv
from pathlib import Path

from tallyhouse import crosscheck
from tallyhouse.plans import queries
from tallyhouse.plans.landing import land_sources, land_table
from tallyhouse.sources.published import Source, read_csv
from tests.odd_snapshot import BYTE_ORDER_MARK, WIDE_SPACE
from tests.support import (
    assert_same_rows,
    timestamp_at_hour,
    collect_rows,
    run_sql,
    setting,
    write_lines,
)


def read_landed_csv(path):
    """Parse a landed file's part files with Python's CSV reader and return the header and rows."""
    parts = [
        list(csv.reader(part.read_text("utf-8").splitlines()))
        for part in sorted(Path(path).glob("part-*"))
    ]
    assert all(part[0] == parts[0][0] for part in parts)
    return parts[0][0], [row for part in parts for row in part[1:]]


def test_landed_file_is_cleaned_tagged_and_named_with_run_timestamp(spark, tmp_path):
    lines = [
        f"{BYTE_ORDER_MARK} name ,election_year,votes",
        f'山田{WIDE_SPACE},1999,"50,000"',
        "NA,,null",
        "",
        " NA ",
    ]
    source = Source(
        1,
        2024,
        "districts",
        write_lines(tmp_path / "published [1].csv", *lines, '"a ""b""",,007'),
    )
    (result,) = land_sources(
        spark, [source], str(tmp_path / "raw"), timestamp_at_hour(1)
    )

    assert result.path == str(
        tmp_path / "raw" / "election_2024_districts_20250401_010000.csv"
    )
    assert (result.status, result.rows_landed, result.columns_landed, result.error) == (
        "landed",
        3,
        4,
        None,
    )
    assert read_landed_csv(result.path) == (
        ["name", "election_year", "votes", "data_type"],
        [
            ["山田", "2024", "50,000", "districts"],
            ["NA", "2024", "", "districts"],
            ['a "b"', "2024", "007", "districts"],
        ],
    )


def test_read_csv_infers_schema_and_land_table_writes_typed_columns(spark, tmp_path):
    df = read_csv(
        spark,
        write_lines(
            tmp_path / "a.csv",
            "name ,votes,vshare",
            '" 山田, ""太郎""",NA,1.5',
            "佐藤,7,2",
        ),
    )
    assert df.dtypes == [("name ", "string"), ("votes", "int"), ("vshare", "double")]

    path = land_table(
        df, 2024, "districts", str(tmp_path / "raw"), timestamp_at_hour(1)
    )
    assert Path(path).name == "election_2024_districts_20250401_010000.csv"
    assert read_landed_csv(path) == (
        ["name", "votes", "vshare", "data_type", "election_year"],
        [
            ['山田, "太郎"', "", "1.5", "districts", "2024"],
            ["佐藤", "7", "2.0", "districts", "2024"],
        ],
    )


def test_schema_alignment_reorders_renames_adds_and_drops_columns(spark, tmp_path):
    path = write_lines(
        tmp_path / "a.csv",
        "votes,remark,votshare,party,votes",
        "7,x,1.5,森,8",
        ",only a remark",
    )
    manifest = [Source(1, 2024, "pr_parties", path), Source(2, 2024, "unknown", path)]
    aligned, unknown = land_sources(
        spark, manifest, str(tmp_path / "raw"), align_columns=True
    )
    assert read_landed_csv(aligned.path) == (
        ["block", "party", "votes", "vshare", "pr_wins", "data_type", "election_year"],
        [["", "森", "7", "1.5", "", "pr_parties", "2024"]],
    )
    assert (unknown.rows_landed, unknown.columns_landed) == (2, 7)


def test_large_source_is_landed_as_multiple_part_files(spark, tmp_path):
    source = Source(
        1,
        2024,
        "pr_parties",
        write_lines(tmp_path / "large.csv", "n", *map(str, range(1000))),
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", 1000):
        (result,) = land_sources(spark, [source], str(tmp_path / "raw"))
    assert len(list(Path(result.path).glob("part-*"))) > 1
    assert sorted(int(row[0]) for row in read_landed_csv(result.path)[1]) == list(
        range(1000)
    )


def test_source_failures_are_logged_isolated_and_leave_no_output(
    spark, tmp_path, caplog
):
    contents = [["a,b", "1,2,3"], ["a,b", '1,"2'], ["", "1"], [], ["a,b"]]
    paths = [
        write_lines(tmp_path / f"{index}.csv", *lines)
        for index, lines in enumerate(contents)
    ]
    manifest = [
        Source(n, 2000 + n, "districts", path)
        for n, path in enumerate([f"{tmp_path}/missing.csv", *paths])
    ]
    *failed, header_only = land_sources(spark, manifest, str(tmp_path / "raw"))

    assert all(
        result.status == "failed"
        and result.error
        and result.rows_landed is result.path is None
        for result in failed
    )
    assert all(source.path in caplog.text for source in manifest[:-1])
    assert [str(path) for path in (tmp_path / "raw").iterdir()] == [header_only.path]
    assert read_landed_csv(header_only.path) == (
        ["a", "b", "data_type", "election_year"],
        [],
    )


def test_rerun_with_same_timestamp_creates_new_versions(spark, tmp_path):
    source = Source(1, 2024, "districts", write_lines(tmp_path / "a.csv", "a", "1"))
    results = land_sources(
        spark, [source, source], str(tmp_path / "raw"), timestamp_at_hour(1)
    )
    results += land_sources(
        spark, [source], str(tmp_path / "raw"), timestamp_at_hour(1)
    )
    assert len({result.path for result in results}) == 3
    assert (
        len(list(tmp_path.glob("raw/election_2024_districts_*20250401_010000.csv")))
        == 3
    )


def test_landing_counts_match_reference_sql_for_edge_case_sources(spark, odd_dir):
    _, expected = run_sql(
        odd_dir,
        f"""
        WITH kept AS ({crosscheck.statement("tidied_source_lines")})
        SELECT
            source_id,
            if(names IS NULL, 'failed', 'landed'),
            if(names IS NULL, NULL, (SELECT count(*) FROM kept WHERE kept.source_id = source_files.source_id)),
            len(names) + 2 - len(list_intersect(names, ['data_type', 'election_year'])),
            names IS NULL
        FROM source_files LEFT JOIN ({crosscheck.statement("readable_sources")}) USING (source_id)
        """,
    )
    report_df = queries.land_sources(spark, odd_dir)
    counts_df = report_df.selectExpr(
        "source_id", "status", "rows_landed", "columns_landed", "error IS NOT NULL"
    )
    assert_same_rows(collect_rows(counts_df), expected)

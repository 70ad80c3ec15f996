"""End-to-end CLI tests, from published source files to saved reports."""

import inspect

import pytest

from tallyhouse import cli
from tallyhouse.live_reports import REPORTS
from tallyhouse.schema import DISTRICTS, ELECTORATES_SCHEMA, RAW_RECORDS_SCHEMA
from tallyhouse.sources.results import ResultFolder
from tests.support import (
    HEADER,
    to_csv_line,
    make_fields,
    make_landed_line,
    make_record,
    collect_rows,
    write_lines,
    write_parquet,
)

MANIFEST_HEADER = "source_id,election_year,data_type,path"


@pytest.fixture
def tallyhouse(spark, capsys):
    def run_cli(*argv):
        cli.run(spark, cli.parse_args([str(arg) for arg in argv]))
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def manifest(tmp_path):
    columns = DISTRICTS.published_fields
    candidates = [
        make_fields("A", "60,000", win_smd=1),
        make_fields("B", 40000, party="立民"),
        make_fields("C", "inf"),
    ]
    lines = [to_csv_line(map(candidate.get, columns)) for candidate in candidates]
    source_path = write_lines(tmp_path / "districts.csv", ",".join(columns), *lines)
    entries = [
        f"1,2024,districts,{source_path}",
        f"2,2021,districts,{tmp_path}/missing.csv",
    ]
    return write_lines(tmp_path / "manifest.csv", MANIFEST_HEADER, *entries)


def test_validate_and_infer_schemas_commands(spark, tallyhouse, manifest, tmp_path):
    tallyhouse("validate", manifest, "--save", tmp_path / "checked")
    validation_df = ResultFolder(spark, str(tmp_path / "checked")).read("result")
    assert collect_rows(validation_df, "source_id", "header_ok", "line_count") == [
        (1, True, 3)
    ]
    assert "|win_smd    |bigint" in tallyhouse("infer-schemas", manifest)


def test_run_all_then_individual_stages_on_persisted_output(
    spark, tallyhouse, manifest, namespace, tmp_path
):
    raw_dir = tmp_path / "raw"
    results_dir = tmp_path / "results"
    table = f"{namespace}.districts"

    def read_saved_votes():
        return collect_rows(
            ResultFolder(spark, str(results_dir)).read("party_performance"),
            "party_normalized",
            "total_votes",
        )

    assert "closest_contests" in tallyhouse(
        "run-all", manifest, raw_dir, namespace, results_dir
    )
    assert read_saved_votes() == [("自由民主党", 60000), ("立憲民主党", 40000)]

    assert str(raw_dir) in tallyhouse("land", manifest, raw_dir)
    tallyhouse("load", raw_dir / "election_*_districts_*.csv", table)
    assert spark.table(table).count() == 6
    assert (
        tallyhouse("quarantine", raw_dir, tmp_path / "quarantine").count(
            "infinite_number"
        )
        == 2
    )
    assert "relanded_lines" in tallyhouse("reconcile", raw_dir)
    assert (
        tallyhouse("report", "duplicate_audit", namespace, "--limit", 1).count("|3  ")
        == 1
    )
    tallyhouse("repair", table)
    tallyhouse(
        "renormalize",
        table,
        "--aliases",
        write_lines(tmp_path / "aliases.csv", "alias,canonical", "立民,R"),
    )

    spark.sql(f"DROP VIEW {table}")
    spark.sql(f"DROP TABLE {table}_loads")
    tallyhouse("export", namespace, results_dir)
    assert read_saved_votes() == [("自民", 60000), ("R", 40000)]

    assert "|100000" in tallyhouse(
        "sql", namespace, f"SELECT sum(total_votes) FROM {namespace}.prefecture_summary"
    )
    tallyhouse("snapshot", namespace, tmp_path / "snapshot")
    assert "|20000 " in tallyhouse("query", "closest_contests", tmp_path / "snapshot")


def test_incremental_commands_on_landed_records(spark, tallyhouse, namespace, tmp_path):
    initial_dir = tmp_path / "first"
    updates_dir = tmp_path / "later"
    table = f"{namespace}.districts"
    write_parquet(
        initial_dir / "0.parquet",
        [make_record(1, 0, "A", 5), make_record(2, 1, "A", 5)],
        RAW_RECORDS_SCHEMA,
    )
    write_parquet(
        updates_dir / "0.parquet",
        [make_record(3, 2, "A", 6), make_record(4, 3, "A", 7)],
        RAW_RECORDS_SCHEMA,
    )

    tallyhouse("stream", "deduplicate", initial_dir, table, tmp_path / "checkpoint")
    tallyhouse("store-summary", namespace)
    tallyhouse("append-new", table, updates_dir)
    tallyhouse("refresh-summary", namespace, updates_dir, "later")
    assert collect_rows(
        spark.table(f"{namespace}.stored_party_summary"), "total_votes"
    ) == [(18,)]

    assert "|votes           |3            |2 " in tallyhouse(
        "preview-upsert", table, updates_dir
    )
    assert "updated" in tallyhouse("upsert", table, updates_dir)
    assert "load_no=1" in tallyhouse("compact", table)
    assert collect_rows(spark.table(table), "votes") == [(7,)]
    tallyhouse("history", updates_dir, f"{namespace}.history")
    assert sorted(
        collect_rows(spark.table(f"{namespace}.history"), "version", "vote_change")
    ) == [(1, None), (2, 1)]


def test_recovery_commands_replay_lines_and_repair_codes(
    spark, tallyhouse, namespace, tmp_path
):
    raw_dir = tmp_path / "raw"
    table = f"{namespace}.districts"
    reordered_path = write_lines(
        tmp_path / "reordered.csv", "votes,name,district", "7,A,東京1区"
    )
    manifest = write_lines(
        tmp_path / "manifest.csv", MANIFEST_HEADER, f"1,2024,districts,{reordered_path}"
    )
    write_lines(
        raw_dir / "election_2024_districts_resent.csv",
        HEADER,
        make_landed_line("B", 5, data_type="districts") + ",再送",
    )

    tallyhouse("run-all", manifest, raw_dir, namespace, tmp_path / "results", "--align")
    tallyhouse("reload-year", table, raw_dir, 2024)
    tallyhouse("replay", table)
    tallyhouse("repair-codes", table)
    tallyhouse("sample", namespace, tmp_path / "review")
    sample_df = ResultFolder(spark, str(tmp_path / "review")).read("contests")
    assert sorted(collect_rows(sample_df, "name", "votes", "district_code")) == [
        ("A", 7, "13-01"),
        ("B", 5, "13-01"),
    ]


def test_report_reads_loaded_pr_parties(tallyhouse, namespace, tmp_path):
    landed_path = write_lines(
        tmp_path / "lists.csv",
        "header",
        "北,自民,30,,1,pr_parties,2024",
        "北,森,10,,0,pr_parties,2024",
    )
    tallyhouse(
        "load", landed_path, f"{namespace}.pr_parties", "--dataset", "pr_parties"
    )
    assert "|75.0 " in tallyhouse("report", "pr_block_support", namespace)


def test_electorates_and_dashboard_work_with_fresh_catalog(
    spark, tallyhouse, manifest, namespace, tmp_path
):
    def run_with_fresh_catalog(*argv):
        for table in spark.catalog.listTables(namespace):
            spark.sql(
                f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {namespace}.{table.name}"
            )
        return tallyhouse(*argv)

    tallyhouse("run-all", manifest, tmp_path / "raw", namespace, tmp_path / "results")
    for name, voters in {
        "first": {"13-01": 1, "13-02": 9},
        "corrected": {"13-01": 400_000},
    }.items():
        entries = [
            {"election_year": 2024, "district_code": code, "registered_voters": n}
            for code, n in voters.items()
        ]
        write_parquet(tmp_path / name, entries * 2, ELECTORATES_SCHEMA)
        reconciliation_output = tallyhouse(
            "load-electorates", tmp_path / name, namespace
        )
        assert (
            reconciliation_output.count("matched"),
            reconciliation_output.count("no_contest"),
        ) == (1, 1)

    assert "|25.0 " in run_with_fresh_catalog("report", "district_turnout", namespace)
    assert "|60000 " in run_with_fresh_catalog(
        "report", "party_ranking", namespace, "--year", 2024
    )
    assert "|40000 " in run_with_fresh_catalog(
        "report", "prefecture_drilldown", namespace, "--prefecture", "東京"
    )
    tallyhouse(
        "load",
        write_lines(tmp_path / "late.csv", HEADER, make_landed_line("D", 7)),
        f"{namespace}.districts",
    )
    dashboard_output = run_with_fresh_catalog(
        "dashboard", namespace, tmp_path / "results"
    )
    assert (
        dashboard_output.count("|60007|"),
        dashboard_output.count("|60000|"),
        dashboard_output.count("|20000|"),
    ) == (3, 1, 1)

    pr_candidates_path = write_lines(
        tmp_path / "lists.csv", "header", "北,自民,E,1,1,pr_candidates,2024"
    )
    tallyhouse(
        "load",
        pr_candidates_path,
        f"{namespace}.pr_candidates",
        "--dataset",
        "pr_candidates",
    )
    assert "|true " in tallyhouse("chamber", namespace, f"{namespace}.members")
    assert dict(collect_rows(spark.table(f"{namespace}.members"), "name", "route")) == {
        "A": "district",
        "E": "list_only",
    }
    assert "late.csv|1 " in run_with_fresh_catalog(
        "retract", f"{namespace}.districts", tmp_path / "late.csv"
    )


def test_report_inputs_match_required_parameters():
    table_by_param = {
        "facts": "districts",
        "aliases": "party_aliases",
        "prefectures": "prefecture_codes",
    }
    for report, inputs in REPORTS.values():
        required_params = [
            p.name
            for p in inspect.signature(report).parameters.values()
            if p.default is p.empty
        ]
        assert (
            tuple(table_by_param.get(name, name) for name in required_params) == inputs
        )


def test_unsupported_report_option_is_rejected_before_spark_starts(capsys):
    assert (
        cli.parse_args(
            ["report", "closest_contests", "elections", "--year", "2021"]
        ).year
        == 2021
    )
    with pytest.raises(SystemExit):
        cli.parse_args(["report", "winner_ages", "elections", "--year", "2021"])
    assert "winner_ages does not take --year" in capsys.readouterr().err

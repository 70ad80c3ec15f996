"""Tests for fact table maintenance operations and their idempotency."""

import pytest

from tallyhouse.plans import upkeep
from tallyhouse.plans.loading import load
from tallyhouse.quality.duplicates import duplicate_audit
from tallyhouse.schema import FACTS_SCHEMA, PR_PARTIES
from tallyhouse.sources.files import VersionedFolders
from tallyhouse.sources.tables import StoredTable
from tests.support import (
    HEADER,
    assert_same_rows,
    collect_column,
    fact,
    make_facts_df,
    make_landed_line,
    get_query_plan,
    make_record,
    make_records_df,
    collect_rows,
    setting,
    stop_at,
    write_lines,
)


@pytest.fixture
def table(spark, namespace):
    stored_table = StoredTable(spark, f"{namespace}.districts", FACTS_SCHEMA)
    rows = [
        fact(2024, "13-01", "A", "自由民主党", 100, prefecture="東京都", age=50),
        fact(2024, "13-01", "A", "自由民主党", 100, prefecture="東京", age=51),
        fact(2024, "13-01", "A", "自由民主党", 101, prefecture="東京", age=52),
        fact(2021, "13-01", "B", "立民", 30, party_original="立民", age=60),
        fact(None, None, None, prefecture="大阪", age=70),
        fact(None, None, None, age=71),
    ]
    stored_table.append(make_facts_df(spark, rows))
    return stored_table


def years_written_by(table, load_no):
    return set(collect_column(table.read_load(load_no), "election_year"))


def test_repair_duplicates_keeps_one_intact_row_per_result(table):
    for _ in range(2):
        upkeep.repair_duplicates(table)
        assert_same_rows(
            collect_rows(table.read(), "prefecture", "age"),
            [("東京", 51), ("東京", 52), (None, 60), (None, 71)],
        )
    assert duplicate_audit(table.read()).isEmpty()


def test_appends_only_new_results_after_failed_write(spark, table, lookups):
    null_record = {"record_id": 4, "landed_at": None}
    records = [
        make_record(1, 0, "A", 100),
        make_record(3, 0, "A", 5, age=2),
        make_record(2, 9, "A", 5, age=1),
    ]
    records_df = make_records_df(spark, [*records, null_record])
    with stop_at(VersionedFolders, "finish"):
        upkeep.append_new_results(table, records_df, lookups)
    assert collect_rows(
        upkeep.append_new_results(table, records_df, lookups), "votes", "age"
    ) == [(5, 1)]
    assert upkeep.append_new_results(table, records_df, lookups).isEmpty()
    assert table.read().count() == 7


def test_upsert_replaces_all_rows_for_candidate(spark, table, lookups):
    records = [
        make_record(1, 5, "A", None),
        make_record(2, 1, "A", 7),
        make_record(3, 1, "C", 8),
        make_record(4, 1, "C", 9),
    ]
    records_df = make_records_df(
        spark,
        [
            *records,
            make_record(5, 1, "D", "inf"),
            make_record(6, 1, "E", 1, district="?"),
        ],
    )
    merged_df = upkeep.upsert_results(table, records_df, lookups)

    assert_same_rows(
        collect_rows(merged_df, "name", "votes", "merge_action"),
        [
            ("A", None, "updated"),
            ("C", 9, "inserted"),
            ("B", 30, "kept"),
            *[(None, None, "kept")] * 2,
        ],
    )
    rejected_rows = collect_rows(
        spark.table(f"{table.name}_rejected_records"), "record_id", "votes", "reason"
    )
    assert sorted(rejected_rows) == [
        (5, "inf", "infinite_number"),
        (6, "1", "missing_key"),
    ]
    assert years_written_by(table, 2) == {2024}

    upkeep.upsert_results(table, records_df, lookups)
    upkeep.upsert_results(table, records_df.limit(0), lookups)
    assert_same_rows(
        collect_rows(table.read()), collect_rows(merged_df, *FACTS_SCHEMA.names)
    )
    assert spark.table(f"{table.name}_rejected_records").count() == 2


def test_merge_actions_are_read_without_join_or_shuffle(spark, table, lookups):
    extra_rows = [
        fact(7, "13-01", "odd", votes=1),
        fact(8, "13-01", "odd", votes=2),
        *[fact(2024, "13-01", "K")] * 2,
    ]
    table.append(make_facts_df(spark, extra_rows))
    original_rows = collect_rows(table.read())
    records = [
        make_record(1, 0, "A", 3),
        make_record(2, 0, "C", 4),
        make_record(3, 0, "odd", 5, election_year=7),
    ]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        with stop_at(VersionedFolders, "finish", call=2):
            upkeep.upsert_results(table, make_records_df(spark, records), lookups)
        assert_same_rows(collect_rows(table.read()), original_rows)
        merged_df = upkeep.upsert_results(
            table, make_records_df(spark, records), lookups
        )

    changed_rows = [
        (2024, "A", 3, "updated"),
        (2024, "C", 4, "inserted"),
        (7, "odd", 5, "updated"),
    ]
    unchanged_rows = [
        (2021, "B", 30),
        (8, "odd", 2),
        *[(2024, "K", None), (None, None, None)] * 2,
    ]
    assert_same_rows(
        collect_rows(merged_df, "election_year", "name", "votes", "merge_action"),
        changed_rows + [(*row, "kept") for row in unchanged_rows],
    )
    assert_same_rows(
        collect_rows(spark.table(table.name)),
        collect_rows(merged_df, *FACTS_SCHEMA.names),
    )
    plan = get_query_plan(merged_df)
    assert "Join" not in plan and "Exchange" not in plan


def test_reload_overwrites_only_target_year(spark, table, lookups, tmp_path):
    lines = [
        make_landed_line("N", 4),
        make_landed_line("N", 4),
        make_landed_line("stray", election_year=2021),
        "broken",
    ]
    write_lines(tmp_path / "election_2024_districts_1.csv", HEADER, *lines)
    write_lines(
        tmp_path / "election_2021_districts_1.csv", HEADER, make_landed_line("misfiled")
    )
    unchanged_rows = [(2021, 1, 1, 30, 30), (None, 2, 2, None, None)]

    first_summary_df = upkeep.reload_election_year(table, str(tmp_path), 2024, lookups)
    assert sorted(
        collect_column(spark.table(f"{table.name}_rejected_lines"), "reason")
    ) == ["malformed", "other_year"]
    second_summary_df = upkeep.reload_election_year(table, str(tmp_path), 2024, lookups)

    assert_same_rows(
        collect_rows(first_summary_df), [(2024, 3, 1, 301, 4), *unchanged_rows]
    )
    assert_same_rows(
        collect_rows(second_summary_df), [(2024, 1, 1, 4, 4), *unchanged_rows]
    )
    assert years_written_by(table, 2) == {2024}


def test_reload_from_empty_folder_preserves_existing_rows(table, lookups, tmp_path):
    upkeep.reload_election_year(table, str(tmp_path), 2024, lookups)
    assert table.read().count() == 6


def test_renormalize_parties_rewrites_only_affected_years(table, lookups):
    assert collect_rows(upkeep.renormalize_parties(table, lookups.aliases)) == [
        (2021, "立民", "立憲民主党", 1, 30)
    ]
    assert upkeep.renormalize_parties(table, lookups.aliases).isEmpty()
    assert_same_rows(
        collect_rows(table.read(), "party_normalized"),
        [("自由民主党",)] * 3 + [("立憲民主党",)] + [(None,)] * 2,
    )
    assert years_written_by(table, 2) == {2021}


def test_district_codes_are_normalized_or_derived_from_other_columns(
    spark, table, lookups
):
    rows = [
        fact(2017, "13-0１", "wide"),
        fact(2017, "13-0123", "zeros"),
        fact(2017, None, "labelled", prefecture="不明", district="京都３区", dist_no=9),
        fact(
            2017,
            None,
            "numbered",
            prefecture_code="01",
            district="北海道全県区",
            dist_no=7,
        ),
        fact(2017, None, "lost", district="不明1区"),
    ]
    table.append(make_facts_df(spark, rows))
    assert upkeep.repair_district_codes(table, lookups.prefectures).count() == 4
    assert upkeep.repair_district_codes(table, lookups.prefectures).isEmpty()
    assert sorted(
        collect_rows(table.read_load(3), "name", "prefecture_code", "district_code")
    ) == [
        ("labelled", "26", "26-03"),
        ("lost", None, None),
        ("numbered", "01", "01-07"),
        ("wide", "13", "13-01"),
        ("zeros", "13", "13-123"),
    ]
    assert table.read().count() == 11


def test_repairable_lines_are_replayed_exactly_once(
    spark, namespace, lookups, tmp_path
):
    def load_lines(name, *lines):
        path = write_lines(tmp_path / name, "header", *lines)
        return load(spark, path, f"{namespace}.pr_parties", dataset=PR_PARTIES).table

    def replay(table):
        return sorted(
            collect_rows(
                upkeep.replay_rejected_lines(table, lookups, PR_PARTIES),
                "party",
                "votes",
                "pr_wins",
            )
        )

    # Deliberately malformed: a comma-split number, a trailing remark that mimics one, and a truncated line.
    malformed_lines = [
        "北,A,1,234,567,9.5,3,pr_parties,2024",
        "北,B,12,100,4,pr_parties,2024,再送",
        "北,C,5",
    ]
    table = load_lines("first.csv", *malformed_lines)
    with stop_at(VersionedFolders, "finish"):
        replay(table)
    assert replay(table) == [("A", 1234567, 3), ("B", 12, 4)]
    assert replay(table) == []
    assert replay(load_lines("second.csv", "南,D,2,000,1,0,pr_parties,2021")) == [
        ("D", 2000, 0)
    ]
    assert table.read().count() == 3


def make_unquoted_line(name, votes, **overrides):
    """Build a raw CSV line with its quotes deliberately removed."""
    return make_landed_line(name, votes, data_type="districts", **overrides).replace(
        '"', ""
    )


def test_comma_in_name_is_not_parsed_as_thousands_separator(
    spark, namespace, lookups, tmp_path
):
    loser_fields = {"age": 45, "duplicate": 1, "win_smd": 0, "win_pr": 1}
    lines = [
        make_unquoted_line("Smith, John", 812, **loser_fields),
        make_unquoted_line("B", 812, recommended="X, Y", status="新", **loser_fields),
    ]
    csv_path = write_lines(
        tmp_path / "a.csv",
        HEADER,
        *lines,
        make_unquoted_line("C", "50,000", status="新", **loser_fields),
    )
    table = load(spark, csv_path, f"{namespace}.districts").table
    assert collect_rows(
        upkeep.replay_rejected_lines(table, lookups), "name", "votes"
    ) == [("C", 50000)]


def test_repaired_line_is_stored_once_across_repeated_reloads(
    spark, namespace, lookups, tmp_path
):
    for year in (2021, 2024):
        lines = [
            make_landed_line("sound", election_year=year),
            make_unquoted_line(f"split {year}", "50,000", election_year=year),
        ]
        write_lines(tmp_path / f"election_{year}_districts_1.csv", HEADER, *lines)
    table = load(spark, f"{tmp_path}/*.csv", f"{namespace}.districts").table
    for num_reloads in (2, 1):
        for _ in range(num_reloads):
            upkeep.reload_election_year(table, str(tmp_path), 2024, lookups)
        upkeep.replay_rejected_lines(table, lookups)
        assert sorted(collect_column(table.read(), "name")) == [
            "sound",
            "sound",
            "split 2021",
            "split 2024",
        ]


def test_upsert_matches_row_with_repaired_district_code(spark, namespace, lookups):
    table = StoredTable(spark, f"{namespace}.districts", FACTS_SCHEMA)
    initial_df, recount_df = (
        make_records_df(spark, [make_record(n, n, "A", n, district="東京003区")])
        for n in (1, 2)
    )
    upkeep.upsert_results(table, initial_df, lookups)
    upkeep.repair_district_codes(table, lookups.prefectures)
    table.compact()
    merged_df = upkeep.upsert_results(table, recount_df, lookups)
    assert collect_rows(merged_df, "district_code", "votes", "merge_action") == [
        ("13-03", 2, "updated")
    ]
    assert upkeep.append_new_results(table, recount_df, lookups).isEmpty()


def test_retract_load_removes_only_rows_from_file_and_is_idempotent(
    spark, table, lookups, tmp_path
):
    def retract(*paths):
        return collect_column(
            upkeep.retract_load(table, paths, lookups), "rows_removed"
        )

    lines = [
        make_landed_line("N", 4),
        make_landed_line("N", 4),
        make_landed_line("odd", election_year=7),
        "broken",
    ]
    original_path, rerun_path, failed_path = (
        write_lines(tmp_path / f"{name} [1].csv", HEADER, *lines) for name in "abc"
    )
    load(spark, f"{tmp_path}/a*", table.name)
    expected = collect_rows(table.read())
    load(spark, f"{tmp_path}/b*", table.name)
    with stop_at(VersionedFolders, "finish", call=3):
        load(spark, f"{tmp_path}/c*", table.name)
    with stop_at(VersionedFolders, "finish", call=2):
        retract(rerun_path)
    table.compact()
    assert table.read().count() == 12

    assert retract(rerun_path, failed_path) == [3]
    assert retract(rerun_path, f"{tmp_path}/missing.csv") == []
    assert_same_rows(collect_rows(table.read()), expected)
    upkeep.repair_duplicates(table)
    assert retract(original_path) == [2]

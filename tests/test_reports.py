"""Tests for the standard reports and summaries, using ten rows with hand-calculated expected results."""

from pathlib import Path

import pytest

from tallyhouse.analytics import reports, summaries
from tallyhouse.analytics.summaries import PARTY_SUMMARY, PREFECTURE_SUMMARY
from tallyhouse.operators.merging import deduplicate_results
from tallyhouse.plans.publishing import StoredPartySummary, export_reports
from tallyhouse.quality import load_checks
from tallyhouse.schema import FACTS_SCHEMA
from tallyhouse.sources.results import ResultFolder
from tallyhouse.sources.tables import StoredTable
from tests.support import (
    assert_same_rows,
    collect_column,
    fact,
    make_facts_df,
    collect_rows,
)

PREFECTURES = {"13": "東京", "27": "大阪"}
ROWS = [
    fact(
        year,
        code,
        name,
        party,
        votes,
        win_smd=smd,
        win_pr=pr,
        prefecture=PREFECTURES[code[:2]],
        vshare=votes / 7,
    )
    for year, code, name, party, votes, smd, pr in [
        (2024, "13-01", "A", "X", 600, True, False),
        (2024, "13-01", "B", "Y", 400, False, True),
        (2024, "13-02", "C", "X", 500, False, False),
        (2024, "13-02", "D", "Y", 500, True, True),
        (2024, "27-01", "E", "Z", 900, True, False),
        (2024, "27-01", "E", "Z", 900, True, False),
        (2024, "27-01", "F", None, 100, False, False),
        (2021, "13-01", "A", "X", 800, True, False),
        (2021, "27-01", "G", "W", 700, True, False),
        (2021, "27-01", "H", None, 300, False, False),
    ]
]


@pytest.fixture
def facts(spark):
    return make_facts_df(spark, ROWS)


@pytest.fixture
def table(spark, namespace, facts):
    stored_table = StoredTable(spark, f"{namespace}.districts", FACTS_SCHEMA)
    stored_table.append(facts)
    return stored_table


def test_party_performance_is_sorted_by_year_then_votes(facts):
    assert collect_rows(
        reports.party_performance(facts),
        "party_normalized",
        "total_winners",
        "smd_win_rate",
    ) == [
        *[("Z", 2, 100.0), ("X", 1, 50.0), ("Y", 3, 50.0), (None, 0, 0.0)],
        *[("X", 1, 100.0), ("W", 1, 100.0), (None, 0, 0.0)],
    ]


def test_party_summary_counts_row_with_both_win_flags_once(facts):
    assert collect_column(
        PARTY_SUMMARY.of(facts).filter("party_normalized = 'Y'"), "total_winners"
    ) == [2]


def test_duplicate_rows_inflate_prefecture_shares(facts):
    def collect_shares(df):
        return collect_rows(
            reports.prefecture_shares(df),
            "party_normalized",
            "seat_share_pct",
            "vote_share_pct",
        )

    expected_2021 = [("X", 100.0, 100.0), ("W", 100.0, 70.0)]
    assert collect_shares(facts) == [
        ("X", 50.0, 55.0),
        ("Y", 50.0, 45.0),
        ("Z", 200.0, 94.74),
        *expected_2021,
    ]
    assert collect_shares(deduplicate_results(facts))[2] == ("Z", 100.0, 90.0)


def test_election_comparison_does_not_match_null_parties(facts):
    comparison_df = reports.election_comparison(facts)
    assert collect_column(comparison_df, "winners_2024") == [2, 1, 1, 0, 0, 0]
    assert_same_rows(
        collect_rows(
            comparison_df, "party_normalized", "seat_change_pct", "vote_change_pct"
        ),
        [("X", 0.0, 37.5), ("W", -100.0, -100.0), (None, None, -100.0)]
        + [(party, None, None) for party in ("Y", "Z", None)],
    )
    assert "votes_2017" in reports.election_comparison(facts, 2017, 2021).columns


def test_closest_contests_skip_unopposed_and_duplicated_leaders(facts):
    def collect_margins(df, **options):
        return collect_rows(
            reports.closest_contests(df, **options),
            "first_place_name",
            "vote_margin",
            "margin_pct",
        )

    assert collect_margins(facts) == [("C", 0, 0.0), ("A", 200, 20.0), ("G", 400, 40.0)]
    assert collect_margins(facts, limit=1) == [("C", 0, 0.0)]
    assert collect_margins(deduplicate_results(facts), year=2024)[2:] == [
        ("E", 800, 80.0)
    ]


def test_preview_returns_stored_rows_unchanged(facts):
    preview_df = load_checks.preview(facts, limit=4)
    assert preview_df.count() == 4
    assert preview_df.exceptAll(facts).isEmpty()


def test_views_reflect_subsequent_loads(spark, namespace, table):
    PARTY_SUMMARY.publish(spark, namespace)
    assert collect_column(
        summaries.party_ranking(spark, namespace), "party_normalized"
    ) == ["Y", "Z", "X", None]
    assert summaries.party_ranking(spark, namespace, 2026).isEmpty()
    table.append(make_facts_df(spark, [fact(2026, "13-01", "A", "X")]))
    assert collect_column(
        summaries.party_ranking(spark, namespace, 2026), "party_normalized"
    ) == ["X"]


def test_prefecture_lookup_matches_with_or_without_suffix(
    spark, namespace, table, lookups
):
    PREFECTURE_SUMMARY.publish(spark, namespace)
    actual = [
        collect_column(
            summaries.prefecture_drilldown(
                spark, namespace, lookups.prefectures, 2024, name
            ),
            "party_normalized",
        )
        for name in ("大阪", "大阪府", " 大阪\u3000", "不明")
    ]
    assert actual == [["Z", None], ["Z", None], ["Z", None], []]


def test_export_writes_sorted_utf8_csv_and_overwrites_on_rerun(
    spark, namespace, table, tmp_path
):
    report_sizes_df = export_reports(spark, namespace, str(tmp_path))
    assert collect_rows(report_sizes_df, "row_count", "column_count") == [
        (7, 12),
        (7, 9),
        (7, 11),
        (5, 10),
        (6, 11),
        (3, 12),
    ]
    (csv_path,) = Path(tmp_path).glob("closest_contests/part-*.csv")
    header, *lines = csv_path.read_text("utf-8").splitlines()
    assert header.startswith("election_year,prefecture,district,district_code,")
    assert [line[:14] for line in lines] == [
        "2024,東京,,13-02",
        "2024,東京,,13-01",
        "2021,大阪,,27-01",
    ]

    table.replace(deduplicate_results(table.read()))
    export_reports(spark, namespace, str(tmp_path), "json")
    assert ResultFolder(spark, str(tmp_path)).read("closest_contests").count() == 4


@pytest.mark.parametrize("missing", [None, ""])
def test_export_without_namespace_raises_before_writing(spark, tmp_path, missing):
    with pytest.raises(ValueError, match="namespace"):
        export_reports(spark, missing, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_incremental_summary_is_idempotent_and_matches_full_recompute(
    spark, namespace, facts
):
    StoredPartySummary(spark, namespace).rebuild(make_facts_df(spark, ROWS[:2]))
    for load_name, rows in [
        ("first", ROWS[2:5]),
        ("second", ROWS[5:]),
        ("first", ROWS[2:5]),
    ]:
        StoredPartySummary(spark, namespace).add_load(
            make_facts_df(spark, rows), load_name
        )
    assert_same_rows(
        collect_rows(StoredPartySummary(spark, namespace).read()),
        collect_rows(PARTY_SUMMARY.of(facts)),
    )

"""Tests for reports and audits using small synthetic datasets and hand-computed expected results."""

import pytest

from tallyhouse.named_queries import QUERIES
from tallyhouse.sources import snapshot
from tests.support import assert_same_rows, fact, collect_rows, write_parquet

ALIASES = [
    {"alias": "x", "canonical": "X"},
    {"alias": "Greens", "canonical": "Green Party"},
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, districts=(), **tables):
        rows_by_table = {"districts": districts, "party_aliases": ALIASES, **tables}
        for table_name, schema in snapshot.TABLE_SCHEMAS.items():
            write_parquet(
                tmp_path / f"{table_name}.parquet",
                list(rows_by_table.get(table_name, ())),
                schema,
            )
        return collect_rows(QUERIES[query_name](spark, str(tmp_path)))

    return run_query


def make_smd_winner(*args, **overrides):
    return fact(*args, win_smd=True, **overrides)


def make_district_record(year, district_code, **overrides):
    return {"election_year": year, "district_code": district_code, **overrides}


def make_pr_list_record(party, name=None, block="N", **overrides):
    return {
        "election_year": 2024,
        "block": block,
        "party": party,
        "name": name,
        **overrides,
    }


def test_winners_by_party_in_order(run):
    rows = [
        make_smd_winner(None, None, "n", "X", 1),
        make_smd_winner(2021, "01", "a", "X"),
        make_smd_winner(2024, "01", "a", "X", 9),
    ]
    rows += [make_smd_winner(2024, "02", "b", None, 4)] * 2
    rows += [
        fact(2024, "02", "c", "Y", 99, win_smd=False),
        fact(2024, "03", "d", "X", 5),
    ]
    expected = [
        (2024, None, 2, 8),
        (2024, "X", 1, 9),
        (2021, "X", 1, None),
        (None, "X", 1, 1),
    ]
    assert run("winners_by_party", rows) == expected


def test_winner_ages(run):
    rows = [
        make_smd_winner(2024, "01", "a", age=40, win_pr=True),
        fact(2024, "01", "b", age=49, win_pr=True),
        make_smd_winner(2024, "02", "c"),
    ]
    rows += [
        make_smd_winner(2024, "03", "d", age=-2),
        fact(2024, "03", "e", age=80),
        make_smd_winner(None, None, None),
    ]
    expected = [
        (2024, 40, 2, 50, 44.5, 29),
        (2024, -10, 1, 25, -2, 29),
        (2024, None, 1, 25, None, 29),
    ]
    assert set(run("winner_ages", rows)) == {
        *expected,
        (None, None, 1, 100, None, None),
    }


def test_averages_do_not_overflow_on_extreme_ages_and_previous_wins(run):
    rows = [
        make_smd_winner(2024, "01", "a", "X", age=9 * 10**18, previous=-(2**63))
    ] * 2
    assert run("party_performance", rows)[0][8] == 9e18
    assert run("party_summary", rows)[0][8:10] == (9e18, -(2.0**63))
    assert run("winner_ages", rows)[0][4:] == (9e18, 9e18)


def test_win_rate_by_status(run):
    rows = [
        make_smd_winner(2024, "01", "a", status="新", win_pr=True),
        fact(2024, "01", "b", status="新", win_pr=True),
    ]
    rows += [fact(2024, "01", "c", status="新")] * 2 + [
        make_smd_winner(2024, "02", "d"),
        fact(None, None, None, status="?"),
    ]
    expected = {
        (2024, "新", 4, 1, 2, 25, 50),
        (2024, None, 1, 1, 1, 100, 100),
        (None, "?", 1, 0, 0, 0, 0),
    }
    assert set(run("win_rate_by_status", rows)) == expected


def test_seat_route_split(run):
    rows = [make_smd_winner(2024, "01", "a", "X", win_pr=True, duplicate=True)]
    rows += [fact(2024, "02", "b", "X", win_pr=True, duplicate=True)]
    rows += [fact(2024, "03", "c", "X", win_pr=True)] * 2 + [
        fact(2024, "04", "d", "X", duplicate=True)
    ]
    rows += [
        make_smd_winner(2024, "05", "e"),
        fact(2024, "05", "f", "Y", duplicate=True),
    ]
    assert set(run("seat_route_split", rows)) == {
        (2024, "X", 1, 3, 75, 2, 50),
        (2024, None, 1, 0, 0, 0, None),
    }


def test_leading_party_by_prefecture(run):
    rows = [
        make_smd_winner(2024, "13-01", "a", "Y", 5),
        make_smd_winner(2024, "13-02", "b", "X", 5),
        fact(2024, "13-02", "c", "A", 99),
    ]
    rows += [fact(2024, "99-01", "d", "Z"), make_smd_winner(2024, "99-01", "e")]
    codes = [{"prefecture_name": "東京都", "prefecture_code": "13"}]
    actual = run("leading_party_by_prefecture", rows, prefecture_codes=codes)
    assert_same_rows(
        actual,
        [(2024, "13", "東京都", "X", 1, 5, 0), (2024, "99", None, "Z", 0, 0, None)],
    )


def test_party_vote_trend_across_skipped_election(run):
    votes = [
        (2017, "X", 10),
        (2017, None, 30),
        (2021, None, 0),
        (2024, "X", 50),
        (None, "X", 7),
    ]
    assert set(
        run(
            "party_vote_trend",
            [fact(year, "01", "a", party, n) for year, party, n in votes],
        )
    ) == {
        (2017, "X", 10, 25, None, None, None),
        (2017, None, 30, 75, None, None, None),
        (2021, None, 0, None, 2017, -30, None),
        (2024, "X", 50, 100, 2017, 40, 75),
    }


def test_endorsement_results(run):
    rows = [
        make_smd_winner(2024, "01", "a", "P", 5, recommended="x・\u3000X・・Union"),
        fact(2024, "02", "b", "P", recommended="X"),
    ]
    rows += [
        fact(2024, "03", "c", "P", 9),
        fact(None, None, None, recommended=" Union"),
    ]
    expected = {
        (2024, "X", "P", 2, 1, 50, 5),
        (2024, "Union", "P", 1, 1, 100, 5),
        (None, "Union", None, 1, 0, 0, None),
    }
    assert set(run("endorsement_results", rows)) == expected


def test_contest_standings(run):
    votes = [
        ("01", "a", 30),
        ("01", "a", 40),
        ("01", "b", 40),
        ("01", "c", 20),
        ("01", "d", None),
        ("02", "e", 0),
    ]
    assert sorted(
        run(
            "contest_standings",
            [fact(2024, code, name, "X", n) for code, name, n in votes],
        )
    ) == [
        (2024, "01", "a", "X", 40, 4, 1, 0, 40),
        (2024, "01", "b", "X", 40, 4, 1, 0, 40),
        (2024, "01", "c", "X", 20, 4, 3, 20, 20),
        (2024, "01", "d", "X", None, 4, None, None, None),
        (2024, "02", "e", "X", 0, 1, 1, 0, None),
    ]


def test_seat_flips(run):
    rows = [make_smd_winner(2021, code, "a", "X") for code in ("01", "02", "03")] + [
        make_smd_winner(2017, "05", "z", "X")
    ]
    rows += [
        make_smd_winner(2024, "01", "b", "X"),
        make_smd_winner(2024, "02", "a", "Y"),
        make_smd_winner(2024, "03", "a", "X"),
        make_smd_winner(2024, "03", "b", "Y"),
    ]
    assert sorted(run("seat_flips", [*rows, make_smd_winner(2024, "04", "c")])) == [
        ("01", "a", "X", "b", "X", "held"),
        ("02", "a", "X", "a", "Y", "flipped"),
        ("03", "a", "X", None, None, "unknown"),
        ("04", None, None, None, None, "unknown"),
    ]


def test_district_swing(run):
    previous_results = [
        ("01", "a", "X", 10),
        ("01", "b", "X", 10),
        ("01", "c", None, 20),
    ]
    previous_results += [("02", "a", "X", 5), ("02", "b", "Y", 0)]
    current_results = [
        ("01", "a", "X", 60),
        ("01", "c", None, 40),
        ("02", "a", "X", 50),
        ("02", "b", "Y", 50),
    ]
    rows = [fact(2021, *row) for row in previous_results] + [
        fact(2024, *row) for row in current_results
    ]
    assert sorted(run("district_swing", rows)) == [
        ("01", "X", 50, 60, 10, -20),
        ("02", "X", 100, 50, -50, -20),
    ]


def test_stronghold_streaks(run):
    winning_parties = {"01": "XXYYY", "02": "X-XX-", "03": "XYXYX"}
    years = (2012, 2014, 2017, 2021, 2024)
    rows = [
        make_smd_winner(year, code, "a", party)
        for code in winning_parties
        for year, party in zip(years, winning_parties[code])
        if party != "-"
    ]
    expected = [
        ("01", 2012, 2014, "X", 2, False),
        ("01", 2017, 2024, "Y", 3, True),
        ("02", 2017, 2021, "X", 2, False),
    ]
    assert sorted(run("stronghold_streaks", rows)) == expected


def test_district_turnout(run):
    votes = [
        ("01", "a", 30),
        ("01", "a", 30),
        ("01", "b", -5),
        ("02", "c", 120),
        ("03", "d", 7),
        ("04", "e", None),
    ]
    electorates = [
        make_district_record(2024, code, registered_voters=n)
        for code, n in [("01", 100), ("02", 100), ("03", 0), ("09", 5)]
    ]
    rows = [fact(2024, code, name, votes=n) for code, name, n in votes]
    assert sorted(run("district_turnout", rows, electorates=electorates)) == [
        (2024, "01", 30, 100, 30, 75),
        (2024, "02", 120, 100, 120, 75),
        (2024, "03", 7, 0, None, 75),
        (2024, "04", None, None, None, 75),
    ]


def test_urban_rural_support(run):
    rows = [make_smd_winner(2024, "01", "a", "X", 30)] * 2 + [
        fact(2024, "01", "b", None, 10)
    ]
    rows += [fact(2024, "02", "c", "X", -4), fact(2024, "03", "d", "X")]
    actual = run(
        "urban_rural_support",
        rows,
        electorates=[
            make_district_record(2024, "01", area_type="urban"),
            make_district_record(2024, "02"),
        ],
    )
    expected = {
        ("urban", "X", 1, 1, 30, 75),
        ("urban", None, 1, 0, 10, 25),
        ("unknown", "X", 2, 0, 0, None),
    }
    assert {row[1:] for row in actual} == expected


def test_vote_weight_disparity_counts_only_districts_with_results(run):
    voters_by_district = {"01-01": 100, "01-02": 100, "01-09": 7, "13-01": 400}
    rows = [
        fact(2024, code, "a") for code in ("01-01", "01-01", "01-02", "13-01", "13-02")
    ]
    electorates = [
        make_district_record(2024, code, registered_voters=n)
        for code, n in voters_by_district.items()
    ]
    actual = run("vote_weight_disparity", rows, electorates=electorates)
    assert sorted(actual) == [
        (2024, "01", 2, 200, 100, 1, 1),
        (2024, "13", 1, 400, 400, 4, 2),
    ]


def test_smd_vs_pr_votes(run):
    rows = [fact(2024, "01", "a", "x", 30)] * 2 + [
        fact(2024, "01", "b", "Y", 10),
        fact(2024, "01", "c", None, 60),
    ]
    pr_parties = [
        make_pr_list_record("x", votes=15),
        make_pr_list_record("X", votes=20),
        make_pr_list_record("Z", votes=80),
        make_pr_list_record("Z", block=None, votes=9),
    ]
    expected = [
        (2024, "X", 30, 20, -10, 75, 20),
        (2024, "Y", 10, 0, -10, 25, 0),
        (2024, "Z", 0, 80, 80, 0, 80),
    ]
    assert sorted(run("smd_vs_pr_votes", rows, pr_parties=pr_parties)) == expected


def test_best_loser_ranking(run):
    rows = [
        make_smd_winner(2024, code, "top", "Y", n, duplicate=True)
        for code, n in [("01", 100), ("02", 200), ("03", 10)]
    ]
    losers = [
        ("01", "a", 80),
        ("02", "b", 160),
        ("02", "c", 0),
        ("02", "d", -1),
        ("03", "e", 9),
    ]
    rows += [
        fact(2024, code, name, "X", n, duplicate=True, win_pr=name == "a" or None)
        for code, name, n in losers
    ]
    actual = run(
        "best_loser_ranking",
        rows,
        electorates=[
            make_district_record(2024, code, block="N") for code in ("01", "02")
        ],
    )
    assert sorted(actual) == [
        (2024, "01", "a", "N", "X", 80, 80, 1, True),
        (2024, "02", "b", "N", "X", 160, 80, 1, False),
        (2024, "02", "c", "N", "X", 0, 0, 3, False),
    ]


def test_code_coverage_returns_first_ten_in_code_point_order(run):
    codes = ["13-11", "13-100", "13-100", *(f"13-2{digit}" for digit in range(9))]
    rows = [fact(2024, code, "a", prefecture="東京") for code in codes]
    rows += [fact(2021, "13-99", "b"), fact(2021, None, "c")]
    expected_first_rows = [
        (None, "13", "13-99", 1),
        ("東京", "13", "13-100", 2),
        ("東京", "13", "13-11", 1),
    ]
    assert run("code_coverage", rows) == expected_first_rows + [
        ("東京", "13", f"13-2{digit}", 1) for digit in range(7)
    ]


def test_candidates_by_party_returns_first_twenty(run):
    rows = [fact(2024, "01", "a", party) for party in ("Z", "Z", "A", None)] + [
        fact(None, "01", "a", "A")
    ] * 5
    rows += [fact(2021, "01", "a", f"P{i:02}") for i in range(20)]
    expected_first_rows = [(2024, "Z", 2), (2024, None, 1), (2024, "A", 1)]
    assert run("candidates_by_party", rows) == expected_first_rows + [
        (2021, f"P{i:02}", 1) for i in range(17)
    ]


def test_missing_code_audit(run):
    known_prefecture = {"prefecture": "東京", "prefecture_code": "13"}
    rows = [
        fact(2024, None, "a", votes=2, prefecture="?", district=label)
        for label in ("b", "a", "a", None)
    ]
    rows += [
        fact(None, None, None),
        fact(2024, None, "b", **known_prefecture),
        fact(2024, None, "c", district="全区", **known_prefecture),
    ]
    assert set(run("missing_code_audit", [*rows, fact(2024, "13-01", "d")])) == {
        (2024, "?", "unknown_prefecture", 4, 2, "a", 8),
        (None, None, "no_prefecture", 1, 0, None, None),
        (2024, "東京", "no_district", 1, 0, None, None),
        (2024, "東京", "no_district_number", 1, 1, "全区", None),
    }


def test_column_profile(run):
    rows = [fact(2024, None, "𠮷田", votes=-3), fact(2024, None, "a", votes=8)]
    rows += [fact(2024, None, "a"), fact(None, None, "b")]
    profiles = {row[:2]: row[2:] for row in run("column_profile", rows)}
    assert len(profiles) == 48
    assert profiles[2024, "name"] == (3, 0, 2, None, None, 2)
    assert profiles[2024, "votes"] == (3, 1, 2, -3, 8, None)
    assert profiles[None, "party"] == (1, 1, 0, None, None, None)


def test_duplicate_impact(run):
    rows = [make_smd_winner(2024, "01", "a", "X", 10)] * 2 + [
        fact(2024, "01", "a", "X", n) for n in (10, 30)
    ]
    expected = {
        (2024, "X", 4, 2, 2, 1, 60, 40, 50),
        (None, None, 2, 1, 0, 0, None, None, None),
    }
    assert set(run("duplicate_impact", rows + [fact(None, None, None)] * 2)) == expected


def test_conflicting_results(run):
    versions = [
        ("a", "X", 5),
        ("a", "X", 5),
        ("a", "X", 7),
        ("a", None, 7),
        ("b", "X", None),
        ("b", "Y", None),
    ]
    versions += [("c", "X", 1), ("c", "X", 1), (None, "X", 1), (None, "X", 2)]
    actual = run(
        "conflicting_results", [fact(2024, "01", *version) for version in versions]
    )
    assert sorted(actual) == [
        (2024, "01", "a", 4, 3, 1, 5, 7),
        (2024, "01", "b", 2, 2, 2, None, None),
    ]


def test_contest_integrity_audit(run):
    rows = [
        make_smd_winner(2024, "01", "a", votes=5, vshare=50.1),
        fact(2024, "01", "b", votes=5),
    ]
    rows += [fact(2024, "02", "c", vshare=1.0)]
    rows += [
        make_smd_winner(2024, "03", "d", votes=1, win_pr=True),
        make_smd_winner(2024, "03", "e", votes=3, vshare=75.2),
    ]
    problems = ("both_flags", "several_winners", "share_mismatch", "winner_not_top")
    expected_district_03 = [(2024, "03", problem, 2, 4) for problem in problems]
    expected_district_02 = [
        (2024, "02", "bad_votes", 1, None),
        (2024, "02", "no_winner", 1, None),
    ]
    assert (
        sorted(run("contest_integrity_audit", rows))
        == expected_district_02 + expected_district_03
    )


def test_dual_candidacy_audit(run):
    rows = [
        fact(2024, "01", name, "x", duplicate=name != "b")
        for name in ("a", "b", "c c", "d")
    ]
    pr_candidates = [
        make_pr_list_record("X", "a", "S"),
        make_pr_list_record("X", "b"),
        make_pr_list_record("x", "b"),
    ]
    pr_candidates += [
        make_pr_list_record("X", "c\u3000c", win_pr=True),
        make_pr_list_record("X", "d"),
    ]
    actual = run(
        "dual_candidacy_audit",
        rows,
        pr_candidates=pr_candidates,
        electorates=[make_district_record(2024, "01", block="N")],
    )
    assert sorted(row[2:] for row in actual) == [
        ("a", "N", "x", "not_listed", 0),
        ("b", "N", "x", "not_flagged", 2),
        ("c c", "N", "x", "win_mismatch", 1),
    ]


def test_list_winner_audit_accounts_for_every_reported_winner(run):
    winners = [("X", "unranked", None), ("X", "first", 1), ("Y", "second", 2)]
    winners += [("V", "v", 1), ("W", "w", 1), (None, "n", 1)]
    pr_candidates = [
        make_pr_list_record(party, name, rank=rank, win_pr=True)
        for party, name, rank in winners
    ]
    pr_candidates += [
        make_pr_list_record("X", "next", rank=2),
        make_pr_list_record("Y", "skipped", rank=1),
        make_pr_list_record("V", "loser", rank=2),
    ]
    pr_parties = [
        make_pr_list_record("X", pr_wins=2),
        make_pr_list_record("Y", pr_wins=1),
        make_pr_list_record("W"),
    ]
    assert {
        row[3]: row[8:]
        for row in run(
            "list_winner_audit", pr_candidates=pr_candidates, pr_parties=pr_parties
        )
    } == {
        "unranked": (True, None, "no_rank"),
        "second": (True, False, "not_due"),
        "skipped": (False, True, "passed_over"),
        "v": (True, None, "no_tally"),
        "w": (True, None, "no_seat_count"),
        "n": (True, None, "no_key"),
    }


def test_chamber_composition(run):
    rows = [make_smd_winner(2024, "01", "a a", "x")] * 2 + [
        fact(2024, "01", "b", "X"),
        make_smd_winner(2024, "02", "c"),
    ]
    pr_candidates = [
        make_pr_list_record(party, name, win_pr=True)
        for party, name in [("X", "aa"), ("X", "b"), ("x", "b "), ("X", None)]
    ]
    pr_candidates += [make_pr_list_record("Y", "d")]
    actual = run(
        "chamber_composition",
        rows,
        pr_candidates=pr_candidates,
        electorates=[make_district_record(2024, "01", block="N")],
    )
    assert set(actual) == {
        (2024, "X", 1, 1, 1, 3, 75, True),
        (2024, None, 1, 0, 0, 1, 25, False),
    }


def test_unmapped_parties(run):
    raw_parties = [
        " x",
        "NA",
        None,
        "Ｇｒｅｅｎ",
        "Ｇｒｅｅｎ\u3000",
        "GreenParty",
        "greeNS",
    ]
    actual = run(
        "unmapped_parties", raw_candidates=[{"party": party} for party in raw_parties]
    )
    fuzzy_matches = {
        ("Ｇｒｅｅｎ", 2, "Green Party", 1),
        ("GreenParty", 1, "Green Party", 0),
    }
    assert set(actual) == {*fuzzy_matches, ("greeNS", 1, None, None)}


def test_tidy_district_sources(run):
    headers = {1: "\ufeff votes ,name,name,votshare", 2: "name"}
    metadata = {"election_year": 2024, "data_type": "districts"}
    files = [
        {"source_id": source_id, "header_line": header, **metadata}
        for source_id, header in headers.items()
    ]
    raw_lines = [
        (1, '"5,000",\u3000a,b,9'),
        (1, "NA,,null"),
        (1, " NA, "),
        (1, "7"),
        (2, "fine"),
        (2, "too,wide"),
    ]
    lines = [
        {"line_id": line_id, "source_id": source_id, "line": line}
        for line_id, (source_id, line) in enumerate(raw_lines)
    ]
    actual = run("tidy_district_sources", source_files=files, source_lines=lines)
    assert sorted((row[0], row[4], *row[18:]) for row in actual) == [
        (0, "a", "5,000", None, "districts", 2024),
        (2, "", "NA", None, "districts", 2024),
        (3, None, "7", None, "districts", 2024),
    ]

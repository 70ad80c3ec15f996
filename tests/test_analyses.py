"""Tests for scenarios, indices and the list-winner audit, using contests small enough to verify by hand."""

import pytest

from tallyhouse.analytics import regions, scenarios
from tallyhouse.quality.consistency import list_winner_audit
from tests.support import assert_same_rows, fact, make_facts_df, make_df, collect_rows

REGISTER_SCHEMA = (
    "election_year bigint, district_code string, block string, registered_voters bigint"
)


@pytest.fixture
def facts(spark):
    contests = {
        "13-01": {"X": 40, "Y": 36, "Z": 24},
        "13-02": {"X": 60, "Y": 30, "Z": 10},
        "27-01": {"Y": 100},
    }
    rows = [
        fact(
            2024,
            code,
            f"{party} {code}",
            party,
            votes,
            win_smd=votes == max(votes_by_party.values()),
        )
        for code, votes_by_party in contests.items()
        for party, votes in votes_by_party.items()
    ]
    return make_facts_df(spark, rows * 2)


def test_uniform_swing_flips_seat_only_when_margin_is_exceeded(facts):
    projection_df = scenarios.uniform_swing_projection(facts, swings=[-3, 2, 3]).filter(
        "party_normalized != 'Z'"
    )
    assert sorted(
        collect_rows(projection_df, "party_normalized", "swing", "seats", "seat_change")
    ) == [
        *[("X", -3, 1, -1), ("X", 2, 2, 0), ("X", 3, 2, 0)],
        *[("Y", -3, 1, 0), ("Y", 2, 1, 0), ("Y", 3, 2, 1)],
    ]


def test_split_vote_losses_require_combined_votes_to_exceed_winner(facts):
    assert collect_rows(scenarios.split_vote_losses(facts)) == [
        (2024, "Y", "Z", "X", 1, 20)
    ]


def test_representation_indices_when_one_party_wins_all_seats(facts):
    (indices,) = collect_rows(
        regions.representation_indices(facts).filter("prefecture_code = '13'")
    )
    effective_parties_by_votes = 1 / (0.5**2 + 0.33**2 + 0.17**2)
    gallagher_index = ((50**2 + 33**2 + 17**2) / 2) ** 0.5
    assert indices[3:] == pytest.approx(
        (3, effective_parties_by_votes, 1, gallagher_index, 50)
    )


def test_vote_weight_disparity_is_relative_to_best_represented_prefecture(spark):
    voters = {"13-01": 500, "13-02": 300, "13-03": 0, "31-01": 200, "31-02": None}
    electorates_df = make_df(
        spark,
        REGISTER_SCHEMA,
        [(2024, code, None, count) for code, count in voters.items()],
    )
    facts_df = make_facts_df(spark, [fact(2024, code, "a") for code in voters])
    assert_same_rows(
        collect_rows(regions.vote_weight_disparity(facts_df, electorates_df)),
        [(2024, "13", 2, 800, 400.0, 2.0, 2.4), (2024, "31", 1, 200, 200.0, 1.0, 0.6)],
    )


def test_list_winner_audit_skips_district_winners_and_breaks_ties_by_loser_ratio(
    spark, facts, lookups
):
    entries = [
        ("Y27-01", 1, False),
        ("list only", 2, True),
        ("Y13-02", 3, True),
        ("Y13-01", 3, False),
    ]
    key_ddl = "election_year bigint, block string, party string, "
    pr_candidates_df = make_df(
        spark,
        key_ddl + "name string, rank bigint, win_pr boolean",
        [(2024, "東", "Y", *e) for e in entries],
    )
    pr_parties_df = make_df(
        spark, key_ddl + "votes bigint, pr_wins bigint", [(2024, "東", "Y", 900, 2)]
    )
    electorates_df = make_df(
        spark,
        REGISTER_SCHEMA,
        [(2024, code, "東", 1) for code in ("13-01", "13-02", "27-01")],
    )
    audit_df = list_winner_audit(
        facts, pr_candidates_df, pr_parties_df, electorates_df, lookups.aliases
    )
    assert sorted(collect_rows(audit_df, "name", "loser_ratio", "turn", "due_win")) == [
        ("Y13-01", 90.0, 2, True),
        ("Y13-02", 50.0, 3, False),
    ]

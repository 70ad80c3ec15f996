"""Tests for models and estimates against NumPy reference fits, exact values and held-out results."""

import math
import random
from collections import Counter
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse import crosscheck
from tallyhouse.analytics import estimates
from tallyhouse.models import (
    anomalies,
    clustering,
    forecasts,
    incumbency,
    ratings,
    transfers,
)
from tallyhouse.sources import snapshot
from tests.support import (
    collect_column,
    fact,
    make_facts_df,
    make_df,
    collect_rows,
    run_sql,
)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def facts(spark, data_dir):
    return snapshot.read_facts(spark, data_dir)


@pytest.fixture
def runners(data_dir) -> pd.DataFrame:
    """Return the reference candidacies computed by DuckDB."""
    columns, rows = run_sql(data_dir, crosscheck.statement("candidacies"))
    return pd.DataFrame(rows, columns=columns)


def top_parties(votes_pdf, limit):
    totals = votes_pdf.groupby("party_normalized").votes.sum()
    return sorted(totals.index, key=lambda party: (-totals[party], party))[:limit]


def vote_shares(votes_pdf, year, parties):
    """Return each party's vote share per district, with all other parties combined in the last column."""
    year_pdf = votes_pdf[votes_pdf.election_year == year]
    party_groups = year_pdf.party_normalized.where(
        year_pdf.party_normalized.isin(parties), transfers.OTHER_PARTY
    )
    votes = (
        year_pdf.groupby(["district_code", party_groups])
        .votes.sum()
        .unstack(fill_value=0)
    )
    return votes.div(votes.sum(axis=1), axis=0).reindex(
        columns=[*parties, transfers.OTHER_PARTY], fill_value=0
    )


def test_ratings_maximise_pairwise_likelihood(facts, runners):
    wins = Counter()
    for _, contest in runners.dropna(subset=["party_normalized", "votes"]).groupby(
        ["election_year", "district_code"]
    ):
        pairs = permutations(
            zip(contest.party_normalized, contest.votes, strict=True), 2
        )
        wins.update(
            (a, b)
            for (a, a_votes), (b, b_votes) in pairs
            if a != b and a_votes > b_votes
        )
    parties = sorted({party for pair in wins for party in pair})
    win_counts = np.array([[wins[a, b] for b in parties] for a in parties])
    pair_counts = win_counts + win_counts.T

    rating = np.zeros(len(parties))
    for _ in range(200):
        p_win = 1 / (1 + np.exp(rating - rating[:, None]))
        p_beat_dummy = 1 / (1 + np.exp(-rating))
        variance = pair_counts * p_win * p_win.T
        hessian = (
            np.diag(variance.sum(axis=1) + 2 * p_beat_dummy * (1 - p_beat_dummy))
            - variance
        )
        rating += (
            np.linalg.solve(
                hessian,
                (win_counts - pair_counts * p_win).sum(axis=1) + 1 - 2 * p_beat_dummy,
            )
            / 4
        )
    strengths = np.exp(rating - rating[pair_counts.sum(axis=1).argmax()])

    actual = sorted(collect_rows(ratings.party_strength_ratings(facts)))
    assert [row[:3] for row in actual] == list(
        zip(parties, pair_counts.sum(axis=1), win_counts.sum(axis=1), strict=True)
    )
    assert [row[3] for row in actual] == pytest.approx(strengths, rel=1e-3)


def test_transfer_rates_are_feasible_and_optimal(facts, runners):
    votes_pdf = runners[runners.election_year.isin([2021, 2024]) & (runners.votes > 0)]
    parties = top_parties(votes_pdf, 6)
    before, after = vote_shares(votes_pdf, 2021, parties).align(
        vote_shares(votes_pdf, 2024, parties), join="inner"
    )

    result = transfers.vote_transfer_estimates(facts).toPandas()
    rates = result.pivot(index="from_party", columns="to_party", values="rate").loc[
        before.columns, before.columns
    ]
    assert set(result.districts_used) == {len(before)}
    assert (rates >= 0).all(axis=None)
    assert rates.sum(axis=1).to_numpy() == pytest.approx(1)

    # The squared error is convex, so its linear approximation bounds the optimality gap.
    residuals = before.to_numpy() @ rates.to_numpy() - after.to_numpy()
    gradient = 2 * before.to_numpy().T @ residuals
    assert (gradient * rates.to_numpy()).sum() - gradient.min(axis=1).sum() <= 1e-4 * (
        residuals**2
    ).sum()


def test_known_transfer_rates_are_recovered(spark):
    rows = []
    for i, (x, y) in enumerate([(1000, 3000), (2000, 2000), (3600, 400)]):
        rows += [fact(2021, f"13-{i}", "a", "X", x), fact(2021, f"13-{i}", "b", "Y", y)]
        rows += [
            fact(2024, f"13-{i}", "a", "X", x * 3 // 4),
            fact(2024, f"13-{i}", "b", "Y", y + x // 4),
        ]
    rates = {
        (a, b): rate
        for a, b, rate, _ in collect_rows(
            transfers.vote_transfer_estimates(make_facts_df(spark, rows))
        )
    }
    assert [rates["X", "X"], rates["X", "Y"], rates["Y", "Y"]] == pytest.approx(
        [0.75, 0.25, 1], abs=1e-4
    )
    assert len(rates) == 9


def test_incumbency_matches_regression_with_party_fixed_effects(facts, runners):
    runners["even"] = 100 / runners.groupby(
        ["election_year", "district_code"]
    ).name.transform("count")
    valid_pdf = runners.dropna(subset=["vshare", "party_normalized"]).query(
        "status in ['新', '前', '元']"
    )
    expected = []
    for year, group in valid_pdf.groupby("election_year"):
        features = [
            pd.get_dummies(group.party_normalized),
            group.status == "前",
            group.status == "元",
            group.even,
        ]
        coefficients = np.linalg.lstsq(
            np.column_stack(features), group.vshare, rcond=None
        )[0][-3:]
        expected.append((year, len(group), *coefficients))
    assert np.array(
        sorted(collect_rows(incumbency.incumbency_effect(facts)))
    ) == pytest.approx(np.array(expected))


def test_incumbency_is_null_when_fit_is_rank_deficient(spark):
    def make_election(year, statuses, contest_sizes):
        return [
            fact(
                year,
                f"13-{code}",
                f"n{n}",
                "X",
                status=statuses[(code + n) % len(statuses)],
                vshare=float(code * n),
            )
            for code, size in enumerate(contest_sizes)
            for n in range(size)
        ]

    no_newcomers = make_election(2014, "前元", [2, 3, 7, 5])
    no_former = make_election(2017, "前新", [2, 3, 7, 5])
    equal_sizes = make_election(2021, "前元新", [3] * 7)
    full_rank = make_election(2024, "前元新", [2, 3, 7, 5])
    effects_df = incumbency.incumbency_effect(
        make_facts_df(spark, no_newcomers + no_former + equal_sizes + full_rank)
    )
    assert [row[2:].count(None) for row in sorted(collect_rows(effects_df))] == [
        3,
        3,
        3,
        0,
    ]


def test_clusters_are_converged_compact_and_independent_of_row_order(facts, runners):
    votes_pdf = runners[(runners.election_year == 2024) & (runners.votes > 0)]
    profiles = vote_shares(votes_pdf, 2024, top_parties(votes_pdf, 8)).drop(
        columns=transfers.OTHER_PARTY
    )

    result = clustering.cluster_districts(facts)
    districts = (
        result.districts.toPandas().set_index("district_code").loc[profiles.index]
    )
    centroids = profiles.groupby(districts.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert [cluster.size for cluster in result.clusters] == list(
        districts.cluster.value_counts().sort_index()
    )
    assert result.clusters[0].mean_profile == pytest.approx(
        centroids.loc[0].to_dict(), abs=1e-6
    )
    assert list(districts.distance) == pytest.approx(
        distances[np.arange(len(profiles)), districts.cluster], abs=1e-6
    )
    assert (distances.argmin(axis=1) == districts.cluster).mean() >= 0.99
    assert (districts.distance**2).sum() <= 0.45 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()

    rerun = clustering.cluster_districts(facts.union(facts).repartition(5))
    assert (
        dict(collect_rows(rerun.districts, "district_code", "cluster"))
        == districts.cluster.to_dict()
    )


def test_small_outlier_cluster_is_found_regardless_of_partitioning(spark):
    rng = random.Random(4)
    rows = [fact(2024, f"01-{n}", "a", "Z", 100) for n in range(2)]
    for n in range(6000):
        votes = 200 * (1 + n % 4) + rng.randrange(5)
        rows += [
            fact(2024, f"13-{n}", "a", "X", votes),
            fact(2024, f"13-{n}", "b", "Y", 1000 - votes),
        ]
    for num_partitions in (1, 7):
        result = clustering.cluster_districts(
            make_facts_df(spark, rows).repartition(num_partitions)
        )
        assert sorted(cluster.size for cluster in result.clusters) == [
            2,
            1500,
            1500,
            1500,
            1500,
        ]


def test_empty_cluster_is_reseeded(spark):
    profiles_df = make_df(
        spark, "profile array<double>", [([value],) for value in (0.0, 0.1, 0.5, 1.0)]
    )
    (fit,) = clustering.KMeans(profiles_df, clusters=3, dimensions=1).refine(
        [[[0.4], [8.0], [9.0]]], max_passes=9
    )
    assert sorted(fit.sizes) == [1, 1, 2]


def test_non_convergence_raises(spark, small_dir):
    facts_df = snapshot.read_facts(spark, small_dir)
    with pytest.raises(ArithmeticError):
        ratings.party_strength_ratings(facts_df, max_passes=1)
    with pytest.raises(ArithmeticError):
        clustering.cluster_districts(facts_df, max_passes=1)
    with pytest.raises(ArithmeticError):
        transfers.fit_transfer_rates(np.eye(4), max_steps=1)


@pytest.mark.parametrize(
    "predict", [forecasts.predict_district_winners, forecasts.predict_vote_share]
)
def test_forecasts_ignore_duplicates_and_null_keys(spark, small_dir, predict):
    facts_df = snapshot.read_facts(spark, small_dir)
    null_key_df = facts_df.where("win_smd").withColumn(
        "name", F.lit(None).cast("string")
    )
    noisy_df = facts_df.union(facts_df.where("election_year = 2021")).union(null_key_df)
    assert set(collect_rows(predict(noisy_df).candidates)) == set(
        collect_rows(predict(facts_df).candidates)
    )


@pytest.mark.parametrize("kinds", [0, 2, 5])
def test_few_distinct_profiles_each_get_their_own_cluster(spark, kinds):
    rows = [
        fact(2024, f"13-{n}", "a", f"P{min(n, kinds - 1)}", 10)
        for n in range(40 if kinds else 0)
    ]
    districts_df = clustering.cluster_districts(make_facts_df(spark, rows)).districts
    assert set(collect_rows(districts_df, "cluster", "distance")) == {
        (cluster_id, 0.0) for cluster_id in range(kinds)
    }


@pytest.mark.parametrize(
    ("predict", "total", "power", "bar"),
    [
        (forecasts.predict_district_winners, 1, 2, 0.6),
        (forecasts.predict_vote_share, 100, 1, 0.7),
    ],
)
def test_forecasts_beat_uniform_baseline_without_target_leakage(
    spark, medium_dir, predict, total, power, bar
):
    facts_df = snapshot.read_facts(spark, medium_dir)
    forecast = predict(facts_df)
    forecast_pdf = forecast.candidates.toDF(
        "code", "name", "party", "actual", "predicted"
    ).toPandas()
    actual = forecast_pdf.actual.astype(float)
    by_contest = forecast_pdf.groupby("code").predicted

    assert by_contest.sum().to_numpy() == pytest.approx(total)
    assert forecast_pdf.predicted.between(0, total).all()
    assert forecast.error == pytest.approx(
        ((forecast_pdf.predicted - actual).abs() ** power).mean()
    )
    baseline = total / by_contest.transform("size")
    assert forecast.baseline_error == pytest.approx(
        ((baseline - actual).abs() ** power).mean()
    )
    assert forecast.error <= bar * forecast.baseline_error

    outcome_columns = ("votes", "vshare", "win_smd", "win_pr")
    masked_columns = {
        name: F.expr(f"IF(election_year < 2024, {name}, NULL)")
        for name in outcome_columns
    }
    masked_forecast = predict(facts_df.withColumns(masked_columns).repartition(3))
    assert masked_forecast.error is None
    expected = forecast_pdf.set_index(["code", "name"]).predicted.to_dict()
    assert {
        row[:2]: row[4] for row in collect_rows(masked_forecast.candidates)
    } == expected


def test_forecasts_for_many_small_parties_do_not_depend_on_row_order(spark):
    rng = random.Random(9)
    rows = [
        fact(
            year,
            f"13-{i // 3}",
            f"n{i}",
            f"P{i % 200}",
            vshare=rng.randrange(10_000) / 100,
        )
        for year in (2017, 2021, 2024)
        for i in range(600)
    ]
    forward, backward = (
        forecasts.predict_vote_share(make_facts_df(spark, rows[::step]))
        for step in (1, -1)
    )
    assert sorted(collect_rows(forward.candidates)) == sorted(
        collect_rows(backward.candidates)
    )


@pytest.mark.parametrize("past", [0, 1, 2])
@pytest.mark.parametrize(
    ("predict", "total"),
    [(forecasts.predict_district_winners, 1), (forecasts.predict_vote_share, 100)],
)
def test_forecasts_handle_little_or_no_training_data(spark, predict, total, past):
    history = [
        fact(2021, "13-01", "a", "X", win_smd=True, vshare=70.0),
        fact(2021, "13-01", "b", win_smd=False, vshare=1e9),
    ]
    rows = [
        *history[:past],
        fact(2024, "13-01", "c", "new"),
        fact(2024, "13-01", "d"),
        fact(2024, "13-02", "e", "X"),
    ]
    predicted = {
        row[1]: row[4]
        for row in collect_rows(predict(make_facts_df(spark, rows)).candidates)
    }
    assert predicted == {"c": total / 2, "d": total / 2, "e": total}


def test_anomaly_detection_flags_injected_errors_but_not_national_swing(spark):
    rng = random.Random(8)
    error_factors = {
        (2017, 3): (10, 1),
        (2024, 4): (0.1, 1),
        (2021, 5): (1, 10),
        (2012, 6): (-1, 1),
    }
    rows, electorates = [], []
    for district in range(120):
        voters = rng.randrange(100_000, 500_000)
        for year, turnout in {
            2012: 0.06,
            2014: 0.05,
            2017: 0.05,
            2021: 0.06,
            2024: 0.02,
        }.items():
            vote_factor, voter_factor = error_factors.get((year, district), (1, 1))
            votes = int(voters * turnout * rng.gauss(1, 0.04) * vote_factor)
            rows.append(fact(year, f"13-{district}", "a", votes=votes))
            electorates.append((year, f"13-{district}", voters * voter_factor))
    rows.append(fact(2024, "13-new", "a", votes=11))
    electorates.append((2024, "13-new", 10))

    electorates_df = make_df(
        spark,
        "election_year bigint, district_code string, registered_voters bigint",
        electorates,
    )
    flagged_df = anomalies.unusual_contests(make_facts_df(spark, rows), electorates_df)
    assert sorted(
        collect_rows(flagged_df, "district_code", "election_year", "reasons")
    ) == [
        ("13-3", 2017, "votes_too_high,turnout_too_high"),
        ("13-4", 2024, "votes_too_low,turnout_too_low"),
        ("13-5", 2021, "turnout_too_low"),
        ("13-6", 2012, "negative_votes"),
        ("13-new", 2024, "more_votes_than_voters"),
    ]
    assert collect_column(flagged_df, "district_code")[-2:] == ["13-6", "13-new"]


def test_approx_quantiles_are_group_values_within_one_percent_rank_error(
    facts, data_dir
):
    sql = "SELECT election_year, party_normalized, list(votes) FROM districts WHERE votes IS NOT NULL GROUP BY ALL"
    groups = {
        (year, party): np.array(votes)
        for year, party, votes in run_sql(data_dir, sql)[1]
    }
    for year, party, size, *quantiles in collect_rows(
        estimates.approx_vote_quantiles(facts.repartition(4))
    ):
        votes = groups.pop((year, party))
        assert size == len(votes)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert value in votes
            assert (votes < value).sum() <= (probability + 0.01) * size + 1
            assert (votes <= value).sum() >= (probability - 0.01) * size - 1
    assert not groups


def test_approx_distinct_counts_are_close_to_exact_counts(facts, data_dir):
    sql = """
        SELECT party_normalized, election_year, count(*), count(DISTINCT name), count(DISTINCT district_code)
        FROM districts WHERE election_year IS NOT NULL GROUP BY party_normalized, ROLLUP (election_year)
    """
    exact = {row[:2]: row[2:] for row in run_sql(data_dir, sql)[1]}
    for party, year, size, *estimated in collect_rows(
        estimates.approx_distinct_counts(facts.repartition(4))
    ):
        exact_size, *counts = exact.pop((party, year))
        assert size == exact_size
        assert all(
            math.isclose(approx, count, rel_tol=0.04)
            for approx, count in zip(estimated, counts, strict=True)
        )
    assert not exact

"""Tests for stratified sampling of contests for manual review."""

import math

import pytest

from tallyhouse.operators.groups import HOT_GROUP_ROWS_SETTING
from tallyhouse.quality.sampling import (
    draw_stratified_sample,
    sample_contests_for_review,
)
from tallyhouse.schema import CONTEST_KEY
from tallyhouse.sources import snapshot
from tallyhouse.sources.results import ResultFolder
from tests.support import (
    assert_same_rows,
    fact,
    make_facts_df,
    collect_rows,
    run_sql,
    setting,
)


def selected(sample_df):
    return set(collect_rows(sample_df.where("selected"), *CONTEST_KEY))


def test_sample_meets_stratum_quotas_and_writes_all_selected_rows(
    spark, odd_dir, tmp_path
):
    facts_df = snapshot.read_facts(spark, odd_dir)
    sample_df = sample_contests_for_review(facts_df, str(tmp_path), fraction=0.15)

    sql = """
        SELECT election_year, district_code, max(prefecture_code), count(*)
        FROM districts WHERE election_year IS NOT NULL AND district_code IS NOT NULL GROUP BY ALL
    """
    assert_same_rows(
        collect_rows(sample_df, *CONTEST_KEY, "prefecture_code", "row_count"),
        run_sql(odd_dir, sql)[1],
    )
    for _, stratum in sample_df.toPandas().groupby(
        ["election_year", "prefecture_code"], dropna=False
    ):
        assert set(stratum.stratum_size) == {len(stratum)}
        assert (
            set(stratum.quota)
            == {stratum.selected.sum()}
            == {math.ceil(len(stratum) * 0.15)}
        )

    sampled_keys = selected(sample_df)
    expected = [
        row
        for row in facts_df.collect()
        if (row.election_year, row.district_code) in sampled_keys
    ]
    assert_same_rows(
        collect_rows(ResultFolder(spark, str(tmp_path)).read("contests")), expected
    )


def test_sample_is_uniform_and_deterministic_for_a_given_seed(spark):
    rows = [fact(2024, f"13-{i}", "a") for i in range(10_000)]
    facts_df = make_facts_df(spark, rows)
    sampled_keys = selected(draw_stratified_sample(facts_df, fraction=0.07))

    assert len(sampled_keys) == 700
    assert sum(int(code[3:]) for _, code in sampled_keys) / 700 == pytest.approx(
        5_000, abs=400
    )
    assert (
        len(
            sampled_keys
            & selected(draw_stratified_sample(facts_df, fraction=0.07, seed=1))
        )
        < 100
    )
    with setting(spark, HOT_GROUP_ROWS_SETTING, 100):
        assert (
            selected(
                draw_stratified_sample(
                    facts_df.union(facts_df).repartition(3), fraction=0.07
                )
            )
            == sampled_keys
        )

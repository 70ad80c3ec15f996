"""Tests for distributed operators against brute-force Python reference implementations."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics.people import candidate_careers
from tallyhouse.operators.apportionment import with_dhondt_seats
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.groups import (
    HOT_GROUP_ROWS_SETTING,
    SkewAwareGroups,
    RowNumber,
    PreviousNonNull,
    Rank,
    GroupAggregates,
)
from tallyhouse.operators.meetings import SIDES_PER_BLOCK, party_meetings, side_tiles
from tallyhouse.operators.membership import (
    MAX_FILTER_WORDS,
    split_by_bloom_filter,
    with_membership,
)
from tallyhouse.operators.merging import pre_deduplicate
from tests.support import (
    assert_same_rows,
    collect_column,
    fact,
    make_facts_df,
    make_df,
    get_query_plan,
    collect_rows,
    setting,
)


@pytest.mark.parametrize(
    "hot_rows", [1, 20, 10**6], ids=["all hot", "some hot", "none hot"]
)
def test_group_annotations_are_exact_across_skew_thresholds(spark, hot_rows):
    rng = random.Random(4)
    keys = ["large"] * 200 + [None] * 100 + [f"small {i % 20}" for i in range(60)]
    rows = [
        (key, step, rng.choice([None] * 20 + [7] * 20 + list(range(30))))
        for step, key in enumerate(keys)
    ]
    rows += [("gaps", step, 1 if step == 3 else None) for step in range(150)]

    expected = []
    for key, step, value in rows:
        group = [row for row in rows if row[0] == key]
        values = [v for _, _, v in group if v is not None]
        rank = None if value is None else 1 + sum(v > value for v in values)
        preceding = [v for _, s, v in group if s < step]
        previous = next((v for v in reversed(preceding) if v is not None), None)
        expected.append(
            (key, step, value, sum(values), rank, len(preceding) + 1, previous)
        )

    df = make_df(spark, "key string, step int, value int", rng.sample(rows, len(rows)))
    with setting(spark, HOT_GROUP_ROWS_SETTING, hot_rows):
        annotated_df = SkewAwareGroups(df, ["key"]).annotate(
            df,
            GroupAggregates(total=F.sum("value")),
            Rank("rank", by="value"),
            RowNumber("position", ["step"]),
            PreviousNonNull(["step"], previous="value"),
        )
    assert_same_rows(
        collect_rows(
            annotated_df, *df.columns, "total", "rank", "position", "previous"
        ),
        expected,
    )


def test_hot_group_is_auto_detected_and_numbered_across_partitions(spark):
    df = spark.range(150_000).withColumn("key", F.expr("IF(id % 3 = 0, -1, id DIV 4)"))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        numbered_df = SkewAwareGroups(df, ["key"]).annotate(
            df, RowNumber("position", ["id"])
        )
        hot_key_df = numbered_df.withColumn("task", F.spark_partition_id()).where(
            "key = -1 AND position = id / 3 + 1"
        )
        partition_sizes = collect_column(hot_key_df.groupBy("task").count(), "count")
    assert sum(partition_sizes) == 50_000
    assert max(partition_sizes) < 25_000


def test_large_unskewed_groups_use_standard_window(spark):
    df = spark.range(4_000_000).withColumn("key", F.col("id") % 100)
    assert "Union" not in get_query_plan(
        SkewAwareGroups(df, ["key"]).annotate(df, RowNumber("position", ["id"]))
    )


def test_pre_deduplicate_preserves_keys_and_reduces_hot_key_duplicates(spark):
    rows = [(None, None) if i % 3 == 0 else ("a", 2**60 + i) for i in range(3000)]
    df = make_df(spark, "name string, votes bigint", [*rows, ("", None)]).coalesce(1)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 1000):
        key_counts = Counter(collect_rows(pre_deduplicate(df, df.columns)))
    assert set(key_counts) == {*rows, ("", None)}
    assert key_counts[None, None] == 3


def test_connected_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(200)] + [
        (1000, 1000 + leaf) for leaf in range(100)
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(160)
    ] + [(5000, 5000)]
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node.update(dict.fromkeys(merged, merged))

    actual = defaultdict(set)
    for node, label in collect_rows(
        connected_components(make_df(spark, "source bigint, target bigint", edges * 2))
    ):
        actual[label].add(node)
    assert set(map(frozenset, actual.values())) == {
        nodes for nodes in component_by_node.values() if len(nodes) > 1
    }
    assert all(label in nodes for label, nodes in actual.items())


def test_optimizer_size_estimate_stays_bounded_for_long_chain(spark):
    labels_df = connected_components(
        spark.range(5_000).selectExpr("id AS source", "id + 1 AS target")
    )
    assert collect_column(labels_df.groupBy("component").count(), "count") == [5_001]
    assert not re.search(
        r"sizeInBytes=[\d.]+E\+\d{4}", get_query_plan(labels_df, "cost")
    )


def test_party_meetings_match_brute_force_for_large_contest(spark):
    rng = random.Random(6)
    candidates = [
        (rng.choice("VWXYZ"), rng.choice([50, rng.randrange(-5, 400)]))
        for _ in range(600)
    ]
    expected = defaultdict(Counter)
    for (party_a, a), (party_b, b) in permutations(candidates, 2):
        if party_a < party_b:
            expected[party_a, party_b].update(
                all=1, a=int(a > b), b=int(a < b), ties=int(a == b), net=a - b
            )

    facts_df = make_facts_df(
        spark,
        [
            fact(2024, "13-01", f"n{n}", *candidate)
            for n, candidate in enumerate(candidates)
        ],
    )
    assert_same_rows(
        collect_rows(party_meetings(facts_df)),
        [(2024, *pair, *sums.values()) for pair, sums in expected.items()],
    )


def test_many_party_pairs_are_distributed_in_bounded_tiles(spark):
    facts_df = make_facts_df(
        spark, [fact(2024, "13-01", f"n{n}", f"P{n:04}", n // 300) for n in range(1500)]
    )
    tiles_pdf = (
        side_tiles(facts_df)
        .selectExpr("size(sides) AS size", "spark_partition_id() AS task")
        .toPandas()
    )
    assert tiles_pdf["size"].max() <= 2 * SIDES_PER_BLOCK
    assert (tiles_pdf["size"] ** 2).groupby(tiles_pdf.task).sum().max() < 0.25 * (
        tiles_pdf["size"] ** 2
    ).sum()
    totals_df = party_meetings(facts_df).selectExpr(
        "count(*)", "max(meetings)", "sum(ties)", "sum(a_ahead)"
    )
    assert collect_rows(totals_df) == [(1500 * 1499 // 2, 1, 5 * 300 * 299 // 2, 0)]


def allocate_seats(spark, tallies):
    df = make_df(spark, "area int, party string, votes bigint, seats bigint", tallies)
    allocated_df = with_dhondt_seats(
        df, SkewAwareGroups(df, ["area"]), "party", "seats"
    )
    return {
        (area, party): seats
        for area, party, seats in collect_rows(
            allocated_df, "area", "party", "due_seats"
        )
    }


def test_dhondt_matches_sequential_seat_allocation(spark):
    rng = random.Random(7)
    tallies, expected = [], {}
    for area in range(150):
        seats = rng.randrange(25)
        votes = {
            party: rng.choice([None, -1, 0, 6, 12, 18, rng.randrange(500)])
            for party in "ABCDE"[: area % 6]
        }
        seats_won = dict.fromkeys(votes, 0)
        eligible_parties = [party for party in votes if (votes[party] or 0) > 0]
        for _ in range(seats if eligible_parties else 0):
            *_, winner = min(
                (-Fraction(votes[p], seats_won[p] + 1), -votes[p], p)
                for p in eligible_parties
            )
            seats_won[winner] += 1
        tallies += [(area, party, votes[party], seats) for party in votes]
        expected |= {(area, party): seats_won[party] for party in votes}
    assert allocate_seats(spark, tallies) == expected


def test_dhondt_does_not_enumerate_seats(spark):
    seats = 4 * 10**12 + 1
    tallies = [(1, "A", 3 * 10**17, seats), (1, "B", 10**17, seats)]
    assert allocate_seats(spark, tallies) == {
        (1, "A"): 3 * 10**12 + 1,
        (1, "B"): 10**12,
    }


def test_candidate_careers_link_records_across_spelling_variants(spark):
    rows = [
        fact(
            2012, "13-01", "山田 太郎", "X", age=40, yomi="やまだ たろう", win_smd=True
        ),
        fact(2014, "13-02", "山田たろう", "Y", age=41, yomi="やまだたろう"),
        fact(2017, "13-02", "山田 たろう", None, age=43, win_pr=True),
        # Different people with the same name: one is too young; the other two are from another
        # prefecture and only ran in the same year as each other.
        fact(2021, "13-01", "山田 太郎", "X", age=30),
        fact(2021, "27-01", "山田 太郎", "X", age=49),
        fact(2021, "27-02", "山田 太郎", "X", age=49),
    ]
    linked_career, *other_careers = sorted(
        collect_rows(candidate_careers(make_facts_df(spark, rows * 2)))
    )
    assert linked_career == (2012, "13-01", "山田 太郎", 2017, 3, 2, 2, 1, "Y", 1)
    assert [career[4] for career in other_careers] == [1, 1, 1]


@pytest.mark.parametrize(
    "max_words",
    [1, 20, MAX_FILTER_WORDS],
    ids=["full filter", "crowded filter", "roomy filter"],
)
def test_membership_is_exact_regardless_of_bloom_filter_saturation(spark, max_words):
    rows = [
        (name, number) for name in ("a", "b", None) for number in (*range(600), 0, None)
    ]
    keys = [("a", number) for number in range(0, 900, 2)]
    ddl = "name string, number bigint"
    keys_with_nulls_df = make_df(spark, ddl, [*keys, (None, 1), ("b", None)])
    result_df = with_membership(
        make_df(spark, ddl, rows), keys_with_nulls_df, "found", max_words
    )
    assert_same_rows(collect_rows(result_df), [(*row, row in keys) for row in rows])


def test_bloom_filter_prunes_most_unmatched_rows_before_join(spark):
    possible_matches_df, pruned_df = split_by_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 10)
    )
    assert 10_000 <= possible_matches_df.count() < 11_000
    assert "Exchange hashpartitioning" not in get_query_plan(pruned_df, "simple")

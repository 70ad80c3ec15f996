"""Test rendezvous sharding for weighted distribution, stable assignments and contiguous slots."""

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import assign_shards, equal_weights, rendezvous_shard
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    table,
)
from tests.support import get_query_plan


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_distribution_matches_weights_and_resharding_moves_only_affected_keys(spark):
    scenarios = {
        "before": {0: 1, 1: 2, 7: 5},
        "added": {0: 1, 1: 2, 7: 5, 3: 2},
        "removed": {0: 1, 7: 5},
    }
    shards = spark.range(40_000).select(
        *(
            rendezvous_shard("id", weights).alias(name)
            for name, weights in scenarios.items()
        )
    )
    before, added, removed = (column for _, column in shards.toPandas().items())
    assert before.value_counts(normalize=True).to_dict() == pytest.approx(
        {0: 1 / 8, 1: 2 / 8, 7: 5 / 8}, abs=0.01
    )
    assert set(added[added != before]) == {3} and (
        added != before
    ).mean() == pytest.approx(0.2, abs=0.01)
    assert set(before[removed != before]) == {1}


def test_assignments_are_independent_of_partitioning_and_key_width(spark):
    long_keys = spark.range(500)
    int_keys = spark.range(500).selectExpr("int(id) AS id").repartition(3)
    assignments = [
        sorted(assign_shards(df, equal_weights(4), "id").collect())
        for df in (long_keys, int_keys)
    ]
    assert assignments[0] == assignments[1]


def test_hot_and_null_keys_get_contiguous_slots(spark):
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS doc_id"
    )
    assignments = assign_shards(df, equal_weights(4)).toPandas()
    assert (
        len(assignments) == 3000
        and assignments.groupby("doc_id", dropna=False).shard.nunique().max() == 1
    )
    assert_contiguous_slots(assignments)


def test_edge_case_rows_and_empty_table(spark):
    docs = make_edge_case_documents(spark)
    assignments = assign_shards(docs, equal_weights(2)).toPandas()
    assert sorted(assignments.columns) == sorted(docs.columns) and list(
        assignments["_section"]
    ) == ["own"] * len(EDGE_CASE_ROWS)
    assert_contiguous_slots(assignments)
    assert assign_shards(make_documents(spark, []), equal_weights(2)).isEmpty()


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: float("nan")}])
def test_weights_must_be_positive(weights):
    with pytest.raises(ValueError, match="positive"):
        rendezvous_shard("id", weights)


def test_query_assigns_shards_without_python_udfs(spark, medium_dir):
    result = queries.document_shards(spark, medium_dir)
    assignments = result.toPandas().merge(
        table(medium_dir, "documents"), validate="1:1"
    )
    assert_contiguous_slots(assignments)
    assert set(assignments.shard) == set(range(16)) and set(
        assignments.grown_shard[assignments.grown_shard != assignments.shard]
    ) == {16}
    assert list(assignments["size"]) == [
        len(text.encode()) + 1 for text in assignments.text
    ]
    assert "Python" not in get_query_plan(result)

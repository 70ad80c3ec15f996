"""Test approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.neighbours import build_index, measure_recall, search
from tallyhouse.llm.projection_forest import build_forest
from tests.llm.support import table
from tests.support import make_df, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, points):
    """Return recall@10, also checking ranks and scores. Vector IDs are row indices into ``points``."""
    hits = 0
    for query_id, neighbours in (
        results.toPandas().sort_values("rank").groupby("query_id")
    ):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        assert (
            neighbours["rank"].tolist() == list(range(1, 11))
            and neighbours.score.is_monotonic_increasing
        )
        assert neighbours.score.to_numpy() == pytest.approx(
            distances[neighbours.vec_id], rel=1e-12
        )
        hits += len(set(neighbours.vec_id) & set(np.argsort(distances)[1:11]))
    return hits / (10 * len(points[::100]))


def test_recall_on_unclustered_vectors_across_shards_and_blocks(spark):
    points = np.random.default_rng(0).normal(size=(6000, 32))
    vectors = make_df(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    index = build_index(vectors, shard_rows=2500)
    query_vectors = vectors.where("vec_id % 100 = 0")
    recall = compute_recall(search(index, query_vectors, block_rows=25), points)
    assert recall >= 0.95
    assert measure_recall(index, query_vectors) == pytest.approx(recall)


def test_finds_clustered_vectors_with_small_candidate_set():
    rng = np.random.default_rng(1)
    points = (
        np.repeat(rng.normal(size=(200, 32)), 20, axis=0)
        + rng.normal(size=(4000, 32)) / 20
    )
    forest = build_forest(points, trees=8, leaf_size=32, k=10, recall=0.97, random=rng)
    candidates = forest.candidates(points[0], least=11)
    assert set(range(20)) <= set(candidates) and len(candidates) < 400


@pytest.mark.parametrize("size", [1, 2, 37, 100])
def test_traversal_visits_each_leaf_once_starting_with_leaves_containing_query(size):
    rng = np.random.default_rng(size)
    forest = build_forest(
        rng.normal(size=(size, 5)), trees=3, leaf_size=4, k=2, recall=0.9, random=rng
    )
    for point_id, vector in enumerate(forest.points):
        leaves = list(forest.leaves(vector))
        assert np.bincount(forest.members(leaves)).tolist() == [3] * size
        assert (
            leaves[:3]
            == forest.leaves_with(point_id)
            == [leaf for leaf in leaves if point_id in forest.members([leaf])]
        )
    assert forest.candidates(forest.points[0], least=size).tolist() == list(range(size))


def test_edge_case_rows_and_ties(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_embeddings, 100),
        (None, [1.0, 1.0]),
        (90, [1.0, 2.0, 3.0]),
    ]
    rows += [(vec_id, [1.0, 0.0]) for vec_id in [*range(60), 1, 1]] + [(70, [4.0, 4.0])]
    vectors = make_df(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "'own' AS shard", "'own' AS rank"
    )
    results = search(
        build_index(vectors, shard_rows=30),
        vectors.where("vec_id IN (1, 70, 90) OR vec_id >= 100"),
        k=2,
    )
    assert sorted(collect_rows(results)) == [
        (1, 1, 0, 0),
        (1, 2, 2, 0),
        (70, 1, 0, 5),
        (70, 2, 1, 5),
    ]


@pytest.mark.parametrize(("size", "expected"), [(0, 0), (1, 0), (3, 6)])
def test_fewer_rows_than_neighbours(spark, size, expected):
    vectors = make_df(
        spark, VECTORS_SCHEMA, [(vec_id, [vec_id + 1.0]) for vec_id in range(size)]
    )
    assert search(build_index(vectors), vectors).count() == expected


def test_query_meets_recall_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    points = np.stack(
        table(data_dir, "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    assert compute_recall(queries.nearest_neighbours(spark, data_dir), points) >= 0.9

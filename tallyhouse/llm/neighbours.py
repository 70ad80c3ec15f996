"""Approximate nearest neighbour search over a sharded index of random-projection forests.

Input rows have a ``vec_id`` and an ``embedding``. A row is ignored if its ID is null or its vector
is null, empty, all zeros or has a null or non-finite component. Vectors of different dimensions
are never compared. Identical rows are deduplicated.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import arrow_schema, concat_ranges, run_bounds
from tallyhouse.llm.parts import serialize_arrays, deserialize_arrays
from tallyhouse.llm.projection_forest import Forest, build_forest
from tallyhouse.session import checkpoint

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class ForestIndex:
    """An index with one ``forest`` row per ``shard`` and vector dimension, which can be saved as a regular table."""

    forests: DataFrame
    shards: int


def build_index(
    vectors_df: DataFrame,
    k: int = 10,
    target_recall: float = 0.97,
    num_trees: int = 24,
    leaf_size: int = 48,
    shard_rows: int = 8192,
    seed: int = 0,
) -> ForestIndex:
    """Build an index, hash-partitioning the vectors by ID into shards of about ``shard_rows`` rows.

    Each shard uses brute-force search to calibrate how many leaves it must visit to reach
    ``target_recall`` at ``k``. Clustered vectors are therefore searched quickly, and evenly
    distributed ones more exhaustively. Identical vectors are stored as a single point in a forest,
    so that duplicates cannot fill up its leaves.
    """
    valid_df = _filter_valid_vectors(vectors_df)
    num_shards = valid_df.count() // shard_rows + 1

    def build_shard(shard: pa.Table) -> pa.Table:
        points, point_indices = np.unique(
            _to_embedding_matrix(shard), axis=0, return_inverse=True
        )
        forest = build_forest(
            points,
            num_trees,
            leaf_size,
            k,
            target_recall,
            np.random.default_rng([seed, shard["shard"][0].as_py()]),
        )
        order = np.lexsort([shard["vec_id"].to_numpy(), point_indices])
        id_arrays = {
            "ids": shard["vec_id"].to_numpy()[order],
            "id_bounds": run_bounds(point_indices[order]),
        }
        return shard.select(["shard", "width"])[:1].append_column(
            "forest", pa.array([serialize_arrays(forest._asdict() | id_arrays)])
        )

    sharded_df = valid_df.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), num_shards)
    ).distinct()
    forests_df = sharded_df.groupBy("shard", "width").applyInArrow(
        build_shard, "shard long, width int, forest binary"
    )
    return ForestIndex(checkpoint(forests_df), num_shards)


def search(
    index: ForestIndex,
    queries_df: DataFrame,
    k: int = 10,
    exact: bool = False,
    block_rows: int = 16384,
) -> DataFrame:
    """Search for each query's ``k`` nearest neighbours, excluding the query's own ID.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the exact Euclidean
    distance, with ties broken by the smaller ID. Each block of ``block_rows`` queries is searched
    against each shard in a separate task, which returns ``k`` rows per query. If ``exact`` is
    true, the trees are bypassed in favour of a brute-force search.
    """
    valid_queries_df = _filter_valid_vectors(queries_df).distinct()
    num_blocks = valid_queries_df.count() // block_rows + 1
    schema = arrow_schema(_NEIGHBOURS_SCHEMA)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return schema.empty_table()
        arrays = deserialize_arrays(shard["forest"][0].as_py())
        ids = arrays.pop("ids")
        id_bounds = arrays.pop("id_bounds")
        forest = Forest(**arrays)
        id_counts = np.minimum(np.diff(id_bounds), k + 1)
        results = []
        for query_id, query in zip(
            block["vec_id"].to_numpy(), _to_embedding_matrix(block), strict=True
        ):
            points = (
                np.arange(len(forest.points))
                if exact
                else forest.candidates(query, k + 1)
            )
            distances = forest.distances(query, points)
            is_nearest = distances <= np.sort(distances)[: k + 1][-1]
            points = points[is_nearest]
            distances = distances[is_nearest]
            vec_ids = ids[concat_ranges(id_bounds[points], id_counts[points])]
            scores = np.repeat(distances, id_counts[points])
            order = np.lexsort([vec_ids, scores])
            top_k = order[vec_ids[order] != query_id][:k]
            results.append(
                (np.full(len(top_k), query_id), vec_ids[top_k], scores[top_k])
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results, strict=True)],
            schema=schema,
        )

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

    cogroup_keys = ["shard", "block", "width"]
    grouped_forests = index.forests.withColumn(
        "block", explode_range(num_blocks)
    ).groupBy(*cogroup_keys)
    replicated_queries_df = valid_queries_df.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), num_blocks)
    ).withColumn("shard", explode_range(index.shards))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        grouped_forests.cogroup(replicated_queries_df.groupBy(*cogroup_keys))
        .applyInArrow(search_shard, _NEIGHBOURS_SCHEMA)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def measure_recall(index: ForestIndex, queries_df: DataFrame, k: int = 10) -> float:
    """Return the recall@k of :func:`search` against exact search, or 1 if the queries have no true neighbours."""
    approx_df = search(index, queries_df, k).select(
        "query_id", "vec_id", F.lit(1.0).alias("hit")
    )
    ground_truth_df = search(index, queries_df, k, exact=True).join(
        approx_df, ["query_id", "vec_id"], "left"
    )
    return ground_truth_df.agg(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0.0))), F.lit(1.0))
    ).first()[0]


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    return vectors_df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(embedding, lambda value: value != 0)
    ).select(
        F.col("vec_id").cast("long"),
        embedding.alias("embedding"),
        F.size(embedding).alias("width"),
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), -1)

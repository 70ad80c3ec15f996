"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint, get_shared_folder
from tallyhouse.sources.files import StoragePath, escape_glob


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` with an edge (``source``, ``target``) to another node.

    The label is one of the component's own nodes. Uses randomised contraction
    (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour that comes first in a
    pseudo-random order. The number of iterations is logarithmic in the size of the largest component,
    even for a long chain, and each iteration processes only the remaining edges.
    """
    label_mappings: list[DataFrame] = []
    with StoragePath(
        edges.sparkSession, get_shared_folder(edges.sparkSession)
    ).drafts() as staging_dir:
        remaining_edges = _materialize_distinct_edges(edges, staging_dir / "0")
        while not remaining_edges.isEmpty():
            label_mappings.append(
                _pick_representatives(remaining_edges, seed=len(label_mappings))
            )
            for endpoint in ("source", "target"):
                remaining_edges = _relabel(
                    remaining_edges, endpoint, label_mappings[-1]
                )
            remaining_edges = _materialize_distinct_edges(
                remaining_edges, staging_dir / str(len(label_mappings))
            )

    if not label_mappings:
        return edges.selectExpr("source AS node", "source AS component").limit(0)
    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        labels = _relabel(mapping, "component", labels)
    return labels


def _materialize_distinct_edges(edges: DataFrame, output_dir: StoragePath) -> DataFrame:
    """Drop self-loops and duplicate undirected edges, then write the result to Parquet and read it back.

    A checkpoint would propagate the optimizer's size estimate, which the joins cube on every
    iteration. After a dozen iterations, computing that estimate takes longer than all the jobs.
    """
    endpoints = [
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    ]
    distinct_edges = edges.filter("source != target").select(*endpoints).distinct()
    distinct_edges.write.parquet(output_dir.path)
    return edges.sparkSession.read.schema(distinct_edges.schema).parquet(
        escape_glob(output_dir.path)
    )


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the one with the smallest seeded hash among itself and its neighbours."""

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_endpoint = F.when(
        hash_node("source") < hash_node("target"), F.col("source")
    ).otherwise(F.col("target"))
    return checkpoint(
        edges.select(
            F.explode(F.array("source", "target")).alias("node"),
            min_endpoint.alias("component"),
        )
        .groupBy("node")
        .agg(F.min_by("component", hash_node("component")).alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        df.join(label_lookup, column, "left")
        .withColumn(column, F.coalesce("_label", column))
        .select(*df.columns)
    )

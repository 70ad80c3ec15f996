"""Connected components by union-find over a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import ScratchStorage


def union_find(edges: DataFrame, scratch: ScratchStorage, name: str) -> DataFrame:
    """Return the ``root`` of each non-root ``node`` in the graph given by ``edges`` (``source``, ``target``).

    The root is the smallest node in its component. Each iteration merges every root into its smallest
    adjacent root, then compresses all paths by pointer jumping. The iteration count is logarithmic in
    the size of the largest component, and each iteration processes only the unresolved edges.
    """
    parents = None
    while True:
        new_parents = (
            edges.filter("source != target")
            .groupBy(F.greatest("source", "target").alias("node"))
            .agg(F.min(F.least("source", "target")).alias("root"))
        )
        parents = scratch.store(
            name, new_parents if parents is None else parents.union(new_parents)
        )
        while not parents.join(
            parents.select(F.col("node").alias("root")), "root", "left_semi"
        ).isEmpty():
            parents = scratch.store(name, _replace_with_root(parents, "root", parents))
        root_edges = _replace_with_root(
            _replace_with_root(edges, "source", parents), "target", parents
        )
        edges = scratch.store(
            f"{name}_links", root_edges.filter("source != target").distinct()
        )
        if edges.isEmpty():
            return parents


def _replace_with_root(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    lookup = parents.select(F.col("node").alias(column), F.col("root").alias("parent"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("parent", column))
        .select(*df.columns)
    )

"""A forest of random-projection trees over the vectors of one index shard."""

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import concat_ranges

_NUM_PROBES = 64
# Small enough for a batch of difference vectors to fit in the CPU cache.
_COMPARISON_BATCH_BYTES = 2**18


class Forest(NamedTuple):
    """Balanced trees in heap layout: node ``n`` has the children ``2n`` and ``2n + 1``, and 1 is the root.

    A point goes right if its projection on the node's ``normal`` exceeds the ``threshold``.
    ``order[tree]`` lists the point indices grouped by leaf. A search visits ``budget`` leaves.
    """

    points: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray
    order: np.ndarray
    budget: int

    def leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order. Ids start at 0 and are consecutive across trees.

        All trees share one priority queue. The cost of a branch is the sum of squared distances to
        the hyperplanes that separate it from the query.
        """
        trees, first_leaf = self.thresholds.shape
        # A shard has so few hyperplanes that one matrix product is cheaper than a dot product per visited node.
        margins = (self.normals @ query - self.thresholds).tolist()
        queue = [(0.0, tree, 1) for tree in range(trees)]
        while queue:
            cost, tree, node = heappop(queue)
            while node < first_leaf:
                margin = margins[tree][node]
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield tree * first_leaf + node - first_leaf

    def members(self, leaves: Iterable[int]) -> np.ndarray:
        """Return the concatenated point indices of ``leaves``."""
        leaf_ids = np.fromiter(leaves, np.int64)
        leaves_per_tree = self.thresholds.shape[1]
        num_points = len(self.points)
        starts = leaf_ids * num_points // leaves_per_tree
        ends = (leaf_ids + 1) * num_points // leaves_per_tree
        return self.order.take(concat_ranges(starts, ends - starts))

    def leaves_with(self, point_index: int) -> list[int]:
        """Return the id of the leaf that contains ``point_index`` in each tree."""
        positions = np.flatnonzero(self.order == point_index)
        return (
            ((positions + 1) * self.thresholds.shape[1] - 1) // len(self.points)
        ).tolist()

    def candidates(self, query: np.ndarray, least: int) -> np.ndarray:
        """Return the point indices in the best ``budget`` leaves, visiting more until ``least`` points are found."""
        leaves = self.leaves(query)
        seen = np.zeros(len(self.points), bool)
        seen[self.members(islice(leaves, int(self.budget)))] = True
        for leaf in leaves:
            if np.count_nonzero(seen) >= least:
                break
            seen[self.members([leaf])] = True
        return np.flatnonzero(seen)

    def distances(self, query: np.ndarray, point_indices: np.ndarray) -> np.ndarray:
        """Compute exact Euclidean distances from ``query`` to the given points in double precision."""
        squared_distances = np.empty(len(point_indices))
        batch_size = _COMPARISON_BATCH_BYTES // query.nbytes + 1
        for start in range(0, len(point_indices), batch_size):
            differences = self.points.take(
                point_indices[start : start + batch_size], axis=0
            )
            differences -= query
            squared_distances[start : start + batch_size] = np.einsum(
                "ij,ij->i", differences, differences
            )
        return np.sqrt(squared_distances)


def build_forest(
    points: np.ndarray,
    trees: int,
    leaf_size: int,
    k: int,
    recall: float,
    random: np.random.Generator,
) -> Forest:
    """Build a forest over distinct ``points`` and calibrate its search budget to the target ``recall`` at ``k``.

    Each node splits its points at the median of their projections on the line through two random points.
    """
    num_points = len(points)
    depth = ((num_points - 1) // max(leaf_size, 2)).bit_length()
    # Normals are rounded to single precision, which halves their size in the compressed index.
    normals = np.zeros((trees, 2**depth, points.shape[1]), np.float32)
    thresholds = np.zeros((trees, 2**depth))
    orders = np.tile(np.arange(num_points, dtype=np.int32), (trees, 1))
    for tree, order in enumerate(orders):
        for level in range(depth):
            for node, (start, end) in enumerate(
                pairwise(np.arange(2**level + 1) * num_points >> level), 2**level
            ):
                node_points = points[order[start:end]]
                pivot_a, pivot_b = node_points[
                    random.choice(len(node_points), 2, replace=False)
                ]
                normals[tree, node] = (pivot_a - pivot_b) / max(
                    np.linalg.norm(pivot_a - pivot_b), np.finfo(float).tiny
                )
                projections = node_points @ normals[tree, node]
                sorted_indices = np.argsort(projections)
                split_index = (
                    (2 * (node - 2**level) + 1) * num_points >> level + 1
                ) - start
                thresholds[tree, node] = projections[
                    sorted_indices[split_index - 1 : split_index + 1]
                ].mean()
                order[start:end] = order[start:end][sorted_indices]
    forest = Forest(points, normals.astype(float), thresholds, orders, trees)
    visit_counts = [
        _leaves_needed(forest, probe, k)
        for probe in random.permutation(num_points)[:_NUM_PROBES]
    ]
    return forest._replace(
        budget=max(
            trees, int(np.quantile(np.concatenate([[1], *visit_counts]), recall)) + 1
        )
    )


def _leaves_needed(forest: Forest, probe: int, k: int) -> list[int]:
    """Count the leaves that a search from point ``probe`` visits to find each of its ``k`` exact nearest neighbours."""
    query = forest.points[probe]
    nearest = np.argsort(forest.distances(query, np.arange(len(forest.points))))[
        1 : k + 1
    ]
    remaining, visit_counts = [
        set(forest.leaves_with(point_index)) for point_index in nearest.tolist()
    ], []
    for num_visited, leaf in enumerate(forest.leaves(query), 1):
        visit_counts += [
            num_visited for neighbour_leaves in remaining if leaf in neighbour_leaves
        ]
        remaining = [
            neighbour_leaves
            for neighbour_leaves in remaining
            if leaf not in neighbour_leaves
        ]
        if not remaining:
            break
    return visit_counts

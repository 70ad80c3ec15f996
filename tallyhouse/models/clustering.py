"""K-means clustering of districts by vote profile."""

from __future__ import annotations

import logging
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhouse.models.profiles import get_largest_parties, build_vote_profiles
from tallyhouse.operators.candidacies import get_candidacies_with_votes
from tallyhouse.schema import DOUBLE, LONG, struct_of
from tallyhouse.session import checkpoint, create_small_df

log = logging.getLogger(__name__)

# A run has converged when at most this fraction of districts would be reassigned.
_CONVERGENCE_TOLERANCE = 0.002
_RUNS_SCHEMA = struct_of(
    run=LONG, centres=ArrayType(ArrayType(DOUBLE)), former=ArrayType(ArrayType(DOUBLE))
)

_Points = list[list[float]]


@dataclass(frozen=True)
class Cluster:
    """A cluster's district count and mean vote fraction per party."""

    size: int
    mean_profile: dict[str, float]


@dataclass(frozen=True)
class DistrictClusters:
    """Clusters indexed by id, with each district's ``cluster`` and ``distance`` to its centroid."""

    clusters: list[Cluster]
    districts: DataFrame


@dataclass(frozen=True, order=True)
class _KMeansFit:
    """State of one k-means run: its ``centres``, and the size and mean of the cluster assigned to each."""

    squared_error: float
    run: int
    centres: _Points
    sizes: list[int]
    means: _Points


def cluster_districts(
    facts: DataFrame,
    year: int = 2024,
    num_clusters: int = 5,
    num_parties: int = 8,
    seed: int = 0,
    num_runs: int = 6,
    max_passes: int = 300,
) -> DistrictClusters:
    """Cluster one election's districts by the vote fractions of the largest parties.

    Keeps the best of ``num_runs`` k-means++ runs. All runs share the same aggregations over all districts,
    and only centroids are collected to the driver. Raises ``ArithmeticError`` if a run does not converge
    within ``max_passes``. MLlib's k-means is not used because its results depend on the partitioning.
    """
    candidacies = checkpoint(get_candidacies_with_votes(facts, year))
    parties = get_largest_parties(candidacies, num_parties)
    k_means = KMeans(
        checkpoint(build_vote_profiles(candidacies, parties)),
        num_clusters,
        len(parties),
    )
    best = min(k_means.refine(k_means.starting_centres(num_runs, seed), max_passes))

    clusters = [
        Cluster(n, dict(zip(parties, mean, strict=True)))
        for n, mean in zip(best.sizes, best.means, strict=True)
    ]
    for cluster_id, cluster in enumerate(clusters):
        log.info(
            "cluster %d: %d districts, mean profile %s",
            cluster_id,
            cluster.size,
            cluster.mean_profile,
        )
    districts = k_means.assign([(best.run, best.means, best.centres)]).selectExpr(
        "district_code",
        "total_votes",
        "former_cluster AS cluster",
        "sqrt(get(gaps, int(former_cluster))) AS distance",
    )
    return DistrictClusters(clusters, districts)


@dataclass(frozen=True)
class KMeans:
    """K-means over each district's ``profile``, with one Spark aggregation per iteration."""

    profiles: DataFrame
    clusters: int
    dimensions: int

    def assign(self, runs: list[tuple[int, _Points, _Points]]) -> DataFrame:
        """Assign each district to its nearest current and previous centroid, returning one row per district and run."""
        centroids_df = create_small_df(self.profiles.sparkSession, runs, _RUNS_SCHEMA)
        return (
            self.profiles.withColumn("run", F.explode(F.lit([run for run, *_ in runs])))
            .join(F.broadcast(centroids_df), "run")
            .withColumns(
                {
                    "gaps": self._squared_distances("centres"),
                    "former_gaps": self._squared_distances("former"),
                }
            )
            .selectExpr(
                "*",
                "array_min(gaps) AS gap",
                "array_position(gaps, gap) - 1 AS cluster",
                "array_position(former_gaps, array_min(former_gaps)) - 1 AS former_cluster",
            )
        )

    def _squared_distances(self, centroids_col: str) -> Column:
        terms = [
            f"power(profile[{i}] - centre[{i}], 2)" for i in range(self.dimensions)
        ]
        return F.expr(
            f"transform({centroids_col}, centre -> {' + '.join(terms) or '0D'})"
        )

    def starting_centres(self, num_runs: int, seed: int) -> list[_Points]:
        """Sample initial centroids with k-means++, weighting by squared distance to the nearest chosen centroid.

        Each district gets a hash-based exponential sampling key with its weight as the rate; the smallest is selected.
        """
        centroids: list[_Points] = [[] for _ in range(num_runs)]
        for cluster_id in range(self.clusters):
            hash_bits = F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), F.lit(cluster_id), "run", "district_code"), 12
            )
            sampling_key = -F.log((hash_bits + 0.5) / 2**52) / F.coalesce(
                "gap", F.lit(1.0)
            )
            eligible_df = self.assign(
                [(run, points, []) for run, points in enumerate(centroids)]
            ).filter("gap IS NULL OR gap > 0")
            for run, profile in (
                eligible_df.groupBy("run")
                .agg(F.min_by("profile", sampling_key))
                .collect()
            ):
                centroids[run].append(profile)
        return centroids

    def refine(
        self, initial_centroids: list[_Points], max_passes: int
    ) -> list[_KMeansFit]:
        """Apply Lloyd's algorithm to all runs. Reseed empty clusters with the district farthest from its centroid."""
        active = [
            _KMeansFit(0.0, run, [], [], points)
            for run, points in enumerate(initial_centroids)
        ]
        converged = []
        for _ in range(max_passes):
            stats_by_run = self._cluster_totals(active)
            fits = active
            active = []
            for fit in fits:
                rows = stats_by_run[fit.run]
                num_empty = len(fit.means) - len(rows)
                # Round off floating-point noise, which varies with summation order.
                error = float(f"{sum(row['error'] for row in rows):.8g}")
                means = [[round(value, 9) for value in row["mean"]] for row in rows]
                if num_empty:
                    _, farthest = max(row["farthest"] for row in rows)
                    active.append(
                        _KMeansFit(
                            error, fit.run, [], [], means + [farthest] * num_empty
                        )
                    )
                elif sum(row["moved"] for row in rows) <= _CONVERGENCE_TOLERANCE * sum(
                    fit.sizes
                ):
                    converged.append(
                        _KMeansFit(error, fit.run, fit.centres, fit.sizes, fit.means)
                    )
                else:
                    active.append(
                        _KMeansFit(
                            error,
                            fit.run,
                            fit.means,
                            [row["size"] for row in rows],
                            means,
                        )
                    )
            if not active:
                return converged
        raise ArithmeticError(f"the clusters did not settle in {max_passes} passes")

    def _cluster_totals(self, fits: list[_KMeansFit]) -> dict[int, list[Row]]:
        stats_df = (
            self.assign([(fit.run, fit.means, fit.centres) for fit in fits])
            .groupBy("run", "cluster")
            .agg(
                F.count("*").alias("size"),
                F.array(
                    *(F.avg(F.col("profile")[i]) for i in range(self.dimensions))
                ).alias("mean"),
                F.count_if(F.expr("cluster IS DISTINCT FROM former_cluster")).alias(
                    "moved"
                ),
                F.sum("gap").alias("error"),
                F.max(F.struct("gap", "profile")).alias("farthest"),
            )
        )
        stats_by_run = defaultdict(list)
        for row in sorted(stats_df.collect()):
            stats_by_run[row["run"]].append(row)
        return stats_by_run

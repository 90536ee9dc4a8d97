"""K-means on points weighted by ``row_count``, fitted for several values of k at once.

Centres are initialised with k-means|| (Bahmani et al., VLDB 2012) and refined with Lloyd's algorithm. Each pass
scans all points and is shared by all fits, and only a few aggregates per centre are shuffled or collected. Sampling
is hash-based and, unlike Spark ML's, respects the weights and does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, log1p, try_divide

from tillwatch.functions.linear import double_literal
from tillwatch.operators.sampling import uniform

MAX_ITERATIONS = 20
# A fit has converged when every centre is within this distance of its cluster's mean.
TOLERANCE = 1e-4

INIT_STEPS = 2
CANDIDATES_PER_STEP = 16
RESTARTS = 10

# Up to this many centres are passed as data, so every iteration reuses the same generated code. Above that,
# they are inlined as literals to keep the generated code small enough for the JIT compiler.
_CENTERS_AS_DATA_THRESHOLD = 12
_ZERO_DISTANCE_TOLERANCE = 1e-20


class ClusterStats(NamedTuple):
    """Cluster centres, each with the count, mean and sum of squared distances of its assigned rows."""

    centers: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    costs: np.ndarray
    iterations: int = 0


@dataclass(frozen=True)
class KMeans:
    """Clusters ``points`` on ``features``, assigning cluster IDs by sorting the centres on those columns.

    ``identity`` lists the columns that uniquely identify a point, free of rounding error from scaling.
    """

    points: DataFrame
    features: Sequence[str]
    identity: Sequence[str]
    seed: int

    def fit(self, k_values: Sequence[int]) -> dict[int, ClusterStats]:
        """Run k-means for each ``k``. No cluster is left empty, and fewer than ``k`` points give fewer clusters."""
        candidates = self._candidates(max(CANDIDATES_PER_STEP, *k_values))
        active_centers = {
            k: _cluster_candidates(candidates, k, np.random.default_rng([self.seed, k]))
            for k in k_values
        }
        stats_by_k = {}
        for iteration in range(MAX_ITERATIONS + 1):
            for k, stats in self._cells(active_centers).items():
                max_shift = np.linalg.norm(stats.means - stats.centers, axis=1).max()
                if (
                    iteration == MAX_ITERATIONS
                    or iteration
                    and max_shift <= TOLERANCE
                    and stats.sizes.all()
                ):
                    stats_by_k[k] = stats._replace(iterations=iteration)
                    del active_centers[k]
                else:
                    active_centers[k] = self._filled_up(stats.means[stats.sizes > 0], k)
            if not active_centers:
                break
        return {k: stats_by_k[k] for k in k_values}

    def _candidates(self, candidates_per_step: int) -> ClusterStats:
        """Sample candidate centres: one row uniformly, then batches weighted by squared distance to earlier ones."""
        initial_df = self.points.withColumn("_distance", lit(1.0))
        candidates = self._first_by(initial_df, self._waiting_time(0), 1)
        for step in range(1, INIT_STEPS + 1):
            candidates = np.vstack(
                [
                    candidates,
                    self._first_by(
                        self._nearest({0: candidates}),
                        self._waiting_time(step),
                        candidates_per_step,
                    ),
                ]
            )
        return self._cells({0: candidates})[0]

    def _waiting_time(self, step: int) -> Column:
        """Return an exponential sort key whose smallest values form a cost-weighted sample without replacement."""
        exponential_variate = -log1p(
            -uniform(lit(self.seed), lit(step), *self.identity)
        )
        return try_divide(exponential_variate, col("row_count") * col("_distance"))

    def _filled_up(self, centers: np.ndarray, k: int) -> np.ndarray:
        """Reseed missing centres with the points farthest from their nearest centre."""
        if num_missing := k - len(centers):
            return np.vstack(
                [
                    centers,
                    self._first_by(
                        self._nearest({0: centers}), -col("_distance"), num_missing
                    ),
                ]
            )
        return centers

    def _first_by(
        self, points_df: DataFrame, sort_key: Column, limit: int
    ) -> np.ndarray:
        """Collect the first ``limit`` points by ``sort_key``, dropping any that are already centres."""
        ranked_df = points_df.select(
            sort_key.alias("_rank"), "_distance", *self.features
        )
        rows = ranked_df.orderBy(asc_nulls_last("_rank"), *self.features).take(limit)
        return np.reshape(
            [
                point
                for _, distance, *point in rows
                if distance > _ZERO_DISTANCE_TOLERANCE
            ],
            (-1, len(self.features)),
        )

    def _cells(
        self, centers_by_fit: Mapping[int, np.ndarray]
    ) -> dict[int, ClusterStats]:
        sorted_centers = {
            fit_id: centers[np.lexsort(centers.T[::-1])]
            for fit_id, centers in centers_by_fit.items()
        }
        weighted_sums = [
            expr(f"sum(`{name}` * row_count)") for name in ("_distance", *self.features)
        ]
        stats_df = (
            self._nearest(sorted_centers)
            .groupBy("_fit", "_cell")
            .agg(F.sum("row_count"), *weighted_sums)
        )
        stats_by_fit = {
            fit_id: ClusterStats(
                centers,
                np.zeros(len(centers), np.int64),
                centers.copy(),
                np.zeros(len(centers)),
            )
            for fit_id, centers in sorted_centers.items()
        }
        for fit_id, cluster_id, size, cost, *feature_sums in stats_df.collect():
            stats = stats_by_fit[fit_id]
            (
                stats.sizes[cluster_id],
                stats.costs[cluster_id],
                stats.means[cluster_id],
            ) = (size, cost, np.divide(feature_sums, size))
        return stats_by_fit

    def _nearest(self, centers_by_fit: Mapping[int, np.ndarray]) -> DataFrame:
        """Return one row per point and ``_fit``, with the nearest centre's index (``_cell``) and squared ``_distance``."""
        max_centers = max(map(len, centers_by_fit.values()))
        num_features = len(self.features)
        literals_by_fit = {
            fit_id: list(map(double_literal, centers.flat))
            for fit_id, centers in centers_by_fit.items()
        }
        if len(centers_by_fit) == 1 and max_centers > _CENTERS_AS_DATA_THRESHOLD:
            ((fit_id, coordinate_exprs),) = literals_by_fit.items()
            fit_expr = f"{fit_id} AS _fit"
        else:
            coordinate_exprs = [
                f"get(_centers, {index})" for index in range(max_centers * num_features)
            ]
            fit_structs = ", ".join(
                f"struct({fit_id}, array({', '.join(literals)}))"
                for fit_id, literals in literals_by_fit.items()
            )
            fit_expr = f"inline(array({fit_structs})) AS (_fit, _centers)"

        def build_distance_expr(center: Sequence[str]) -> str:
            # ifnull makes the column non-nullable, so the generated code skips a null check on every term.
            return " + ".join(
                f"pow(ifnull(`{name}`, 0) - {value}, 2)"
                for name, value in zip(self.features, center)
            )

        distances_expr = f"array({', '.join(map(build_distance_expr, batched(coordinate_exprs, num_features)))})"
        return (
            self.points.selectExpr("*", fit_expr)
            .selectExpr("*", f"{distances_expr} AS _distances")
            .selectExpr(
                "*",
                "array_min(_distances) AS _distance",
                "array_position(_distances, array_min(_distances)) - 1 AS _cell",
            )
        )


def _cluster_candidates(
    candidates: ClusterStats, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Cluster the weighted candidates on the driver and keep the lowest-cost restart (the final step of k-means||)."""
    points = candidates.means[candidates.sizes > 0]
    weights = candidates.sizes[candidates.sizes > 0]
    if len(points) <= k:
        return points

    def squared_distances(centers: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centers) ** 2).sum(axis=2)

    def run_local_kmeans() -> np.ndarray:
        centers = rng.choice(points, 1, p=weights / weights.sum())
        while len(centers) < k:
            costs = weights * squared_distances(centers).min(axis=1)
            centers = np.vstack([centers, rng.choice(points, p=costs / costs.sum())])
        for _ in range(MAX_ITERATIONS):
            assignments = squared_distances(centers).argmin(axis=1)
            assignment_weights = (
                assignments == np.unique(assignments)[:, None]
            ) * weights
            centers = (
                assignment_weights
                @ points
                / assignment_weights.sum(axis=1, keepdims=True)
            )
        return centers

    return min(
        (run_local_kmeans() for _ in range(RESTARTS)),
        key=lambda centers: weights @ squared_distances(centers).min(axis=1),
    )

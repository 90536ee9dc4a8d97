"""K-means customer segmentation on membership tier, total spend and items purchased."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    isnotnull,
    when,
)

from tillwatch.functions.linear import squared_distance
from tillwatch.functions.rules import TIERS, membership_rank
from tillwatch.functions.values import is_finite
from tillwatch.models.kmeans import ClusterStats, KMeans
from tillwatch.models.saving import PersistableModel, read_settings, write_settings
from tillwatch.models.scaling import StandardScaling
from tillwatch.operators.evaluation import with_silhouettes
from tillwatch.operators.sampling import SEED
from tillwatch.runtime import (
    map_concurrently,
    create_local_df,
    materialize,
    run_concurrently,
)
from tillwatch.sources.filesystem import HadoopPath

SOURCE_COLUMNS = ("customer_id", "membership_type", "total_spend", "items_purchased")
SEGMENT_FEATURES = ("membership_rank", "total_spend", "items_purchased")
SCALED_FEATURES = ("scaled_rank", "scaled_spend", "scaled_items")
CLUSTER_FIT_SCHEMA = "k int, cluster int, center_rank double, center_spend double, center_items double, row_count bigint"

CLUSTER_COUNT = 4
ELBOW_K_VALUES = range(2, 11)

# Cluster IDs are assigned in ascending order of spend, with the other features as tie-breakers.
CLUSTER_SORT_COLUMNS = ("scaled_spend", "scaled_rank", "scaled_items")


def is_clusterable() -> Column:
    """Return a predicate for rows with a known tier, a finite spend and a non-null item count."""
    return (
        col("membership_type").isin(*TIERS)
        & is_finite("total_spend")
        & isnotnull("items_purchased")
    )


def filter_clusterable_rows(df: DataFrame) -> DataFrame:
    """Filter to clusterable rows and add ``membership_rank``."""
    return df.filter(is_clusterable()).withColumn("membership_rank", membership_rank())


def fit_segment_scaling(df: DataFrame) -> StandardScaling:
    """Fit standard scaling for the three segment features on the clusterable rows."""
    return StandardScaling.fit(filter_clusterable_rows(df), SEGMENT_FEATURES)


def with_segment_features(df: DataFrame, scaling: StandardScaling) -> DataFrame:
    """Add ``membership_rank`` and the scaled features. Scaled features are null for non-clusterable rows."""
    scaled_df = scaling.transform(
        df.withColumn("membership_rank", membership_rank()), SCALED_FEATURES
    )
    return scaled_df.withColumns(
        {name: when(is_clusterable(), col(name)) for name in SCALED_FEATURES}
    )


@dataclass(frozen=True)
class CustomerClusters(PersistableModel):
    """Feature scaling and centres fitted for ``count`` clusters. A centre's index is its cluster ID."""

    scaling: StandardScaling
    centers: Sequence[Sequence[float]]
    count: int
    seed: int

    @classmethod
    def fit(
        cls, df: DataFrame, k: int = CLUSTER_COUNT, seed: int = SEED
    ) -> CustomerClusters:
        return WeightedCustomerPoints.of(df, seed).cluster(k).model

    def assign(self, df: DataFrame) -> DataFrame:
        """Return the clusterable rows with ``cluster`` and ``squared_distance``. Supports batch and streaming."""
        return self.nearest(
            self.scaling.transform(filter_clusterable_rows(df), SCALED_FEATURES)
        )

    def nearest(self, scaled_df: DataFrame) -> DataFrame:
        """Add the nearest ``cluster`` (lowest ID on ties) and ``squared_distance``, or nulls if there are no centres."""
        distances = [
            squared_distance(SCALED_FEATURES, center) for center in self.centers
        ]
        return (
            scaled_df.withColumn("_distances", array(*distances).cast("array<double>"))
            .withColumn("squared_distance", array_min("_distances"))
            .withColumn(
                "cluster",
                (array_position("_distances", col("squared_distance")) - 1).cast("int"),
            )
            .select(*scaled_df.columns, "cluster", "squared_distance")
        )

    def write(self, model_dir: HadoopPath) -> None:
        write_settings(
            model_dir,
            "clusters",
            {"centers": self.centers, "count": self.count, "seed": self.seed},
        )
        self.scaling.write(model_dir)

    @classmethod
    def read(cls, model_dir: HadoopPath) -> Self:
        return cls(
            StandardScaling.read(model_dir), **read_settings(model_dir, "clusters")
        )


class ClusterFit(NamedTuple):
    """A fitted model with its cluster sizes, cost (sum of squared distances) and iteration count."""

    model: CustomerClusters
    sizes: dict[int, int]
    cost: float
    iterations: int


@dataclass(frozen=True)
class WeightedCustomerPoints:
    """Clusterable customers deduplicated into distinct points, each weighted by its ``row_count``.

    K-means on the weighted points is equivalent to k-means on the rows. Tiers, spend amounts and item counts
    repeat, so a large table has far fewer points than rows, and is scanned only twice for any number of fits.
    """

    scaling: StandardScaling
    points: DataFrame
    seed: int

    @classmethod
    def of(cls, df: DataFrame, seed: int = SEED) -> Self:
        points_df = (
            filter_clusterable_rows(df)
            .groupBy(*SEGMENT_FEATURES)
            .agg(F.count("*").alias("row_count"))
        )
        scaling, points_df = run_concurrently(
            df.sparkSession,
            lambda: fit_segment_scaling(df),
            lambda: materialize(points_df),
        )
        return cls(scaling, scaling.transform(points_df, SCALED_FEATURES), seed)

    def cluster(self, k: int = CLUSTER_COUNT) -> ClusterFit:
        """Fit ``k`` clusters on all rows, or one per point if there are fewer than ``k`` points."""
        return self.cluster_each([k])[k]

    def cluster_each(
        self, k_values: Sequence[int] = ELBOW_K_VALUES
    ) -> dict[int, ClusterFit]:
        """Fit one model for each ``k``, sharing the passes over the points."""
        if min(k_values, default=0) < 1:
            raise ValueError("There must be at least one cluster.")
        if not self.scaling.row_count:
            return {
                k: ClusterFit(
                    CustomerClusters(self.scaling, [], k, self.seed), {}, 0.0, 0
                )
                for k in k_values
            }
        stats_by_k = KMeans(
            self.points, CLUSTER_SORT_COLUMNS, SEGMENT_FEATURES, self.seed
        ).fit(k_values)
        return {k: self._as_fit(k, stats) for k, stats in stats_by_k.items()}

    def costs(self, fits: Mapping[int, ClusterFit]) -> DataFrame:
        """Return the centre and row count per ``k`` and cluster, with the fit's total sum of squared distances."""
        return self._table(fits, ["cost"], {k: [fit.cost] for k, fit in fits.items()})

    def silhouettes(self, fits: Mapping[int, ClusterFit]) -> DataFrame:
        """Return the centre and row count per ``k`` and cluster, with the fit's overall mean silhouette scores.

        ``silhouette`` uses the scaled features that the clusters were fitted on.
        ``silhouette_unscaled`` uses the raw features, where spend dominates the distance.
        """
        feature_sets = {
            "silhouette": SCALED_FEATURES,
            "silhouette_unscaled": SEGMENT_FEATURES,
        }
        return self._table(
            fits, list(feature_sets), self.mean_silhouettes(fits, feature_sets)
        )

    def mean_silhouettes(
        self, fits: Mapping[int, ClusterFit], feature_sets: Mapping[str, Sequence[str]]
    ) -> dict[int, Row]:
        """Compute the mean silhouette score over all rows for each fit and named feature set."""

        def compute_means(k: int) -> Row:
            scored_df = with_silhouettes(
                fits[k].model.nearest(self.points),
                "cluster",
                feature_sets,
                col("row_count"),
            )
            return scored_df.agg(*map(_weighted_mean, feature_sets)).first()

        return map_concurrently(self.points.sparkSession, compute_means, fits)

    def _as_fit(self, k: int, stats: ClusterStats) -> ClusterFit:
        centers = stats.centers[
            :, [CLUSTER_SORT_COLUMNS.index(name) for name in SCALED_FEATURES]
        ]
        model = CustomerClusters(self.scaling, centers.tolist(), k, self.seed)
        return ClusterFit(
            model,
            dict(enumerate(stats.sizes.tolist())),
            float(stats.costs.sum()),
            stats.iterations,
        )

    def _table(
        self,
        fits: Mapping[int, ClusterFit],
        metric_names: list[str],
        metrics_by_k: Mapping[int, Sequence],
    ) -> DataFrame:
        rows = [
            (k, cluster_id, *center, fit.sizes.get(cluster_id, 0), *metrics_by_k[k])
            for k, fit in fits.items()
            for cluster_id, center in enumerate(fit.model.centers)
        ]
        return create_local_df(
            self.points.sparkSession,
            rows,
            ", ".join([CLUSTER_FIT_SCHEMA, *[f"{n} double" for n in metric_names]]),
        )


def compute_tier_silhouettes(df: DataFrame) -> DataFrame:
    """Compute per-tier and overall mean silhouette scores, treating membership tiers as clusters."""
    scaled_df = fit_segment_scaling(df).transform(
        filter_clusterable_rows(df), SCALED_FEATURES
    )
    tier_stats_df = materialize(
        with_silhouettes(scaled_df, "membership_type", {"silhouette": SCALED_FEATURES})
        .groupBy("membership_type")
        .agg(
            F.count("*").alias("row_count"), avg("silhouette").alias("tier_silhouette")
        )
    )
    return tier_stats_df.withColumn(
        "silhouette", tier_stats_df.agg(_weighted_mean("tier_silhouette")).scalar()
    )


def _weighted_mean(name: str) -> Column:
    return F.sum(col(name) * col("row_count")) / F.sum("row_count")

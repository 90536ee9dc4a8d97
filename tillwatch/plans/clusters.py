"""Customer segmentation queries: k-means over membership tier, spend and items purchased."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.segmentation import select_best_segmentation
from tillwatch.models.clusters import (
    SCALED_FEATURES,
    SEGMENT_FEATURES,
    SOURCE_COLUMNS,
    CustomerClusters,
    WeightedCustomerPoints,
    fit_segment_scaling,
    compute_tier_silhouettes,
    with_segment_features,
)
from tillwatch.operators import cluster_reports
from tillwatch.operators.moments import moments_per_group
from tillwatch.plans import sql_parts as sql
from tillwatch.plans.inputs import message_topic
from tillwatch.runtime import new_scratch_path
from tillwatch.schema import ID_FIELD
from tillwatch.sources.tables import read_customers
from tillwatch.streaming.running import StreamRun, await_queries
from tillwatch.streaming.scoring import start_cluster_assignment


def segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer row's tier rank, spend and items, plus scaled clustering features for valid rows."""
    customers = read_customers(spark, data_dir)
    features_df = with_segment_features(customers, fit_segment_scaling(customers))
    return features_df.select(ID_FIELD, *SEGMENT_FEATURES, *SCALED_FEATURES)


_SCALED_COLUMNS = ", ".join(
    f"CASE WHEN usable THEN coalesce({name} / {sql.stddev_or_null(name, 'ranked WHERE usable')}, 0) END AS {scaled}"
    for name, scaled in zip(SEGMENT_FEATURES, SCALED_FEATURES)
)
_SCALED_CTES = f"""
ranked AS (
    SELECT *, CASE membership_type WHEN 'Bronze' THEN 0 WHEN 'Silver' THEN 1 WHEN 'Gold' THEN 2 END
              AS membership_rank,
           membership_rank IS NOT NULL AND isfinite(total_spend) AND items_purchased IS NOT NULL AS usable
    FROM customer_records
),
scaled AS (SELECT *, {_SCALED_COLUMNS} FROM ranked)"""
SEGMENT_FEATURES_SQL = f"""
WITH {_SCALED_CTES}
SELECT customer_id, membership_rank, total_spend, items_purchased, scaled_rank, scaled_spend, scaled_items
FROM scaled
"""


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cluster (k=4, numbered by ascending spend) and squared distance to its centroid."""
    return _clustered(spark, data_dir).select(
        *SOURCE_COLUMNS, "cluster", "squared_distance"
    )


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroids and cost for k from 2 to 10, for choosing k with the elbow method."""
    points = WeightedCustomerPoints.of(read_customers(spark, data_dir))
    return points.costs(points.cluster_each())


def kmeans_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare k=3 and k=4 by mean silhouette score."""
    points = WeightedCustomerPoints.of(read_customers(spark, data_dir))
    return points.silhouettes(points.cluster_each([3, 4]))


def choose_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best k from 2 to 10 by silhouette score, save the model and return each customer's cluster."""
    return select_best_segmentation(
        read_customers(spark, data_dir), new_scratch_path(spark, "segments")
    )


def tier_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the membership tiers, as the baseline that k-means should beat."""
    return compute_tier_silhouettes(read_customers(spark, data_dir))


TIER_SILHOUETTE_SQL = f"""
WITH {_SCALED_CTES},
tiers AS (
    SELECT membership_type AS tier, count(*) AS size,
           [avg(scaled_rank), avg(scaled_spend), avg(scaled_items)] AS center,
           var_pop(scaled_rank) + var_pop(scaled_spend) + var_pop(scaled_items) AS spread
    FROM scaled WHERE usable GROUP BY tier
),
reaches AS (
    SELECT membership_type, list_transform(all_tiers, lambda t: {{
        own: t.tier = membership_type, size: t.size,
        distance: list_distance([scaled_rank, scaled_spend, scaled_items], t.center) ** 2 + t.spread
    }}) AS reach
    FROM (SELECT *, (SELECT list(tiers) FROM tiers) AS all_tiers FROM scaled WHERE usable)
),
distances AS (
    SELECT membership_type,
           list_min([r.distance * r.size / nullif(r.size - 1, 0) FOR r IN reach IF r.own]) AS a,
           list_min([r.distance FOR r IN reach IF NOT r.own]) AS b
    FROM reaches
),
silhouettes AS (
    SELECT membership_type, CASE WHEN b IS NOT NULL THEN coalesce((b - a) / greatest(a, b), 0) END AS value
    FROM distances
)
SELECT membership_type, count(*) AS row_count, avg(value) AS tier_silhouette,
       (SELECT avg(value) FROM silhouettes) AS silhouette
FROM silhouettes GROUP BY membership_type
"""


def cluster_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of customers per cluster, as pie chart data."""
    return cluster_reports.cluster_shares(_clustered(spark, data_dir))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, dispersion and range of tier rank, spend and items per cluster."""
    return moments_per_group(_clustered(spark, data_dir), "cluster", SEGMENT_FEATURES)


def cluster_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five example customers from each cluster."""
    return cluster_reports.top_rows_per_cluster(
        _clustered(spark, data_dir), SOURCE_COLUMNS
    )


def cluster_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize at-risk customers and spend at risk per cluster."""
    return cluster_reports.cluster_risk(_clustered(spark, data_dir))


def stream_cluster_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming message to a cluster using a saved model fitted on the customer table."""
    work_dir = new_scratch_path(spark, "cluster-assignment")
    model_path = f"{work_dir}/model"
    output_path = f"{work_dir}/assigned"
    CustomerClusters.fit(read_customers(spark, data_dir)).save(spark, model_path)
    await_queries(
        start_cluster_assignment(
            message_topic(spark, data_dir),
            model_path,
            output_path,
            StreamRun.once_in(work_dir),
        )
    )
    return spark.read.parquet(output_path)


def _clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = read_customers(spark, data_dir)
    return CustomerClusters.fit(customers).assign(customers)

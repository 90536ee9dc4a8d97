"""Run the full batch analysis of a CSV export and write its tables and models to one directory."""

from __future__ import annotations

from collections import ChainMap
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillwatch.jobs.anomalies import AnomalyProjection
from tillwatch.models.clusters import (
    ELBOW_K_VALUES,
    SEGMENT_FEATURES,
    SOURCE_COLUMNS,
    WeightedCustomerPoints,
)
from tillwatch.models.satisfaction import (
    LABEL,
    PREDICTION,
    SatisfactionClassifier,
    filter_labelled_rows,
)
from tillwatch.models.settings import DEFAULT_SETTINGS, ModelSettings
from tillwatch.operators import cluster_reports, profiling, segments
from tillwatch.operators.evaluation import accuracy
from tillwatch.operators.moments import moments_per_group
from tillwatch.operators.risk import filter_at_risk
from tillwatch.operators.sampling import TEST, held_out_rows, training_rows, with_split
from tillwatch.runtime import create_local_df, run_concurrently
from tillwatch.schema import CITY_KEY
from tillwatch.sources.exports import stage_export
from tillwatch.sources.filesystem import HadoopPath
from tillwatch.sources.storage import VersionedStore

SUMMARY_COLUMN_TYPES = {
    "record_count": "bigint",
    "segment_count": "bigint",
    "city_count": "bigint",
    "at_risk_count": "bigint",
    "clustered_count": "bigint",
    "complete_count": "bigint",
    "test_count": "bigint",
    "silhouette": "double",
    "accuracy": "double",
    "anomaly_count": "bigint",
}

SummaryMetrics = dict[str, float | None]


def write_report(
    spark: SparkSession,
    export_path: str,
    output_path: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Analyse the export, write the report to ``output_path``, and return its one-row ``summary`` table.

    The sections run concurrently, and the new report replaces the old one only when all are complete.
    The report includes the fitted detector: ``AnomalyDetector.load`` accepts ``output_path`` as a model path.
    """
    records = stage_export(spark, export_path)
    with VersionedStore(spark, output_path).publish() as version_dir:
        builder = _ReportBuilder(records, version_dir, settings)
        sections = [
            builder.profile,
            builder.segments,
            builder.clusters,
            builder.satisfaction,
            builder.anomalies,
        ]
        metrics = ChainMap(*run_concurrently(spark, *sections))
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in SUMMARY_COLUMN_TYPES.items()
        )
        builder.store(
            "summary",
            create_local_df(
                spark, [[metrics[name] for name in SUMMARY_COLUMN_TYPES]], schema
            ),
        )
    return read_report(spark, output_path, "summary")


def read_report(spark: SparkSession, output_path: str, table_name: str) -> DataFrame:
    """Read one table of the current report at ``output_path``."""
    return spark.read.parquet(
        (VersionedStore(spark, output_path).current() / table_name).uri
    )


@dataclass(frozen=True)
class _ReportBuilder:
    """Builds the report. Each section method writes its tables and returns summary metrics computed from them."""

    records: DataFrame
    folder: HadoopPath
    settings: ModelSettings

    def store(self, name: str, df: DataFrame) -> DataFrame:
        path = (self.folder / name).uri
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def profile(self) -> SummaryMetrics:
        records = self.records
        self.store("column_profile", profiling.exact_profile(records))
        self.store(
            "distinct_values",
            profiling.value_counts(records, profiling.string_columns(records)),
        )
        null_counts = self.store("null_counts", profiling.missing_counts(records))
        return {"record_count": null_counts.first().row_count}

    def segments(self) -> SummaryMetrics:
        records = self.records
        self.store(
            "items_by_city_membership", segments.items_per_city_and_tier(records)
        )
        return {
            "segment_count": self.store(
                "customer_segments", segments.spend_and_items(records)
            ).count(),
            "city_count": self.store(
                "city_segments", segments.spend_and_items(records, CITY_KEY)
            ).count(),
            "at_risk_count": self.store(
                "at_risk_customers", filter_at_risk(records)
            ).count(),
        }

    def clusters(self) -> SummaryMetrics:
        points = WeightedCustomerPoints.of(self.records, self.settings.seed)
        k = self.settings.clusters
        fits = points.cluster_each(sorted({*ELBOW_K_VALUES, k}))
        assigned = fits[k].model.assign(self.records)
        self.store("kmeans_elbow", points.costs(fits))
        self.store("cluster_distribution", cluster_reports.cluster_shares(assigned))
        self.store(
            "cluster_profile", moments_per_group(assigned, "cluster", SEGMENT_FEATURES)
        )
        self.store(
            "cluster_samples",
            cluster_reports.top_rows_per_cluster(assigned, SOURCE_COLUMNS),
        )
        silhouette_df = self.store(
            "kmeans_silhouette", points.silhouettes({k: fits[k]})
        )
        clustered_count, silhouette = silhouette_df.agg(
            F.sum("row_count"), F.max("silhouette")
        ).first()
        return {"clustered_count": clustered_count or 0, "silhouette": silhouette}

    def satisfaction(self) -> SummaryMetrics:
        split_df = with_split(
            filter_labelled_rows(self.records),
            self.settings.train_share,
            self.settings.seed,
        )
        classifier = SatisfactionClassifier.fit(training_rows(split_df))
        predictions = self.store("satisfaction_predict", classifier.predict(split_df))
        return {
            "accuracy": accuracy(held_out_rows(predictions), LABEL, PREDICTION)
            .first()
            .accuracy
        }

    def anomalies(self) -> SummaryMetrics:
        projection = AnomalyProjection.fit(self.records, self.settings)
        projection.detector.write(self.folder)
        anomaly_map = self.store(
            "anomaly_map", projection.located.drop("threshold", "anomaly")
        )
        is_held_out = col("split") == TEST
        counts = anomaly_map.agg(
            count("*").alias("complete_count"),
            count_if(is_held_out).alias("test_count"),
            count_if(is_held_out & (col("label") == "Anomaly")).alias("anomaly_count"),
        )
        return counts.first().asDict()

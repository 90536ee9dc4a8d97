"""Reporting and batch scoring queries that apply all models to the CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.report import write_report
from tillwatch.jobs.scoring import ModelPaths, score_export
from tillwatch.models.clusters import CustomerClusters
from tillwatch.models.detector import AnomalyDetector
from tillwatch.models.satisfaction import SatisfactionClassifier, filter_labelled_rows
from tillwatch.plans.inputs import export_location
from tillwatch.runtime import run_concurrently, new_scratch_path
from tillwatch.sources.collections import open_store
from tillwatch.sources.tables import read_customers


def behavior_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV export's profile, segment, cluster, classification and anomaly report, and return its summary."""
    return write_report(
        spark, export_location(data_dir), new_scratch_path(spark, "report")
    )


def score_customer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three models on the customer table, save them, and score each record of the CSV export."""
    customers_df = read_customers(spark, data_dir)
    work_dir = new_scratch_path(spark, "scored-export")
    model_paths = ModelPaths(*[f"{work_dir}/{name}" for name in ModelPaths._fields])
    run_concurrently(
        spark,
        lambda: CustomerClusters.fit(customers_df).save(spark, model_paths.clusters),
        lambda: SatisfactionClassifier.fit(filter_labelled_rows(customers_df)).save(
            spark, model_paths.classifier
        ),
        lambda: AnomalyDetector.fit(customers_df).save(spark, model_paths.detector),
    )
    return score_export(
        spark,
        export_location(data_dir),
        model_paths,
        f"{work_dir}/scored",
        open_store(spark, work_dir, "shop"),
    )

"""Apply the saved clustering model, classifier and anomaly detector to every record of an export."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from tillwatch.functions.rules import TIERS
from tillwatch.functions.values import all_fields_valid
from tillwatch.models.clusters import CustomerClusters, is_clusterable
from tillwatch.models.detector import AnomalyDetector
from tillwatch.models.satisfaction import (
    PREDICTION,
    PROBABILITY_COLUMNS,
    RAW_SCORE_COLUMNS,
    SatisfactionClassifier,
)
from tillwatch.sources.collections import CollectionStore
from tillwatch.sources.exports import read_export
from tillwatch.sources.storage import SnapshotTable

SCORED_COLLECTION = "scored_customers"
FEATURE_VECTOR_COLUMN = "scaled_features"


class ModelPaths(NamedTuple):
    """Paths of the three saved models."""

    clusters: str
    classifier: str
    detector: str


def apply_models(
    records: DataFrame,
    cluster_model: CustomerClusters,
    classifier: SatisfactionClassifier,
    detector: AnomalyDetector,
) -> DataFrame:
    """Return every record with each model's output columns, which are null where that model's inputs are invalid.

    Each model drops rows with invalid inputs, so invalid values are replaced with placeholders and the resulting
    outputs are set to null. This scores all records in a single pass, without joining the models' results.
    """

    def are_valid(*names: str) -> Column:
        return all_fields_valid(*[records.schema[name] for name in names])

    fill_exprs = {
        name: when(are_valid(name), col(name)).otherwise(lit(0).cast(dtype))
        for name, dtype in records.dtypes
    }
    filled = records.select(
        struct("*").alias("_record"),
        is_clusterable().alias("_clustered"),
        are_valid(*classifier.features.features).alias("_classified"),
        are_valid(*detector.features.features).alias("_screened"),
        "*",
    ).withColumns(fill_exprs)
    scored = detector.score_scaled(
        detector.features.transform(classifier.predict(filled, raw_scores=True))
    )
    tier = when(col("_clustered"), col("membership_type")).otherwise(TIERS[0])
    assigned = cluster_model.assign(scored.withColumn("membership_type", tier))

    def null_unless(flag_column: str, *names: str) -> list[Column]:
        return [when(col(flag_column), col(name)).alias(name) for name in names]

    return assigned.withColumn(
        FEATURE_VECTOR_COLUMN, detector.features.vector()
    ).select(
        "_record.*",
        *null_unless("_clustered", "cluster"),
        *null_unless(
            "_classified", *RAW_SCORE_COLUMNS, *PROBABILITY_COLUMNS, PREDICTION
        ),
        *null_unless("_screened", FEATURE_VECTOR_COLUMN, "anomaly_score", "anomaly"),
    )


def score_export(
    spark: SparkSession,
    export_path: str,
    model_paths: ModelPaths,
    output_path: str,
    store: CollectionStore | None = None,
) -> DataFrame:
    """Score the export, overwriting the table at ``output_path`` and, if ``store`` is given, its ``SCORED_COLLECTION``.

    The table stores ``scaled_features`` as a Spark ML vector. The column is published and returned as an array.
    """
    scored = apply_models(
        read_export(spark, export_path),
        CustomerClusters.load(spark, model_paths.clusters),
        SatisfactionClassifier.load(spark, model_paths.classifier),
        AnomalyDetector.load(spark, model_paths.detector),
    )
    stored = SnapshotTable(spark, output_path).replace(scored)
    result = stored.withColumn(
        FEATURE_VECTOR_COLUMN,
        when(
            isnotnull(FEATURE_VECTOR_COLUMN),
            vector_to_array(col(FEATURE_VECTOR_COLUMN)),
        ),
    )
    if store:
        store.replace(SCORED_COLLECTION, result)
    return result

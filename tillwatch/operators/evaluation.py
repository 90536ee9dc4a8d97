"""Evaluation metrics for clustering and classification."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.linear import squared_distance
from tillwatch.operators.reshaping import aggregate_to_rows

# Each cluster adds a few literals to the query plan, so the cluster count is capped.
MAX_CLUSTERS = 256


def with_silhouettes(
    df: DataFrame,
    label_col: str,
    feature_sets: Mapping[str, Sequence[str]],
    weight: Column | None = None,
) -> DataFrame:
    """Add each row's squared-Euclidean silhouette score, with one column per named feature set.

    A row's mean squared distance to a cluster equals its squared distance to the centroid plus the
    cluster's variance, which avoids pairwise comparisons. A row with ``weight`` n counts as n copies. The
    score is 0 for a singleton cluster, and null when there are fewer than two clusters.
    """
    columns = sorted({name for features in feature_sets.values() for name in features})
    clusters = _cluster_moments(
        df, label_col, columns, lit(1) if weight is None else weight
    )
    if len(clusters) < 2:
        return df.withColumns(dict.fromkeys(feature_sets, lit(None).cast("double")))

    intra, nearest = col("_own"), col("_other")
    silhouette = when(
        intra != nearest, (nearest - intra) / greatest(intra, nearest)
    ).otherwise(0.0)
    for name, features in feature_sets.items():
        intra_distances, inter_distances = [], []
        for cluster in clusters:
            is_member = col(label_col).eqNullSafe(cluster.label)
            means, variances = np.array([cluster[column] for column in features]).T
            mean_distance = squared_distance(features, means) + float(variances.sum())
            # Exclude the row itself from its mean intra-cluster distance.
            correction = cluster.size / (cluster.size - 1) if cluster.size > 1 else None
            intra_distances.append(when(is_member, mean_distance * lit(correction)))
            inter_distances.append(when(~is_member, mean_distance))
        distances = {
            "_own": coalesce(*intra_distances),
            "_other": least(*inter_distances),
        }
        df = df.withColumns(distances).withColumn(name, silhouette).drop(*distances)
    return df


def _cluster_moments(
    df: DataFrame, label_col: str, columns: Sequence[str], weight: Column
) -> list[Row]:
    """Collect each cluster's ``label``, ``size`` and per-column mean and population variance."""
    # Shift values by an arbitrary row to keep the sums of squares small and avoid catastrophic cancellation.
    origin = df.select(*columns).first()
    if origin is None:
        return []

    def mean_and_variance(name: str) -> Column:
        delta = col(name) - float(origin[name])
        mean, mean_square = (
            F.sum(weight * term) / F.sum(weight) for term in (delta, delta * delta)
        )
        return array(
            mean + origin[name], greatest(mean_square - mean * mean, lit(0.0))
        ).alias(name)

    clusters = (
        df.groupBy(col(label_col).alias("label"))
        .agg(F.sum(weight).alias("size"), *map(mean_and_variance, columns))
        .orderBy("label")
        .take(MAX_CLUSTERS + 1)
    )
    if len(clusters) > MAX_CLUSTERS:
        raise ValueError(
            f"{label_col} has more than {MAX_CLUSTERS} values; is it a cluster label?"
        )
    return clusters


def prediction_pairs(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Select the label and prediction columns, dropping rows where either is missing."""
    return df.select(label_col, prediction_col).dropna()


def accuracy(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Return one row with ``test_rows``, ``correct_rows`` and ``accuracy`` (null if there are no test rows)."""
    counts_df = prediction_pairs(df, label_col, prediction_col).agg(
        count("*").alias("test_rows"),
        count_if(col(label_col) == col(prediction_col)).alias("correct_rows"),
    )
    return counts_df.withColumn("accuracy", try_divide("correct_rows", "test_rows"))


def confusion_matrix(
    df: DataFrame, label_col: str, prediction_col: str, classes: Sequence[str]
) -> DataFrame:
    """Return the count of every (true, predicted) class pair, including zeros, and its share of the true class."""
    cells = [
        struct(
            lit(true_class).alias(label_col),
            lit(predicted_class).alias(prediction_col),
            count_if(
                (col(label_col) == true_class)
                & (col(prediction_col) == predicted_class)
            ).alias("row_count"),
        )
        for true_class in classes
        for predicted_class in classes
    ]
    counts_df = aggregate_to_rows(
        prediction_pairs(df, label_col, prediction_col), cells
    )
    class_total = F.sum("row_count").over(Window.partitionBy(label_col))
    return counts_df.withColumn("share_of_level", try_divide("row_count", class_total))


def class_metrics(
    df: DataFrame, label_col: str, prediction_col: str, classes: Sequence[str]
) -> DataFrame:
    """Return true and predicted counts, precision, recall and F1 per class. Undefined metrics are null."""

    def build_metrics(class_name: str) -> Column:
        is_true = col(label_col) == class_name
        is_predicted = col(prediction_col) == class_name
        true_count, predicted_count, true_positives = map(
            count_if, (is_true, is_predicted, is_true & is_predicted)
        )
        return struct(
            lit(class_name).alias(label_col),
            true_count.alias("true_rows"),
            predicted_count.alias("predicted_rows"),
            try_divide(true_positives, predicted_count).alias("precision"),
            try_divide(true_positives, true_count).alias("recall"),
            try_divide(2 * true_positives, true_count + predicted_count).alias("f1"),
        )

    return aggregate_to_rows(
        prediction_pairs(df, label_col, prediction_col), map(build_metrics, classes)
    )

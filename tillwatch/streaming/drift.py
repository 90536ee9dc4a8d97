"""Monitor feature drift between live messages and a model's training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillwatch.models.features import FeatureModel
from tillwatch.operators.cleaning import filter_valid_rows
from tillwatch.operators.messages import decode_records
from tillwatch.operators.reshaping import aggregate_to_rows
from tillwatch.schema import ATTRIBUTE_FIELDS
from tillwatch.sources.topics import Topic
from tillwatch.streaming.running import StreamRun


def compute_feature_drift(
    records_df: DataFrame, preprocessor: FeatureModel
) -> DataFrame:
    """For each feature, count valid records outside the training domain and report training and stream means.

    A numeric value is outside the domain if it is beyond the training range, and a categorical value if it
    was unseen in training. This is a single global aggregation, so its streaming state is one row.
    """
    encoded_df = preprocessor.codes.encode(
        filter_valid_rows(records_df, preprocessor.features)
    )
    return aggregate_to_rows(
        encoded_df,
        [_build_drift_struct(name, preprocessor) for name in preprocessor.features],
    )


def start_drift_monitor(
    topic: Topic, model_path: str, table_path: str, runner: StreamRun
) -> StreamingQuery:
    """Maintain cumulative drift metrics in the table at ``table_path``.

    ``model_path`` can be any saved model with category encodings and scaling statistics, such as the anomaly detector.
    """
    preprocessor = FeatureModel.load(topic.spark, model_path)
    drift_df = compute_feature_drift(
        decode_records(topic.read_stream(), ATTRIBUTE_FIELDS, keep=()), preprocessor
    )
    return runner.into_table(
        drift_df, table_path, lambda stored_df, batch_df: batch_df, mode="complete"
    )


def _build_drift_struct(feature: str, preprocessor: FeatureModel) -> Column:
    if feature in preprocessor.codes.vocabularies:
        is_out_of_domain = preprocessor.codes.is_unseen(feature)
        training_mean = training_std = stream_mean = None
    else:
        training_stats = preprocessor.moments[feature]
        value = col(feature).cast("double")
        is_out_of_domain = ~value.between(
            lit(training_stats.min_value), lit(training_stats.max_value)
        )
        training_mean = training_stats.mean
        training_std = training_stats.std
        stream_mean = avg(value)
    return struct(
        lit(feature).alias("feature"),
        count("*").alias("message_count"),
        count_if(is_out_of_domain).alias("outside_count"),
        lit(training_mean).cast("double").alias("training_mean"),
        lit(training_std).cast("double").alias("training_std"),
        lit(stream_mean).cast("double").alias("stream_mean"),
    )

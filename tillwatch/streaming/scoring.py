"""Apply a saved model to every incoming message and append the results to a Parquet directory.

The model is loaded before the query starts and is never refitted, so these queries are stateless and
their results do not depend on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from tillwatch.models.clusters import SOURCE_COLUMNS, CustomerClusters
from tillwatch.models.features import FeatureModel
from tillwatch.models.satisfaction import (
    LABEL,
    PREDICTION,
    PROBABILITY_COLUMNS,
    SatisfactionClassifier,
)
from tillwatch.operators.cleaning import filter_valid_rows
from tillwatch.operators.messages import decode_records
from tillwatch.schema import ID_FIELD, MESSAGE_KEY
from tillwatch.sources.topics import Topic
from tillwatch.streaming.running import StreamRun


def start_preprocessing(
    topic: Topic, model: str, output: str, run: StreamRun
) -> StreamingQuery:
    """Write the scaled features of each valid message."""
    preprocessor = FeatureModel.load(topic.spark, model)
    scaled_df = preprocessor.transform(
        filter_valid_rows(decode_records(topic.read_stream()), preprocessor.features)
    )
    return run.into_files(
        scaled_df.select(*MESSAGE_KEY, ID_FIELD, *preprocessor.scaled_names), output
    )


def start_cluster_assignment(
    topic: Topic, model: str, output: str, run: StreamRun
) -> StreamingQuery:
    """Write the nearest cluster for each message with a known tier, a spend amount and an item count."""
    cluster_model = CustomerClusters.load(topic.spark, model)
    assigned_df = cluster_model.assign(
        decode_records(topic.read_stream(), SOURCE_COLUMNS)
    )
    return run.into_files(
        assigned_df.select(
            *MESSAGE_KEY, *SOURCE_COLUMNS, "cluster", "squared_distance"
        ),
        output,
    )


def start_satisfaction_prediction(
    topic: Topic, model: str, output: str, run: StreamRun
) -> StreamingQuery:
    """Write the predicted satisfaction level and the actual label, if any, for each message with valid features."""
    classifier = SatisfactionClassifier.load(topic.spark, model)
    predicted_df = classifier.predict(decode_records(topic.read_stream()))
    return run.into_files(
        predicted_df.select(
            *MESSAGE_KEY, ID_FIELD, LABEL, *PROBABILITY_COLUMNS, PREDICTION
        ),
        output,
    )

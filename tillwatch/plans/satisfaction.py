"""Customer satisfaction queries: association tests and classifier training, evaluation and prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillwatch.functions.rules import LEVELS, age_group
from tillwatch.models.satisfaction import (
    LABEL,
    PREDICTION,
    PREDICTORS,
    SatisfactionClassifier,
    filter_labelled_rows,
)
from tillwatch.operators.association import compute_associations
from tillwatch.operators.evaluation import accuracy, class_metrics, confusion_matrix
from tillwatch.operators.reshaping import union_with_label
from tillwatch.operators.sampling import held_out_rows, training_rows, with_split
from tillwatch.plans import sql_parts as sql
from tillwatch.plans.inputs import message_topic
from tillwatch.runtime import map_concurrently, new_scratch_path
from tillwatch.sources.tables import read_customers
from tillwatch.streaming.running import StreamRun, await_queries
from tillwatch.streaming.scoring import start_satisfaction_prediction

FEATURE_SETS = {"without_label": PREDICTORS, "with_label": (*PREDICTORS, LABEL)}


def satisfaction_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate satisfaction against tier, gender, age group, city and discount, with chi-square statistics."""
    factors = {
        name: col(name)
        for name in ("membership_type", "gender", "city", "discount_applied")
    }
    return compute_associations(
        read_customers(spark, data_dir),
        factors | {"age_group": age_group()},
        LABEL,
        LEVELS,
    )


SATISFACTION_ASSOCIATION_SQL = f"""
WITH crossed AS (
    SELECT unnest(['membership_type', 'gender', 'age_group', 'city', 'discount_applied']) AS factor,
           unnest([membership_type, gender, {sql.AGE_GROUP}, city, discount_applied::VARCHAR]) AS factor_value,
           satisfaction_level
    FROM customer_records WHERE satisfaction_level IN ('Satisfied', 'Neutral', 'Unsatisfied')
),
cells AS (
    SELECT *, value_rows * level_rows / n AS expected_count,
           (SELECT count(*) FROM crossed c WHERE c.factor = a.factor AND c.satisfaction_level = b.satisfaction_level
                                             AND c.factor_value IS NOT DISTINCT FROM a.factor_value) AS row_count
    FROM (SELECT factor, factor_value, count(*) AS value_rows, count(*) OVER (PARTITION BY factor) AS v
          FROM crossed GROUP BY factor, factor_value) a
    JOIN (SELECT factor, satisfaction_level, count(*) AS level_rows, count(*) OVER (PARTITION BY factor) AS l,
                 sum(count(*)) OVER (PARTITION BY factor) AS n
          FROM crossed GROUP BY factor, satisfaction_level) b USING (factor)
)
SELECT factor, factor_value, satisfaction_level, row_count, row_count / value_rows AS share_of_value, expected_count,
       sum((row_count - expected_count) ** 2 / expected_count) OVER (PARTITION BY factor) AS chi_square,
       (v - 1) * (l - 1) AS degrees_of_freedom, sqrt(chi_square / nullif(n * (least(v, l) - 1), 0)) AS cramers_v
FROM cells
"""


def satisfaction_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on all labelled customers, save it, and return its coefficients."""
    labelled_df = _read_labelled_customers(spark, data_dir)
    classifier = SatisfactionClassifier.fit(labelled_df)
    classifier.save(spark, new_scratch_path(spark, "classifier"))
    return classifier.describe(labelled_df)


def satisfaction_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labelled customers and predict satisfaction levels for both splits."""
    split_df = with_split(_read_labelled_customers(spark, data_dir))
    return SatisfactionClassifier.fit(training_rows(split_df)).predict(split_df)


def satisfaction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare held-out accuracy with and without the label as a feature, to show how label leakage inflates it."""
    split_df = with_split(_read_labelled_customers(spark, data_dir))

    def evaluate(feature_set: str) -> DataFrame:
        classifier = SatisfactionClassifier.fit(
            training_rows(split_df), FEATURE_SETS[feature_set]
        )
        accuracy_df = accuracy(
            classifier.predict(held_out_rows(split_df)), LABEL, PREDICTION
        )
        train_count = lit(classifier.features.scaling.row_count).cast("bigint")
        count_cols = [
            (train_count + col("test_rows")).alias("labelled_rows"),
            train_count.alias("train_rows"),
        ]
        return accuracy_df.select(*count_cols, "*")

    return union_with_label(
        map_concurrently(spark, evaluate, FEATURE_SETS), "feature_set"
    )


def satisfaction_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of true and predicted satisfaction levels on the held-out split."""
    labelled_df = _read_labelled_customers(spark, data_dir)
    matrix_df = confusion_matrix(
        _held_out_predictions(labelled_df), LABEL, PREDICTION, LEVELS
    )
    return matrix_df.withColumn("labelled_rows", labelled_df.agg(count("*")).scalar())


def satisfaction_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out precision, recall and F1 per class, to show how well unsatisfied customers are detected."""
    return class_metrics(
        _held_out_predictions(_read_labelled_customers(spark, data_dir)),
        LABEL,
        PREDICTION,
        LEVELS,
    )


def fill_missing_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute satisfaction levels for unlabelled customers so that the churn rule can cover them too."""
    classifier = SatisfactionClassifier.fit(_read_labelled_customers(spark, data_dir))
    return classifier.predict_unlabelled(read_customers(spark, data_dir))


def stream_satisfaction_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, then apply it to the message stream."""
    work_dir = new_scratch_path(spark, "satisfaction")
    model_path = f"{work_dir}/model"
    output_path = f"{work_dir}/predicted"
    SatisfactionClassifier.fit(_read_labelled_customers(spark, data_dir)).save(
        spark, model_path
    )
    topic = message_topic(spark, data_dir)
    await_queries(
        start_satisfaction_prediction(
            topic, model_path, output_path, StreamRun.once_in(work_dir)
        )
    )
    return spark.read.parquet(output_path)


def _read_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled_rows(read_customers(spark, data_dir))


def _held_out_predictions(labelled_df: DataFrame) -> DataFrame:
    split_df = with_split(labelled_df)
    return SatisfactionClassifier.fit(training_rows(split_df)).predict(
        held_out_rows(split_df)
    )

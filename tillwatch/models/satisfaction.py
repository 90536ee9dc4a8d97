"""A multinomial logistic regression that predicts a customer's satisfaction level."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    inline,
    isnull,
    lit,
    log,
    struct,
    when,
)

from tillwatch.functions.linear import weighted_sum
from tillwatch.functions.rules import CHURN_RULE, LEVELS, ChurnRule
from tillwatch.models.features import MODEL_FEATURES, FeatureModel
from tillwatch.models.saving import PersistableModel, read_settings, write_settings
from tillwatch.operators.cleaning import filter_valid_rows
from tillwatch.runtime import new_scratch_path
from tillwatch.sources.filesystem import HadoopPath

LABEL = "satisfaction_level"
PREDICTION = "predicted_level"
PREDICTORS = tuple(feature for feature in MODEL_FEATURES if feature != LABEL)
PROBABILITY_COLUMNS = tuple(f"p_{level.lower()}" for level in LEVELS)
RAW_SCORE_COLUMNS = tuple(f"raw_{level.lower()}" for level in LEVELS)

MAX_ITERATIONS = 100
# Tighter than Spark's default, which leaves noticeable errors in the probabilities for very high spenders.
TOLERANCE = 1e-7
# Single-class training data produces infinite intercepts. This cap gives the same probabilities without NaN.
MAX_INTERCEPT = 1e3
# Spark ML caches about 80 bytes per row, many times the Parquet size, and rescans the cache on every iteration.
ROWS_PER_TASK = 500_000


def filter_labelled_rows(df: DataFrame) -> DataFrame:
    """Filter to valid rows whose label exactly matches one of ``LEVELS``."""
    return filter_valid_rows(df).filter(col(LABEL).isin(*LEVELS))


@dataclass(frozen=True)
class SatisfactionClassifier(PersistableModel):
    """A fitted classifier. ``coefficients`` maps each level to one weight per scaled feature, then the intercept."""

    features: FeatureModel
    coefficients: dict[str, list[float]]

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, feature_cols: Sequence[str] = PREDICTORS
    ) -> Self:
        """Fit the preprocessor and an unregularised model on the output of ``filter_labelled_rows``.

        The label is excluded from the features by default. Include it only to demonstrate target leakage.
        """
        preprocessor = FeatureModel.fit(labelled_df, feature_cols)
        coefficients = np.zeros((len(LEVELS), len(feature_cols) + 1))
        if row_count := preprocessor.scaling.row_count:
            estimator = LogisticRegression(
                family="multinomial", maxIter=MAX_ITERATIONS, tol=TOLERANCE
            )
            scaled_df = preprocessor.transform(labelled_df).select(
                *preprocessor.scaled_names, LABEL
            )
            with _with_bounded_partitions(scaled_df, row_count) as train_df:
                model = estimator.fit(_to_ml_input(train_df, preprocessor.scaled_names))
            coefficients[:, :-1] = model.coefficientMatrix.toArray()
            coefficients[:, -1] = np.nan_to_num(
                model.interceptVector.toArray(), posinf=MAX_INTERCEPT
            )
        return cls(preprocessor, dict(zip(LEVELS, coefficients.tolist())))

    def predict(self, df: DataFrame, raw_scores: bool = False) -> DataFrame:
        """Filter to rows with valid features and add class probabilities and the predicted level.

        Supports batch and streaming. ``raw_scores`` also adds each level's logit (its linear score before softmax).
        """
        output_cols = [*df.columns, *(RAW_SCORE_COLUMNS if raw_scores else ())]
        probabilities = [
            exp(_log_probability(level)).alias(name)
            for level, name in zip(LEVELS, PROBABILITY_COLUMNS)
        ]
        prediction = coalesce(
            *[
                when(col(_raw_score_column_name(level)) == col("_top"), level)
                for level in LEVELS
            ]
        )
        return self._with_scores(df).select(
            *output_cols, *probabilities, prediction.alias(PREDICTION)
        )

    def predict_unlabelled(
        self, df: DataFrame, churn_rule: ChurnRule = CHURN_RULE
    ) -> DataFrame:
        """Predict the level for unlabelled rows and flag churn risk based on the prediction."""
        predictions_df = self.predict(df.filter(isnull(LABEL)).drop(LABEL))
        return predictions_df.withColumn(
            "predicted_at_risk", churn_rule.holds(PREDICTION)
        )

    def describe(self, labelled_df: DataFrame) -> DataFrame:
        """Return the coefficient for each level and term, with the row count and mean log loss of ``labelled_df``."""
        coefficient_structs = [
            struct(
                lit(level).alias(LABEL),
                lit(term).alias("term"),
                lit(value).alias("coefficient"),
            )
            for level, values in self.coefficients.items()
            for term, value in zip(
                [*self.features.features, "intercept"], values, strict=True
            )
        ]
        log_loss = coalesce(
            *[when(col(LABEL) == level, -_log_probability(level)) for level in LEVELS]
        )
        metrics_df = self._with_scores(labelled_df).agg(
            count("*").alias("training_rows"), avg(log_loss).alias("log_loss")
        )
        return metrics_df.select(inline(array(*coefficient_structs)), "*")

    def write(self, model_dir: HadoopPath) -> None:
        write_settings(model_dir, "coefficients", self.coefficients)
        self.features.write(model_dir)

    @classmethod
    def read(cls, model_dir: HadoopPath) -> Self:
        return cls(
            FeatureModel.read(model_dir), read_settings(model_dir, "coefficients")
        )

    def _with_scores(self, df: DataFrame) -> DataFrame:
        """Add each level's logit, plus the max and log-sum-exp terms needed to compute softmax without overflow."""
        scaled_df = self.features.transform(
            filter_valid_rows(df, self.features.features)
        )
        logits = {
            _raw_score_column_name(level): weighted_sum(
                self.features.scaled_names, weights, intercept
            )
            for level, (*weights, intercept) in self.coefficients.items()
        }
        return (
            scaled_df.withColumns(logits)
            .withColumn("_top", greatest(*logits))
            .withColumn(
                "_log_total", log(sum(exp(col(name) - col("_top")) for name in logits))
            )
        )


def _raw_score_column_name(level: str) -> str:
    return RAW_SCORE_COLUMNS[LEVELS.index(level)]


def _log_probability(level: str) -> Column:
    return col(_raw_score_column_name(level)) - col("_top") - col("_log_total")


def _to_ml_input(scaled_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Build Spark ML's input columns. Their metadata avoids an extra scan and preserves classes with no rows."""
    vector = array_to_vector(array(*feature_cols))
    label = coalesce(
        *[when(col(LABEL) == level, float(index)) for index, level in enumerate(LEVELS)]
    )
    return scaled_df.select(
        vector.alias(
            "features", metadata={"ml_attr": {"num_attrs": len(feature_cols)}}
        ),
        label.alias(
            "label", metadata={"ml_attr": {"type": "nominal", "vals": list(LEVELS)}}
        ),
    )


@contextmanager
def _with_bounded_partitions(rows: DataFrame, row_count: int) -> Iterator[DataFrame]:
    """Yield ``rows`` in partitions of at most ``ROWS_PER_TASK`` rows, using temporary files deleted on exit.

    Spark ML plans its input three times, so using ``repartition`` would rerun the shuffle each time.
    """
    if row_count <= ROWS_PER_TASK:
        yield rows
        return
    spark = rows.sparkSession
    scratch_dir = HadoopPath(spark, new_scratch_path(spark, "examples"))
    with scratch_dir.created_whole() as staging_dir:
        rows.write.option("maxRecordsPerFile", ROWS_PER_TASK).parquet(staging_dir.uri)
    try:
        # This open cost stops Spark packing files into one partition. A separate session isolates the setting.
        read_session = spark.newSession()
        read_session.conf.set(
            "spark.sql.files.openCostInBytes",
            read_session.conf.get("spark.sql.files.maxPartitionBytes"),
        )
        yield read_session.read.schema(rows.schema).parquet(scratch_dir.uri)
    finally:
        scratch_dir.discard()

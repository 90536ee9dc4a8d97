"""Anomaly detection using feature preprocessing, an isolation forest and a score threshold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from tillwatch.models.features import FeatureModel
from tillwatch.models.forest import (
    DEFAULT_FOREST_SETTINGS,
    ForestSettings,
    IsolationForest,
)
from tillwatch.models.saving import PersistableModel, read_settings, write_settings
from tillwatch.operators.cleaning import filter_valid_rows
from tillwatch.operators.quantiles import ValueRange, compute_quantiles
from tillwatch.operators.segments import group_by_segment
from tillwatch.runtime import materialize, run_concurrently
from tillwatch.sources.filesystem import HadoopPath

ANOMALOUS, NORMAL = -1, 1

# The fraction of training rows to flag, and the threshold's allowed rank error as a fraction of all rows.
CONTAMINATION = 0.05
THRESHOLD_RANK_ERROR = 0.001


def is_anomalous() -> Column:
    """Return a predicate for scored rows flagged as anomalies."""
    return col("anomaly") == ANOMALOUS


@dataclass(frozen=True)
class AnomalyDetector(PersistableModel):
    """Flags rows that score above a threshold fixed at training time, so drifted data is flagged more often."""

    features: FeatureModel
    forest: IsolationForest
    contamination: float = CONTAMINATION
    threshold: float = 1.0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
        contamination: float = CONTAMINATION,
    ) -> Self:
        """Train on the valid rows of ``df`` and calibrate to flag roughly a ``contamination`` fraction of them."""
        return cls.grown_on(df, settings, contamination).calibrate(df)[0]

    @classmethod
    def grown_on(
        cls,
        df: DataFrame,
        settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
        contamination: float = CONTAMINATION,
    ) -> Self:
        """Fit only the preprocessor and forest. The detector flags nothing until it is calibrated."""
        valid_df = filter_valid_rows(df)
        preprocessor = FeatureModel.fit(valid_df)
        return cls(
            preprocessor,
            IsolationForest.fit(valid_df, preprocessor, settings),
            contamination,
        )

    def calibrate(
        self, df: DataFrame, keep: Sequence[str] = ()
    ) -> tuple[Self, DataFrame]:
        """Score the valid rows once and set the threshold from the materialized scores.

        Returns the calibrated detector and a DataFrame of the ``keep`` columns, score, threshold and anomaly flag.
        """
        scored_df = materialize(self.score(df).select(*keep, "anomaly_score"))
        detector = self.calibrated_by(scored_df)
        return detector, detector.flag(scored_df)

    def calibrated_by(self, scored_df: DataFrame) -> Self:
        """Return a detector calibrated on ``anomaly_score``. Materialize the input, as it is scanned several times."""
        score_range = ValueRange("anomaly_score", 0.0, 1.0, scored_df.count())
        if not score_range.size:
            return self
        quantiles = compute_quantiles(
            scored_df, [score_range], [1 - self.contamination], THRESHOLD_RANK_ERROR
        )
        return replace(self, threshold=quantiles[score_range.column][0])

    def renewed_on(self, valid_df: DataFrame, num_trees: int, seed: int) -> Self:
        """Return a detector with its oldest ``num_trees`` trees retrained and its threshold recalibrated on ``valid_df``.

        The preprocessor is not refitted, so old and new trees share the same feature space.
        """
        new_forest = IsolationForest.fit(
            valid_df,
            self.features,
            ForestSettings(num_trees, self.forest.sample_size, seed),
        )
        return replace(self, forest=self.forest.renewed_with(new_forest)).calibrate(
            valid_df
        )[0]

    def score(self, df: DataFrame) -> DataFrame:
        """Return the valid rows with ``anomaly_score``, ``threshold`` and ``anomaly``. Supports batch and streaming.

        Scores are computed directly on each row, avoiding a join that could drop or mismatch rows.
        """
        scaled_df = self.features.transform(filter_valid_rows(df))
        return self.score_scaled(scaled_df).drop(*self.features.scaled_names)

    def score_scaled(self, scaled_df: DataFrame) -> DataFrame:
        """Score and flag rows that already have the scaled feature columns."""
        return self.flag(
            scaled_df.withColumn(
                "anomaly_score", self.forest.score(self.features.scaled_names)
            )
        )

    def flag(self, scored_df: DataFrame) -> DataFrame:
        """Add ``threshold`` and ``anomaly`` to rows that already have an ``anomaly_score``."""
        anomaly_flag = when(col("anomaly_score") > self.threshold, ANOMALOUS).otherwise(
            NORMAL
        )
        return scored_df.withColumns(
            {"threshold": lit(self.threshold), "anomaly": anomaly_flag}
        )

    def describe(self, scored_df: DataFrame) -> DataFrame:
        """Return a one-row summary with the threshold and the counts of training rows above and equal to it."""
        return scored_df.agg(
            lit(self.contamination).alias("contamination"),
            count("*").alias("training_rows"),
            lit(self.threshold).alias("threshold"),
            count_if(is_anomalous()).alias("flagged_rows"),
            count_if(col("anomaly_score") == self.threshold).alias("tied_rows"),
        )

    def write(self, model_dir: HadoopPath) -> None:
        write_settings(
            model_dir,
            "detector",
            {"contamination": self.contamination, "threshold": self.threshold},
        )
        run_concurrently(
            model_dir.spark,
            lambda: self.features.write(model_dir),
            lambda: self.forest.write(model_dir),
        )

    @classmethod
    def read(cls, model_dir: HadoopPath) -> Self:
        return cls(
            FeatureModel.read(model_dir),
            IsolationForest.read(model_dir),
            **read_settings(model_dir, "detector"),
        )


def anomalies_per_segment(scored_df: DataFrame) -> DataFrame:
    """Compute the row count, anomaly count, anomaly rate and mean score for each segment."""
    return group_by_segment(scored_df).agg(
        count("*").alias("row_count"),
        count_if(is_anomalous()).alias("anomaly_count"),
        (count_if(is_anomalous()) / count("*")).alias("anomaly_rate"),
        avg("anomaly_score").alias("mean_score"),
    )

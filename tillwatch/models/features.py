"""Feature preprocessing shared by the classifier, the anomaly detector and PCA."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, struct

from tillwatch.models.categories import CategoryEncoder, index_name
from tillwatch.models.saving import PersistableModel, read_settings, write_settings
from tillwatch.models.scaling import StandardScaling
from tillwatch.operators.moments import Moments, compute_moments
from tillwatch.operators.profiling import string_columns
from tillwatch.operators.reshaping import aggregate_to_rows
from tillwatch.runtime import run_concurrently
from tillwatch.sources.filesystem import HadoopPath

# The models' input columns, in feature vector order.
MODEL_FEATURES = (
    "age",
    "total_spend",
    "items_purchased",
    "discount_applied",
    "average_rating",
    "days_since_last_purchase",
    "gender",
    "city",
    "membership_type",
    "satisfaction_level",
)


def numeric_feature_names(
    feature_cols: Sequence[str], encoder: CategoryEncoder
) -> list[str]:
    """Return the name of each feature's unscaled numeric column after categorical encoding."""
    return [
        index_name(feature) if feature in encoder.vocabularies else feature
        for feature in feature_cols
    ]


def with_feature_vector(
    df: DataFrame,
    encoder: CategoryEncoder,
    feature_cols: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Add a ``features`` column holding the encoded, unscaled values as an ordered array of doubles."""
    vector = array(
        *[
            col(name).cast("double")
            for name in numeric_feature_names(feature_cols, encoder)
        ]
    )
    return encoder.encode(df).select(*df.columns, vector.alias("features"))


@dataclass(frozen=True)
class FeatureModel(PersistableModel):
    """Encodes the categorical columns of valid rows as indices, then scales all features."""

    features: tuple[str, ...]
    codes: CategoryEncoder
    scaling: StandardScaling

    @classmethod
    def fit(cls, df: DataFrame, feature_cols: Sequence[str] = MODEL_FEATURES) -> Self:
        """Fit in two concurrent scans. The ``feature_cols`` columns must not contain null, NaN or infinity."""
        categorical_cols = string_columns(df.select(*feature_cols))
        encoder, moments = run_concurrently(
            df.sparkSession,
            lambda: CategoryEncoder.fit(df, categorical_cols),
            lambda: compute_moments(
                df,
                [
                    feature
                    for feature in feature_cols
                    if feature not in categorical_cols
                ],
            ),
        )
        moments |= encoder.moments()
        return cls(
            tuple(feature_cols),
            encoder,
            StandardScaling(
                {
                    name: moments[name]
                    for name in numeric_feature_names(feature_cols, encoder)
                }
            ),
        )

    @property
    def scaled_names(self) -> list[str]:
        """The names of the columns added by ``transform``."""
        return [f"scaled_{feature}" for feature in self.features]

    @property
    def moments(self) -> dict[str, Moments]:
        """The unscaled moments of each feature in the training data."""
        return dict(zip(self.features, self.scaling.moments.values(), strict=True))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``scaled_names`` columns to a batch or streaming DataFrame without refitting."""
        scaled_df = self.scaling.transform(self.codes.encode(df), self.scaled_names)
        return scaled_df.drop(*map(index_name, self.codes.vocabularies))

    def vector(self) -> Column:
        """Assemble the scaled columns added by ``transform`` into a vector for Spark ML estimators."""
        return array_to_vector(array(*self.scaled_names))

    def describe(self, df: DataFrame) -> DataFrame:
        """Return each feature's position, fitted standard deviation and scaled range over ``df``."""
        feature_stats = [
            struct(
                lit(position).alias("position"),
                lit(feature).alias("feature"),
                count("*").alias("row_count"),
                lit(self.moments[feature].std or 0.0).alias("std"),
                F.min(scaled_col).alias("scaled_min"),
                F.max(scaled_col).alias("scaled_max"),
            )
            for position, (feature, scaled_col) in enumerate(
                zip(self.features, self.scaled_names), start=1
            )
        ]
        return aggregate_to_rows(self.transform(df), feature_stats)

    def write(self, model_dir: HadoopPath) -> None:
        write_settings(model_dir, "features", self.features)
        self.codes.write(model_dir)
        self.scaling.write(model_dir)

    @classmethod
    def read(cls, model_dir: HadoopPath) -> Self:
        return cls(
            tuple(read_settings(model_dir, "features")),
            CategoryEncoder.read(model_dir),
            StandardScaling.read(model_dir),
        )

"""Principal component analysis (PCA) of the scaled customer features."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.linear import centered_product, weighted_sum
from tillwatch.models.features import FeatureModel
from tillwatch.runtime import create_local_df

LOADINGS_SCHEMA = "component int, feature string, loading double, explained_variance double, explained_share double"

# Loading magnitudes within this tolerance are treated as equal when choosing a component's sign.
LOADING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PrincipalComponents:
    """Principal components in descending order of variance, each signed so its largest loading is positive."""

    features: FeatureModel
    loadings: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, df: DataFrame, preprocessor: FeatureModel, num_components: int = 2
    ) -> Self:
        """Fit PCA on the same rows that ``preprocessor`` was fitted on.

        The preprocessor already holds their means, so the covariance matrix takes a single aggregation.
        """
        variances, eigenvectors = np.linalg.eigh(_covariance(df, preprocessor))
        top_indices = np.argsort(-variances, kind="stable")[:num_components]
        loadings = np.array(
            [_normalize_sign(eigenvectors[:, index]) for index in top_indices]
        )
        return cls(
            preprocessor,
            loadings,
            variances[top_indices].clip(min=0),
            float(variances.sum()),
        )

    def project(self, scaled_df: DataFrame) -> DataFrame:
        """Centre the scaled features and project them onto the components, adding ``pc1``, ``pc2`` and so on."""
        scaled_cols = self.features.scaled_names
        means = self.features.scaling.scaled_means
        projections = {
            f"pc{component}": weighted_sum(scaled_cols, loading, -loading @ means)
            for component, loading in enumerate(self.loadings, start=1)
        }
        return scaled_df.withColumns(projections)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per component and feature, with the loading and the component's explained variance."""
        rows = [
            (
                component,
                feature,
                weight,
                variance,
                variance / self.total_variance if self.total_variance else None,
            )
            for component, (loading, variance) in enumerate(
                zip(self.loadings, self.variances), start=1
            )
            for feature, weight in zip(self.features.features, loading)
        ]
        return create_local_df(spark, rows, LOADINGS_SCHEMA)


def _covariance(df: DataFrame, preprocessor: FeatureModel) -> np.ndarray:
    scaled_cols = preprocessor.scaled_names
    means = preprocessor.scaling.scaled_means
    row_count = preprocessor.scaling.row_count
    covariance = np.zeros((len(scaled_cols), len(scaled_cols)))
    if row_count > 1:
        row_indices, col_indices = np.triu_indices(len(scaled_cols))
        products = [
            centered_product(scaled_cols[i], means[i], scaled_cols[j], means[j])
            for i, j in zip(row_indices, col_indices)
        ]
        sums = preprocessor.transform(df).agg(*map(F.sum, products)).first()
        covariance[row_indices, col_indices] = covariance[col_indices, row_indices] = (
            np.array(sums) / (row_count - 1)
        )
    return covariance


def _normalize_sign(eigenvector: np.ndarray) -> np.ndarray:
    magnitudes = np.abs(eigenvector)
    max_index = np.argmax(magnitudes >= magnitudes.max() - LOADING_TOLERANCE)
    return eigenvector if eigenvector[max_index] > 0 else -eigenvector

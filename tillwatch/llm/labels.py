"""Holdout splitting and training label selection for classifiers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32


class Holdout(NamedTuple):
    """Split documents into ``folds`` by a checksum of their id, holding out one ``fold`` from training."""

    folds: int
    fold: int

    def column(self) -> Column:
        """Return a ``held_out`` column that is true when ``doc_id`` is in the holdout fold."""
        return (crc32(col("doc_id").cast("string")) % self.folds == self.fold).alias(
            "held_out"
        )

    def training_labels(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Return ``(doc_id, label)`` for 0/1 labels outside the holdout fold. Conflicting labels resolve to 1."""
        label = col(label_col).cast("int")
        return (
            labels.filter(label.isin(0, 1) & ~self.column())
            .groupBy("doc_id")
            .agg(F.max(label).alias("label"))
        )


def logistic(logits: np.ndarray | float) -> np.ndarray:
    """Convert logits of any magnitude to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)

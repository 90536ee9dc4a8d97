"""Feature scaling to unit standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from tillwatch.functions.linear import double_literal
from tillwatch.models.saving import PersistableModel, read_settings, write_settings
from tillwatch.operators.moments import Moments, compute_moments
from tillwatch.sources.filesystem import HadoopPath


@dataclass(frozen=True)
class StandardScaling(PersistableModel):
    """Divides columns by their fitted sample standard deviation, without subtracting the mean.

    A column whose standard deviation is 0 or undefined carries no information and is scaled to 0.
    """

    moments: dict[str, Moments]

    @classmethod
    def fit(cls, df: DataFrame, input_cols: Sequence[str]) -> Self:
        return cls(compute_moments(df, input_cols))

    @property
    def row_count(self) -> int:
        """The number of rows in the training data."""
        return max(moments.row_count for moments in self.moments.values())

    @property
    def scaled_means(self) -> list[float]:
        """The mean of each scaled column in the training data."""
        return [
            moments.mean / moments.std if moments.std else 0.0
            for moments in self.moments.values()
        ]

    def transform(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Add the scaled columns as ``output_cols``, which must match the order of the fitted columns."""
        scaled_exprs = [
            (
                f"double(`{input_col}`) / {double_literal(moments.std)} AS `{output_col}`"
                if moments.std
                else f"0D AS `{output_col}`"
            )
            for (input_col, moments), output_col in zip(
                self.moments.items(), output_cols, strict=True
            )
        ]
        return df.selectExpr("*", *scaled_exprs)

    def write(self, model_dir: HadoopPath) -> None:
        write_settings(
            model_dir,
            "scales",
            {name: moments._asdict() for name, moments in self.moments.items()},
        )

    @classmethod
    def read(cls, model_dir: HadoopPath) -> Self:
        return cls(
            {
                name: Moments(**moments)
                for name, moments in read_settings(model_dir, "scales").items()
            }
        )

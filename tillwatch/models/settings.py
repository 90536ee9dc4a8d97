"""User-configurable training settings."""

from __future__ import annotations

from dataclasses import dataclass

from tillwatch.models.clusters import CLUSTER_COUNT
from tillwatch.models.detector import CONTAMINATION
from tillwatch.models.forest import DEFAULT_FOREST_SETTINGS, ForestSettings
from tillwatch.operators.sampling import SEED, TRAIN_SHARE


@dataclass(frozen=True)
class ModelSettings:
    """Training parameters: k-means cluster count, tree count, contamination, training fraction and random seed."""

    clusters: int = CLUSTER_COUNT
    trees: int = DEFAULT_FOREST_SETTINGS.trees
    contamination: float = CONTAMINATION
    train_share: float = TRAIN_SHARE
    seed: int = SEED

    def __post_init__(self):
        if (
            self.clusters < 1
            or self.seed < 0
            or not 0 <= self.contamination <= 1
            or not 0 < self.train_share <= 1
        ):
            raise ValueError(
                f"{self} needs a cluster, a seed that is not negative and shares between 0 and 1."
            )

    @property
    def forest(self) -> ForestSettings:
        return ForestSettings(self.trees, seed=self.seed)


DEFAULT_SETTINGS = ModelSettings()

"""Model persistence as directories of JSON and Parquet files, which standard tools can read without unpickling."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from typing import Any, Self

from pyspark.sql import SparkSession

from tillwatch.sources.filesystem import HadoopPath
from tillwatch.sources.storage import VersionedStore


class PersistableModel(ABC):
    """Base class for models that can be saved and loaded. A model's components share one directory."""

    @abstractmethod
    def write(self, model_dir: HadoopPath) -> None:
        """Write this model's files to a new directory."""

    @classmethod
    @abstractmethod
    def read(cls, model_dir: HadoopPath) -> Self:
        """Read a model from the files produced by ``write``."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Replace the model at ``path``. ``load`` returns the previous version until all files are written."""
        with VersionedStore(spark, path).publish() as model_dir:
            self.write(model_dir)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model version saved at ``path``."""
        return cls.read(VersionedStore(spark, path).current())


def write_settings(model_dir: HadoopPath, name: str, settings: Any) -> None:
    """Write a small set of model parameters to ``<name>.json``."""
    (model_dir / f"{name}.json").write_text(json.dumps(settings, indent=2))


def read_settings(model_dir: HadoopPath, name: str) -> Any:
    """Read the model parameters that ``write_settings`` wrote to ``<name>.json``."""
    return json.loads((model_dir / f"{name}.json").read_text())

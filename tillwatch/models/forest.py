"""An isolation forest (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008), which Spark ML does not provide.

Outliers are isolated after only a few random splits. Each tree trains on a small sample, so the model size
is bounded by its settings regardless of the input size: fewer than ``4 * trees * rows_per_tree``
nodes. Spark draws the samples, trains the trees in parallel and scores rows without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, coalesce, col, lit, when

from tillwatch.models import trees
from tillwatch.models.features import FeatureModel
from tillwatch.models.saving import PersistableModel, read_settings, write_settings
from tillwatch.models.trees import LEAF, LeafBounds, expected_depth, grow_tree
from tillwatch.operators.sampling import SEED, draw_samples
from tillwatch.sources.filesystem import HadoopPath

# Pickle the trees module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(trees)

INDEXED_NODE_SCHEMA = (
    "tree_id int, node_id int, feature int, split_value double, node_size int"
)
NODE_TABLE_SCHEMA = (
    "tree_id int, node_id int, feature string, split_value double, node_size int"
)

# Limits the sample indices and the forest, which is sent to every task, to a few tens of megabytes.
MAX_SAMPLED_ROWS = 2**20


@dataclass(frozen=True)
class ForestSettings:
    """The number of trees and the sample size per tree. Defaults follow the paper's recommendations."""

    trees: int = 100
    rows_per_tree: int = 256
    seed: int = SEED

    def __post_init__(self):
        if (
            min(self.trees, self.rows_per_tree) < 1
            or self.trees * self.rows_per_tree > MAX_SAMPLED_ROWS
        ):
            raise ValueError(
                f"A forest takes from 1 to {MAX_SAMPLED_ROWS} rows over all its trees."
            )


DEFAULT_FOREST_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class IsolationForest(PersistableModel):
    """A fitted forest. ``nodes`` has one row per node, with the split feature as an index into ``features``."""

    features: tuple[str, ...]
    settings: ForestSettings
    nodes: pd.DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        preprocessor: FeatureModel,
        settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    ) -> Self:
        """Fit the forest on valid rows. The result is independent of row order and row IDs."""
        scaled_cols = preprocessor.scaled_names
        seed = settings.seed

        def fit_tree(key: tuple, sample_pdf: pd.DataFrame) -> pd.DataFrame:
            (tree_id,) = key
            nodes = grow_tree(
                sample_pdf[scaled_cols].to_numpy(),
                np.random.default_rng([seed, tree_id]),
            )
            return pd.DataFrame([(tree_id, *node) for node in nodes])

        samples_df = draw_samples(
            df.select(*preprocessor.features),
            settings.trees,
            settings.rows_per_tree,
            seed,
        )
        # Repartition explicitly, or adaptive query execution would coalesce the small samples into one task.
        num_partitions = min(
            settings.trees, df.sparkSession.sparkContext.defaultParallelism
        )
        scaled_df = (
            preprocessor.transform(samples_df)
            .select("sample_id", *scaled_cols)
            .repartition(num_partitions, "sample_id")
        )
        nodes_df = scaled_df.groupBy("sample_id").applyInPandas(
            fit_tree, INDEXED_NODE_SCHEMA
        )
        return cls(preprocessor.features, settings, _collect_nodes(nodes_df))

    @property
    def sample_size(self) -> int:
        """The actual number of training rows per tree, which is below ``rows_per_tree`` if the input was smaller."""
        return int(self.nodes["node_size"].to_numpy().max(initial=0))

    @cached_property
    def _leaves(self) -> LeafBounds:
        return LeafBounds.of(
            self.nodes.itertuples(index=False, name=None), len(self.features)
        )

    def score(self, scaled_cols: Sequence[str]) -> Column:
        """Return the anomaly score in (0, 1]: about 0.5 or less for normal rows, and higher for outliers."""
        if self.sample_size < 2:
            return lit(0.5)
        leaf_bounds = self._leaves

        @arrow_udf("double")
        def path_lengths(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            indexes = leaf_bounds.indexes()
            for batch in batches:
                columns = [column.to_numpy() for column in batch]
                yield pa.array(sum(index.summed_lengths(columns) for index in indexes))

        # Mark the UDF as nondeterministic so a filter on the score reuses the result instead of re-evaluating it.
        mean_path_length = (
            path_lengths.asNondeterministic()(*scaled_cols) / self.settings.trees
        )
        return F.pow(2.0, -mean_path_length / expected_depth(self.sample_size))

    def renewed_with(self, new_forest: IsolationForest) -> IsolationForest:
        """Return a forest with the oldest trees (lowest IDs) replaced by the trees of ``new_forest``."""
        if (
            new_forest.sample_size != self.sample_size
            or new_forest.settings.trees > self.settings.trees
        ):
            raise ValueError(
                "New trees must be no more than the old, and grown on samples of the same size."
            )
        num_replaced = new_forest.settings.trees
        retained_nodes = self.nodes.assign(
            tree_id=self.nodes["tree_id"] - num_replaced
        ).query("tree_id >= 0")
        new_nodes = new_forest.nodes.assign(
            tree_id=new_forest.nodes["tree_id"] + self.settings.trees - num_replaced
        )
        return IsolationForest(
            self.features,
            self.settings,
            pd.concat([retained_nodes, new_nodes], ignore_index=True),
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the nodes as a DataFrame with feature names. ``feature`` and ``split_value`` are null for leaves."""
        nodes_df = spark.createDataFrame(pa.Table.from_pandas(self.nodes))
        is_internal_node = col("feature") != LEAF
        return nodes_df.withColumns(
            {
                "feature": when(
                    is_internal_node, lit(list(self.features))[col("feature")]
                ),
                "split_value": when(is_internal_node, col("split_value")),
            }
        )

    def write(self, model_dir: HadoopPath) -> None:
        write_settings(
            model_dir, "forest", {"features": self.features, **asdict(self.settings)}
        )
        self.table(model_dir.spark).hint("rebalance").write.parquet(
            (model_dir / "nodes").uri
        )

    @classmethod
    def read(cls, model_dir: HadoopPath) -> Self:
        settings = read_settings(model_dir, "forest")
        feature_cols = settings.pop("features")
        nodes_df = model_dir.spark.read.schema(NODE_TABLE_SCHEMA).parquet(
            (model_dir / "nodes").uri
        )
        feature_index = coalesce(
            array_position(lit(feature_cols), col("feature")) - 1, lit(LEAF)
        )
        indexed_df = nodes_df.withColumn("feature", feature_index.cast("int")).fillna(
            np.inf, subset=["split_value"]
        )
        return cls(
            tuple(feature_cols), ForestSettings(**settings), _collect_nodes(indexed_df)
        )


def _collect_nodes(nodes_df: DataFrame) -> pd.DataFrame:
    return (
        nodes_df.toArrow()
        .to_pandas()
        .sort_values(["tree_id", "node_id"], ignore_index=True)
    )

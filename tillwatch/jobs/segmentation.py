"""Select the number of customer segments, and label every customer with the best model."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwatch.models.clusters import (
    ELBOW_K_VALUES,
    SCALED_FEATURES,
    SOURCE_COLUMNS,
    WeightedCustomerPoints,
)
from tillwatch.operators.sampling import SEED
from tillwatch.runtime import create_local_df
from tillwatch.sources.storage import VersionedStore

# Silhouette scores within this tolerance are treated as a tie, which is broken by the smallest k.
SILHOUETTE_TOLERANCE = 1e-9


def select_best_segmentation(
    customers: DataFrame,
    output_path: str,
    k_values: Sequence[int] = ELBOW_K_VALUES,
    seed: int = SEED,
) -> DataFrame:
    """Fit a model for each k, select the one with the best mean silhouette, and return the labelled customers.

    The ``tried`` and ``customers`` tables and the model are published atomically as a new version at ``output_path``.
    ``CustomerClusters.load`` accepts ``output_path`` as a model path.
    """
    spark = customers.sparkSession
    points = WeightedCustomerPoints.of(customers, seed)
    fits = points.cluster_each(k_values)
    silhouettes = {
        k: mean
        for k, (mean,) in points.mean_silhouettes(
            fits, {"silhouette": SCALED_FEATURES}
        ).items()
    }
    scores = {k: -math.inf if mean is None else mean for k, mean in silhouettes.items()}
    best_k = min(
        k
        for k, score in scores.items()
        if score >= max(scores.values()) - SILHOUETTE_TOLERANCE
    )

    model = fits[best_k].model
    metric_columns = lit(best_k).alias("k"), lit(silhouettes[best_k]).cast(
        "double"
    ).alias("silhouette")
    labelled = model.assign(customers).select(
        *SOURCE_COLUMNS, "cluster", *metric_columns
    )
    candidate_metrics = [(k, fit.cost, silhouettes[k]) for k, fit in fits.items()]
    store = VersionedStore(spark, output_path)
    with store.publish() as version_dir:
        create_local_df(
            spark, candidate_metrics, "k int, cost double, silhouette double"
        ).write.parquet((version_dir / "tried").uri)
        labelled.write.parquet((version_dir / "customers").uri)
        model.write(version_dir)
    return spark.read.schema(labelled.schema).parquet(
        (store.current() / "customers").uri
    )

"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from tillwatch.operators.skew import group_totals, salted_join
from tillwatch.runtime import materialize_as_parquet


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(doc_id, component_id)`` for each non-root node in a two-column edge list.

    ``component_id`` is the component's root, its smallest id. The edge count never grows, the iteration count
    grows with the logarithm of the component size, and no task has to collect all of a node's neighbours.
    """
    endpoint_cols = edges_df.columns
    edges = _materialize_edges(
        edges_df.select(greatest(*endpoint_cols), least(*endpoint_cols))
    )
    while True:
        node_stats = group_totals(
            edges.union(edges.select("other", "node")), "node", lowest=F.min("other")
        )
        if node_stats.filter("lowest < node AND group_size > 1").isEmpty():
            return edges.toDF("doc_id", "component_id")

        large_star = salted_join(
            edges.toDF("larger", "node"), node_stats, "node", ["larger"]
        )
        edges = _materialize_edges(large_star.select("larger", least("node", "lowest")))

        small_star = salted_join(
            edges, group_totals(edges, "node", lowest=F.min("other")), "node", ["other"]
        )
        edges = _materialize_edges(
            small_star.selectExpr("if(other = lowest, node, other)", "lowest")
        )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Materialize the distinct ``(node, other)`` edges where ``other < node``."""
    return materialize_as_parquet(
        edges.toDF("node", "other").filter("other < node").distinct()
    )

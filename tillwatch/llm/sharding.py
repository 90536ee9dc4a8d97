"""Partition documents into evenly sized shards with balanced label propagation, co-locating linked documents.

Based on Ugander and Backstrom (WSDM 2013). Linked documents are first distributed evenly. Each sweep proposes
moving a document to the shard with most of its neighbours, and each shard accepts the highest-gain moves within
its quota. Unlinked documents are then used to balance the shard sizes. Only DataFrame functions are used, and
only one aggregate per shard is ever collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    max_by,
    size,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.corpus import deduplicate_by_id
from tillwatch.operators.skew import (
    group_totals,
    salted_join,
    with_exclusive_prefix_sum,
)
from tillwatch.runtime import materialize, materialize_as_parquet
from tillwatch.sources.filesystem import HadoopPath

MAX_QUOTA_ITERATIONS = 24
ROWS_PER_FILE = 50_000


def build_group_links(members_df: DataFrame, group_col: str) -> DataFrame:
    """Return ``(doc_id, linked_id)`` links from each document to its group's minimum id, skipping null groups."""
    grouped_df = members_df.select("doc_id", col(group_col).alias("group")).dropna()
    min_ids_df = group_totals(grouped_df, "group", linked_id=F.min("doc_id")).filter(
        "group_size > 1"
    )
    return (
        salted_join(grouped_df, min_ids_df, "group", ["doc_id"])
        .filter("doc_id != linked_id")
        .select("doc_id", "linked_id")
    )


def assign_shards(
    sizes_df: DataFrame,
    links_df: DataFrame,
    num_shards: int,
    slack: float = 0.005,
    sweeps: int = 10,
) -> DataFrame:
    """Return ``(doc_id, size, shard, slot)`` for each ``(doc_id, size)``, aiming to minimize cross-shard links.

    A shard exceeds the mean size by at most the fraction ``slack`` or one document, whichever is larger.
    ``slot`` is a document's zero-based position within its shard, in shuffled order. Ties are broken by id or its
    hash, so the result does not depend on partitioning.

    ``links_df`` has two id columns; duplicate links, self-loops and links to unknown documents are ignored. Null or
    negative sizes count as 0. Ids go through ``deduplicate_by_id``, extra columns are ignored, and empty input
    produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    size_col = greatest(col("size").cast("bigint"), lit(0)).alias("size")
    nodes_df = materialize(
        deduplicate_by_id(sizes_df.select("doc_id", size_col), prefer="size")
    )
    pairs_df = links_df.toDF("doc_id", "neighbour").filter("doc_id != neighbour")
    edges_df = materialize(
        pairs_df.union(pairs_df.select("neighbour", "doc_id")).distinct()
    )
    nodes_df = materialize(
        nodes_df.join(
            edges_df.groupBy("doc_id").agg(F.count("*").alias("group_size")),
            "doc_id",
            "left",
        )
    )
    capacity = int((1 + slack) * _total_size(nodes_df) / num_shards)

    assignments_df = materialize_as_parquet(
        _assign_to_lightest_shards(
            nodes_df.filter("group_size IS NOT NULL"), [0] * num_shards
        )
    )
    for _ in range(sweeps):
        proposals_df = _propose_moves(assignments_df, edges_df)
        if proposals_df.isEmpty():
            break
        free_capacity = [
            max(capacity - load, 0)
            for load in _compute_shard_loads(assignments_df, "shard", num_shards)
        ]
        moves_df = _apply_shard_quotas(
            _filter_conflicting_moves(proposals_df, edges_df), free_capacity
        ).select("doc_id", "target")
        if moves_df.isEmpty():
            break
        reassigned_df = assignments_df.join(moves_df, "doc_id", "left").withColumn(
            "shard", coalesce("target", "shard")
        )
        assignments_df = materialize_as_parquet(reassigned_df.drop("target"))

    unlinked_df = _assign_to_lightest_shards(
        nodes_df.filter("group_size IS NULL"),
        _compute_shard_loads(assignments_df, "shard", num_shards),
    )
    all_assignments_df = materialize(
        assignments_df.unionByName(unlinked_df).select("doc_id", "size", "shard")
    )
    return with_exclusive_prefix_sum(
        all_assignments_df, lit(1), ["shard", "doc_id"], ["shard"]
    ).withColumnRenamed("ahead", "slot")


def write_shards(
    documents_df: DataFrame,
    assignments_df: DataFrame,
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Atomically write documents to a new directory, partitioned by their assignments from ``assign_shards``.

    Each ``shard=S/part=P`` partition holds one Parquet file with ``rows_per_file`` consecutive slots in order, so
    many tasks can write a shard in parallel. Input columns are preserved, except any named ``shard``, ``part`` or
    ``slot``. Ids go through ``deduplicate_by_id``, and empty input produces a directory without data files.
    """
    if rows_per_file < 1:
        raise ValueError("A file must hold at least one document.")
    layout_df = assignments_df.select(
        "doc_id", "shard", floor(col("slot") / rows_per_file).alias("part"), "slot"
    )
    joined_df = deduplicate_by_id(documents_df.drop("shard", "part", "slot")).join(
        layout_df, "doc_id"
    )
    sorted_df = joined_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    with HadoopPath(documents_df.sparkSession, path).created_whole() as output_dir:
        sorted_df.write.partitionBy("shard", "part").parquet(output_dir.uri)


def _assign_to_lightest_shards(nodes_df: DataFrame, loads: Sequence[int]) -> DataFrame:
    """Assign each node a ``shard``, filling the least loaded shards up to a common target load."""
    total_size = _total_size(nodes_df)
    target_load = min(
        (total_size + cumulative_load) / count
        for count, cumulative_load in enumerate(accumulate(sorted(loads)), 1)
    )
    eligible_shards = [shard for shard, load in enumerate(loads) if load <= target_load]
    boundaries = list(
        accumulate(target_load - loads[shard] for shard in eligible_shards)
    )[:-1]
    midpoint = col("ahead") + col("size") / 2
    bucket_index = size(
        F.filter(
            lit(boundaries).cast("array<double>"), lambda boundary: boundary <= midpoint
        )
    )
    offsets_df = with_exclusive_prefix_sum(nodes_df, col("size"), ["doc_id"])
    return offsets_df.withColumn("shard", lit(eligible_shards)[bucket_index]).drop(
        "ahead"
    )


def _propose_moves(assignments_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return nodes with more neighbours in a ``target`` shard than their own; ``gain`` is the edge cut reduction."""
    neighbour_shards_df = assignments_df.selectExpr(
        "doc_id AS neighbour", "shard AS target", "group_size"
    )
    neighbour_counts_df = (
        salted_join(edges_df, neighbour_shards_df, "neighbour", ["doc_id"])
        .groupBy("doc_id", "target")
        .count()
    )
    local_count = F.sum(when(col("target") == col("shard"), col("count")).otherwise(0))
    best_target = max_by("target", struct("count", xxhash64("doc_id", "target")))
    grouped_by_node = neighbour_counts_df.join(assignments_df, "doc_id").groupBy(
        *assignments_df.columns
    )
    return materialize(
        grouped_by_node.agg(
            best_target.alias("target"), (F.max("count") - local_count).alias("gain")
        ).filter("gain > 0")
    )


def _filter_conflicting_moves(
    proposals_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Keep the moves whose gain stays positive after higher-ranked neighbours have moved.

    Without this filter, two neighbours could swap shards indefinitely.
    """
    move = struct(
        "shard",
        "target",
        struct("gain", "group_size", xxhash64("doc_id")).alias("rank"),
    )
    neighbour_moves_df = proposals_df.select(
        col("doc_id").alias("neighbour"), "group_size", move.alias("theirs")
    )
    node_moves_df = proposals_df.select("doc_id", "group_size", move.alias("mine"))
    edge_moves_df = salted_join(
        edges_df, neighbour_moves_df, "neighbour", ["doc_id"]
    ).drop("group_size")
    conflicts_df = salted_join(
        edge_moves_df, node_moves_df, "doc_id", ["neighbour"]
    ).filter("theirs.rank > mine.rank")

    def compute_edge_gain(shard_col: str) -> Column:
        return (col(shard_col) == col("mine.target")).cast("int") - (
            col(shard_col) == col("mine.shard")
        ).cast("int")

    gain_deltas_df = conflicts_df.groupBy("doc_id").agg(
        F.sum(
            compute_edge_gain("theirs.target") - compute_edge_gain("theirs.shard")
        ).alias("change")
    )
    filtered_df = proposals_df.join(gain_deltas_df, "doc_id", "left").filter(
        col("gain") + coalesce("change", lit(0)) > 0
    )
    return materialize(filtered_df.drop("change"))


def _apply_shard_quotas(
    proposals_df: DataFrame, free_capacity: Sequence[int]
) -> DataFrame:
    """Accept the highest-gain moves that fit each shard's ``free_capacity`` plus its accepted outflow.

    All moves are accepted at first, then quotas are lowered until they converge, which lets full shards exchange
    documents. If they do not converge within ``MAX_QUOTA_ITERATIONS``, only the free capacity is allocated and the
    remaining moves are reconsidered in the next sweep.
    """
    ranked_df = materialize(
        with_exclusive_prefix_sum(
            proposals_df, col("size"), ["doc_id"], ["target"], col("gain")
        )
    )

    def filter_by_quota(quotas: Sequence[int]) -> DataFrame:
        return ranked_df.filter(
            col("ahead") + col("size") <= lit(list(quotas))[col("target")]
        )

    accepted_df = ranked_df
    for _ in range(MAX_QUOTA_ITERATIONS):
        quotas = [
            free + outflow
            for free, outflow in zip(
                free_capacity,
                _compute_shard_loads(accepted_df, "shard", len(free_capacity)),
            )
        ]
        if all(
            inflow <= quota
            for inflow, quota in zip(
                _compute_shard_loads(accepted_df, "target", len(free_capacity)), quotas
            )
        ):
            return accepted_df
        accepted_df = filter_by_quota(quotas)
    return filter_by_quota(free_capacity)


def _compute_shard_loads(
    nodes_df: DataFrame, shard_col: str, num_shards: int
) -> list[int]:
    load_by_shard = dict(nodes_df.groupBy(shard_col).sum("size").collect())
    return [load_by_shard.get(shard, 0) for shard in range(num_shards)]


def _total_size(nodes_df: DataFrame) -> int:
    return nodes_df.agg(F.sum("size")).first()[0] or 0

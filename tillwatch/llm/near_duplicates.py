"""Group near duplicates using an exact n-gram Jaccard join on parity sketches (see ``parity``).

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Sketch blocks are counted. A unique block differs from every other sketch, so a document with more unique
   blocks than its tolerance cannot match anything. This prunes most documents before any pairs are generated.
3. Each remaining document is indexed by its tolerance + 1 rarest blocks (prefix filtering). Matching documents
   share at least one indexed block, while boilerplate blocks are frequent and therefore rarely indexed.
4. Blocks with the same minimum document id form a cell, so a text is shuffled once per cell, not once per block.
   Cells are split into tiles of bounded size, where candidates are filtered by Hamming distance and verified.
5. When finding groups, two tiles of a cell are compared only if their documents are not all connected yet. A
   large group of near duplicates therefore takes linear time, with no loss of connectivity.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.components import connected_components
from tillwatch.llm.corpus import select_utf8_texts, exclude_ids
from tillwatch.llm.execution import map_texts, settle
from tillwatch.llm.parity import BAND_BITS, ComparisonGroup, SimilaritySettings
from tillwatch.operators.skew import group_totals, salted_join
from tillwatch.runtime import broadcast_if_small, materialize

TILE_BYTES = 8 << 20
# Per-member overhead added to the text size. It limits a tile of short texts to about a thousand members.
MEMBER_BYTES = 8 << 10

_SHINGLE_SET_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, tolerances map<int, bigint>"
)
_BLOCK_SCHEMA = "doc_id bigint, key bigint"
_LINK_SCHEMA = "doc_id bigint, linked_id bigint"


class JaccardJoin(NamedTuple):
    """Jaccard join result: matching ``pairs`` of distinct shingle sets, and the ``members`` that share each set."""

    pairs: DataFrame
    members: DataFrame


def find_near_duplicate_groups(
    documents: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width
    forms a single shingle. Texts that are null or have no words have no shingles and never match. An unmatched
    document is its own component. Input is deduplicated with ``deduplicate_by_id`` and other columns are
    ignored. Empty input produces an empty result.
    """
    shingle_sets, candidates, members = _prepare_candidates(documents, settings)
    components = _find_components(
        members, candidates, settings, tile_bytes
    ).withColumnRenamed("doc_id", "first")
    component_lookup = materialize(
        group_totals(shingle_sets, "first").join(components, "first")
    )
    labelled_df = salted_join(
        shingle_sets, component_lookup, "first", ["doc_id"], "left"
    )
    return labelled_df.select(
        "doc_id", "n_shingles", coalesce("component_id", "first").alias("component_id")
    )


def jaccard_join(
    documents: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    tile_bytes: int = TILE_BYTES,
) -> JaccardJoin:
    """Return the matching pairs, for inspecting what ``find_near_duplicate_groups`` merges.

    Input is handled the same way. ``members`` maps each ``doc_id`` to ``first``, the representative of its
    shingle set. ``pairs`` has ``(doc_id, linked_id, jaccard)`` for every matching pair of representatives.
    """
    shingle_sets, candidates, members = _prepare_candidates(documents, settings)
    comparison_groups = _pending_comparison_groups(
        members.withColumn("label", col("doc_id")), tile_bytes
    )
    pairs = _search(
        comparison_groups,
        candidates,
        settings,
        ComparisonGroup.all_links,
        f"{_LINK_SCHEMA}, jaccard double",
    )
    return JaccardJoin(pairs.distinct(), shingle_sets.drop("tolerances"))


def _prepare_candidates(
    documents: DataFrame, settings: SimilaritySettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-document set sizes and representatives (``first``), candidate texts, and their cell memberships."""
    texts = select_utf8_texts(documents)
    shingle_sets = materialize(map_texts(texts, settings.describe, _SHINGLE_SET_SCHEMA))
    duplicate_groups = group_totals(
        shingle_sets.filter("n_shingles > 0"), "digest", first=F.min("doc_id")
    ).filter("group_size > 1")
    joined_df = salted_join(
        shingle_sets, duplicate_groups, "digest", ["doc_id"], "left"
    )
    shingle_sets = materialize(
        joined_df.selectExpr(
            "doc_id", "n_shingles", "tolerances", "coalesce(first, doc_id) AS first"
        )
    )

    bands = shingle_sets.filter("doc_id = first").select(
        "doc_id", explode("tolerances").alias("band", "tolerance")
    )
    candidate_bands = _candidate_bands(
        exclude_ids(texts, shingle_sets.filter("doc_id != first")), bands, settings
    )
    candidates = settle(
        texts.join(
            broadcast_if_small(candidate_bands.select("doc_id")), "doc_id", "semi"
        ).hint("rebalance")
    )
    return (
        shingle_sets,
        candidates,
        _build_cell_members(candidates, candidate_bands, settings),
    )


def _band_from_key() -> Column:
    return col("key").bitwiseAND((1 << BAND_BITS) - 1).cast("int").alias("band")


def _candidate_bands(
    texts: DataFrame, bands: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the ``(doc_id, band, tolerance)`` rows whose count of unique blocks is within the tolerance."""
    blocks = map_texts(texts, settings.blocks, _BLOCK_SCHEMA)
    block_counts = blocks.groupBy("key").agg(
        count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    unique_counts = (
        block_counts.filter("holders = 1").groupBy("doc_id", _band_from_key()).count()
    )
    candidate_bands = bands.join(unique_counts, ["doc_id", "band"], "left").filter(
        "coalesce(count, 0) <= tolerance"
    )
    return settle(candidate_bands.drop("count"))


def _build_cell_members(
    candidates: DataFrame, candidate_bands: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return one row per document and ``cell``, with the document's indexed block ``keys`` and its ``weight``."""
    blocks = map_texts(candidates, settings.blocks, _BLOCK_SCHEMA)
    block_counts = blocks.groupBy("key").agg(
        count("*").alias("group_size"), F.min("doc_id").alias("pivot")
    )
    blocks_with_counts = salted_join(
        blocks, settle(block_counts.filter("group_size > 1")), "key", ["doc_id"], "left"
    )
    # Unique blocks have a null group size and sort first. They count against the tolerance but produce no pairs.
    blocks_by_frequency = sort_array(
        collect_list(struct("group_size", "pivot", "key"))
    ).alias("blocks")
    postings = (
        blocks_with_counts.select("*", _band_from_key())
        .repartition("doc_id", "band")
        .groupBy("doc_id", "band")
        .agg(blocks_by_frequency)
        .join(candidate_bands, ["doc_id", "band"])
        .select(
            "doc_id",
            "band",
            inline(F.slice("blocks", 1, (col("tolerance") + 1).cast("int"))),
        )
        .filter("group_size > 1")
    )
    members = postings.groupBy("doc_id", "band", "pivot").agg(
        collect_list("key").alias("keys")
    )
    weights = candidates.select(
        "doc_id", (length("text") + MEMBER_BYTES).alias("weight")
    )
    cell = struct("band", "pivot").alias("cell")
    return settle(
        members.join(weights, "doc_id").select(cell, "doc_id", "keys", "weight")
    )


def _search(
    comparison_groups: DataFrame,
    texts: DataFrame,
    settings: SimilaritySettings,
    find_links: Callable[[ComparisonGroup], pa.Table],
    schema: str,
) -> DataFrame:
    """Join group members to their texts and apply ``find_links`` to each comparison group."""

    def search_group(members: pa.Table) -> pa.Table:
        return find_links(ComparisonGroup(settings, members))

    joined_df = comparison_groups.select(
        "meeting", "cell.band", "doc_id", "label", "keys"
    ).join(texts, "doc_id")
    return settle(joined_df.groupBy("meeting").applyInArrow(search_group, schema))


def _find_components(
    members: DataFrame, texts: DataFrame, settings: SimilaritySettings, tile_bytes: int
) -> DataFrame:
    """Compute connected components over all matching pairs of documents that share an indexed block."""
    # Replicate each cell's minimum-id member to all its tiles, to connect a near-duplicate group in one pass.
    cells = group_totals(
        members, "cell", tiles=_tile_count(tile_bytes), host=F.min("doc_id")
    )
    joined_df = salted_join(members, cells.filter("group_size > 1"), "cell", ["doc_id"])
    all_tile_ids = sequence(lit(0), col("tiles") - 1)
    tile_ids = when(col("doc_id") == col("host"), all_tile_ids).otherwise(
        array(_tile_id())
    )
    tiled_df = joined_df.withColumn("tile", explode(tile_ids))
    comparison_groups = tiled_df.withColumns(
        {"meeting": struct("cell", "tile"), "label": col("doc_id")}
    )
    components = connected_components(
        _search(
            comparison_groups,
            texts,
            settings,
            ComparisonGroup.spanning_links,
            _LINK_SCHEMA,
        )
    )

    multi_tile_cells = cells.filter("tiles > 1").select("cell", "group_size")
    if multi_tile_cells.isEmpty():
        return components
    labelled_df = salted_join(
        members, multi_tile_cells, "cell", ["doc_id"], "semi"
    ).join(components, "doc_id", "left")
    labelled_df = materialize(
        labelled_df.withColumn("label", coalesce("component_id", "doc_id"))
    )
    new_links = _search(
        _pending_comparison_groups(labelled_df, tile_bytes),
        texts,
        settings,
        ComparisonGroup.spanning_links,
        _LINK_SCHEMA,
    )
    return (
        components
        if new_links.isEmpty()
        else connected_components(components.union(new_links))
    )


def _pending_comparison_groups(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Assign each cell's members to tile pairs, so any two with different labels share a group key (``meeting``).

    Members with the cell's dominant label get separate (inner) tiles, which need not be compared with each other.
    """
    label_stats = members.groupBy("cell", "label").agg(
        count("*").alias("members"), F.sum("weight").alias("weight")
    )
    inner_weight = F.max("weight")
    cells = label_stats.groupBy("cell").agg(
        F.sum("members").alias("group_size"),
        max_by("label", struct("weight", "label")).alias("commonest"),
        ceil(inner_weight / tile_bytes).alias("inner_tiles"),
        ceil((F.sum("weight") - inner_weight) / tile_bytes).alias("outer_tiles"),
    )
    is_inner = col("label") == col("commonest")
    outer_tiles = col("outer_tiles")
    joined_df = salted_join(
        members, materialize(cells.filter(outer_tiles > 0)), "cell", ["doc_id"]
    )
    joined_df = joined_df.withColumn(
        "tiles", when(is_inner, col("inner_tiles")).otherwise(outer_tiles)
    )
    tile_id = _tile_id() + when(is_inner, outer_tiles).otherwise(0)
    partner_count = outer_tiles + when(is_inner, 0).otherwise(col("inner_tiles"))
    paired_df = joined_df.withColumn(
        "partner", explode(sequence(lit(0), partner_count - 1))
    )
    group_key = struct(
        "cell",
        least(tile_id, "partner").alias("low"),
        greatest(tile_id, "partner").alias("high"),
    )
    return paired_df.withColumn("meeting", group_key)


def _tile_count(tile_bytes: int) -> Column:
    return least(ceil(F.sum("weight") / tile_bytes), count("*"))


def _tile_id() -> Column:
    return pmod(xxhash64("cell", "doc_id"), col("tiles"))

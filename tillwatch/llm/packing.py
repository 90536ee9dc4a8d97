"""Sequence packing: build a histogram of piece lengths, plan layouts, and assign each piece to a slot."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from tillwatch.llm.packing_plan import Layout, plan_layouts
from tillwatch.operators.skew import with_exclusive_prefix_sum
from tillwatch.runtime import create_local_df, materialize

_SLOT_RANGE_SCHEMA = "size bigint, first_rank bigint, end_rank bigint, copies bigint, sequence bigint, at bigint, patterned boolean"


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``from_pattern`` to ``tokenize_and_chunk`` output, or a projection of it.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. ``from_pattern`` is true if the
    sequence started from a fitted pattern, and false if it started from best-fit packing of the remaining pieces.
    Ties between equal-length pieces are broken by a hash of ``(doc_id, piece)``, so the result does not depend on
    partitioning. Empty input produces an empty result. A length outside 1 to ``capacity`` raises ``ValueError``.

    Only the histogram is collected and only the plan is broadcast. Each planning step exhausts a length, a
    pattern or a layout, so both are bounded by the capacity, regardless of the number of pieces.
    """
    materialized_df = materialize(
        pieces.select(struct("*").alias("row"), "doc_id", "piece", "length")
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have 1 to {capacity} tokens."
        )

    slot_ranges = create_local_df(
        pieces.sparkSession,
        _iter_slot_ranges(plan_layouts(histogram, capacity)),
        _SLOT_RANGE_SCHEMA,
    )
    ranked_df = with_exclusive_prefix_sum(
        materialized_df, lit(1), ["doc_id", "piece"], ["length"]
    )
    assigned_df = ranked_df.join(
        broadcast(slot_ranges),
        expr("length = size AND ahead >= first_rank AND ahead < end_rank"),
    )
    packing_cols = {
        "sequence_id": expr("sequence + (ahead - first_rank) div copies"),
        "offset": expr("at + (ahead - first_rank) % copies * size"),
        "from_pattern": col("patterned"),
    }
    input_cols = {name: col("row")[name] for name in pieces.columns}
    return assigned_df.select(
        [column.alias(name) for name, column in (input_cols | packing_cols).items()]
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _iter_slot_ranges(layouts: Sequence[Layout]) -> Iterator[tuple]:
    """Yield a ``_SLOT_RANGE_SCHEMA`` row per layout run, with its rank range among the pieces of that length."""
    next_rank, sequence_id = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.runs:
            first_rank = next_rank[length]
            next_rank[length] += copies * layout.repeats
            yield length, first_rank, next_rank[
                length
            ], copies, sequence_id, offset, layout.from_pattern
            offset += length * copies
        sequence_id += layout.repeats

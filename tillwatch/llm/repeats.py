"""Exact substring deduplication across a corpus, using a distributed difference-cover suffix sort.

Only suffixes that share their first 100 bytes need to be adjacent; the order of the rest is irrelevant. The suffix
array is therefore partitioned by the anchor of those bytes (see ``anchors``) and is never built globally:

1. Count the anchors of all suffixes. A run of suffixes with a unique anchor needs no sorting.
2. Extract the remaining runs as segments. Segments are deduplicated before the shuffle, and any anchor that is
   still a hot key is split by a hash of each suffix's full prefix.
3. Each task sorts the suffixes of one bounded block of anchors at a time (see ``suffix_array``), compares adjacent
   prefixes, and emits the earliest suffix for each distinct prefix. Every other suffix starts a duplicate.

Hashes are used only for partitioning. String equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_prepend,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillwatch.llm.anchors import AnchorRuns, find_anchor_runs
from tillwatch.llm.corpus import deduplicate_by_id, select_utf8_texts
from tillwatch.llm.execution import Columns, map_partitions, map_texts, settle
from tillwatch.llm.suffix_array import equal_to_previous, suffix_array
from tillwatch.llm.words import LANE_BYTES, concatenated_ranges, run_starts
from tillwatch.operators.skew import group_totals, salted_join
from tillwatch.runtime import BROADCAST_ROWS

MIN_REPEAT_BYTES = 100
MAX_REPEAT_BYTES = 4096
BLOCK_BYTES = 1 << 16
HOT_ANCHOR_BYTES = 1 << 20

_WINDOW_SPAN_SCHEMA = "doc_id bigint, start int, end int"
_SEGMENT_SCHEMA = "anchor bigint, text binary, doc_id bigint, start int"


def remove_repeats(
    documents: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    crowded_bytes: int = HOT_ANCHOR_BYTES,
) -> DataFrame:
    """Return each document's ``n_bytes``, its ``removed`` byte spans ``(start, end)`` and its ``kept`` bytes.

    A byte is removed if it lies in a ``length``-byte substring that also starts earlier, either in a document with
    a smaller id or at a lower offset in the same one. Substrings may overlap, never cross documents, and are matched
    against the original input. Null text is treated as empty. Ids are handled by ``deduplicate_by_id``, other
    columns are ignored, and empty input gives empty output. An anchor whose distinct segments exceed
    ``crowded_bytes`` is split across tasks to reduce skew.
    """
    texts = select_utf8_texts(documents)
    removed = _removed_spans(col("first_seen"), F.length("text"), length)
    return texts.join(
        _find_first_occurrences(texts, length, crowded_bytes), "doc_id", "left"
    ).select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_bytes"),
        removed.alias("removed"),
        arrow_udf(_kept_bytes, "binary")("text", removed).alias("kept"),
    )


def deduplicate_substrings(
    documents: DataFrame, length: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove duplicate substrings from ``text`` as ``remove_repeats`` does, preserving all other columns.

    Partially removed characters are dropped entirely, so the text stays valid UTF-8. Null text stays null.
    """
    docs = deduplicate_by_id(documents)
    seen = _find_first_occurrences(
        select_utf8_texts(docs), length, HOT_ANCHOR_BYTES
    ).toDF("seen_in", "first_seen")
    text = docs["text"].cast("string").cast("binary")
    # Mark the UDF nondeterministic so that a filter on the new text reuses its result instead of re-evaluating it.
    kept_text_udf = arrow_udf(_kept_text, "string").asNondeterministic()
    deduped_text = kept_text_udf(
        text, _removed_spans(seen["first_seen"], F.length(text), length)
    )
    joined = docs.join(seen, docs["doc_id"] == seen["seen_in"], "left")
    return joined.select(
        struct(docs["*"]).withField("text", deduped_text).alias("row")
    ).select("row.*")


def _find_first_occurrences(
    texts: DataFrame, length: int, crowded_bytes: int
) -> DataFrame:
    """Return ``first_seen``, the spans of offsets where a window first occurs, for each document that has any."""
    if (
        not LANE_BYTES <= length <= MAX_REPEAT_BYTES
        or not 0 <= crowded_bytes <= HOT_ANCHOR_BYTES
    ):
        raise ValueError(
            f"Repeats have {LANE_BYTES} to {MAX_REPEAT_BYTES} bytes, and anchors up to {HOT_ANCHOR_BYTES}."
        )
    unique_runs = settle(_merge_spans(_find_unique_runs(texts, length)))
    joined = texts.join(unique_runs, "doc_id", "left").select(
        "doc_id", "text", "first_seen.starts", "first_seen.ends"
    )
    segments = settle(
        _deduplicate_segments(
            map_texts(
                joined, partial(_extract_shared_segments, length), _SEGMENT_SCHEMA
            )
        )
    )

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _find_earliest_windows(length, block)
            for block in _rebatch_by_anchor(batches)
        )

    by_anchor = (
        _split_hot_anchors(segments, length, crowded_bytes)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    unique_spans = unique_runs.select(
        "doc_id", inline(arrays_zip("first_seen.starts", "first_seen.ends"))
    )
    return settle(
        _merge_spans(
            map_partitions(by_anchor, sort_suffixes, _WINDOW_SPAN_SCHEMA).union(
                unique_spans
            )
        )
    )


def _find_unique_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return ``_WINDOW_SPAN_SCHEMA`` rows for runs with a unique anchor. A possibly periodic run counts twice."""
    runs = map_texts(
        texts,
        partial(_extract_run_anchors, length),
        f"anchor bigint, claims tinyint, {_WINDOW_SPAN_SCHEMA}",
    )
    # The span only matters for anchors that occur once. Packing both offsets into one bigint reduces shuffle size.
    packed_span = shiftleft(col("start").cast("bigint"), 32) + col("end")
    return (
        runs.groupBy("anchor")
        .agg(
            F.sum("claims").alias("claims"),
            F.min("doc_id").alias("doc_id"),
            F.min(packed_span).alias("place"),
        )
        .filter("claims = 1")
        .selectExpr(
            "doc_id", "int(place >> 32) AS start", "int(place % (1L << 32)) AS end"
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Collect each document's disjoint spans into sorted ``first_seen.starts`` and ``.ends``, merging adjacent ones."""
    starts = collect_list("start")
    ends = collect_list("end")
    merged_starts = sort_array(array_except(starts, ends))
    merged_ends = sort_array(array_except(ends, starts))
    # A document's spans are spread across all partitions, so map-side aggregation would only add overhead.
    by_document = spans.repartition("doc_id").groupBy("doc_id")
    return by_document.agg(
        struct(merged_starts.alias("starts"), merged_ends.alias("ends")).alias(
            "first_seen"
        )
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    earliest = F.min(struct("doc_id", "start")).alias("earliest")
    return (
        segments.groupBy("anchor", "text")
        .agg(earliest)
        .select("anchor", "text", "earliest.*")
    )


def _split_hot_anchors(
    segments: DataFrame, length: int, crowded_bytes: int
) -> DataFrame:
    """Explode the segments of hot anchors into single windows keyed by their own hash. Other segments pass through."""
    hot_keys = group_totals(segments, "anchor", bytes=F.sum(F.length("text"))).filter(
        col("bytes") > crowded_bytes
    )
    num_hot_keys = hot_keys.count()
    if not num_hot_keys:
        return segments
    if num_hot_keys <= BROADCAST_ROWS:
        flagged = segments.join(broadcast(hot_keys), "anchor", "left")
    else:
        flagged = salted_join(segments, hot_keys, "anchor", ["doc_id", "start"], "left")
    offset = explode(sequence(lit(0), F.length("text") - length))
    exploded = flagged.filter("bytes IS NOT NULL").withColumn("step", offset)
    text = substring("text", col("step") + 1, lit(length))
    windows = exploded.withColumns(
        {"anchor": xxhash64(text), "text": text, "start": col("start") + col("step")}
    )
    return (
        flagged.filter("bytes IS NULL")
        .select(segments.columns)
        .union(_deduplicate_segments(windows))
    )


def _removed_spans(first_seen: Column, size: Column, length: int) -> Column:
    """Return the maximal byte spans covered by windows that are not first occurrences."""
    n_windows = size - length + 1

    def to_byte_span(start: Column, end: Column) -> Column:
        return array(
            when(start == 0, 0).otherwise(start + length - 1),
            when(end == n_windows, size).otherwise(end),
        )

    kept = F.filter(
        zip_with(first_seen["starts"], first_seen["ends"], to_byte_span),
        lambda span: span[0] < span[1],
    )
    kept = when(n_windows <= 0, array(array(lit(0), size))).otherwise(
        coalesce(kept, array())
    )
    gaps = zip_with(
        array_prepend(transform(kept, lambda span: span[1]), 0),
        array_append(transform(kept, lambda span: span[0]), size),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])


def _extract_run_anchors(
    length: int, doc_ids: Sequence[int], texts: Sequence[bytes]
) -> Columns:
    runs, periodic = find_anchor_runs(texts, length)
    return runs.anchor, 1 + periodic, np.array(doc_ids)[runs.text], runs.start, runs.end


def _extract_shared_segments(
    length: int,
    doc_ids: Sequence[int],
    texts: Sequence[bytes],
    lone_starts: Sequence,
    lone_ends: Sequence,
) -> Columns:
    """Return the runs outside each text's unique-anchor spans, with the bytes covered by their windows."""
    runs, _ = find_anchor_runs(texts, length)

    def count_preceding_bounds(bounds: Sequence[list[int] | None]) -> np.ndarray:
        positions = [
            text_idx << 32 | bound
            for text_idx, offsets in enumerate(bounds)
            for bound in offsets or ()
        ]
        return np.array(positions, np.int64).searchsorted(
            runs.text << 32 | runs.start, "right"
        )

    is_shared = count_preceding_bounds(lone_starts) == count_preceding_bounds(lone_ends)
    shared = AnchorRuns(*(column[is_shared] for column in runs))
    spans = zip(
        shared.text.tolist(), shared.start.tolist(), (shared.end + length - 1).tolist()
    )
    segments = [texts[text_idx][start:end] for text_idx, start, end in spans]
    return shared.anchor, segments, np.array(doc_ids)[shared.text], shared.start


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted segments into blocks of about ``BLOCK_BYTES``, never splitting an anchor across blocks."""
    pending = []
    for batch in filter(len, batches):
        segments = pa.concat_batches([*pending, batch])
        sizes = pc.binary_length(segments["text"]).to_numpy()
        anchor_starts = run_starts(segments["anchor"].to_numpy())
        block_starts = anchor_starts[
            run_starts((np.cumsum(sizes) - sizes)[anchor_starts] // BLOCK_BYTES)
        ]
        yield from (segments[start:end] for start, end in pairwise(block_starts))
        pending = [segments[block_starts[-1] :]]
    yield from pending


def _find_earliest_windows(length: int, block: pa.RecordBatch) -> Columns:
    """Return ``_WINDOW_SPAN_SCHEMA`` rows covering the first occurrence of each distinct window in the block."""
    block = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data = b"\0".join([*block["text"].to_pylist(), b""])
    sizes = pc.binary_length(block["text"]).to_numpy().astype(np.int64)
    offsets = np.cumsum(sizes + 1) - sizes - 1

    # A unique sentinel after each segment stops comparisons at its boundary, which keeps the recursion shallow.
    symbols = np.frombuffer(data, np.uint8).astype(np.int64) + len(block) + 1
    symbols[offsets + sizes] = np.arange(1, len(block) + 1)
    is_window = np.zeros(len(data), bool)
    is_window[concatenated_ranges(offsets, sizes - length + 1)] = True
    suffixes = suffix_array(symbols)
    suffixes = suffixes[is_window[suffixes]]

    group_starts = np.flatnonzero(~equal_to_previous(data, suffixes, length))
    earliest = np.sort(np.minimum.reduceat(suffixes, group_starts))
    span_indices = run_starts(earliest - np.arange(len(earliest)))
    segment_ids = offsets.searchsorted(earliest[span_indices], "right") - 1
    starts = (
        block["start"].to_numpy()[segment_ids]
        + earliest[span_indices]
        - offsets[segment_ids]
    )
    return (
        block["doc_id"].to_numpy()[segment_ids],
        starts,
        starts + np.diff(span_indices, append=len(earliest)),
    )


def _kept_parts(text: bytes, removed: Sequence[dict]) -> list[bytes]:
    bounds = [
        0,
        *(bound for span in removed for bound in (span["start"], span["end"])),
        len(text),
    ]
    return [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _kept_bytes(texts: pa.Array, removed: pa.Array) -> pa.Array:
    deduped = (
        b"".join(_kept_parts(text.as_py(), spans.as_py()))
        for text, spans in zip(texts, removed)
    )
    return pa.array(deduped, pa.binary(), size=len(texts))


def _kept_text(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def decode_kept_parts(text: bytes | None, spans: Sequence[dict]) -> str | None:
        return (
            None
            if text is None
            else "".join(
                part.decode(errors="ignore") for part in _kept_parts(text, spans)
            )
        )

    deduped = (
        decode_kept_parts(text.as_py(), spans.as_py())
        for text, spans in zip(texts, removed)
    )
    return pa.array(deduped, pa.string(), size=len(texts))

"""Detect benchmark items in training documents using size-partitioned MinHash containment search.

A document contains an item when it has most of the item's shingles. MinHash estimates Jaccard similarity, which
depends on both set sizes and can be tiny even for a contained item. As in LSH Ensemble (Zhu et al., VLDB 2016),
items are therefore partitioned by size, and each partition is compared with each document size class using a
signature just long enough for the least similar qualifying pair. Candidates are then verified on exact shingles.

Signatures use one-permutation hashing: the hash range is split into equal bins and the minimum hash of each bin
is kept. A signature of any length therefore takes one pass over the sorted hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, length

from tillwatch.llm.corpus import select_utf8_texts
from tillwatch.llm.execution import Columns, map_texts
from tillwatch.llm.words import (
    FOLD_CASE_AND_PUNCTUATION,
    concatenated_ranges,
    shingle_hashes,
    shingle_set,
)
from tillwatch.operators.skew import with_exclusive_prefix_sum
from tillwatch.runtime import materialize

MATCH_SCHEMA = "doc_id bigint, item_id bigint, shared_shingles bigint, item_shingles bigint, containment double"

BLOCK_BYTES = 8 << 20
_ITEM_OVERHEAD_BYTES = 64
_UINT64_MAX = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class ContainmentSettings:
    """Containment search settings. A match needs a ``threshold`` fraction of an item's distinct shingles.

    ``width`` is the shingle size in words. ``miss_chance`` bounds the false negative probability for a pair
    exactly at the threshold.
    """

    width: int = 5
    threshold: float = 0.75
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.width < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(
                f"{self} needs a positive width, and shares between 0 and 1."
            )

    def shingles_per_bin(self, item_size: int) -> float:
        """Return the maximum mean number of shingles per bin for items of at least ``item_size`` shingles.

        If the number of other shingles in its bin is Poisson with mean c, a shingle has the minimum hash with
        probability (1 - e^-c) / c.
        """
        min_probability = 1 - self.miss_chance ** (
            1 / math.ceil(self.threshold * item_size)
        )
        bin_loads = np.geomspace(1e-12, 1e6, 1000)
        return bin_loads[-np.expm1(-bin_loads) / bin_loads >= min_probability].max(
            initial=bin_loads[0]
        )


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return a ``MATCH_SCHEMA`` row for each document and each benchmark ``(item_id, text)`` that it contains.

    Case and ASCII punctuation are ignored. A text shorter than the shingle width forms a single shingle, so such
    an item only matches a document with the same words. Texts that are null or have no words never match. Inputs
    are deduplicated with ``deduplicate_by_id`` and other columns are ignored. If either input is empty, so is
    the result.

    Documents are never shuffled. The benchmark is sent to the executors in blocks of ``block_bytes`` plus at most
    one item, and the documents are scanned once per block.
    """
    texts = select_utf8_texts(documents, lower_case=True)
    items = materialize(select_utf8_texts(benchmark, "item_id", lower_case=True))
    items_with_offsets = with_exclusive_prefix_sum(
        items, length("text") + _ITEM_OVERHEAD_BYTES, ["item_id"]
    )
    blocks = materialize(
        items_with_offsets.withColumn("block", floor(col("ahead") / block_bytes))
    )

    def find_block_matches(block_id: int) -> DataFrame:
        block = blocks.filter(col("block") == block_id).toArrow()
        index = _ItemIndex(
            block["item_id"].to_pylist(), block["text"].to_pylist(), settings
        )
        return materialize(map_texts(texts, index.matches, MATCH_SCHEMA))

    block_ids = [
        block_id for (block_id,) in blocks.select("block").distinct().collect()
    ]
    return reduce(DataFrame.union, map(find_block_matches, block_ids or [0]))


def _reach(hashes: np.ndarray) -> np.ndarray:
    """XOR each sorted hash with its predecessor, using the maximum uint64 value for the first.

    The result is at least 2^b if and only if the hash is the minimum in its bin of width 2^b.
    """
    xor_deltas = np.full(len(hashes), _UINT64_MAX)
    np.bitwise_xor(hashes[1:], hashes[:-1], out=xor_deltas[1:])
    return xor_deltas


class _SizePartition:
    """MinHash signatures of every length for items whose sizes are within a factor of two."""

    def __init__(
        self,
        items: np.ndarray,
        hash_sets: Sequence[np.ndarray],
        settings: ContainmentSettings,
    ):
        sizes = [len(hash_sets[item]) for item in items]
        hashes = np.concatenate([hash_sets[item] for item in items])
        order = hashes.argsort()
        self._hashes = hashes[order]
        self._reach = np.concatenate([_reach(hash_sets[item]) for item in items])[order]
        self._items = np.repeat(items.astype(np.int32), sizes)[order]
        self._largest = max(sizes)
        self._shingles_per_bin = settings.shingles_per_bin(min(sizes))

    def candidates(self, doc_hashes: np.ndarray, xor_deltas: np.ndarray) -> np.ndarray:
        """Return the items whose signature matches the document's in at least one bin."""
        bin_bits = math.ceil(
            math.log2((len(doc_hashes) + self._largest) / self._shingles_per_bin)
        )
        bin_width = 1 << 64 - min(max(bin_bits, 1), 64)
        signature = doc_hashes[xor_deltas >= bin_width]
        starts = self._hashes.searchsorted(signature)
        found = self._hashes.take(starts, mode="clip") == signature
        if not found.any():
            return self._items[:0]
        hits = concatenated_ranges(
            starts[found],
            self._hashes.searchsorted(signature[found], "right") - starts[found],
        )
        return self._items[hits[self._reach[hits] >= bin_width]]


class _ItemIndex:
    """Containment search index over one block of benchmark items."""

    def __init__(
        self, ids: Sequence[int], texts: Sequence[bytes], settings: ContainmentSettings
    ):
        self._ids = ids
        self._texts = texts
        self._search = settings
        hash_sets = shingle_hashes(texts, settings.width, FOLD_CASE_AND_PUNCTUATION)
        self._sizes = np.array([len(hashes) for hashes in hash_sets], np.int64)
        self._firsts = np.cumsum(self._sizes) - self._sizes
        self._hashes = np.concatenate([np.empty(0, np.uint64), *hash_sets])
        size_classes = np.array([len(hashes).bit_length() for hashes in hash_sets])
        self._partitions = [
            _SizePartition(
                np.flatnonzero(size_classes == size_class), hash_sets, settings
            )
            for size_class in set(size_classes) - {0}
        ]

    def matches(self, doc_ids: Sequence[int], texts: Sequence[bytes]) -> Columns:
        hash_sets = (
            shingle_hashes(texts, self._search.width, FOLD_CASE_AND_PUNCTUATION)
            if self._partitions
            else []
        )
        rows = [
            (doc_id, *match)
            for doc_id, *doc in zip(doc_ids, texts, hash_sets)
            for match in self._in(*doc)
        ]
        return list(zip(*rows))

    def _in(
        self, text: bytes, doc_hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        xor_deltas = _reach(doc_hashes)
        items = np.concatenate(
            [
                partition.candidates(doc_hashes, xor_deltas)
                for partition in self._partitions
            ]
        )
        if not len(items) or not len(
            items := self._held_by_hash(np.unique(items), doc_hashes)
        ):
            return
        doc_shingles = shingle_set(text, self._search.width, FOLD_CASE_AND_PUNCTUATION)
        for item in items:
            item_shingles = shingle_set(
                self._texts[item], self._search.width, FOLD_CASE_AND_PUNCTUATION
            )
            shared_count = len(item_shingles & doc_shingles)
            if shared_count / len(item_shingles) >= self._search.threshold:
                yield self._ids[item], shared_count, len(
                    item_shingles
                ), shared_count / len(item_shingles)

    def _held_by_hash(self, items: np.ndarray, doc_hashes: np.ndarray) -> np.ndarray:
        """Prefilter by hash containment, so items that only share a common phrase skip exact verification."""
        sizes = self._sizes[items]
        item_hashes = self._hashes[concatenated_ranges(self._firsts[items], sizes)]
        found = (
            doc_hashes.take(doc_hashes.searchsorted(item_hashes), mode="clip")
            == item_hashes
        )
        shared_counts = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
        return items[shared_counts / sizes >= self._search.threshold]

"""Parity sketches of shingle sets, and near-duplicate matching within a single task.

Each shingle flips one bit of its document's sketch, selected by the top bits of its hash. Shingles shared by two
documents cancel out, so the Hamming distance between their sketches is a lower bound on the size of the symmetric
difference of their sets. If that size is at most d, then at most d *blocks* of the sketches differ. By the
pigeonhole principle, any d + 1 blocks include a matching one, so candidates can be found with an equi-join.

Only sketches of equal length are comparable, and the length must scale with the set size. *Band* b covers pairs
whose smaller set has more than 2^(b-1) and at most 2^b shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwatch.llm.execution import Columns, slice_text_batches
from tillwatch.llm.words import (
    FOLD_CASE,
    concatenated_ranges,
    run_starts,
    shingle_hashes,
    shingle_set,
)

MIN_BAND = 8
BAND_BITS = 5
BITS_PER_BLOCK = 32


@dataclass(frozen=True)
class SimilaritySettings:
    """Two documents match if the Jaccard similarity of their ``width``-word shingles is at least ``percent`` / 100."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 60 <= self.percent <= 100:
            raise ValueError(
                "Parity sketches need a positive shingle width and a similarity of 60 to 100 percent."
            )

    def max_difference(
        self, size: int, other_size: int | np.ndarray
    ) -> int | np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def tolerances(self, size: int) -> dict[int, int]:
        """Map each band in which a set of this size can match to the largest symmetric difference allowed there."""
        min_size = -(-size * self.percent // 100)
        max_size = size * 100 // self.percent
        own_band = _band_for_size(size)
        lower = {
            band: self.max_difference(size, 1 << band)
            for band in range(_band_for_size(min_size), own_band)
        }
        return lower | {own_band: self.max_difference(size, max_size)}

    def block_bits(self, band: int) -> int:
        """Return log2 of the block count, sized so that a set has more non-empty blocks than its tolerance."""
        return band - 1 if self.percent >= 75 else band + 1

    def block_keys(self, hashes: np.ndarray, band: int, tolerance: int) -> np.ndarray:
        """Return a join key for each non-empty block of the set's sketch, with the band in the low bits.

        The key is the XOR of the block's full shingle hashes, because its few sketch bits would often collide.
        Empty blocks get no key, since they would match everywhere. If two matching sets agree only on empty blocks,
        neither has more non-empty blocks than its tolerance. Such sets are rare and join on an extra fallback key.
        """
        keys = np.bitwise_xor.reduceat(
            hashes, run_starts(hashes >> np.uint64(64 - self.block_bits(band)))
        )
        if len(keys) <= tolerance:
            keys = np.append(keys, np.uint64(0))
        return keys.view(np.int64) >> BAND_BITS << BAND_BITS | band

    def sketch(self, hashes: np.ndarray, band: int) -> np.ndarray:
        """Return the set's parity bits, packed into 64-bit integers."""
        num_bits = BITS_PER_BLOCK << self.block_bits(band)
        bit_positions = hashes >> np.uint64(65 - num_bits.bit_length())
        packed = np.zeros(num_bits // 64, np.uint64)
        np.bitwise_xor.at(
            packed, bit_positions // 64, np.uint64(1) << bit_positions % 64
        )
        return packed

    def similarity(self, shingles: set, other: set) -> float | None:
        """Return the Jaccard similarity of two sets if they match, otherwise None."""
        intersection = len(shingles & other)
        union = len(shingles) + len(other) - intersection
        return (
            intersection / union
            if intersection and 100 * intersection >= self.percent * union
            else None
        )

    def describe(self, doc_ids: Sequence[int], texts: Sequence[bytes]) -> Columns:
        """Return each document's id, shingle set size, shingle set digest and per-band tolerances."""
        hash_sets = shingle_hashes(texts, self.width, FOLD_CASE)
        digests = [
            hashlib.blake2b(hashes, digest_size=16).digest() for hashes in hash_sets
        ]
        sizes = [len(hashes) for hashes in hash_sets]
        return (
            doc_ids,
            sizes,
            digests,
            [list(self.tolerances(size).items()) if size else [] for size in sizes],
        )

    def blocks(self, doc_ids: Sequence[int], texts: Sequence[bytes]) -> Columns:
        """Return ``(doc_id, key)`` columns for all non-empty blocks, in every band of each document."""
        doc_keys = [
            (doc_id, self.block_keys(hashes, band, tolerance))
            for doc_id, hashes in zip(
                doc_ids, shingle_hashes(texts, self.width, FOLD_CASE)
            )
            if len(hashes)
            for band, tolerance in self.tolerances(len(hashes)).items()
        ]
        if not doc_keys:
            return []
        key_doc_ids, keys = zip(*doc_keys)
        return np.repeat(
            key_doc_ids, [len(band_keys) for band_keys in keys]
        ), np.concatenate(keys)


class ComparisonGroup:
    """Documents of one ``band`` compared in the same task, each with ``doc_id``, ``text``, ``keys`` and ``label``.

    Pairs that share a block key are candidates. Those with close sketches are verified on their exact shingles.
    """

    def __init__(self, settings: SimilaritySettings, members: pa.Table):
        self._resemblance = settings
        self._members = members
        self._doc_ids = members["doc_id"].to_numpy()
        self._postings = _Postings(members["keys"].combine_chunks())
        band = members["band"][0].as_py()
        sizes = []
        sketches = []
        for batch in slice_text_batches(members.select(["text"]).to_batches()):
            for hashes in shingle_hashes(
                batch["text"].to_pylist(), settings.width, FOLD_CASE
            ):
                sizes.append(len(hashes))
                sketches.append(settings.sketch(hashes, band))
        self._sizes = np.array(sizes)
        self._sketches = np.stack(sketches)

    def all_links(self) -> pa.Table:
        """Return every matching pair as a ``doc_id``, a smaller ``linked_id`` and their ``jaccard`` similarity."""
        links = []
        for member, doc_id in enumerate(self._doc_ids):
            candidates = self._closest_first(
                member, self._postings.earlier_holders(member)
            )
            shingles = self._shingles(member) if candidates else set()
            for other in candidates:
                if jaccard := self._resemblance.similarity(
                    shingles, self._shingles(other)
                ):
                    pair = doc_id, self._doc_ids[other]
                    links.append(
                        {
                            "doc_id": max(pair),
                            "linked_id": min(pair),
                            "jaccard": jaccard,
                        }
                    )
        return pa.Table.from_pylist(
            links,
            pa.schema({"doc_id": "int64", "linked_id": "int64", "jaccard": "double"}),
        )

    def spanning_links(self) -> pa.Table:
        """Return a spanning forest of the matches as ``(doc_id, linked_id)`` edges.

        Pairs that share a label or have already been connected are skipped, so there are fewer edges than
        members regardless of the number of duplicates.
        """
        labels = self._members["label"].to_numpy().copy()
        endpoints = []
        for member in range(len(labels)):
            others = self._postings.earlier_holders(member)
            candidates = self._closest_first(
                member, others[labels[others] != labels[member]]
            )
            shingles = self._shingles(member) if candidates else set()
            for other in candidates:
                if labels[other] != labels[member] and self._resemblance.similarity(
                    shingles, self._shingles(other)
                ):
                    labels[labels == labels[member]] = labels[other]
                    endpoints += [member, other]

        linked = np.unique(np.array(endpoints, np.int64))
        linked = linked[np.lexsort((self._doc_ids[linked], labels[linked]))]
        component_starts = run_starts(labels[linked])
        doc_ids = self._doc_ids[linked]
        root_ids = np.repeat(
            doc_ids[component_starts], np.diff(component_starts, append=len(linked))
        )
        return pa.table(
            {
                "doc_id": doc_ids[doc_ids != root_ids],
                "linked_id": root_ids[doc_ids != root_ids],
            }
        )

    def _closest_first(self, member: int, others: np.ndarray) -> list[int]:
        """Return the ``others`` whose Hamming distance from ``member`` still allows a match, nearest first."""
        distances = np.bitwise_count(
            self._sketches[others] ^ self._sketches[member]
        ).sum(axis=1, dtype=np.int64)
        within_tolerance = distances <= self._resemblance.max_difference(
            self._sizes[member], self._sizes[others]
        )
        return others[within_tolerance][distances[within_tolerance].argsort()].tolist()

    def _shingles(self, member: int) -> set:
        return shingle_set(
            self._members["text"][member].as_py(), self._resemblance.width, FOLD_CASE
        )


class _Postings:
    """Inverted index from each block key to the members that have it."""

    def __init__(self, keys: pa.ListArray):
        flat_keys = keys.flatten().to_numpy()
        counts = keys.value_lengths().to_numpy()
        order = flat_keys.argsort(kind="stable")
        self._bounds = np.cumsum([0, *counts])
        self._holders = np.repeat(np.arange(len(counts)), counts)[order]
        self._firsts = flat_keys[order].searchsorted(flat_keys)
        self._earlier = order.argsort() - self._firsts

    def earlier_holders(self, member: int) -> np.ndarray:
        """Return the indices of earlier members that share a key with ``member``."""
        key_slice = slice(self._bounds[member], self._bounds[member + 1])
        shares_key = np.zeros(member + 1, bool)
        shares_key[
            self._holders[
                concatenated_ranges(self._firsts[key_slice], self._earlier[key_slice])
            ]
        ] = True
        return np.flatnonzero(shares_key[:member])


def _band_for_size(size: int) -> int:
    return max((size - 1).bit_length(), MIN_BAND)

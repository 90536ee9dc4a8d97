"""Brute-force reference implementations of the operators, written directly from their definitions."""

import re
from collections import Counter
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def shingles(words: list[str], width: int = 5) -> set[tuple[str, ...]]:
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def base_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups |= dict.fromkeys(merged := groups[src] | groups[dst], merged)
    return {node: min(group) for node, group in groups.items()}


def shingle_sets(texts: dict) -> dict[int, set]:
    lowercased = {
        doc_id: re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for doc_id, text in texts.items()
    }
    return {doc_id: shingles(split_words(text)) for doc_id, text in lowercased.items()}


def similar_pairs(sets: dict) -> list[tuple[int, int, float]]:
    candidate_pairs = [
        (b, a)
        for a, b in combinations(sorted(sets), 2)
        if not sets[a].isdisjoint(sets[b])
    ]
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in candidate_pairs
    ]
    return [pair for pair in scored_pairs if pair[2] >= 0.75]


def near_duplicates(texts: dict) -> list[tuple[int, int, int]]:
    doc_shingles = shingle_sets(texts)
    canonical_ids = components(
        doc_shingles, [pair[:2] for pair in similar_pairs(doc_shingles)]
    )
    return [
        (doc_id, len(doc_shingles[doc_id]), canonical_ids[doc_id])
        for doc_id in doc_shingles
    ]


def removed_spans(
    texts: dict, window_size: int = 100
) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
    return spans


def kept_parts(text: str | None, spans) -> list[bytes]:
    data = (text or "").encode()
    return [
        data[start:end]
        for (_, start), (end, _) in zip([(0, 0), *spans], [*spans, (len(data), 0)])
    ]


def find_contamination(
    texts: dict, items: dict, threshold: float = 0.75
) -> list[tuple]:
    def normalize_and_shingle(text: str | None) -> set:
        return shingles(
            split_words(re.sub(r"[!-/:-@\[-`{-~]", " ", (text or "").lower()))
        )

    doc_sets, item_sets = (
        {key: normalize_and_shingle(text) for key, text in table.items()}
        for table in (texts, items)
    )
    overlaps = [
        (d, i, len(doc_sets[d] & item_sets[i]), len(item_sets[i]))
        for d in doc_sets
        for i in item_sets
        if item_sets[i]
    ]
    return [
        (*pair, overlap, size, overlap / size)
        for *pair, overlap, size in overlaps
        if overlap >= threshold * size
    ]

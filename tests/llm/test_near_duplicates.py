import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force as brute
from tests.llm.made_up import (
    make_documents,
    replace_random_words,
    edge_case_documents,
    edge_case_texts,
    random_text,
)
from tests.support import assert_same_rows
from tillwatch.llm.components import connected_components
from tillwatch.llm.near_duplicates import (
    MEMBER_BYTES,
    jaccard_join,
    find_near_duplicate_groups,
)
from tillwatch.llm.parity import SimilaritySettings
from tillwatch.llm.queries import near_duplicates
from tillwatch.llm.words import FOLD_CASE, mix64, shingle_hashes, shingle_set
from tillwatch.runtime import create_local_df


def make_numbered_text(start: int, num_shingles: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + num_shingles + 4))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a", b"A", b"\0", b"abcdefgh", b" ", b"\n"]), max_size=40
        ).map(b"".join)
    )
)
def test_hashing_preserves_shingle_overlap(texts):
    hashed_sets = [
        set(hashes.tolist()) for hashes in shingle_hashes(texts, 3, FOLD_CASE)
    ]
    raw_sets = [shingle_set(text, 3, FOLD_CASE) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in raw_sets for b in raw_sets
    ]


@settings(deadline=None)
@given(st.integers(1, 3000), st.floats(0, 1), st.sampled_from([60, 75, 90]))
def test_sets_at_threshold_share_blocking_keys_within_band_tolerances(
    overlap, left_fraction, percent
):
    similarity = SimilaritySettings(percent=percent)
    diff_size = overlap * (100 - percent) // percent
    hashes = mix64(np.arange(1, overlap + diff_size + 1, dtype=np.uint64))
    num_left_only = round(left_fraction * diff_size)
    pair = np.sort(hashes[: num_left_only + overlap]), np.sort(hashes[num_left_only:])
    band = max(similarity.tolerances(min(map(len, pair))))
    tolerances = [similarity.tolerances(len(hash_set))[band] for hash_set in pair]
    left_keys, right_keys = (
        set(similarity.block_keys(hash_set, band, tolerance))
        for hash_set, tolerance in zip(pair, tolerances)
    )
    assert (
        left_keys & right_keys
        and len(left_keys - right_keys) <= tolerances[0]
        and len(right_keys - left_keys) <= tolerances[1]
    )
    hamming_distance = np.bitwise_count(
        similarity.sketch(pair[0], band) ^ similarity.sketch(pair[1], band)
    ).sum()
    assert hamming_distance <= diff_size <= similarity.max_difference(*map(len, pair))


def test_edge_case_documents_match_brute_force(spark):
    assert_same_rows(
        find_near_duplicate_groups(edge_case_documents(spark)),
        brute.near_duplicates(edge_case_texts()),
    )


def test_grouping_is_transitive_and_threshold_is_exact_across_size_bands(spark):
    size_pairs = [
        (3, 4),
        (2, 3),
        (255, 340),
        (255, 341),
        (510, 680),
        (768, 1024),
        (767, 1024),
    ]
    texts = [
        make_numbered_text(10_000 * i, size)
        for i, size_pair in enumerate(size_pairs)
        for size in size_pair
    ]
    texts += [
        make_numbered_text(900_000 + 10 * step, 100)
        for step in random.Random(0).sample(range(12), 12)
    ]
    expected = brute.near_duplicates(dict(enumerate(texts)))
    assert [canonical_id for _, _, canonical_id in expected] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        8,
        10,
        10,
        12,
        13,
        *[14] * 12,
    ]
    assert_same_rows(find_near_duplicate_groups(make_documents(spark, texts)), expected)


def test_near_duplicate_cluster_spanning_many_tiles_matches_brute_force(spark):
    base_text = random_text(150, "cloud")
    variants = [replace_random_words(base_text, 1 + i % 6, i) for i in range(90)]
    texts = [
        *variants[::-1],
        *[replace_random_words(text, 2, text) for text in variants],
        *[base_text] * 60,
    ]
    texts += [f"{base_text} {random_text(60, i)}" for i in range(20)]
    expected = brute.near_duplicates(dict(enumerate(texts)))
    assert 30 < len({canonical_id for _, _, canonical_id in expected}) < 100
    assert_same_rows(
        find_near_duplicate_groups(
            make_documents(spark, texts), tile_bytes=12 * MEMBER_BYTES
        ),
        expected,
    )


def test_jaccard_join_returns_each_similar_pair_of_distinct_sets_once(spark):
    variants = [
        replace_random_words(random_text(260, "pairs"), 1 + i % 8, i) for i in range(40)
    ]
    pairs_df, members_df = jaccard_join(
        make_documents(spark, variants * 2), tile_bytes=6 * MEMBER_BYTES
    )
    expected = brute.similar_pairs(brute.shingle_sets(dict(enumerate(variants))))
    assert 100 < len(expected) < 600
    assert_same_rows(pairs_df, expected)
    assert_same_rows(
        members_df.select("doc_id", "first"),
        [(doc_id, doc_id % 40) for doc_id in range(80)],
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *[(700, leaf) for leaf in range(400, 1000)], (5, 5)]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    expected = [
        pair
        for pair in brute.components(range(1000), edges).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(
        connected_components(create_local_df(spark, edges, "a bigint, b bigint")),
        expected,
    )


def test_query_matches_brute_force(spark, shop_dir, table):
    assert_same_rows(
        near_duplicates(spark, shop_dir), brute.near_duplicates(table("documents"))
    )

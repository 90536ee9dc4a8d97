import math

from tests.llm import brute_force as brute
from tests.llm.made_up import (
    make_documents,
    edge_case_documents,
    edge_case_texts,
    random_text,
)
from tests.support import assert_same_rows
from tillwatch.llm.decontamination import ContainmentSettings, find_benchmark_items
from tillwatch.llm.queries import benchmark_leaks
from tillwatch.runtime import create_local_df


def make_benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def test_detects_items_at_but_not_below_threshold_for_all_sizes(spark):
    items = {size: random_text(size + 4, size) for size in (1, 4, 12, 40, 160, 1200)}
    texts = []
    for size, item in items.items():
        for overlap in (math.ceil(0.75 * size), math.ceil(0.75 * size) - 1):
            prefix = " ".join(item.split()[: overlap + 4])
            texts += [
                f"{random_text(n, prefix)} xx {prefix} xx {random_text(n, size + 0.5)}"
                for n in (0, 30, 400, 5000)
            ]
    expected = brute.find_contamination(dict(enumerate(texts)), items)
    assert len(expected) == len(texts) / 2
    assert_same_rows(
        find_benchmark_items(
            make_documents(spark, texts), make_benchmark(spark, items.items())
        ),
        expected,
    )


def test_detects_item_despite_case_punctuation_and_splitting(spark):
    words = brute.split_words(random_text(50, "item"))
    texts = [
        " -- ".join(words).upper(),
        " ".join([*words[25:], random_text(3000, 0), *words[:25]]),
        " ".join(words[::-1]),
    ]
    matches_df = find_benchmark_items(
        make_documents(spark, texts), make_benchmark(spark, [(7, " ".join(words))])
    )
    assert_same_rows(matches_df.select("doc_id", "shared_shingles"), [(0, 46), (1, 42)])


def test_edge_case_documents_and_items_match_brute_force_across_blocks(spark):
    texts = edge_case_texts()
    items = dict(
        enumerate(
            [
                None,
                "",
                "?!",
                "One.",
                "words",
                texts[12][120:380],
                texts[12][120:380],
                texts[17][-300:],
            ]
        )
    )
    benchmark_df = make_benchmark(
        spark, [*items.items(), (3, items[3]), (None, texts[12])]
    )
    expected = brute.find_contamination(texts, items)
    assert {item_id for _, item_id, *_ in expected} == {3, 5, 6, 7}
    assert_same_rows(
        find_benchmark_items(edge_case_documents(spark), benchmark_df, block_bytes=600),
        expected,
    )


def test_empty_benchmark_returns_no_matches(spark):
    assert find_benchmark_items(
        make_documents(spark, [random_text(20, 0)]), make_benchmark(spark, [])
    ).isEmpty()


def test_shingles_per_bin_grows_with_item_size():
    bin_sizes = [
        ContainmentSettings().shingles_per_bin(size) for size in (1, 8, 64, 512)
    ]
    assert bin_sizes == sorted(bin_sizes) and bin_sizes[-1] > 20


def test_query_has_full_recall(spark, shop_dir, table):
    expected = brute.find_contamination(table("documents"), table("benchmark"))
    assert expected
    assert_same_rows(benchmark_leaks(spark, shop_dir), expected)

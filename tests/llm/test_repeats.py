import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force as brute
from tests.llm.made_up import (
    index_by_id,
    make_documents,
    edge_case_documents,
    edge_case_texts,
    random_text,
)
from tests.support import assert_same_rows
from tillwatch.llm.anchors import MAX_RUN_WINDOWS, find_anchor_runs
from tillwatch.llm.queries import repeated_passages
from tillwatch.llm.repeats import remove_repeats, deduplicate_substrings
from tillwatch.llm.suffix_array import suffix_array


def assert_matches_brute_force(result_df, texts: dict, min_length: int = 100) -> None:
    rows_by_id = index_by_id(result_df)
    expected = brute.removed_spans(texts, min_length)
    assert {
        doc_id: [tuple(span) for span in row.removed]
        for doc_id, row in rows_by_id.items()
    } == expected
    for doc_id, text in texts.items():
        assert rows_by_id[doc_id].kept == b"".join(
            brute.kept_parts(text, expected[doc_id])
        )
        assert rows_by_id[doc_id].n_bytes == len((text or "").encode())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 3), max_size=12),
    st.integers(1, 9),
    st.lists(st.integers(1, 3), max_size=30),
)
def test_suffix_array_matches_naive_sort(pattern, repeats, tail):
    symbols = pattern * repeats + tail
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize("length", [8, 30, 100])
def test_runs_cover_each_window_once_and_identical_windows_share_anchor(length):
    texts = [(text or "").encode()[:40_000] for text in edge_case_texts().values()]
    runs, periodic = find_anchor_runs(texts, length)
    anchors, covered = {}, []
    for doc_index, start, end, anchor, may_repeat in zip(*runs, periodic):
        windows = {texts[doc_index][pos : pos + length] for pos in range(start, end)}
        assert end - start <= MAX_RUN_WINDOWS and (
            may_repeat or len(windows) == end - start
        )
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        covered += [(doc_index, pos) for pos in range(start, end)]
    assert covered == [
        (doc_index, pos)
        for doc_index, text in enumerate(texts)
        for pos in range(len(text) - length + 1)
    ]


def test_remove_repeats_matches_brute_force_on_edge_cases(spark):
    assert_matches_brute_force(
        remove_repeats(edge_case_documents(spark)), edge_case_texts()
    )


def test_repeat_must_reach_min_length_within_one_document(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=100))
    texts = [
        passage[:50],
        passage[50:],
        f"1{passage}1",
        f"2{passage[:99]}2",
        f"3{passage}3",
        passage,
        passage * 2,
    ]
    rows_by_id = index_by_id(remove_repeats(make_documents(spark, texts)))
    removed = {
        doc_id: [tuple(span) for span in row.removed]
        for doc_id, row in rows_by_id.items()
    }
    assert removed == {
        0: [],
        1: [],
        2: [],
        3: [],
        4: [(1, 101)],
        5: [(0, 100)],
        6: [(0, 200)],
    }


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_splitting_skewed_anchors_preserves_result(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("tillwatch.llm.repeats.BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr("tillwatch.llm.repeats.BLOCK_BYTES", 2000)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(2)
    texts = {
        doc_id: "".join(
            rng.choices(["ab", "ba", "a", "the common phrase of them all"], k=40)
        )
        for doc_id in range(150)
    }
    assert_matches_brute_force(
        remove_repeats(make_documents(session, texts), 40, crowded_bytes=3000),
        texts,
        40,
    )


def test_deduplication_returns_valid_text_when_span_splits_multibyte_character(spark):
    passage = random_text(30, "cut")
    deduped = index_by_id(
        deduplicate_substrings(
            make_documents(spark, [f"ä{passage}é", f"before Ĥ{passage}è after", None])
        )
    )
    assert [deduped[doc_id].text for doc_id in range(3)] == [
        f"ä{passage}é",
        "before  after",
        None,
    ]


def test_repeated_passages_matches_brute_force(spark, shop_dir, table):
    texts = table("documents")

    def build_expected_row(doc_id: int, spans: list) -> tuple:
        n_bytes = len(texts[doc_id].encode())
        retained = b"".join(brute.kept_parts(texts[doc_id], spans))
        return (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )

    expected = [
        build_expected_row(*item) for item in brute.removed_spans(texts).items()
    ]
    assert_same_rows(repeated_passages(spark, shop_dir), expected)

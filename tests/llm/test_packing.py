import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import make_documents, edge_case_documents, edge_case_texts
from tests.support import as_pandas, assert_same_rows
from tillwatch.llm.packing import assemble_sequences, pack_pieces
from tillwatch.llm.packing_plan import (
    enumerate_patterns,
    non_negative_least_squares,
    plan_layouts,
)
from tillwatch.llm.queries import packed_sequences
from tillwatch.llm.stages import TOKENIZER
from tillwatch.llm.tokens import (
    can_encode_by_word,
    tokenize_and_chunk,
    resolve_tokenizer_path,
)

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

EDGE_CASE_FRAGMENTS = [
    *"aJsÉßÿ×İΣ中7'.,<=~_ \t\n\0\x1c\xa0\u030c\u0338",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def expected_pieces(
    texts: dict, capacity: int, tokenizer_name: str = TOKENIZER
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    pieces = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = np.split(ids, range(capacity, len(ids), capacity))
        pieces += [
            (doc_id, index, index * capacity, len(chunk), chunk.tobytes())
            for index, chunk in enumerate(chunks)
        ]
    return pieces


def assert_contiguous(packed_pdf, capacity: int) -> None:
    sorted_pdf = packed_pdf.sort_values("offset")
    end_offsets = sorted_pdf.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == sorted_pdf.offset + sorted_pdf.length
    ).all() and end_offsets.max() <= capacity


def test_enumerate_patterns_yields_all_integer_partitions_up_to_max_parts():
    assert list(enumerate_patterns(6, 3)) == [
        (6,),
        (5, 1),
        (4, 2),
        (4, 1, 1),
        (3, 3),
        (3, 2, 1),
        (2, 2, 2),
    ]


@pytest.mark.parametrize("shape", [(30, 12), (12, 80)])
def test_non_negative_least_squares_satisfies_kkt_conditions(shape):
    rng = np.random.default_rng(1)
    matrix = rng.random(shape)
    target = rng.normal(1, 2, shape[0])
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-8
        and np.abs(neg_gradient[solution > 0]).max() < 1e-8
    )


@settings(deadline=None)
@given(st.data(), st.integers(1, 70))
def test_plan_allocates_exactly_one_slot_per_piece(data, capacity):
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 10**12), max_size=12)
    )
    slot_counts = Counter()
    for layout in plan_layouts(histogram, capacity, classes=16):
        assert layout.repeats > 0 and 0 <= layout.room == capacity - sum(
            math.prod(run) for run in layout.runs
        )
        for length, count in layout.runs:
            slot_counts[length] += count * layout.repeats
    assert slot_counts == histogram


def test_patterns_find_optimal_packing_missed_by_best_fit():
    layouts = plan_layouts({44: 600, 28: 1200}, capacity=100)
    assert [(layout.runs, layout.repeats) for layout in layouts] == [
        (((44, 1), (28, 2)), 600)
    ]


@pytest.mark.parametrize("scale", [1, 10**6])
def test_lognormal_lengths_pack_efficiently_and_mostly_from_patterns(scale):
    lengths = (
        np.random.default_rng(2).lognormal(6.4, 1, 50_000).clip(1, 4096).astype(int)
    )
    layouts = plan_layouts(
        {length: count * scale for length, count in Counter(lengths.tolist()).items()},
        4096,
    )
    num_sequences = sum(layout.repeats for layout in layouts)
    assert (
        num_sequences < 1.001 * scale * lengths.sum() / 4096 and len(layouts) < 3 * 4096
    )
    assert (
        sum(layout.repeats for layout in layouts if layout.from_pattern)
        > num_sequences / 2
    )


def test_packing_skewed_lengths_is_partition_independent_and_rejects_oversized_pieces(
    spark,
):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 7, id % 64 + 1) AS length"
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'extra' AS size", "'extra' AS offset"), 64
    ).drop("size")
    assert_contiguous(as_pandas(packed_df), 64)
    assert_same_rows(
        pack_pieces(pieces_df.repartition(5), 64).select(packed_df.columns), packed_df
    )
    with pytest.raises(ValueError, match="1 to 63 tokens"):
        pack_pieces(pieces_df, 63)


@needs_tokenizers
@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_token_ids_match_reference_tokenizer(spark, name, by_word):
    texts = [
        "e \N{COMBINING ACUTE ACCENT}x İ ΟΔΟΣ Σ",
        "it's a<|endoftext|>b ",
        "\N{CITYSCAPE} 12\x85",
        "",
        " ",
    ]
    assert (
        can_encode_by_word(Tokenizer.from_file(str(resolve_tokenizer_path(name))))
        == by_word
    )
    texts += [
        "".join(random.Random(seed).choices(EDGE_CASE_FRAGMENTS, k=30))
        for seed in range(300)
    ]
    pieces_df = tokenize_and_chunk(
        make_documents(spark, texts).coalesce(1), resolve_tokenizer_path(name), 4, 1
    )
    assert_same_rows(pieces_df, expected_pieces(dict(enumerate(texts)), 4, name))


@needs_tokenizers
def test_edge_case_documents_round_trip_through_sequences(spark):
    packed_df = pack_pieces(
        tokenize_and_chunk(
            edge_case_documents(spark), resolve_tokenizer_path(TOKENIZER), 512, 1
        ),
        512,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert_same_rows(actual, expected_pieces(edge_case_texts(), 512))


@needs_tokenizers
def test_packed_sequences_uses_at_most_one_extra_sequence(spark, shop_dir, table):
    packed_df = packed_sequences(spark, shop_dir)
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(table("documents"), 4096)
    ]
    assert_same_rows(packed_df.select(packed_df.columns[:5]), expected)
    packed_pdf = as_pandas(packed_df)
    assert_contiguous(packed_pdf, 4096)
    assert (
        packed_pdf.sequence_id.nunique()
        <= math.ceil(packed_pdf.length.sum() / 4096) + 1
    )

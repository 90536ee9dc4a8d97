import pytest

import corpus_pipeline
from tests.llm import brute_force as brute
from tests.llm.made_up import (
    index_by_id,
    make_documents,
    edge_case_documents,
    edge_case_texts,
)
from tests.llm.test_packing import expected_pieces, needs_tokenizers
from tests.support import assert_same_rows
from tillwatch.llm import queries
from tillwatch.llm.chat import compile_chatml, format_conversations, summarize_chatml
from tillwatch.runtime import create_local_df

pytestmark = needs_tokenizers

EMPTY_TABLES = {
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def passing_rules(texts: dict, items: dict) -> dict:
    counts = {doc_id: brute.base_counts(text) for doc_id, text in texts.items()}
    return {
        doc_id: texts[doc_id]
        for doc_id, (words, *_, repeated) in counts.items()
        if words >= max(50, 2 * repeated)
    }


def first_copies(texts: dict, items: dict) -> dict:
    return {
        doc_id: texts[doc_id]
        for doc_id, _, canonical_id in brute.near_duplicates(texts)
        if doc_id == canonical_id
    }


def without_repeats(texts: dict, items: dict) -> dict:
    parts_by_id = {
        doc_id: brute.kept_parts(texts[doc_id], spans)
        for doc_id, spans in brute.removed_spans(texts).items()
    }
    deduped = {
        doc_id: "".join(part.decode(errors="ignore") for part in parts)
        for doc_id, parts in parts_by_id.items()
    }
    return {doc_id: text for doc_id, text in deduped.items() if brute.split_words(text)}


def without_leaks(texts: dict, items: dict) -> dict:
    contaminated_ids = {doc_id for doc_id, *_ in brute.find_contamination(texts, items)}
    return {
        doc_id: text for doc_id, text in texts.items() if doc_id not in contaminated_ids
    }


REFERENCE_STAGES = [passing_rules, first_copies, without_repeats, without_leaks]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    make_documents(spark, []).write.parquet(str(data_dir / "documents.parquet"))
    for name, schema in EMPTY_TABLES.items():
        create_local_df(spark, [], schema).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.mark.parametrize("number", range(len(REFERENCE_STAGES)))
def test_stage_handles_edge_case_documents_and_preserves_schema(
    spark, tmp_path, number
):
    docs_df = edge_case_documents(spark)
    items = {0: edge_case_texts()[21][50:250]}
    create_local_df(spark, items.items(), EMPTY_TABLES["benchmark"]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    result_df = corpus_pipeline.STAGES[number][1](spark, docs_df, str(tmp_path))
    rows_by_id = index_by_id(result_df)
    assert result_df.dtypes == docs_df.dtypes and {
        row.first_seen for row in rows_by_id.values()
    } == {"extra"}
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == REFERENCE_STAGES[
        number
    ](edge_case_texts(), items)
    assert all(
        row.n_chars in (None, len(row.text or "")) for row in rows_by_id.values()
    )


def test_pipeline_output_matches_reference_stages(spark, shop_dir, table):
    texts = table("documents")
    for stage in REFERENCE_STAGES:
        previous_texts, texts = texts, stage(texts, table("benchmark"))
        assert texts != previous_texts
    packed_df = corpus_pipeline.run(spark, shop_dir).select(
        "doc_id", "piece", "start", "length"
    )
    assert_same_rows(packed_df, [piece[:4] for piece in expected_pieces(texts, 4096)])


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.archived_pages,
        queries.document_shards,
        queries.quality_scores,
        queries.repeated_passages,
        queries.toxicity_scores,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_empty_turns_table_produces_no_conversations(spark):
    turns_df = create_local_df(
        spark, [], "conv_id bigint, turn bigint, role string, text string"
    )
    assert (
        summarize_chatml(format_conversations(turns_df, compile_chatml())).collect()
        == []
    )

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force as brute
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    index_by_id,
    make_documents,
    edge_case_documents,
    edge_case_texts,
    random_text,
)
from tests.support import assert_same_rows, column
from tillwatch.llm.host_rules import BetaPrior, extract_host, evaluate_documents
from tillwatch.llm.queries import BASE_COUNTS_SQL, quality_verdicts
from tillwatch.runtime import create_local_df
from tillwatch.sources.tables import get_table_path


def test_edge_case_document_counts_match_brute_force(spark):
    result_df = evaluate_documents(edge_case_documents(spark))
    expected = [
        (doc_id, *brute.base_counts(text)) for doc_id, text in edge_case_texts().items()
    ]
    assert_same_rows(result_df.select(result_df.columns[:6]), expected)
    assert all(row.kept != row.base_failed for row in result_df.collect())


def test_base_rules_reject_only_beyond_thresholds(spark):
    def make_text(num_distinct: int, num_repeated: int) -> str:
        return " ".join([*map(str, range(num_distinct)), *["again"] * num_repeated])

    results = index_by_id(
        evaluate_documents(
            make_documents(
                spark,
                [
                    make_text(49, 0),
                    make_text(50, 0),
                    make_text(30, 30),
                    make_text(30, 31),
                ],
            )
        )
    )
    assert [results[doc_id].kept for doc_id in range(4)] == [False, True, True, False]


def test_blocks_host_only_with_sufficient_evidence(spark):
    good_text = random_text(60, 0)
    bad_text = "too short"
    texts_by_host = {
        f"good{i}.example": [good_text] * (38 - i) + [bad_text] * (2 + i)
        for i in range(8)
    }
    texts_by_host |= {
        "spam.example": [good_text] * 20 + [bad_text] * 280,
        "tiny.example": [good_text, bad_text, bad_text],
    }
    texts_by_host[None] = [good_text] + [bad_text] * 99
    rows = [(host, text) for host, texts in texts_by_host.items() for text in texts]
    docs_df = create_local_df(
        spark,
        [(doc_id, text, None, host, None) for doc_id, (host, text) in enumerate(rows)],
        DOCUMENT_SCHEMA,
    )
    base_passed_df = evaluate_documents(docs_df).filter("NOT base_failed")
    results = index_by_id(
        base_passed_df.select("host", "kept", "host_rate").distinct(), "host"
    )
    assert [host for host, row in results.items() if not row.kept] == ["spam.example"]
    assert (
        0.25
        < results["tiny.example"].host_rate
        < 0.6
        < 0.9
        < results["spam.example"].host_rate
    )


def test_beta_prior_recovers_host_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    group_sizes = rng.integers(1, 200, 4000)
    host_stats = zip(
        group_sizes.tolist(),
        rng.binomial(group_sizes, rng.beta(3, 12, len(group_sizes))).tolist(),
    )
    prior = BetaPrior.fit(
        create_local_df(spark, host_stats, "group_size bigint, failures bigint")
    )
    assert prior == pytest.approx((0.2, 15), rel=0.1)


def test_extract_host_normalizes_urls_and_hostnames(spark):
    sources = [
        "https://WWW.a.example:8080/x?y",
        "http://a.example#top",
        "ftp://guest@a.example/",
        " A.example ",
    ]
    hosts_df = create_local_df(spark, zip(sources), "source string").select(
        extract_host(col("source")).alias("host")
    )
    assert set(column(hosts_df, "host")) == {"a.example"}


def test_query_matches_reference_sql(spark, shop_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(get_table_path(shop_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(BASE_COUNTS_SQL)
        assert_same_rows(
            quality_verdicts(spark, shop_dir).select(expected.columns),
            expected.fetchall(),
        )

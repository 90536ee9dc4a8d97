"""Queries that apply the operators to the text tables in a data directory, using production settings.

Each query takes ``(spark, data_dir)``. Deduplicated texts, token ids and payloads are reported as
sizes and digests, which are cheap to store and to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, length, lit, sha2, size, unhex

from tillwatch.llm.archive import PayloadArchive
from tillwatch.llm.chat import compile_chatml, format_conversations
from tillwatch.llm.corpus import read_corpus_table, select_utf8_texts
from tillwatch.llm.decontamination import find_benchmark_items
from tillwatch.llm.host_rules import evaluate_documents
from tillwatch.llm.labels import Holdout
from tillwatch.llm.near_duplicates import find_near_duplicate_groups
from tillwatch.llm.packing import pack_pieces
from tillwatch.llm.quality import score_quality
from tillwatch.llm.repeats import remove_repeats
from tillwatch.llm.sharding import assign_shards, build_group_links
from tillwatch.llm.stages import SEQUENCE_TOKENS, tokenize_with_checksums
from tillwatch.llm.toxicity import score_toxicity
from tillwatch.llm.warc import (
    describe_pages,
    build_page_records,
    parse_records,
    serialize_record,
)
from tillwatch.runtime import materialize, new_scratch_path

SHARDS = 8
TOXICITY_HOLDOUT = Holdout(folds=5, fold=0)
TOXIC_FROM = 0.5
QUALITY_HOLDOUT = Holdout(folds=4, fold=2)
GOOD_FROM = 0.7


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row per document and benchmark item it contains, with the exact fraction of item shingles matched."""
    return find_benchmark_items(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it and its host pass the quality rules."""
    return evaluate_documents(_read_documents(spark, data_dir))


BASE_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
    FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN (SELECT doc_id, count(DISTINCT covered) AS covered FROM repeated GROUP BY doc_id) USING (doc_id)
"""


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML, with the spans of assistant text to train on."""
    return format_conversations(
        read_corpus_table(spark, data_dir, "conversations"), compile_chatml()
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight size-balanced shards, co-locating identical texts.

    A document's size is its text bytes plus one separator. Assignment is by size rather than id, so
    ``grown_shard``, the document's shard if one more shard were added, is null.
    """
    doc_stats = materialize(
        select_utf8_texts(_read_documents(spark, data_dir)).select(
            "doc_id",
            (length("text") + 1).alias("size"),
            crc32("text").alias("text_crc32"),
            unhex(sha2("text", 256)).alias("digest"),
        )
    )
    assignments = assign_shards(
        doc_stats, build_group_links(doc_stats, "digest"), SHARDS
    )
    return assignments.join(
        doc_stats.select("doc_id", "text_crc32"), "doc_id"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document lies in previously seen 100-byte substrings, and a digest of the rest."""
    removed = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, classified at both 0.5 and its language-specific threshold."""
    labels = TOXICITY_HOLDOUT.training_labels(
        read_corpus_table(spark, data_dir, "labels"), "toxic"
    )
    scored = score_toxicity(_read_documents(spark, data_dir), labels)
    return scored.select(
        "doc_id",
        TOXICITY_HOLDOUT.column(),
        "score",
        _predicted_label(TOXIC_FROM),
        "threshold",
        "flagged",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, classified at a threshold of 0.7."""
    labels = QUALITY_HOLDOUT.training_labels(
        read_corpus_table(spark, data_dir, "labels"), "quality"
    )
    scored = score_quality(_read_documents(spark, data_dir), labels)
    return scored.select(
        "doc_id", QUALITY_HOLDOUT.column(), "score", _predicted_label(GOOD_FROM)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 over five-word shingles."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document chunk after packing into sequences of at most 4,096 tokens."""
    return pack_pieces(
        tokenize_with_checksums(_read_documents(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record in shared storage, then read the records back and summarise them."""
    archive = PayloadArchive(spark, new_scratch_path(spark, "pages"))
    archive.add(build_page_records(read_corpus_table(spark, data_dir, "pages")))
    return describe_pages(parse_records(archive.records().select(serialize_record())))


def _predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")

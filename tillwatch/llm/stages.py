"""Pipeline stages from raw documents to packed sequences, each a function of ``(spark, docs, data_dir)``.

All stages but the last preserve the columns of ``docs``, including extra ones. Every stage passes ids through
``deduplicate_by_id``, treats null text as empty, and returns empty output for empty input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from tillwatch.llm.corpus import deduplicate_by_id, read_corpus_table, exclude_ids
from tillwatch.llm.decontamination import find_benchmark_items
from tillwatch.llm.host_rules import evaluate_documents
from tillwatch.llm.near_duplicates import find_near_duplicate_groups
from tillwatch.llm.packing import pack_pieces
from tillwatch.llm.repeats import deduplicate_substrings
from tillwatch.llm.text_statistics import WORD_PATTERN
from tillwatch.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from tillwatch.runtime import new_scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are too short, too repetitive, or from hosts with mostly low-quality content."""
    return exclude_ids(
        deduplicate_by_id(docs), evaluate_documents(docs).filter(~col("kept"))
    )


def keep_first_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return exclude_ids(
        deduplicate_by_id(docs),
        find_near_duplicate_groups(docs).filter("doc_id != component_id"),
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove every 100-byte substring that occurred earlier, and drop documents left with no words.

    The ``n_chars`` column is recomputed if present.
    """
    deduplicated_df = deduplicate_substrings(docs).filter(
        col("text").rlike(WORD_PATTERN)
    )
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``data_dir``."""
    contaminated_df = find_benchmark_items(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return exclude_ids(deduplicate_by_id(docs), contaminated_df)


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ``ids``, sequence and offset."""
    return pack_pieces(tokenize_with_checksums(docs), SEQUENCE_TOKENS)


def tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    """Run ``tokenize_and_chunk`` with the production tokenizer and add an ``ids_crc32`` checksum column."""
    chunks_df = tokenize_and_chunk(
        docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


def run_stages(
    spark: SparkSession, stages: Iterable[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run the stages in order on the documents in ``data_dir``, writing each result to shared scratch storage."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in stages:
        stage(spark, docs, data_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs

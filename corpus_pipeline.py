"""Pipeline that filters, deduplicates, decontaminates and packs raw documents into training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm import stages

STAGES: list[tuple[str, stages.Stage]] = [
    ("quality_rules", stages.keep_good_documents),
    ("near_duplicates", stages.keep_first_copies),
    ("repeated_passages", stages.cut_repeated_passages),
    ("decontamination", stages.drop_benchmark_leaks),
    ("packing", stages.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the documents in ``sf_dir`` and return the packed position of each remaining text chunk."""
    return stages.run_stages(spark, STAGES, sf_dir)

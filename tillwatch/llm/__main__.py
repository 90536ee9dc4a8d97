"""Run a training-data query on a data directory. ``python -m tillwatch.llm --help`` lists the available queries."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillwatch.llm import queries
from tillwatch.plans.catalog import discover_queries
from tillwatch.session import build_session
from tillwatch.sources.storage import SnapshotTable


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv`` and write its result, using the active Spark session or a new one."""
    available_queries = discover_queries([queries])
    parser = ArgumentParser(
        prog="python -m tillwatch.llm",
        description="Prepare text for training on Spark.",
    )
    parser.add_argument("query", choices=available_queries)
    parser.add_argument(
        "--data", required=True, help="folder of <table>.parquet tables"
    )
    parser.add_argument("--output", required=True, help="table to store the result in")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(f"tillwatch {args.query}")
    SnapshotTable(spark, args.output).replace(
        available_queries[args.query](spark, args.data)
    ).printSchema()


if __name__ == "__main__":
    main()

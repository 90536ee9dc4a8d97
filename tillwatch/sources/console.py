"""Console output for DataFrames."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, octet_length, struct, to_json

from tillwatch.runtime import cached

MAX_PAGE_BYTES = 8 * 2**20


def print_table(df: DataFrame, num_rows: int = 20) -> None:
    """Print the schema and the first ``num_rows`` rows, without truncating values."""
    df.printSchema()
    df.show(num_rows, truncate=False)


def print_lines(df: DataFrame, prefix: str) -> None:
    """Print every row as ``prefix`` followed by one line of JSON, without truncating values."""
    line = concat(
        lit(f"{prefix} "), to_json(struct("*"), {"ignoreNullFields": "false"})
    )
    for page in iter_pages(df.select(line.alias("line"))):
        print(page)


def iter_pages(
    lines_df: DataFrame, max_page_bytes: int = MAX_PAGE_BYTES
) -> Iterator[str]:
    """Yield the ``line`` column in pages of at most ``max_page_bytes``. An oversized line gets its own page.

    Field names repeat on every line, so pages are compressed on the executors. The driver fetches about
    ``max_page_bytes`` of compressed pages at a time and decompresses them one by one.
    """
    with cached(_build_compressed_pages(lines_df, max_page_bytes)) as compressed_df:
        if total_bytes := compressed_df.agg(F.sum(octet_length("page"))).first()[0]:
            repartitioned_df = compressed_df.repartition(
                math.ceil(total_bytes / max_page_bytes)
            )
            # Use the RDD iterator: the DataFrame iterator serializes binary values as text, adding 50% to their size.
            for page in repartitioned_df.rdd.map(itemgetter("page")).toLocalIterator():
                yield zlib.decompress(page).decode()


def _build_compressed_pages(lines_df: DataFrame, max_page_bytes: int) -> DataFrame:
    def compress_page(page: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"page": [zlib.compress(b"\n".join(page))]})

    def paginate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page, page_bytes = [], 0
        for batch in batches:
            for line in batch["line"].drop_null().to_numpy(zero_copy_only=False):
                if page and page_bytes + len(line) > max_page_bytes:
                    yield compress_page(page)
                    page, page_bytes = [], 0
                page.append(line)
                page_bytes += len(line) + 1
        if page:
            yield compress_page(page)

    return lines_df.select(col("line").cast("binary")).mapInArrow(
        paginate, "page binary"
    )

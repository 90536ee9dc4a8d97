"""A content-addressed archive of WARC records (see ``warc`` for their two-column schema).

Each ``segment=N`` directory has two Parquet tables. ``headers`` stores every record's raw header with the content
address of its payload, and ``payloads`` stores the bytes for each address not present in an earlier segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from tillwatch.llm.warc import content_address
from tillwatch.operators.skew import group_totals, salted_join
from tillwatch.runtime import broadcast_if_small, create_local_df, materialize
from tillwatch.sources.storage import NumberedDirectories

_TABLE_SCHEMAS = {
    "headers": "head binary, address binary",
    "payloads": "address binary, payload binary",
}


class DigestCollisionError(ValueError):
    """Raised when two different payloads have the same content address."""


class PayloadArchive(NumberedDirectories):
    """A payload archive on any Hadoop file system. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "segment")

    def table(self, name: str) -> DataFrame:
        """Read the ``headers`` or ``payloads`` table across all segments."""
        paths = [(self.folder(segment_id) / name).uri for segment_id in self.numbers()]
        if not paths:
            return create_local_df(self.spark, [], _TABLE_SCHEMAS[name])
        return self.spark.read.schema(_TABLE_SCHEMAS[name]).parquet(*paths)

    def add(self, records: DataFrame) -> None:
        """Atomically append the records as a new segment.

        Payloads that share an address, within the input or with the archive, are compared byte for byte before
        being deduplicated. The rest are written without a shuffle. Duplicate records are preserved, a null head or
        payload is treated as empty, and other columns are ignored.
        """
        filled = records.select(
            [coalesce(name, lit(b"")).alias(name) for name in ("head", "payload")]
        )
        addressed = filled.withColumn("address", content_address("payload"))
        with self.folder(self.next_number()).created_whole() as segment_dir:
            addressed.select("head", "address").write.parquet(
                (segment_dir / "headers").uri, compression="zstd"
            )
            address_counts = (
                self.spark.read.parquet((segment_dir / "headers").uri)
                .groupBy("address")
                .count()
            )
            existing = self.table("payloads").withColumn("stored", lit(True))
            address_status = address_counts.join(
                existing.select("address", "stored"), "address", "left"
            )
            duplicate_addresses = broadcast_if_small(
                address_status.filter("count > 1 OR stored").select("address")
            )

            incoming = addressed.select(
                "address", "payload", lit(False).alias("stored")
            )
            duplicates = incoming.union(existing).join(
                duplicate_addresses, "address", "semi"
            )
            deduplicated = materialize(
                duplicates.groupBy("address", "payload").agg(
                    F.max("stored").alias("stored")
                )
            )
            if (
                not deduplicated.groupBy("address")
                .count()
                .filter("count > 1")
                .isEmpty()
            ):
                raise DigestCollisionError(
                    f"Different payloads share an address; nothing was added to {self.root.uri}."
                )
            new_payloads = (
                incoming.join(duplicate_addresses, "address", "anti")
                .union(deduplicated)
                .filter(~col("stored"))
            )
            new_payloads.drop("stored").write.parquet(
                (segment_dir / "payloads").uri, compression="zstd"
            )

    def records(self) -> DataFrame:
        """Return every record exactly as it was added. Reading fails if a payload is missing or corrupted."""
        headers = self.table("headers")
        verified_payload = when(
            content_address("payload") == col("address"), col("payload")
        )
        payloads = self.table("payloads").withColumn("payload", verified_payload)
        joined = salted_join(
            headers,
            payloads,
            "address",
            ["head"],
            "left",
            sizes=group_totals(headers, "address"),
        )
        return joined.select(
            "head", coalesce("payload", _missing_payload_error()).alias("payload")
        )


def _missing_payload_error() -> Column:
    return raise_error(
        concat(lit("The archive has no intact payload for "), F.hex("address"))
    )

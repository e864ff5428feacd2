"""A content-addressed archive of WARC records, with payloads deduplicated by SHA-256 and headers stored separately."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.batches import releasing_shuffles
from roadrisk.llm.warc import has_digest_mismatch, field
from roadrisk.sources import filesystem
from roadrisk.sources.tables import empty_table

_TABLES = {
    "headers": "header binary, digest string",
    "payloads": "digest string, payload binary",
}


def content_address(payload: Column) -> Column:
    """Return the payload's SHA-256 hex digest, or null for an empty payload, which is not stored."""
    return F.when(F.length(payload) > 0, F.sha2(payload, 256))


class ContentArchive:
    """An archive stored as two Parquet tables under ``path``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    def table(self, name: str) -> DataFrame:
        """Read the ``headers`` (``header``, ``digest``) or ``payloads`` (``digest``, ``payload``) table."""
        if not filesystem.exists(self._spark, f"{self.path}/{name}"):
            return empty_table(self._spark, _TABLES[name])
        return self._spark.read.schema(_TABLES[name]).parquet(f"{self.path}/{name}")

    def add_records(self, records: DataFrame) -> None:
        """Append all (``header``, ``payload``) rows, including duplicates. Null payloads are treated as empty.

        If any payload does not match its declared digest, the job fails and nothing is added. To quarantine
        such records instead, filter them first with :func:`~roadrisk.llm.warc.has_digest_mismatch`.
        """
        error_message = F.concat(
            F.lit("The payload does not have its declared digest: "),
            field("WARC-Payload-Digest"),
        )
        payload = F.when(has_digest_mismatch(), F.raise_error(error_message)).otherwise(
            F.col("payload")
        )
        headers = records.select(
            "header", content_address(F.col("payload")).alias("digest")
        )
        self.add(headers, records.select(payload.alias("payload")))

    def add(self, headers: DataFrame, payloads: DataFrame) -> None:
        """Append ``headers``, each with its payload's ``digest``, and any ``payloads`` not already stored.

        Payloads are deduplicated map-side before the shuffle. They are written first, so an interrupted job
        leaves no orphaned headers and can be retried.
        """
        hashed = payloads.select(
            content_address(F.col("payload")).alias("digest"), "payload"
        )
        new_payloads = (
            hashed.where(F.length("payload") > 0)
            .distinct()
            .join(self.table("payloads"), "digest", "left_anti")
        )
        with releasing_shuffles(self._spark):
            for name, df in (
                ("payloads", new_payloads),
                ("headers", headers.select("header", "digest")),
            ):
                df.write.parquet(
                    f"{self.path}/{name}", mode="append", compression="zstd"
                )

    def records(self) -> DataFrame:
        """Return every record's ``header`` and ``payload``, byte for byte as added, in no particular order.

        Each payload is verified against its digest; a missing or corrupt payload fails the job. Adaptive query
        execution handles join skew from payloads shared by many records.
        """
        headers = self.table("headers")
        joined = headers.where("digest IS NOT NULL").join(
            self.table("payloads"), "digest", "left"
        )
        integrity_error = F.raise_error(
            F.concat(F.lit("The payload is missing or damaged: "), "digest")
        )
        payload = F.when(
            F.sha2("payload", 256) == F.col("digest"), F.col("payload")
        ).otherwise(integrity_error)
        header_only = headers.where("digest IS NULL").select(
            "header", F.lit(b"").alias("payload")
        )
        return joined.select("header", payload.alias("payload")).union(header_only)

"""Read and write WARC records (ISO 28500) as rows with ``header`` and ``payload`` columns.

The header is every byte before the payload: the WARC fields and, in an HTTP record, the HTTP headers.
"""

import gzip
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.batches import Columns, map_partitions, with_computed_columns
from roadrisk.llm.words import to_utf8_bytes
from roadrisk.sources.filesystem import ManagedFolder

BLANK_LINE = b"\r\n\r\n"

_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)

# Digest formats that can be verified, matched against the uppercased header value.
_HEXADECIMAL_DIGEST = r"^SHA-?(1:[0-9A-F]{40}|256:[0-9A-F]{64})$"
_BASE32_DIGEST = r"^SHA-?(1:[A-Z2-7]{32}|256:[A-Z2-7]{52}=*)$"


def record_bytes() -> Column:
    """Serialize a row's ``header`` and ``payload`` as a WARC record."""
    return F.concat("header", "payload", F.lit(BLANK_LINE))


def field(name: str) -> Column:
    """Extract a WARC field from ``header``, or return null if it is missing or empty."""
    warc_fields = F.substring_index(
        F.col("header").cast("string"), BLANK_LINE.decode(), 1
    )
    return F.nullif(
        F.regexp_extract(
            warc_fields, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1
        ),
        F.lit(""),
    )


def has_digest_mismatch() -> Column:
    """Return whether ``payload`` fails the SHA-1 or SHA-256 digest (hex or base32) declared in ``header``.

    A null payload is treated as empty. Always false for records without a supported digest, and for revisits,
    segments and chunked transfers, whose digests may cover bytes other than the stored payload.
    """
    declared_digest = F.upper(F.trim(field("WARC-Payload-Digest")))
    payload = F.coalesce("payload", F.lit(b""))
    digest_value = F.substring_index(declared_digest, ":", -1)
    expected = F.when(declared_digest.rlike(_HEXADECIMAL_DIGEST), digest_value)
    expected = expected.when(
        declared_digest.rlike(_BASE32_DIGEST), _base32_to_hex(digest_value)
    )
    actual = F.when(declared_digest.rlike("^SHA-?1:"), F.sha1(payload)).otherwise(
        F.sha2(payload, 256)
    )
    is_exempt = (
        F.lower(F.trim(field("WARC-Type"))).eqNullSafe("revisit")
        | field("WARC-Segment-Number").isNotNull()
        | F.col("header")
        .cast("string")
        .rlike(r"(?i)\r\ntransfer-encoding:[^\r\n]*chunked")
    )
    return F.coalesce(~is_exempt & ~expected.startswith(F.upper(actual)), F.lit(False))


def parse_records(chunks_df: DataFrame) -> DataFrame:
    """Parse WARC records from the byte chunks in column ``piece``, which must be consecutive within each partition.

    Records are delimited by their Content-Length, so a payload may contain arbitrary bytes. Memory is bounded by
    the largest record. Malformed or truncated records raise ``ValueError`` in the task.
    """

    def parse_partition(batches):
        buffer = bytearray()
        for batch in batches:
            buffer += b"".join(to_utf8_bytes(batch["piece"]))
            records = list(_pop_complete_records(buffer))
            yield {
                "header": [header for header, _ in records],
                "payload": [payload for _, payload in records],
            }
        if buffer.strip():
            raise ValueError(
                f"The WARC data ends within a record: {bytes(buffer[:80])!r}"
            )

    return map_partitions(
        chunks_df.select("piece"), parse_partition, "header binary, payload binary"
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the ``.warc.gz`` files at ``path``. Each file is streamed by one task, never fully loaded."""
    chunks_df = spark.read.text(
        path, lineSep=BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    return parse_records(
        chunks_df.select(
            F.concat(F.col("value").cast("binary"), F.lit(BLANK_LINE)).alias("piece")
        )
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write records to a new folder as ``.warc.gz`` files, with one gzip member per record."""
    folder = ManagedFolder(records.sparkSession, path)
    members_df = with_computed_columns(
        records, _compress_truncated_members, "member binary", record_bytes()
    )
    # The text writer commits files safely on any storage. Its line separator supplies each member's last byte.
    members_df.select(F.col("member").cast("string")).write.mode("append").text(
        path, lineSep="\0"
    )
    folder.change_suffix(".txt", ".warc.gz")


def _base32_to_hex(encoded: Column) -> Column:
    """Convert RFC 4648 base32 to hex, right-padding the input with zeros to 56 digits. Every 8 give 10 hex digits."""
    base32hex = F.translate(
        encoded,
        f"{string.ascii_uppercase}234567=",
        string.digits + string.ascii_uppercase[:22],
    )
    groups = F.regexp_extract_all(F.rpad(base32hex, 56, "0"), F.lit(".{8}"), 0)
    return F.array_join(
        F.transform(groups, lambda group: F.lpad(F.conv(group, 32, 16), 10, "0")), ""
    )


def _compress_truncated_members(records: pa.Array) -> Columns:
    """Gzip each record and drop the trailing zero byte, which the text writer adds back.

    The last byte is the high byte of the uncompressed size. If it is nonzero, an empty member is appended first.
    """
    members = (gzip.compress(record, 6, mtime=0) for record in to_utf8_bytes(records))
    return {
        "member": [
            (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
            for member in members
        ]
    }


def _pop_complete_records(buffer: bytearray) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(header, payload)`` for each complete record at the start of the buffer, removing it from the buffer."""
    while (fields_end := buffer.find(BLANK_LINE)) >= 0:
        length_match = _CONTENT_LENGTH.search(bytes(buffer[:fields_end]))
        if not buffer.startswith(b"WARC/") or not length_match:
            raise ValueError(f"Not the start of a WARC record: {bytes(buffer[:80])!r}")
        start = fields_end + len(BLANK_LINE)
        end = start + int(length_match[1])
        if len(buffer) < end + len(BLANK_LINE):
            return
        if not buffer.startswith(BLANK_LINE, end):
            raise ValueError(
                f"A WARC record does not have its declared length: {length_match.string!r}"
            )
        if (
            _HTTP_CONTENT_TYPE.search(length_match.string)
            and (http_end := buffer.find(BLANK_LINE, start, end)) >= 0
        ):
            start = http_end + len(BLANK_LINE)
        yield bytes(buffer[:start]), bytes(buffer[start:end])
        del buffer[: end + len(BLANK_LINE)]

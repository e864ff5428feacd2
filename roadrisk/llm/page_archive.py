"""Archive crawled pages as WARC records, using revisit records to deduplicate content."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.batches import releasing_shuffles
from roadrisk.llm.content_archive import ContentArchive
from roadrisk.llm.warc import field
from roadrisk.workspace import materialize

# The standard WARC revisit profile for a payload identical to an earlier one.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def archive_pages(
    pages: DataFrame,
    archive: ContentArchive,
    crawled_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``), with the full UTF-8 HTML as payload.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest id gets a response record
    and the rest get revisit records. Smaller payloads and rows tied for the smallest id always get response records.
    Null ids sort last. Null HTML is treated as empty, a missing URL becomes ``about:blank``, and whitespace in
    a URL is percent-encoded. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    page_digests = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.sha2(payload, 256).alias("digest"),
        F.length(payload).alias("size"),
    )
    page_digests = materialize(page_digests, "page-digests")
    duplicate_payloads = (
        page_digests.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original")
    )
    headers = page_digests.join(
        materialize(duplicate_payloads, "shared-payloads"), "digest", "left"
    ).select(
        _build_record_header(is_revisit, crawled_at).alias("header"),
        F.when(~is_revisit & (F.col("size") > 0), F.col("digest")).alias("digest"),
    )
    archive.add(headers, pages.select(payload.alias("payload")))


def list_pages(records: DataFrame) -> DataFrame:
    """Extract page metadata from records written by :func:`archive_pages`, using only the record bytes.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``.
    For a revisit, ``refers_to`` is the page id of the original response, which also supplies the size and digest.
    """
    metadata = records.select(
        field("Page-ID").cast("long").alias("page_id"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Target-URI").alias("url"),
        F.coalesce(field("WARC-Refers-To"), field("WARC-Record-ID")).alias(
            "response_id"
        ),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    with releasing_shuffles(records.sparkSession):
        metadata = materialize(metadata, "archived-pages")
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = metadata.where("record_type = 'response'").selectExpr(
        "response_id", "page_id AS original", *payload_cols
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("original")).alias(
        "refers_to"
    )
    resolved = metadata.drop(*payload_cols).join(
        responses.distinct(), "response_id", "left"
    )
    return resolved.select("page_id", *payload_cols, "record_type", refers_to, "url")


def _record_id(page_id_col: str) -> Column:
    """Build a deterministic UUIDv8 from the page id and payload digest, so task retries write the same record."""
    hex_digest = F.sha2(
        F.concat_ws(" ", F.col(page_id_col).cast("string"), "digest"), 256
    )
    return F.regexp_replace(
        hex_digest, r"^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _build_record_header(is_revisit: Column, crawled_at: str) -> Column:
    url = F.coalesce(F.nullif(F.col("url"), F.lit("")), F.lit("about:blank"))
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    http_header = _format_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": F.col("size")},
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": crawled_at,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "Page-ID": F.col("page_id"),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return F.concat(_format_header_block("WARC/1.1", fields), http_header).cast(
        "binary"
    )


def _format_header_block(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block as the start line, one line per non-null field, and a trailing blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n"))

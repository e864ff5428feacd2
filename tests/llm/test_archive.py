"""Tests for WARC records and the content-addressed archive."""

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from roadrisk.llm import queries
from roadrisk.llm.content_archive import ContentArchive
from roadrisk.llm.page_archive import archive_pages
from roadrisk.llm.warc import has_digest_mismatch, read_warc, record_bytes, write_warc
from tests.llm.corpora import sort_rows, read_rows, sha256


def make_third_party_record(payload, extra_headers=b""):
    """Build a synthetic WARC record formatted as if by a third-party writer."""
    headers = (
        b"WARC/1.0\r\nwarc-type:  resource\r\nX-Note: \xff\r\n%scontent-length:%d"
        % (extra_headers, len(payload))
    )
    return headers + b"\r\n\r\n" + payload + b"\r\n\r\n"


def write_warc_file(folder, *records):
    (folder / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    return str(folder / "crawl.warc.gz")


def test_archived_pages_match_brute_force(spark, corpus):
    pages = [
        (row["page_id"], (row["html"] or "").encode())
        for row in read_rows(corpus, "pages")
    ]

    def build_expected_row(page_id, payload):
        canonical_id = min(
            other_id
            for other_id, content in pages
            if content == payload and other_id is not None
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 100 and page_id != canonical_id
            else ("response", None)
        )
        return page_id, len(payload), sha256(payload), *type_and_ref

    assert sort_rows(
        row[:5] for row in queries.archived_pages(spark, corpus).collect()
    ) == sort_rows(build_expected_row(*page) for page in pages)


def test_third_party_records_round_trip_with_deduplicated_payloads(spark, tmp_path):
    records = [
        make_third_party_record(payload)
        for payload in (*[bytes(range(256))] * 3, b"", b"a\r\n", b"\r\n\r\n\r")
    ]
    crawl_df = read_warc(spark, write_warc_file(tmp_path, *records))
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    archive.add_records(crawl_df)
    archive.add_records(crawl_df)
    assert archive.table("payloads").count() == 3
    assert sorted(
        bytes(row[0]) for row in archive.records().select(record_bytes()).collect()
    ) == sorted(records * 2)


def test_export_writes_one_gzip_member_per_record(spark, odd_corpus, tmp_path):
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    archive_pages(queries.read_corpus_table(spark, odd_corpus, "pages"), archive)
    write_warc(archive.records(), str(tmp_path / "export"))
    members = []
    for data in (file.read_bytes() for file in (tmp_path / "export").glob("*.warc.gz")):
        while data:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(data))
            assert decompressor.eof
            data = decompressor.unused_data
    records = archive.records().collect()
    assert sorted(members) == sorted(
        row.header + row.payload + b"\r\n\r\n" for row in records
    )
    assert sort_rows(read_warc(spark, str(tmp_path / "export")).collect()) == sort_rows(
        records
    )


def test_raises_on_digest_mismatch_or_missing_payload(spark, tmp_path):
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    # Deliberately corrupted for the test: the declared digest belongs to a different payload.
    corrupt_record = make_third_party_record(
        b"forged", b"WARC-Payload-Digest: sha256:%s\r\n" % sha256("true").encode()
    )
    crawl_df = read_warc(spark, write_warc_file(tmp_path, corrupt_record))
    with pytest.raises(Exception, match="declared digest"):
        archive.add_records(crawl_df)
    assert archive.table("headers").isEmpty()
    archive.add(crawl_df.withColumn("digest", F.lit(sha256("true"))), crawl_df)
    with pytest.raises(Exception, match="missing or damaged"):
        archive.records().collect()


def test_validates_digests_across_common_algorithms_and_encodings(spark, tmp_path):
    digest_headers = [
        b"WARC-Payload-Digest: %s:%s\r\n" % (name, encode(algorithm(b"true").digest()))
        for name, algorithm in (
            (b"sha1", hashlib.sha1),
            (b"sha256", hashlib.sha256),
            (b"SHA-256", hashlib.sha256),
        )
        for encode in (
            base64.b16encode,
            base64.b32encode,
            lambda digest: base64.b32encode(digest).lower().rstrip(b"="),
        )
    ]
    valid_records = [
        *(make_third_party_record(b"true", header) for header in digest_headers),
        make_third_party_record(b"", digest_headers[1]).replace(
            b"resource", b"revisit"
        ),
        make_third_party_record(
            b"tr", digest_headers[1] + b"WARC-Segment-Number: 1\r\n"
        ),
        make_third_party_record(
            b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n4\r\ntrue\r\n0\r\n\r\n",
            digest_headers[1] + b"Content-Type: application/http\r\n",
        ),
        make_third_party_record(b"true", b"WARC-Payload-Digest: unknown:123\r\n"),
        make_third_party_record(b"true"),
    ]
    # Deliberately corrupted for the test: the payloads are modified or missing.
    corrupt_records = [
        make_third_party_record(payload, header)
        for payload in (b"forged", b"")
        for header in digest_headers
    ]
    crawl_df = read_warc(
        spark, write_warc_file(tmp_path, *valid_records, *corrupt_records)
    )
    mismatch_flags = {
        bytes(record): flag
        for record, flag in crawl_df.select(
            record_bytes(), has_digest_mismatch()
        ).collect()
    }
    assert mismatch_flags == dict.fromkeys(valid_records, False) | dict.fromkeys(
        corrupt_records, True
    )
    with pytest.raises(Exception, match="declared digest"):
        ContentArchive(spark, str(tmp_path / "archive")).add_records(
            crawl_df.where("length(payload) = 0")
        )


def test_raises_on_truncated_file(spark, tmp_path):
    with pytest.raises(Exception, match="ends within a record"):
        read_warc(
            spark, write_warc_file(tmp_path, make_third_party_record(b"x" * 50)[:-30])
        ).collect()

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, spark_partition_id

from shelfgauge.llm.archives import archive_pages, audit_archives
from shelfgauge.llm.warc_format import gzip_member
from shelfgauge.llm.warc_source import read_warc
from tests.llm.support import create_df, generate_prose, with_extra_columns
from tests.support.compare import values


def create_pages_df(spark, rows):
    return create_df(spark, "page_id long, url string, html string", rows)


def compute_payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(record_type, block, *extra_headers):
    """Build a synthetic WARC record that mimics the output of a third-party crawler."""
    header = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *extra_headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


THIRD_PARTY_RECORDS = [
    make_warc_record(
        "warcinfo", b"software: test", "Note: one", "Note: folded\r\n\tline"
    ),
    make_warc_record(
        "request",
        generate_prose(1, 2_000).encode(),
        "WARC-Target-URI: http://a.example/",
    ),
    make_warc_record(
        "response",
        b"HTTP/1.1 200 OK\r\n\r\n\x00body\r\n\r\n",
        "WARC-Target-URI: http://b.example/",
        "Content-Type: application/http;msgtype=response",
    ),
]


def test_archive_round_trip_preserves_pages(spark, tmp_path, either_join):
    embedded_record = make_warc_record("response", b"inner").decode()
    long_html = generate_prose(2, 400_000)
    rows = [
        *[
            (5, "http://a/", "é"),
            (2, "http://b/\r\nWARC-Type: revisit", "é"),
            (None, "", "é"),
        ],
        *[(3, None, None), (4, "http://c/", "")],
        *[(6, "http://d/", embedded_record)] * 2,
        *[(7, "http://e/" + "x" * 100_000, long_html), (8, "http://f/", long_html)],
    ]
    pages_df = with_extra_columns(
        create_pages_df(spark, rows), "payload", "content", "copies", "first_id"
    )
    archive_pages(pages_df, str(tmp_path))
    audit_df = audit_archives(spark, str(tmp_path))
    assert values(audit_df, *audit_df.columns) == [
        (2, *compute_payload_length_and_digest("é"), "response", None),
        (3, *compute_payload_length_and_digest(None), "response", None),
        (4, *compute_payload_length_and_digest(""), "revisit", 3),
        (5, *compute_payload_length_and_digest("é"), "revisit", 2),
        *[(6, *compute_payload_length_and_digest(embedded_record), "response", None)]
        * 2,
        (7, *compute_payload_length_and_digest(long_html), "response", None),
        (8, *compute_payload_length_and_digest(long_html), "revisit", 7),
        (None, *compute_payload_length_and_digest("é"), "revisit", 2),
    ]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert decompressed.count(long_html.encode()) == 1
    assert b"WARC-Target-URI: http://b/%0D%0AWARC-Type: revisit\r\n" in decompressed


def test_splits_large_files_and_does_not_deduplicate_small_payloads(spark, tmp_path):
    rows = [
        (n, f"http://a/{n}", generate_prose(n, 100) if n > 1 else "tiny")
        for n in range(200)
    ]
    pages_df = create_pages_df(spark, rows).coalesce(1)
    archive_pages(
        pages_df,
        str(tmp_path),
        min_revisit_bytes=5,
        split_bytes=2_000,
        file_bytes=80_000,
    )
    (tmp_path / ".left-by-a-lost-task.warc.gz.open").write_bytes(b"half a record")
    records_df = read_warc(spark, str(tmp_path), partition_bytes=20_000)
    result = records_df.select(
        "target_uri", "payload", "file", spark_partition_id()
    ).collect()
    assert sorted((row[0], row[1].decode()) for row in result) == sorted(
        row[1:] for row in rows
    )
    assert 1 < len({row[2] for row in result}) < len({row[3] for row in result})


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    predicate = ~col("record_type").isin("request") & (col("content_length") < 100)
    records_df = read_warc(spark, str(tmp_path), predicate)
    assert values(
        records_df, "record_type", col("headers")["note"], "http_headers", "payload"
    ) == [
        *[("response", None, "HTTP/1.1 200 OK", b"\x00body\r\n\r\n")] * 3,
        *[("warcinfo", "one, folded line", None, b"software: test")] * 3,
    ]


def test_filters_do_not_leak_between_queries_on_same_dataframe(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    records_df = read_warc(spark, str(tmp_path))
    is_other_host = ~col("target_uri").startswith("http://a.")
    assert values(records_df.filter(is_other_host), "record_type") == ["response"]
    assert values(records_df, "record_type") == ["request", "response", "warcinfo"]


def test_corrupt_payload_raises_unless_skipped(spark, tmp_path):
    members = [bytearray(gzip_member(record, 6)) for record in THIRD_PARTY_RECORDS]
    # Deliberately corrupt the request record's compressed block.
    members[1][-200:-8] = bytes(192)
    (tmp_path / "damaged.warc.gz").write_bytes(b"".join(members))
    assert (
        read_warc(spark, str(tmp_path), col("record_type") == "response").count() == 1
    )
    assert read_warc(spark, str(tmp_path), payloads=False).count() == 3
    with pytest.raises(PythonException, match="damaged.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    archive_pages(create_pages_df(spark, []), str(tmp_path / "new"))
    assert audit_archives(spark, str(tmp_path / "new")).collect() == []

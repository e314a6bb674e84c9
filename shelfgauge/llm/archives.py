"""Write web pages to WARC archives with payload deduplication, and read them back."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    create_map,
    format_string,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    sha1,
    sha2,
    substring,
    translate,
    when,
)

from shelfgauge.functions.evaluation import bind, evaluate_once
from shelfgauge.llm.staging import broadcast_if_small, store
from shelfgauge.llm.warc_source import read_warc, write_warc
from shelfgauge.sources.scratch import short_lived_scratch

RESPONSE, REVISIT = "response", "revisit"

# Standard WARC profile for a revisit whose payload is identical to the referenced record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PAGE_ID_HEADER = "Page-ID"
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: str = "1970-01-01T00:00:00Z",
    **options: int,
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to a directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID becomes a response record, and the rest become revisit records with no payload. Only digests
    are aggregated, so heavily duplicated pages do not cause skew. ``options`` are passed to
    ``write_warc``.

    Payloads are never truncated. Null HTML is treated as empty, a null URL becomes ``about:blank``
    and null IDs sort last. Rows with the same ID and HTML produce duplicate records.
    """
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("content", evaluate_once(sha2("payload", 256)))
    is_revisit = col("copies").isNotNull() & ~col("page_id").eqNullSafe(col("first_id"))
    with short_lived_scratch():
        duplicate_digests = store(
            pages.filter(length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(F.min("page_id").alias("first_id"), count("*").alias("copies"))
            .filter(col("copies") > 1)
        )
        records = pages.join(
            broadcast_if_small(duplicate_digests), "content", "left"
        ).select(
            when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
            _record_id("page_id").alias("record_id"),
            lit(captured_at).alias("date"),
            coalesce("url", lit("about:blank")).alias("target_uri"),
            when(is_revisit, _record_id("first_id")).alias("refers_to"),
            concat(lit("sha1:"), base32_sha1(col("payload"))).alias("payload_digest"),
            lit("application/http; msgtype=response").alias("content_type"),
            create_map(
                lit(_PAGE_ID_HEADER),
                col("page_id").cast("string"),
                lit("WARC-Profile"),
                when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
            ).alias("headers"),
            format_string(_HTTP_HEADERS, length("payload")).alias("http_headers"),
            when(~is_revisit, col("payload")).alias("payload"),
        )
        write_warc(records, path, **options)


def audit_archives(spark: SparkSession, path: str, **options: int) -> DataFrame:
    """Read the output of ``archive_pages`` and compute each page's full payload size and digest.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1), ``record_type`` and
    ``refers_to`` (the original page ID for a revisit). Sizes and digests are computed from the
    stored bytes, not read from headers. Both are null for a revisit whose response is missing.
    """
    page_id = col("headers")[_PAGE_ID_HEADER.lower()].cast("long").alias("page_id")
    responses = store(
        read_warc(spark, path, col("record_type") == RESPONSE, **options).select(
            "record_id",
            page_id,
            length("payload").cast("long").alias("payload_bytes"),
            base32_sha1(col("payload")).alias("payload_digest"),
        )
    )
    originals = store(responses.withColumnRenamed("page_id", "refers_to").distinct())
    revisits = (
        read_warc(spark, path, col("record_type") == REVISIT, payloads=False, **options)
        .select(col("refers_to").alias("record_id"), page_id, "record_type")
        .join(originals, "record_id", "left")
    )
    return (
        responses.withColumn("record_type", lit(RESPONSE))
        .unionByName(revisits, allowMissingColumns=True)
        .drop("record_id")
    )


def base32_sha1(content: Column) -> Column:
    """Return the base32 SHA-1 digest used in WARC. Every 10 hex digits map to 8 base32 digits."""

    def hex_to_base32(digest: Column) -> Column:
        chunks = (conv(substring(digest, pos, 10), 16, 32) for pos in range(1, 40, 10))
        return concat(*(lpad(chunk, 8, "0") for chunk in chunks))

    spark_alphabet = (string.digits + string.ascii_uppercase)[:32]
    standard_alphabet = string.ascii_uppercase + "234567"
    return translate(
        bind(sha1(content), hex_to_base32), spark_alphabet, standard_alphabet
    )


def _record_id(id_col: str) -> Column:
    """Build a deterministic UUID from page ID and content hash, so revisits can derive it too."""
    digest = md5(format_string("%s %s", id_col, "content"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

"""Report failed collection requests using the result codes and messages the sources returned.

The functions take page metadata from one or both sources: one row per page with the
``PAGE_METADATA_COLUMNS``. An index run is a single request, with null item code and dates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    format_string,
    lit,
    nullif,
    row_number,
    struct,
    when,
    zeroifnull,
)

from shelfgauge.functions.aggregates import concat_ordered
from shelfgauge.operators.catalog import INGESTION_ORDER
from shelfgauge.operators.listing_requests import MAX_REPORTED_FAILURES, REQUEST_KEY
from shelfgauge.operators.ordering import last_per_key
from shelfgauge.settings import INDEX_SOURCE, LISTING_SOURCE
from shelfgauge.sources import json_pages, xml_pages

_DECODED_COLUMNS = (
    "page_id",
    "page_no",
    "collected_at",
    "status",
    "result_code",
    "result_msg",
)
PAGE_METADATA_COLUMNS = (
    "source",
    *REQUEST_KEY,
    *_DECODED_COLUMNS,
    "failed",
    "has_data",
)

_RUN_KEY = ["source", "api_call_id"]


def listing_page_metadata(pages: DataFrame) -> DataFrame:
    """Return metadata for each distinct listing page, from decoded pages or the page log."""
    derived_columns = {
        "source": lit(LISTING_SOURCE),
        "failed": col("status").isin(*xml_pages.FAILED_STATUSES),
        "has_data": col("status") == "OK",
    }
    return pages.withColumns(derived_columns).select(*PAGE_METADATA_COLUMNS).distinct()


def index_page_metadata(pages: DataFrame) -> DataFrame:
    """Return metadata for each index page's last attempt, from decoded pages or the page log."""
    is_well_formed = col("status") != "MALFORMED"
    derived_columns = {
        "source": lit(INDEX_SOURCE),
        "item_code": lit(None).cast("string"),
        "start_date": lit(None).cast("date"),
        "end_date": lit(None).cast("date"),
        "result_code": when(is_well_formed, coalesce("result_code", lit(""))),
        "result_msg": when(is_well_formed, coalesce("result_msg", lit(""))),
        "failed": col("status").isin(*json_pages.FAILED_STATUSES),
        "has_data": zeroifnull("row_count") > 0,
    }
    attempts = pages.select("api_call_id", *_DECODED_COLUMNS, "row_count")
    last_attempts = last_per_key(attempts, ["api_call_id", "page_no"], INGESTION_ORDER)
    return last_attempts.withColumns(derived_columns).select(*PAGE_METADATA_COLUMNS)


def failed_requests(pages: DataFrame) -> DataFrame:
    """Count failed pages per request, with the first failed page's id, reason, code and message."""
    reason = col("status").alias("reason")
    first_failure = F.min(
        struct("page_no", "page_id", reason, "result_code", "result_msg")
    )
    return (
        pages.filter("failed")
        .groupBy("source", *REQUEST_KEY)
        .agg(count("*").alias("failed_pages"), first_failure.alias("first"))
        .select(
            "source",
            "first.page_id",
            *REQUEST_KEY,
            "failed_pages",
            "first.reason",
            "first.result_code",
            "first.result_msg",
        )
    )


def run_errors(requests: DataFrame) -> DataFrame:
    """Build each run's ``error_message`` from its failed request count and first few errors."""
    result_parts = (
        nullif(col(name), lit("")) for name in ("result_code", "result_msg")
    )
    error_text = concat_ws(": ", "item_code", concat_ws(" ", "reason", *result_parts))
    run_window = Window.partitionBy(*_RUN_KEY).orderBy(
        "start_date", "item_code", "end_date"
    )
    # Spark applies a filter on a row number before the shuffle as well as after it.
    first_errors = (
        requests.withColumn("nth", row_number().over(run_window))
        .filter(col("nth") <= MAX_REPORTED_FAILURES)
        .groupBy(*_RUN_KEY)
        .agg(concat_ordered(error_text, col("nth"), "; ").alias("explained"))
    )
    message = format_string("failed requests: %d (%s)", "count", "explained")
    counts = requests.groupBy(*_RUN_KEY).count()
    return counts.join(first_errors, _RUN_KEY).select(
        *_RUN_KEY, message.alias("error_message")
    )


def failure_counts(pages: DataFrame) -> DataFrame:
    """Count ``failed_runs``, ``failed_requests`` and ``requests_without_data`` per source."""
    failed = col("failed")
    return (
        pages.groupBy("source", *REQUEST_KEY)
        .agg(bool_or(failed).alias("failed"), bool_or("has_data").alias("has_data"))
        .groupBy("source")
        .agg(
            count_distinct(when(failed, col("api_call_id"))).alias("failed_runs"),
            count_if(failed).alias("failed_requests"),
            count_if(~failed & ~col("has_data")).alias("requests_without_data"),
        )
    )

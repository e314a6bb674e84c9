"""Parse landed index pages into typed rows and select the rows to insert."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    from_json,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from shelfgauge.functions.evaluation import evaluate_once
from shelfgauge.functions.parsing import parse_decimal, parse_json_object
from shelfgauge.operators.catalog import INGESTION_ORDER
from shelfgauge.operators.joins import lookup_join
from shelfgauge.operators.sizing import prepare_for_reuse
from shelfgauge.sources.json_pages import (
    FAILED_STATUSES,
    ROW_FIELDS,
    decode_index_pages,
)

# A run stores one version of each value. Rows with a null item code never conflict.
VERSION_KEY = ["stat_code", "item_code1", "time_period", "api_call_id"]
# Deduplication within a run keeps the first row per key in this order.
PAGE_ORDER = ("page_no", "page_id", "pos")

_NUMERIC_COLUMNS = ("weight", "data_value")
_REQUEST_PARAMETERS = ("stat_code", "start_period", "end_period")


def json_response_status(pages: DataFrame) -> DataFrame:
    """Return the status, result code and counts per distinct page. Retries are separate pages."""
    columns = [
        "api_call_id",
        "page_no",
        "status",
        "result_code",
        "total_count",
        "row_count",
    ]
    return decode_index_pages(pages).select("page_id", *columns).distinct()


def decode_distinct_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by ``page_id`` and decode them."""
    return decode_index_pages(pages.dropDuplicates(["page_id"]))


def extract_index_rows(decoded_pages: DataFrame) -> DataFrame:
    """Explode OK pages into typed rows. Unparseable numbers become null and the row is kept."""

    def parse_field(key: str, column: str) -> Column:
        text = col("fields")[key]
        return (parse_decimal(text) if column in _NUMERIC_COLUMNS else text).alias(
            column
        )

    fields = from_json("row", ", ".join(f"`{key}` string" for key in ROW_FIELDS))
    page_columns = ["page_no", "api_call_id", "collected_at"]
    return (
        decoded_pages.filter(col("status") == "OK")
        .select("page_id", *page_columns, posexplode("rows").alias("offset", "row"))
        .withColumn("fields", evaluate_once(fields))
        .select(
            "page_id",
            (col("offset") + 1).alias("pos"),
            *page_columns,
            *(parse_field(key, column) for key, column in ROW_FIELDS.items()),
        )
    )


def reject_reason() -> Column:
    """Return the rejection reason for an index row, or null if the row is valid."""
    missing_series = col("stat_code").isNull()
    missing_period = col("time_period").isNull()
    return when(missing_series, "MISSING_SERIES").when(missing_period, "MISSING_PERIOD")


def run_outcomes(decoded_pages: DataFrame) -> DataFrame:
    """Return each run's page and row counts, landing times, ``status`` and first error.

    A run is FAILED if the latest attempt at any of its pages failed.
    """
    response_summary = concat_ws(" ", "status", "result_code", "result_msg")
    failure = when(col("status").isin(*FAILED_STATUSES), response_summary)
    page_stats = decoded_pages.groupBy("api_call_id", "page_no").agg(
        count("*").alias("attempts"),
        count_if(col("status") == "UNEXPECTED").alias("unexpected_pages"),
        F.sum(zeroifnull("row_count")).alias("rows_fetched"),
        F.min("collected_at").alias("started_at"),
        F.max("collected_at").alias("finished_at"),
        max_by(failure, struct(*INGESTION_ORDER)).alias("failure"),
    )
    failed_page = when(col("failure").isNotNull(), col("page_no"))
    error = format_string("page %d: %s", "page_no", "failure")
    return page_stats.groupBy("api_call_id").agg(
        F.sum(col("attempts") - 1).alias("retries"),
        F.sum("unexpected_pages").alias("unexpected_pages"),
        F.sum("rows_fetched").alias("rows_fetched"),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
        when(count("failure") > 0, "FAILED").otherwise("SUCCESS").alias("status"),
        min_by(error, failed_page).alias("error_message"),
    )


def with_stored_position(index_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the first valid row per key, with the matching stored row's page position as ``rival``.

    ``rival`` is null if the key is not stored, and a struct of nulls if it was imported. Rows with a
    null item code must also match on ``page_id`` and ``pos``, which keeps reloads idempotent.
    """
    missing_item = col("item_code1").isNull()
    fallback_keys = {
        f"own_{name}": when(missing_item, col(name)) for name in ("page_id", "pos")
    }
    match_keys = [*VERSION_KEY, *fallback_keys]
    position = struct(*PAGE_ORDER)
    value_columns = (
        name for name in index_rows.columns if name not in (*VERSION_KEY, *PAGE_ORDER)
    )
    valid_rows = index_rows.filter(reject_reason().isNull()).withColumns(fallback_keys)
    # Grouping the union of both sides takes one shuffle; a null-safe join would take four.
    return (
        valid_rows.select(*match_keys, struct(*PAGE_ORDER, *value_columns).alias("row"))
        .unionByName(
            stored.withColumns(fallback_keys).select(
                *match_keys, position.alias("rival")
            ),
            allowMissingColumns=True,
        )
        .groupBy(*match_keys)
        .agg(F.min("row").alias("first"), F.min("rival").alias("rival"))
        .filter(col("first").isNotNull())
        .select(*VERSION_KEY, "first.*", "rival")
    )


def new_versions(
    index_rows: DataFrame, outcomes: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the rows to insert: the first valid row per new key, from successful runs only."""
    successful_runs = outcomes.filter(col("status") == "SUCCESS").select("api_call_id")
    index_rows = lookup_join(index_rows, successful_runs, ["api_call_id"], "left_semi")
    stored = lookup_join(stored, successful_runs, ["api_call_id"], "left_semi")
    return (
        with_stored_position(index_rows, stored)
        .filter(col("rival").isNull())
        .drop("rival")
    )


def index_run_stats(
    pages: DataFrame, stored: DataFrame, run_log: DataFrame
) -> DataFrame:
    """Return each landed run's request parameters, fetch counts, insert count and status."""
    decoded_pages = prepare_for_reuse(decode_distinct_pages(pages))
    outcomes = run_outcomes(decoded_pages)
    insert_counts = (
        new_versions(extract_index_rows(decoded_pages), outcomes, stored)
        .groupBy("api_call_id")
        .count()
    )
    requests = run_log.select(col("id").alias("api_call_id"), "request_params")
    return (
        outcomes.join(insert_counts, "api_call_id", "left")
        .join(requests, "api_call_id", "left")
        .withColumn("asked", parse_json_object(col("request_params")))
        .select(
            "api_call_id",
            *(col("asked")[key].alias(key) for key in _REQUEST_PARAMETERS),
            "retries",
            "unexpected_pages",
            "rows_fetched",
            zeroifnull("count").alias("rows_inserted"),
            "status",
        )
    )

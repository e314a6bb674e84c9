"""Queries on landed data from the two feeds: pages, requests, the catalog and schema drift."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.operators import (
    catalog,
    drift,
    index_pages,
    listing_pages,
    listing_requests,
)
from shelfgauge.plans import drift_check, failure_report
from shelfgauge.queries.inputs import (
    DEFAULT_AS_OF,
    QueryInputs,
    start_of_day,
    create_scratch_store,
)
from shelfgauge.sources.folder import Folder
from shelfgauge.sources.tables import (
    CATALOG_RESPONSES,
    INDEX_RESPONSES,
    LISTING_RESPONSES,
    RAW_INDEX,
    RAW_LISTINGS,
    RUN_LOG,
    SCHEMA_BASELINE,
)


def xml_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Return the result code, counts and status of every listing and catalog page."""
    inputs = QueryInputs(spark, path)
    return listing_pages.xml_envelopes(
        *map(inputs.read, (LISTING_RESPONSES, CATALOG_RESPONSES))
    )


def listings_normalized(spark: SparkSession, path: str) -> DataFrame:
    """Parse the landed listings of active items into typed rows without loading them."""
    inputs = QueryInputs(spark, path)
    pages = inputs.read(LISTING_RESPONSES).dropDuplicates(["page_id"])
    entries = listing_pages.extract_page_entries(
        pages, catalog.Catalog.of(inputs.read(CATALOG_RESPONSES))
    )
    return listing_pages.accepted_listings(entries)


def listing_tag_profile(spark: SparkSession, path: str) -> DataFrame:
    """Profile which XML tags are present or empty in the landed listings, by day."""
    return listing_pages.listing_tag_profile(
        QueryInputs(spark, path).read(LISTING_RESPONSES)
    )


def latest_available_date(
    spark: SparkSession, path: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each item's latest date with landed data, which the next collection should request."""
    return listing_pages.latest_available_date(
        QueryInputs(spark, path).read(LISTING_RESPONSES), as_of
    )


def listing_run_stats(spark: SparkSession, path: str) -> DataFrame:
    """Summarise the requests, records, errors and outcome of each landed listing run."""
    return listing_requests.listing_run_stats(
        QueryInputs(spark, path).read(LISTING_RESPONSES)
    )


def paging_resume_points(spark: SparkSession, path: str) -> DataFrame:
    """Report whether pagination completed for each listing request, and where to resume if not."""
    return listing_requests.paging_resume_points(
        QueryInputs(spark, path).read(LISTING_RESPONSES)
    )


def collection_plan(
    spark: SparkSession,
    path: str,
    start: date = date(2025, 1, 1),
    end: date = date(2026, 2, 28),
) -> DataFrame:
    """List the requests that cover a date range for all active items, flagging pending ones."""
    listings = QueryInputs(spark, path).read(RAW_LISTINGS)
    return listing_requests.collection_plan(
        active_items(spark, path), listings, start, end
    )


def json_response_status(spark: SparkSession, path: str) -> DataFrame:
    """Return the result code, counts and status of every index page."""
    return index_pages.json_response_status(
        QueryInputs(spark, path).read(INDEX_RESPONSES)
    )


def index_normalized(spark: SparkSession, path: str) -> DataFrame:
    """Parse the landed index pages into typed rows without filtering any out."""
    decoded_pages = index_pages.decode_distinct_pages(
        QueryInputs(spark, path).read(INDEX_RESPONSES)
    )
    return index_pages.extract_index_rows(decoded_pages).drop("page_no")


def index_run_stats(spark: SparkSession, path: str) -> DataFrame:
    """Summarise the request, retries, rows and outcome of each landed index run."""
    inputs = QueryInputs(spark, path)
    return index_pages.index_run_stats(
        *map(inputs.read, (INDEX_RESPONSES, RAW_INDEX, RUN_LOG))
    )


def catalog_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Return the current item catalog."""
    return catalog.catalog_snapshot(QueryInputs(spark, path).read(CATALOG_RESPONSES))


def active_items(spark: SparkSession, path: str) -> DataFrame:
    """Return the catalog items that are being collected."""
    return catalog.active_items(QueryInputs(spark, path).read(CATALOG_RESPONSES))


def catalog_history(spark: SparkSession, path: str) -> DataFrame:
    """Return each catalog item's names and editions with their validity intervals."""
    return catalog.catalog_history(QueryInputs(spark, path).read(CATALOG_RESPONSES))


def catalog_drift(spark: SparkSession, path: str) -> DataFrame:
    """Return the catalog items added, removed or renamed since the stored baseline."""
    inputs = QueryInputs(spark, path)
    return drift.catalog_drift(
        inputs.read(CATALOG_RESPONSES), inputs.read(SCHEMA_BASELINE)
    )


def field_drift(spark: SparkSession, path: str) -> DataFrame:
    """Return the missing and unexpected fields of every index page."""
    return drift.field_drift(QueryInputs(spark, path).read(INDEX_RESPONSES))


def latest_baseline(spark: SparkSession, path: str) -> DataFrame:
    """Return the current baseline for each source and drift check."""
    return drift.latest_baseline(QueryInputs(spark, path).read(SCHEMA_BASELINE))


def check_schema_drift(
    spark: SparkSession, path: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the schema drift job and return its result for each source."""
    folder = Folder(spark, path)
    store = create_scratch_store(folder, SCHEMA_BASELINE)
    pages = folder.read(CATALOG_RESPONSES), folder.read(INDEX_RESPONSES)
    return drift_check.check_schema_drift(store, *pages, start_of_day(as_of))


def catalog_drift_alerts(
    spark: SparkSession, path: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each landed catalog with the previous one and return the findings per page."""
    folder = Folder(spark, path)
    store = create_scratch_store(folder, SCHEMA_BASELINE)
    return drift_check.check_catalogs(
        store, folder.read(CATALOG_RESPONSES), start_of_day(as_of)
    )


def collection_failures(
    spark: SparkSession, path: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the failure report and return every failed request with the source's error message."""
    folder = Folder(spark, path)
    pages = folder.read(LISTING_RESPONSES), folder.read(INDEX_RESPONSES)
    return failure_report.report_failures(
        create_scratch_store(folder, RUN_LOG), *pages, start_of_day(as_of)
    )

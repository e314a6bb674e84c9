"""Run the load jobs and the full pipeline on a folder's landed pages and historical data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.plans import full_run, index_load, listing_load, marts, retention, setup
from shelfgauge.plans.index_load import ALL_INDEX_ROWS, IndexScope
from shelfgauge.plans.listing_load import ALL_LISTINGS, ListingScope
from shelfgauge.queries.inputs import DEFAULT_AS_OF, start_of_day, create_scratch_store
from shelfgauge.sources.folder import Folder
from shelfgauge.sources.tables import (
    ANOMALY_LOG,
    CATALOG_RESPONSES,
    INDEX_RESPONSES,
    LISTING_RESPONSES,
    QUALITY_LOG,
    RAW_INDEX,
    RAW_LISTINGS,
    RUN_LOG,
    SCHEMA_BASELINE,
)


def create_store(spark: SparkSession, path: str) -> DataFrame:
    """Import historical data into a new store, register its views and return row and run counts."""
    folder = Folder(spark, path)
    store = create_scratch_store(folder)
    setup.create_store(store, folder)
    setup.register_views(store)
    return setup.describe_store(store)


def load_listings(
    spark: SparkSession, path: str, scope: ListingScope = ALL_LISTINGS
) -> DataFrame:
    """Run the listing load and return the appended rows."""
    folder = Folder(spark, path)
    store = create_scratch_store(folder, RAW_LISTINGS, RUN_LOG)
    return listing_load.load_listings(store, *_read_listing_feed(folder), scope)


def listing_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Quarantine and return the pages and listings that the listing load rejects."""
    folder = Folder(spark, path)
    rejects = listing_load.quarantine_listings(
        create_scratch_store(folder), *_read_listing_feed(folder)
    )
    return rejects.drop("collected_at")


def backfill_listings(
    spark: SparkSession,
    path: str,
    start: date = date(2025, 12, 1),
    end: date = date(2026, 1, 31),
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Backfill a date range, recompute its summary and return a report per item and date."""
    folder = Folder(spark, path)
    store = create_scratch_store(folder, RAW_LISTINGS)
    now = start_of_day(as_of)
    return listing_load.backfill_listings(
        store, *_read_listing_feed(folder), start, end, now
    )


def load_index(
    spark: SparkSession, path: str, scope: IndexScope = ALL_INDEX_ROWS
) -> DataFrame:
    """Run the index load and return the appended rows."""
    folder = Folder(spark, path)
    store = create_scratch_store(folder, RAW_INDEX, RUN_LOG)
    return index_load.load_index(store, folder.read(INDEX_RESPONSES), scope)


def run_all(spark: SparkSession, path: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Build the marts from historical data, run the full pipeline and return its metrics."""
    folder = Folder(spark, path)
    history_tables = (
        RAW_LISTINGS,
        RAW_INDEX,
        RUN_LOG,
        SCHEMA_BASELINE,
        QUALITY_LOG,
        ANOMALY_LOG,
    )
    store = create_scratch_store(folder, *history_tables)
    marts.refresh_marts(store, start_of_day(as_of))
    return full_run.run_all(store, folder, start_of_day(as_of))


def raw_retention(
    spark: SparkSession,
    path: str,
    keep_from: date = date(2025, 4, 1),
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply the retention policy to a copy of the listings and return a report per month."""
    folder = Folder(spark, path)
    store = create_scratch_store(folder)
    store.append(RAW_LISTINGS, folder.read(RAW_LISTINGS))
    return retention.expire_listings(store, keep_from, start_of_day(as_of))


def _read_listing_feed(folder: Folder) -> tuple[DataFrame, DataFrame]:
    return folder.read(LISTING_RESPONSES), folder.read(CATALOG_RESPONSES)

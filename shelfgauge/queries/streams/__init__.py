"""Streaming queries that process all available files in a folder and then stop."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.plans.marts import refresh_index
from shelfgauge.queries.inputs import DEFAULT_AS_OF, start_of_day, create_scratch_store
from shelfgauge.sources.folder import Folder
from shelfgauge.sources.tables import (
    ITEM_MAPPING,
    MONTHLY_INDEX,
    PRICE_COMPARISON,
    PRICE_FLAGS,
    RAW_INDEX,
    RESPONSE_HEALTH,
    RUN_LOG,
    RUN_STATE,
)
from shelfgauge.streaming import monitoring, pages, rows


def stream_index_ingest(
    spark: SparkSession, path: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Stream landed index pages on top of the stored versions and return the index mart."""
    folder = Folder(spark, path)
    store = create_scratch_store(folder, RAW_INDEX)
    refresh_index(store, start_of_day(as_of))
    pages.ingest_index_pages(store, folder, start_of_day(as_of))
    return store.read(MONTHLY_INDEX).drop("parent_code", "computed_at")


def stream_price_anomalies(
    spark: SparkSession, path: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Stream the listings and return the price anomalies for all dates."""
    folder = Folder(spark, path)
    store = create_scratch_store(folder)
    rows.follow_listings(store, folder, start_of_day(as_of))
    return store.read(PRICE_FLAGS).drop("item_name")


def stream_price_vs_cpi(
    spark: SparkSession, path: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Stream listings and index versions separately and return the stored price/CPI comparison."""
    folder = Folder(spark, path)
    store = create_scratch_store(folder, ITEM_MAPPING)
    rows.follow_listings(store, folder, start_of_day(as_of))
    rows.follow_index(store, folder, start_of_day(as_of))
    return store.read(PRICE_COMPARISON)


def stream_run_state(spark: SparkSession, path: str) -> DataFrame:
    """Stream the run events and return the state of each run."""
    folder = Folder(spark, path)
    store = create_scratch_store(folder)
    monitoring.track_runs(store, folder)
    return store.read(RUN_STATE).select(*RUN_LOG.columns)


def stream_response_health(spark: SparkSession, path: str) -> DataFrame:
    """Stream both feeds' pages and return hourly page counts by feed and status."""
    folder = Folder(spark, path)
    store = create_scratch_store(folder)
    monitoring.track_response_health(store, folder)
    return store.read(RESPONSE_HEALTH)

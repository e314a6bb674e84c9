"""Subcommand handlers. Each handler's docstring is used as its CLI help text."""

from argparse import Namespace
from dataclasses import fields
from datetime import date
from typing import get_type_hints

from pyspark.sql import DataFrame

from shelfgauge.operators.catalog import Catalog, active_items
from shelfgauge.operators.listing_requests import collection_plan, load_progress
from shelfgauge.operators.runs import recent_runs
from shelfgauge.plans import (
    drift_check,
    failure_report,
    full_run,
    index_load,
    item_mapping,
    listing_load,
    marts,
    retention,
    retraction,
    run_log,
    setup,
    validation,
)
from shelfgauge.queries.lookup import all_queries
from shelfgauge.settings import Thresholds
from shelfgauge.sources import tables
from shelfgauge.sources.folder import Folder
from shelfgauge.sources.literals import create_literal_df
from shelfgauge.sources.store import Store
from shelfgauge.streaming import monitoring, pages, rows

FEEDS = ("listing-pages", "index-pages", "listing-rows", "index-rows", "runs", "health")

# String parsers for report parameters, keyed by type annotation.
_PARSERS_BY_TYPE = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    date: date.fromisoformat,
}


class UsageError(ValueError):
    """Raised when arguments parse successfully but are invalid for the command."""


def create_store(store: Store, args: Namespace) -> DataFrame:
    """Initialize the store, optionally importing historical data."""
    history = Folder(store.spark, args.history) if args.history else None
    setup.create_store(
        store, history, _get_landing_folder(store, args) if args.landing else None
    )
    return setup.describe_store(store).orderBy("table_name", "slice")


def load_listings(store: Store, args: Namespace) -> DataFrame:
    """Append listings for active items from the landing folder to the raw layer."""
    if args.date and (args.start or args.end):
        raise UsageError("give either --date or --start and --end")
    start = args.date or args.start
    end = args.date or args.end
    scope = listing_load.ListingScope(start, end, tuple(args.items))
    inserted = listing_load.load_listings(
        store, *_read_listing_feed(store, args), scope, args.now
    )
    return inserted.groupBy("price_date").count().orderBy("price_date")


def retry_held(store: Store, args: Namespace) -> DataFrame:
    """Retry loading held listing pages against the current catalog."""
    previous_log = store.read(tables.LISTING_PAGE_LOG)
    catalog = Catalog.of(_read_landing_table(store, args, tables.CATALOG_RESPONSES))
    pages.load_pending_pages(store, _get_landing_folder(store, args), catalog, args.now)
    runs = load_progress(
        previous_log, *map(store.read, (tables.LISTING_PAGE_LOG, tables.RUN_LOG))
    )
    return runs.filter("pages_loaded > 0 OR pages_held > 0")


def backfill(store: Store, args: Namespace) -> DataFrame:
    """Backfill listings for a date range and recompute its aggregates."""
    feed = _read_listing_feed(store, args)
    return listing_load.backfill_listings(store, *feed, args.start, args.end, args.now)


def plan_collection(store: Store, args: Namespace) -> DataFrame:
    """List the requests needed to cover a date range, flagging those with no listings yet."""
    items = active_items(_read_landing_table(store, args, tables.CATALOG_RESPONSES))
    listings = marts.read_listings_between(store, args.start, args.end)
    return collection_plan(items, listings, args.start, args.end).orderBy(
        "chunk_no", "item_code"
    )


def load_index(store: Store, args: Namespace) -> DataFrame:
    """Insert index values from the landing folder into the raw layer."""
    scope = index_load.IndexScope(args.series, args.start, args.end)
    inserted = index_load.load_index(
        store, _read_landing_table(store, args, tables.INDEX_RESPONSES), scope
    )
    return inserted.groupBy("time_period").count().orderBy("time_period")


def aggregate(store: Store, args: Namespace) -> DataFrame:
    """Add missing keys to both marts, or recompute a specific date and month."""
    rows_written = marts.refresh_marts(store, args.now, args.date, args.month)
    counts = [
        {"mart": mart, "rows_written": count} for mart, count in rows_written.items()
    ]
    return create_literal_df(
        store.spark, {"mart": "string", "rows_written": "bigint"}, counts
    )


def repair(store: Store, args: Namespace) -> DataFrame:
    """Recompute mart keys affected by late-arriving listings or revised index values."""
    return marts.repair_late_keys(store, args.since, args.now)


def retract_failed(store: Store, args: Namespace) -> DataFrame:
    """Delete raw rows written by failed runs and repair both marts."""
    return retraction.retract_failed_runs(store, args.now)


def report_failures(store: Store, args: Namespace) -> DataFrame:
    """Report failed requests for both sources and log the failure reasons for each run."""
    listing_pages = _read_landing_table(store, args, tables.LISTING_RESPONSES)
    index_pages = _read_landing_table(store, args, tables.INDEX_RESPONSES)
    return failure_report.report_failures(store, listing_pages, index_pages, args.now)


def validate(store: Store, args: Namespace) -> DataFrame:
    """Run the data quality checks, log their results and raise an alert."""
    return validation.validate(store, args.now, args.as_of, _build_thresholds(args))


def check_drift(store: Store, args: Namespace) -> DataFrame:
    """Check the landed catalog and index responses for schema drift."""
    catalog_pages = _read_landing_table(store, args, tables.CATALOG_RESPONSES)
    index_pages = _read_landing_table(store, args, tables.INDEX_RESPONSES)
    return drift_check.check_schema_drift(store, catalog_pages, index_pages, args.now)


def check_catalogs(store: Store, args: Namespace) -> DataFrame:
    """Compare each new catalog snapshot with the previous one and alert on every change."""
    catalog_pages = _read_landing_table(store, args, tables.CATALOG_RESPONSES)
    return drift_check.check_catalogs(store, catalog_pages, args.now)


def run_all(store: Store, args: Namespace) -> DataFrame:
    """Check for drift, load both feeds, validate and aggregate."""
    return full_run.run_all(
        store,
        _get_landing_folder(store, args),
        args.now,
        as_of=args.as_of,
        thresholds=_build_thresholds(args),
        skip_listings=args.skip_listings,
        skip_index=args.skip_index,
        afresh=args.afresh,
    )


def build_mapping(store: Store, args: Namespace) -> DataFrame:
    """Map active items to index items with the same code."""
    return item_mapping.build_item_mapping(
        store, _read_landing_table(store, args, tables.CATALOG_RESPONSES)
    )


def merge_run_events(store: Store, args: Namespace) -> DataFrame:
    """Merge the landed start and finish events into the run log."""
    changed_runs = run_log.merge_run_events(
        store, _read_landing_table(store, args, tables.RUN_EVENTS)
    )
    return changed_runs.groupBy("status").count().orderBy("status")


def expire(store: Store, args: Namespace) -> DataFrame:
    """Roll up expired months of listings and drop them from the store."""
    return retention.expire_listings(store, args.keep_from, args.now).orderBy(
        "price_month"
    )


def compact(store: Store, args: Namespace) -> DataFrame:
    """Compact the folders created by incremental loads within each month."""
    counts = [
        {
            "table_name": table.name,
            "folders_merged": store.compact(table, args.min_folders),
        }
        for table in tables.STORED_TABLES
    ]
    return create_literal_df(
        store.spark, {"table_name": "string", "folders_merged": "int"}, counts
    )


def unused_folders(store: Store, args: Namespace) -> None:
    """Print the folders that the store no longer uses, one per line."""
    for table in tables.STORED_TABLES:
        for folder in store.unused_folders(table):
            print(folder)


def stream(store: Store, args: Namespace) -> None:
    """Ingest files that have landed since the stream last ran, then stop."""
    landing = _get_landing_folder(store, args)
    files_per_batch = args.files_per_batch
    match args.feed:
        case "listing-pages":
            catalog_pages = landing.read(tables.CATALOG_RESPONSES)
            pages.ingest_listing_pages(
                store, landing, catalog_pages, args.now, files_per_batch
            )
        case "index-pages":
            pages.ingest_index_pages(store, landing, args.now, files_per_batch)
        case "listing-rows":
            rows.follow_listings(store, landing, args.now, files_per_batch)
        case "index-rows":
            rows.follow_index(store, landing, args.now, files_per_batch)
        case "runs":
            monitoring.track_runs(store, landing, files_per_batch)
        case "health":
            monitoring.track_response_health(store, landing, files_per_batch)


def status(store: Store, args: Namespace) -> DataFrame:
    """Show the most recent collection runs."""
    return recent_runs(store.read(tables.RUN_LOG), args.runs)


def report(store: Store, args: Namespace) -> DataFrame:
    """Run a named query against the store, or a plain folder of tables passed as --store."""
    query = all_queries()[args.name]
    type_hints = {
        name: hint for name, hint in get_type_hints(query).items() if name != "path"
    }
    parsers = {
        name: _PARSERS_BY_TYPE[hint]
        for name, hint in type_hints.items()
        if hint in _PARSERS_BY_TYPE
    }
    parameters = {"as_of": args.now.date()} if "as_of" in parsers else {}
    for name, raw_value in args.set:
        if name not in parsers:
            raise UsageError(
                f"{args.name} takes {', '.join(parsers) or 'nothing'}, not {name}"
            )
        try:
            parameters[name] = parsers[name](raw_value)
        except ValueError as error:
            raise UsageError(f"{name}: {error}") from error
    return query(store.spark, store.root, **parameters)


def sql(store: Store, args: Namespace) -> DataFrame:
    """Query the store's tables and the price_vs_cpi view, binding :KEY markers with --set."""
    return setup.run_sql(store, args.statement, dict(args.set))


def _get_landing_folder(store: Store, args: Namespace) -> Folder:
    landing = (
        Folder(store.spark, args.landing)
        if args.landing
        else setup.get_landing_folder(store)
    )
    if landing is None:
        raise UsageError("give --landing, here or once to create-store")
    return landing


def _read_landing_table(
    store: Store, args: Namespace, table: tables.Table
) -> DataFrame:
    return _get_landing_folder(store, args).read(table)


def _read_listing_feed(store: Store, args: Namespace) -> tuple[DataFrame, DataFrame]:
    landing = _get_landing_folder(store, args)
    return landing.read(tables.LISTING_RESPONSES), landing.read(
        tables.CATALOG_RESPONSES
    )


def _build_thresholds(args: Namespace) -> Thresholds:
    try:
        return Thresholds(
            **{field.name: getattr(args, field.name) for field in fields(Thresholds)}
        )
    except ValueError as error:
        raise UsageError(str(error)) from error

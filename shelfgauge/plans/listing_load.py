"""Load landed listing pages into the raw layer."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    flatten,
    lit,
    when,
)

from shelfgauge.operators.catalog import Catalog
from shelfgauge.operators.failures import (
    failed_requests,
    listing_page_metadata,
    run_errors,
)
from shelfgauge.operators.joins import lookup_join
from shelfgauge.operators.landing import build_page_manifest, read_page_bodies
from shelfgauge.operators.listing_pages import (
    accepted_listings,
    extract_page_entries,
    rejected_entries,
)
from shelfgauge.operators.listing_requests import REQUEST_KEY
from shelfgauge.operators.summary import ITEM_DAY_KEY
from shelfgauge.plans.alerts import raise_alert
from shelfgauge.plans.marts import read_listings_between, recompute_summaries
from shelfgauge.plans.parallel import run_concurrently
from shelfgauge.plans.run_log import close_runs
from shelfgauge.settings import LISTING_ENDPOINT, LISTING_SOURCE
from shelfgauge.sources.scratch import materialize
from shelfgauge.sources.store import Store
from shelfgauge.sources.tables import (
    LISTING_PAGE_LOG,
    LISTING_REJECTS,
    LISTING_RUN_MONTHS,
    RAW_LISTINGS,
)

_RUN_ID_COLUMN = "api_call_id"
_NO_CATALOG_MESSAGE = (
    "no catalog page is usable, so the listing pages are held until one is"
)


@dataclass(frozen=True)
class ListingScope:
    """Filter for the listings to load. Bounds are inclusive; unset fields match all rows."""

    start: date | None = None
    end: date | None = None
    items: Sequence[str] = ()

    def has_date(self) -> Column:
        price_date = col("price_date")
        return price_date.between(self.start or price_date, self.end or price_date)

    def has_item(self) -> Column:
        return col("item_code").isin(*self.items) if self.items else lit(True)


ALL_LISTINGS = ListingScope()


def load_listings(
    store: Store,
    pages: DataFrame,
    catalog_pages: DataFrame,
    scope: ListingScope = ALL_LISTINGS,
    now: datetime | None = None,
) -> DataFrame:
    """Append the dated listings of active items to the raw table and return the appended rows.

    Bad pages and undated listings go to the rejects table. Pages of inactive items are quarantined
    there until a catalog lists the item as active. If no catalog is usable, all pages are held for
    retry, their runs are marked FAILED, and an alert is raised at ``now`` (default: current time).

    The page log tracks what was loaded from each page, so repeated and overlapping loads insert
    each listing exactly once and skip finished pages. A run is closed in the run log unless
    ``scope`` excludes some of its listings.
    """
    return load_pages(
        store, pages, Catalog.of(catalog_pages), now or datetime.now(), scope
    )


def retry_held_pages(
    store: Store, pages: DataFrame, catalog: Catalog, now: datetime
) -> DataFrame:
    """Load the pages held for an inactive item or a missing catalog, if ``catalog`` accepts them.

    Unprocessed pages and listings excluded by a scope do not count as held and are not loaded.
    """
    with store.transaction():
        unfinished_pages = store.read(LISTING_PAGE_LOG).filter(~col("finished"))
        if not (months := LISTING_PAGE_LOG.months_in(unfinished_pages)):
            return _empty_listings(store)
        pending_pages = _get_pending_pages(
            pages, store.read(LISTING_PAGE_LOG, months), catalog
        ).filter("seen")
        rejects = (
            store.read(LISTING_REJECTS, months)
            .filter("pos = 0")
            .select("page_id", "reason")
        )
        held_pages = pending_pages.join(rejects, "page_id", "left").filter(
            "reason = 'INACTIVE_ITEM' OR NOT judged"
        )
        return _load_pending_pages(
            store,
            read_page_bodies(held_pages.drop("reason"), pages),
            catalog,
            now,
            ALL_LISTINGS,
        )


def load_pages(
    store: Store,
    pages: DataFrame,
    catalog: Catalog,
    now: datetime,
    scope: ListingScope = ALL_LISTINGS,
) -> DataFrame:
    """Load listings like ``load_listings``, with a prebuilt catalog that loads can share."""
    with store.transaction():
        if store.has(LISTING_PAGE_LOG):
            # Duplicates of a page share its landing time, so earlier log rows are in the same month.
            page_log = store.read(LISTING_PAGE_LOG, LISTING_PAGE_LOG.months_in(pages))
            pending_pages = read_page_bodies(
                _get_pending_pages(pages, page_log, catalog), pages
            )
        else:
            pending_pages = _with_progress(
                pages.dropDuplicates(["page_id"]), store.read(LISTING_PAGE_LOG)
            )
        return _load_pending_pages(store, pending_pages, catalog, now, scope)


def backfill_listings(
    store: Store,
    pages: DataFrame,
    catalog_pages: DataFrame,
    start: date,
    end: date,
    now: datetime,
) -> DataFrame:
    """Load the listings for a past date range and recompute the summaries for those dates.

    Returns one row per item and date in the range, with the existing and added row counts and the
    updated product count and median price.
    """
    with store.transaction():
        existing_listings = read_listings_between(store, start, end)
        new_listings = load_listings(
            store, pages, catalog_pages, ListingScope(start, end), now
        )
        summary = recompute_summaries(
            store, read_listings_between(store, start, end), now
        )
    is_added = col("is_added")
    return (
        existing_listings.select(*ITEM_DAY_KEY, lit(False).alias("is_added"))
        .unionByName(new_listings.select(*ITEM_DAY_KEY, lit(True).alias("is_added")))
        .groupBy(*ITEM_DAY_KEY)
        .agg(
            count_if(~is_added).alias("stored_rows"),
            count_if(is_added).alias("added_rows"),
        )
        .join(
            summary.select(*ITEM_DAY_KEY, "product_count", "median_price"),
            list(ITEM_DAY_KEY),
            "left",
        )
        .fillna({"product_count": 0})
    )


def quarantine_listings(
    store: Store, pages: DataFrame, catalog_pages: DataFrame
) -> DataFrame:
    """Store what a load would reject without loading anything, and return the new rejects."""
    rejects = rejected_entries(
        extract_page_entries(pages, Catalog.of(catalog_pages))
    ).distinct()
    return store.insert_absent(LISTING_REJECTS, rejects)


def _with_progress(pages: DataFrame, page_log: DataFrame) -> DataFrame:
    """Add each page's loaded dates (``taken``) and its ``seen``, ``judged`` and ``done`` flags.

    ``judged`` is true once the page has been processed with a usable catalog.
    """
    progress = page_log.groupBy("page_id").agg(
        flatten(collect_list("loaded_dates")).alias("taken"),
        lit(True).alias("seen"),
        bool_or("had_catalog").alias("judged"),
        bool_or("finished").alias("done"),
    )
    return (
        pages.join(progress, "page_id", "left")
        .withColumn("taken", coalesce("taken", array()))
        .fillna(False, ["seen", "judged", "done"])
    )


def _get_pending_pages(
    pages: DataFrame, page_log: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return the manifest of pages that are unprocessed or eligible for retry."""
    active_items = catalog.items.select("item_code", lit(True).alias("active"))
    is_retryable = ~col("done") & (~col("judged") | col("active")) & lit(catalog.usable)
    return (
        _with_progress(build_page_manifest(pages), page_log)
        .join(active_items, "item_code", "left")
        .filter(~col("seen") | is_retryable)
        .drop("active")
    )


def _load_pending_pages(
    store: Store,
    pending_pages: DataFrame,
    catalog: Catalog,
    now: datetime,
    scope: ListingScope,
) -> DataFrame:
    is_new = col("price_date").isNotNull() & ~array_contains("taken", col("price_date"))
    entries = materialize(
        extract_page_entries(pending_pages.filter(scope.has_item()), catalog)
        .withColumns(
            {"take": is_new & scope.has_date(), "held": is_new & ~scope.has_date()}
        )
        .drop("taken")
    )
    if not (months := LISTING_REJECTS.months_in(entries)):
        return _empty_listings(store)
    if not catalog.usable:
        raise_alert(
            store,
            now,
            "load-listings",
            "CRITICAL",
            "No usable catalog",
            _NO_CATALOG_MESSAGE,
        )
    out_of_scope = [entries.filter("held"), pending_pages.filter(~scope.has_item())]
    exclusions = [] if scope == ALL_LISTINGS else out_of_scope
    appended, *_ = run_concurrently(
        store.spark,
        lambda: store.append(RAW_LISTINGS, entries.filter("take")),
        lambda: _update_rejects(store, entries, months),
        lambda: _log_pages_and_runs(
            store, _page_log_rows(entries, catalog), exclusions
        ),
        lambda: _log_run_months(store, entries),
    )
    return accepted_listings(appended)


def _empty_listings(store: Store) -> DataFrame:
    return accepted_listings(store.read(RAW_LISTINGS, months=[]))


def _update_rejects(store: Store, entries: DataFrame, months: Sequence[str]) -> None:
    """Remove newly accepted pages from the rejects table and insert this load's rejects."""
    accepted_keys = entries.filter("seen AND pos = 1").select(
        "page_id", lit(0).alias("pos")
    )
    store.delete(LISTING_REJECTS, accepted_keys, months)
    store.insert_absent(LISTING_REJECTS, rejected_entries(entries), months)


def _page_log_rows(entries: DataFrame, catalog: Catalog) -> DataFrame:
    """Build one log row for each page that is new or whose progress changed in this load."""
    is_deferred = col("held") | col("reason").eqNullSafe("INACTIVE_ITEM")
    page_columns = [
        "page_id",
        *REQUEST_KEY,
        "page_no",
        "collected_at",
        "status",
        "result_code",
        "result_msg",
    ]
    return (
        entries.groupBy(*page_columns, "seen", "judged")
        .agg(
            count_if("take").alias("records"),
            collect_set(when(col("take"), col("price_date"))).alias("loaded_dates"),
            lit(catalog.usable).alias("had_catalog"),
            (~bool_or(is_deferred) & lit(catalog.usable)).alias("finished"),
        )
        .filter("NOT seen OR records > 0 OR finished OR had_catalog AND NOT judged")
    )


def _log_run_months(store: Store, entries: DataFrame) -> None:
    run_months = entries.select(
        _RUN_ID_COLUMN, LISTING_PAGE_LOG.month().alias("landing_month")
    ).distinct()
    store.insert_absent(LISTING_RUN_MONTHS, run_months)


def _log_pages_and_runs(
    store: Store, page_log: DataFrame, exclusions: Sequence[DataFrame]
) -> None:
    """Log the pages and close the runs with no excluded rows. Run totals include earlier loads."""
    is_first_load = not store.has(LISTING_PAGE_LOG)
    page_log = store.append(LISTING_PAGE_LOG, page_log)
    run_ids = page_log.select(_RUN_ID_COLUMN).distinct()
    for excluded in exclusions:
        run_ids = run_ids.join(
            excluded.select(_RUN_ID_COLUMN).distinct(), _RUN_ID_COLUMN, "left_anti"
        )
    if not is_first_load:
        logged_months = (
            store.read(LISTING_RUN_MONTHS)
            .join(run_ids, _RUN_ID_COLUMN)
            .select("landing_month")
        )
        months = (
            logged_months.union(page_log.select(LISTING_PAGE_LOG.month()))
            .distinct()
            .collect()
        )
        page_log = store.read(LISTING_PAGE_LOG, [row.landing_month for row in months])
    if exclusions or not is_first_load:
        page_log = materialize(
            lookup_join(page_log, run_ids, [_RUN_ID_COLUMN], "left_semi")
        )
    close_runs(store, _run_outcomes(page_log), LISTING_SOURCE, LISTING_ENDPOINT)


def _run_outcomes(page_log: DataFrame) -> DataFrame:
    """Summarise each run, marking it FAILED if a request failed or a page still awaits a usable catalog."""
    pages = page_log.groupBy(_RUN_ID_COLUMN, "page_id", "collected_at").agg(
        F.sum("records").alias("records"), bool_or("had_catalog").alias("judged")
    )
    runs = pages.groupBy(_RUN_ID_COLUMN).agg(
        F.sum("records").alias("total_records"),
        F.min("collected_at").alias("started_at"),
        F.max("collected_at").alias("finished_at"),
        when(~bool_and("judged"), _NO_CATALOG_MESSAGE).alias("obstacle"),
    )
    error = concat_ws("; ", "obstacle", "error_message")
    status = when(error == "", "SUCCESS").otherwise("FAILED")
    errors = run_errors(failed_requests(listing_page_metadata(page_log)))
    return runs.join(errors, _RUN_ID_COLUMN, "left").withColumns(
        {"error_message": error, "status": status}
    )

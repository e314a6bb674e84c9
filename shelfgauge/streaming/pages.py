"""Incrementally load landed pages into the raw layer and refresh the marts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from shelfgauge.operators.catalog import Catalog
from shelfgauge.operators.index_pages import (
    PAGE_ORDER,
    decode_distinct_pages,
    extract_index_rows,
    with_stored_position,
)
from shelfgauge.operators.joins import lookup_join
from shelfgauge.plans.index_load import quarantine_index_rows
from shelfgauge.plans.listing_load import load_pages, retry_held_pages
from shelfgauge.plans.marts import (
    item_day_keys,
    item_month_keys,
    recompute_index_keys,
    recompute_summary_keys,
)
from shelfgauge.sources.folder import Folder
from shelfgauge.sources.scratch import materialize, short_lived_scratch
from shelfgauge.sources.store import Store
from shelfgauge.sources.tables import (
    INDEX_RESPONSES,
    LISTING_PAGE_LOG,
    LISTING_RESPONSES,
    RAW_INDEX,
)
from shelfgauge.streaming.runner import run_available_now


def ingest_listing_pages(
    store: Store,
    landing: Folder,
    catalog_pages: DataFrame,
    now: datetime,
    files_per_batch: int | None = None,
) -> None:
    """Load newly landed listing pages and recompute the affected item-day summaries.

    The stream never rereads a file, so pages left pending because there was no active item or no
    usable catalog are retried first.
    """
    catalog = Catalog.of(catalog_pages)

    def process_batch(pages: DataFrame) -> None:
        recompute_summary_keys(
            store, item_day_keys(load_pages(store, pages, catalog, now)), now
        )

    load_pending_pages(store, landing, catalog, now)
    run_available_now(
        store,
        "listing_pages",
        landing.stream(LISTING_RESPONSES, files_per_batch),
        process_batch,
    )


def load_pending_pages(
    store: Store, landing: Folder, catalog: Catalog, now: datetime
) -> None:
    """Load pending pages now eligible under ``catalog`` and recompute their item-day summaries."""
    with short_lived_scratch(), store.transaction():
        if store.has(LISTING_PAGE_LOG):
            new_listings = retry_held_pages(
                store, landing.read(LISTING_RESPONSES), catalog, now
            )
            if not new_listings.isEmpty():
                recompute_summary_keys(store, item_day_keys(new_listings), now)


def ingest_index_pages(
    store: Store, landing: Folder, now: datetime, files_per_batch: int | None = None
) -> None:
    """Load newly landed index pages and propagate revisions to the index mart.

    A stream cannot tell when a run is complete, so valid pages are loaded even if others failed.
    """

    def process_batch(pages: DataFrame) -> None:
        recompute_index_keys(
            store, item_month_keys(_upsert_index_rows(store, pages)), now
        )

    run_available_now(
        store,
        "index_pages",
        landing.stream(INDEX_RESPONSES, files_per_batch),
        process_batch,
    )


def _upsert_index_rows(store: Store, pages: DataFrame) -> DataFrame:
    """Upsert index rows, keeping the first row per key in page order regardless of arrival order.

    An incoming row replaces a stored row from a later page. Imported rows are never replaced,
    because their null page sorts first.
    """
    incoming = materialize(extract_index_rows(decode_distinct_pages(pages)))
    quarantine_index_rows(store, incoming)
    stored = store.read(RAW_INDEX, RAW_INDEX.months_in(incoming))
    run_ids = incoming.select("api_call_id").distinct()
    stored = lookup_join(stored, run_ids, run_ids.columns, "left_semi")
    stored_position = col("rival")
    is_new_or_earlier = stored_position.isNull() | (
        struct(*PAGE_ORDER) < stored_position
    )
    upserts = materialize(
        with_stored_position(incoming, stored).filter(is_new_or_earlier)
    )
    updates = upserts.filter(stored_position.isNotNull())
    keys_to_delete = updates.select("rival.page_id", "rival.pos")
    store.delete(RAW_INDEX, keys_to_delete, RAW_INDEX.months_in(updates))
    return store.append(RAW_INDEX, upserts)

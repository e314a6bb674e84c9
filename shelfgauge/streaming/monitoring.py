"""Streaming jobs that monitor collection run state and response health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from shelfgauge.functions.periods import hour_start
from shelfgauge.operators.joins import lookup_join
from shelfgauge.operators.runs import events_to_states, merge_run_states
from shelfgauge.sources.folder import Folder
from shelfgauge.sources.json_pages import decode_index_pages
from shelfgauge.sources.scratch import materialize
from shelfgauge.sources.store import Store
from shelfgauge.sources.tables import (
    INDEX_RESPONSES,
    LISTING_RESPONSES,
    PAGE_STATUSES,
    RESPONSE_HEALTH,
    RUN_EVENTS,
    RUN_STATE,
)
from shelfgauge.sources.xml_pages import decode_listing_pages
from shelfgauge.streaming.runner import run_available_now


def track_runs(
    store: Store, landing: Folder, files_per_batch: int | None = None
) -> None:
    """Merge newly landed run events into the stored state of the affected runs."""

    def process_batch(events: DataFrame) -> None:
        updates = events_to_states(events)
        run_ids = updates.select("id").distinct()
        existing = materialize(
            lookup_join(store.read(RUN_STATE), run_ids, ["id"], "left_semi")
        )
        store.replace(
            RUN_STATE,
            merge_run_states(existing.unionByName(updates)),
            RUN_STATE.months_in(existing),
        )

    run_available_now(
        store, "run_events", landing.stream(RUN_EVENTS, files_per_batch), process_batch
    )


def track_response_health(
    store: Store, landing: Folder, files_per_batch: int | None = None
) -> None:
    """Maintain hourly page counts by feed and status, deduplicating pages across batches."""
    listing_pages = decode_listing_pages(
        landing.stream(LISTING_RESPONSES, files_per_batch)
    )
    index_pages = decode_index_pages(landing.stream(INDEX_RESPONSES, files_per_batch))
    statuses = _select_page_statuses(
        listing_pages, "listing", "item_count"
    ).unionByName(_select_page_statuses(index_pages, "index", "row_count"))

    def process_batch(batch: DataFrame) -> None:
        pages = materialize(batch.distinct())
        # Duplicates of a page share its landing time, so only that month partition needs checking.
        months = PAGE_STATUSES.months_in(pages)
        new_pages = store.insert_absent(PAGE_STATUSES, pages, months)
        counts = (
            store.read(RESPONSE_HEALTH, months)
            .unionByName(RESPONSE_HEALTH.conform(new_pages.withColumn("pages", lit(1))))
            .groupBy(*RESPONSE_HEALTH.key)
            .agg(F.sum("pages").alias("pages"), F.sum("entries").alias("entries"))
        )
        store.replace_months(RESPONSE_HEALTH, months, counts)

    run_available_now(store, "response_health", statuses, process_batch)


def _select_page_statuses(
    decoded_pages: DataFrame, feed: str, entry_count_col: str
) -> DataFrame:
    return decoded_pages.select(
        lit(feed).alias("feed"),
        "page_id",
        hour_start(col("collected_at")).alias("hour_start"),
        "status",
        zeroifnull(entry_count_col).alias("entries"),
    )

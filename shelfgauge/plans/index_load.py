"""Load landed index pages into the raw layer."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from shelfgauge.operators.index_pages import (
    decode_distinct_pages,
    extract_index_rows,
    new_versions,
    reject_reason,
    run_outcomes,
)
from shelfgauge.operators.joins import lookup_join
from shelfgauge.operators.landing import build_page_manifest, read_page_bodies
from shelfgauge.operators.sizing import prepare_for_reuse
from shelfgauge.plans.parallel import run_concurrently
from shelfgauge.plans.run_log import close_runs
from shelfgauge.settings import INDEX_ENDPOINT, INDEX_SOURCE
from shelfgauge.sources.json_pages import decode_index_pages
from shelfgauge.sources.scratch import materialize
from shelfgauge.sources.store import Store
from shelfgauge.sources.tables import INDEX_PAGE_LOG, INDEX_REJECTS, RAW_INDEX

_RUN_ID_COLUMN = "api_call_id"


@dataclass(frozen=True)
class IndexScope:
    """Filter for the index rows to load. Bounds are inclusive; unset fields match all rows."""

    series: str | None = None
    start_period: str | None = None
    end_period: str | None = None

    def has_row(self) -> Column:
        predicate = lit(True)
        if self.series:
            predicate &= col("stat_code") == self.series
        if self.start_period:
            predicate &= col("time_period") >= self.start_period
        if self.end_period:
            predicate &= col("time_period") <= self.end_period
        return predicate


ALL_INDEX_ROWS = IndexScope()


def load_index(
    store: Store, pages: DataFrame, scope: IndexScope = ALL_INDEX_ROWS
) -> DataFrame:
    """Insert the rows of successful runs that are not already stored, and return the new rows.

    ``pages`` must contain complete runs, since a run fails if the last attempt for any page failed.
    Runs are closed in the run log with their stored row count, unless ``scope`` excludes some of
    their rows. A closed run is not reprocessed until another page lands for it, such as a late
    retry. The raw table scan is pruned to the months for which pending runs have rows.
    """
    with store.transaction():
        decoded_pages = materialize(_decode_pending_runs(store, pages))
        if decoded_pages.isEmpty():
            appended = store.read(RAW_INDEX, months=[])
        else:
            rows = materialize(extract_index_rows(decoded_pages))
            appended, _ = run_concurrently(
                store.spark,
                lambda: _insert_runs(store, decoded_pages, rows, scope),
                lambda: quarantine_index_rows(store, rows),
            )
    return appended.drop("index_id", "page_no")


def _decode_pending_runs(store: Store, pages: DataFrame) -> DataFrame:
    """Decode all pages of the runs that have at least one page missing from the page log."""
    if not store.has(INDEX_PAGE_LOG):
        return decode_distinct_pages(pages)
    manifest = build_page_manifest(pages)
    page_log = store.read(INDEX_PAGE_LOG, INDEX_PAGE_LOG.months_in(pages))
    pending_runs = (
        manifest.join(page_log, "page_id", "left_anti")
        .select(_RUN_ID_COLUMN)
        .distinct()
    )
    pending_pages = lookup_join(manifest, pending_runs, [_RUN_ID_COLUMN], "left_semi")
    return decode_index_pages(read_page_bodies(pending_pages, pages))


def _insert_runs(
    store: Store, decoded_pages: DataFrame, rows: DataFrame, scope: IndexScope
) -> DataFrame:
    months = RAW_INDEX.months_in(rows)
    outcomes = prepare_for_reuse(run_outcomes(decoded_pages))
    new_rows = new_versions(rows, outcomes, store.read(RAW_INDEX, months))
    if scope != ALL_INDEX_ROWS:
        new_rows = materialize(new_rows)
        incomplete_runs = (
            new_rows.filter(~scope.has_row()).select(_RUN_ID_COLUMN).distinct()
        )
        outcomes = outcomes.join(incomplete_runs, _RUN_ID_COLUMN, "left_anti")
        decoded_pages = lookup_join(
            decoded_pages, incomplete_runs, [_RUN_ID_COLUMN], "left_anti"
        )
    appended, _ = run_concurrently(
        store.spark,
        lambda: store.append(RAW_INDEX, new_rows.filter(scope.has_row())),
        lambda: store.append(INDEX_PAGE_LOG, decoded_pages),
    )
    row_counts = (
        store.read(RAW_INDEX, months)
        .groupBy(_RUN_ID_COLUMN)
        .agg(count("*").alias("total_records"))
    )
    close_runs(
        store,
        outcomes.join(row_counts, _RUN_ID_COLUMN, "left"),
        INDEX_SOURCE,
        INDEX_ENDPOINT,
    )
    return appended


def quarantine_index_rows(store: Store, rows: DataFrame) -> None:
    """Write rows with a missing series or period to the rejects table."""
    rejects = rows.withColumn("reason", reject_reason()).filter(
        col("reason").isNotNull()
    )
    store.insert_absent(INDEX_REJECTS, rejects)

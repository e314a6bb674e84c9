"""Run the end-to-end pipeline, from landed pages to marts."""

from collections.abc import Callable
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, when

from shelfgauge.operators import checks
from shelfgauge.operators.failures import index_page_metadata, listing_page_metadata
from shelfgauge.plans.alerts import raise_alert
from shelfgauge.plans.drift_check import check_schema_drift
from shelfgauge.plans.failure_report import count_failures, get_failure_severity
from shelfgauge.plans.index_load import load_index
from shelfgauge.plans.listing_load import load_listings
from shelfgauge.plans.marts import refresh_marts
from shelfgauge.plans.validation import validate
from shelfgauge.settings import DEFAULT_THRESHOLDS, Thresholds
from shelfgauge.sources.folder import Folder
from shelfgauge.sources.literals import create_literal_df
from shelfgauge.sources.store import Store
from shelfgauge.sources.tables import (
    CATALOG_RESPONSES,
    DAILY_SUMMARY,
    INDEX_PAGE_LOG,
    INDEX_RESPONSES,
    LISTING_PAGE_LOG,
    LISTING_RESPONSES,
    MONTHLY_INDEX,
)

RunMetrics = dict[str, int | None]

METRIC_COLUMNS = {
    "sources_with_drift": "bigint",
    "listings_added": "bigint",
    "items_with_data": "bigint",
    "index_rows_added": "bigint",
    "failures": "bigint",
    "warnings": "bigint",
    "listing_age_days": "int",
    "anomalies": "bigint",
    "summary_rows_added": "bigint",
    "index_keys_added": "bigint",
}

_PROGRESS_KEY = "run_all/progress"
_LAST_STEP = "closing_alert"


def run_all(
    store: Store,
    landing: Folder,
    now: datetime,
    *,
    as_of: date | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    skip_listings: bool = False,
    skip_index: bool = False,
    afresh: bool = False,
) -> DataFrame:
    """Check for drift, load both feeds, validate, refresh the marts and return one row of metrics.

    Drift, bad pages and failed checks never stop the run. Each step is committed atomically with a
    checkpoint of its metrics. An interrupted run, regardless of its age, resumes after its last
    completed step with its original start time, unless ``afresh`` discards the checkpoint.
    """
    store.refresh()
    progress = _read_progress(store, now, afresh)
    now, metrics = datetime.fromisoformat(progress["began"]), progress["figures"]
    steps: dict[str, Callable[[], RunMetrics]] = {
        "drift": lambda: _check_drift(store, landing, now),
        "listings": lambda: _load_listings(store, landing, now),
        "index": lambda: _load_index(store, landing),
        "validation": lambda: _validate(store, now, as_of, thresholds),
        "marts": lambda: _refresh_marts(store, now),
        _LAST_STEP: lambda: _raise_summary_alert(store, now, metrics),
    }
    skip_flags = {"listings": skip_listings, "index": skip_index}
    for name, step in steps.items():
        if name in progress["done"] or skip_flags.get(name):
            continue
        with store.transaction():
            metrics.update(step())
            progress["done"].append(name)
            store.set_mark(_PROGRESS_KEY, progress)
    return create_literal_df(store.spark, METRIC_COLUMNS, [metrics])


def _read_progress(store: Store, now: datetime, afresh: bool) -> dict[str, Any]:
    """Return the checkpoint to resume from, or the initial state for a new run."""
    checkpoint = None if afresh else store.mark(_PROGRESS_KEY)
    if checkpoint and (
        _LAST_STEP not in checkpoint["done"] or checkpoint["began"] == now.isoformat()
    ):
        return checkpoint
    return {
        "began": now.isoformat(),
        "done": [],
        "figures": dict.fromkeys(METRIC_COLUMNS, 0),
    }


def _check_drift(store: Store, landing: Folder, now: datetime) -> RunMetrics:
    pages = landing.read(CATALOG_RESPONSES), landing.read(INDEX_RESPONSES)
    return {
        "sources_with_drift": check_schema_drift(store, *pages, now)
        .filter("drift")
        .count()
    }


def _load_listings(store: Store, landing: Folder, now: datetime) -> RunMetrics:
    pages = landing.read(LISTING_RESPONSES), landing.read(CATALOG_RESPONSES)
    new_listings = load_listings(store, *pages, now=now)
    row_count, item_count = new_listings.agg(
        count("*"), count_distinct("item_code")
    ).first()
    return {"listings_added": row_count, "items_with_data": item_count}


def _load_index(store: Store, landing: Folder) -> RunMetrics:
    return {
        "index_rows_added": load_index(store, landing.read(INDEX_RESPONSES)).count()
    }


def _validate(
    store: Store, now: datetime, as_of: date | None, thresholds: Thresholds
) -> RunMetrics:
    results = validate(store, now, as_of, thresholds).collect()
    statuses = [result.status for result in results]
    metrics = {
        r.check_name: int(r.metric_value) for r in results if r.metric_value is not None
    }
    return {
        "failures": statuses.count("FAIL"),
        "warnings": statuses.count("WARN"),
        "listing_age_days": metrics.get(checks.LISTING_FRESHNESS),
        "anomalies": metrics.get(checks.PRICE_ANOMALIES),
    }


def _refresh_marts(store: Store, now: datetime) -> RunMetrics:
    row_counts = refresh_marts(store, now)
    return {
        "summary_rows_added": row_counts[DAILY_SUMMARY.name],
        "index_keys_added": row_counts[MONTHLY_INDEX.name],
    }


def _raise_summary_alert(
    store: Store, now: datetime, metrics: RunMetrics
) -> RunMetrics:
    """Report the run metrics and the failure counts for pages loaded since the last full run."""
    listing_pages = store.take_unseen(LISTING_PAGE_LOG, "run-all")
    index_pages = store.take_unseen(INDEX_PAGE_LOG, "run-all")
    # A page processed without a usable catalog also fails its run, so count it as an error.
    status = when(col("had_catalog"), col("status")).otherwise("ERROR")
    listing_metadata = listing_page_metadata(listing_pages.withColumn("status", status))
    counts = count_failures(listing_metadata.union(index_page_metadata(index_pages)))
    lines = (
        f"{name.replace('_', ' ')}: {value}"
        for name, value in (metrics | counts).items()
    )
    title = "The full run has finished"
    raise_alert(
        store, now, "run-all", get_failure_severity(counts), title, "\n".join(lines)
    )
    return {}

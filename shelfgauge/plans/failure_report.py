"""Log the errors of failed runs and raise a single alert with the failure counts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfgauge.functions.aggregates import concat_ordered
from shelfgauge.operators import failures
from shelfgauge.operators.joins import lookup_join
from shelfgauge.plans.alerts import raise_alert
from shelfgauge.plans.parallel import run_concurrently
from shelfgauge.plans.run_log import close_runs
from shelfgauge.settings import (
    INDEX_ENDPOINT,
    INDEX_SOURCE,
    LISTING_ENDPOINT,
    LISTING_SOURCE,
)
from shelfgauge.sources.json_pages import decode_index_pages
from shelfgauge.sources.scratch import materialize
from shelfgauge.sources.store import Store
from shelfgauge.sources.xml_pages import decode_listing_pages

_JOB = "report-failures"
_COUNTS = ("failed_runs", "failed_requests", "requests_without_data")
_LAST_COUNTS_KEY = "report_failures/last_counts"
_RUN_KEY = ["source", "api_call_id"]


def report_failures(
    store: Store, listing_pages: DataFrame, index_pages: DataFrame, now: datetime
) -> DataFrame:
    """Close each run with a failed request as FAILED and return those requests with their errors.

    Other runs are not modified. The alert is raised again only when the counts change.
    """
    listing_metadata = failures.listing_page_metadata(
        decode_listing_pages(listing_pages)
    )
    index_metadata = failures.index_page_metadata(decode_index_pages(index_pages))
    page_metadata = materialize(listing_metadata.union(index_metadata))
    failed_requests = materialize(failures.failed_requests(page_metadata))
    errors = materialize(failures.run_errors(failed_requests))
    with store.transaction():
        run_concurrently(
            store.spark,
            lambda: _close_failed_runs(store, page_metadata, errors),
            lambda: _alert_if_counts_changed(store, page_metadata, now),
        )
    report = lookup_join(
        failed_requests,
        errors.withColumnRenamed("error_message", "run_error"),
        _RUN_KEY,
    )
    return report.select(*failed_requests.columns, "run_error")


def count_failures(page_metadata: DataFrame) -> dict[str, int]:
    """Return the failure counts for both sources, keyed by the labels used in alerts."""
    counts_by_source = {
        row.source: row for row in failures.failure_counts(page_metadata).collect()
    }
    return {
        f"{source} {name.replace('_', ' ')}": (
            counts_by_source[source][name] if source in counts_by_source else 0
        )
        for source in (LISTING_SOURCE, INDEX_SOURCE)
        for name in _COUNTS
    }


def get_failure_severity(counts: dict[str, int]) -> str:
    """Return WARNING if anything failed, otherwise INFO. Requests without data are not failures."""
    return (
        "WARNING"
        if any(n for label, n in counts.items() if "failed" in label)
        else "INFO"
    )


def _close_failed_runs(
    store: Store, page_metadata: DataFrame, errors: DataFrame
) -> None:
    run_times = page_metadata.groupBy(*_RUN_KEY).agg(
        F.min("collected_at").alias("started_at"),
        F.max("collected_at").alias("finished_at"),
    )
    failure_columns = {"status": lit("FAILED"), "total_records": lit(0)}
    outcomes = errors.join(run_times, _RUN_KEY).withColumns(failure_columns)
    # The run log is keyed by run ID only, so merge the errors of a run that failed at both sources.
    outcomes = outcomes.groupBy("api_call_id", *failure_columns).agg(
        F.max("source").alias("source"),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
        concat_ordered(col("error_message"), col("source"), "; ").alias(
            "error_message"
        ),
    )
    source = col("source")
    endpoint = when(source == LISTING_SOURCE, LISTING_ENDPOINT).otherwise(
        INDEX_ENDPOINT
    )
    close_runs(store, outcomes, source, endpoint)


def _alert_if_counts_changed(
    store: Store, page_metadata: DataFrame, now: datetime
) -> None:
    counts = count_failures(page_metadata)
    if counts != store.mark(_LAST_COUNTS_KEY):
        message = "\n".join(f"{label}: {count}" for label, count in counts.items())
        raise_alert(
            store,
            now,
            _JOB,
            get_failure_severity(counts),
            "Collection failures",
            message,
        )
        store.set_mark(_LAST_COUNTS_KEY, counts)

"""Schema drift jobs. Drift is reported and becomes the new baseline; it never blocks a load."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, greatest, lit, when, zeroifnull

from shelfgauge.functions.periods import timestamp_literal
from shelfgauge.operators.drift import (
    CATALOG_CHECK,
    catalog_findings,
    check_catalog_pages,
    drift_report,
    field_findings,
    extract_page_schemas,
)
from shelfgauge.operators.landing import build_page_manifest, read_page_bodies
from shelfgauge.plans.alerts import raise_alert, raise_alerts
from shelfgauge.plans.parallel import run_concurrently
from shelfgauge.settings import LISTING_SOURCE
from shelfgauge.sources.scratch import materialize
from shelfgauge.sources.store import Store
from shelfgauge.sources.tables import (
    CATALOG_CHECKS,
    INDEX_PAGE_SCHEMAS,
    SCHEMA_BASELINE,
)

_JOB = "check-drift"


def check_schema_drift(
    store: Store, catalog_pages: DataFrame, index_pages: DataFrame, now: datetime
) -> DataFrame:
    """Check both feeds for schema drift, store the new baselines and return one row per source.

    Each source with drift raises a WARNING; otherwise a single INFO alert is raised. A source with
    no usable page keeps its previous baseline, and the alerts report that it could not be checked.

    The report covers all of ``index_pages``, but only previously unchecked pages are decoded.
    """
    with store.transaction():
        history = store.read(SCHEMA_BASELINE)
        catalog_results, field_results = run_concurrently(
            store.spark,
            lambda: materialize(catalog_findings(catalog_pages, history)),
            lambda: materialize(
                field_findings(_ensure_page_schemas(store, index_pages))
            ),
        )
        report = drift_report(catalog_results, field_results)

        last_id = history.select(zeroifnull(F.max("baseline_id"))).scalar()
        baseline_columns = {
            "baseline_id": last_id
            + when(col("source") == LISTING_SOURCE, 1).otherwise(2),
            "checked_at": timestamp_literal(now),
            "drift_detected": col("drift"),
        }
        new_baselines = report.filter(col("baseline_value").isNotNull())
        store.append(SCHEMA_BASELINE, new_baselines.withColumns(baseline_columns))

        _raise_alerts(store, report, now)
    return report.drop("baseline_value", "drift_details")


def check_catalogs(store: Store, catalog_pages: DataFrame, now: datetime) -> DataFrame:
    """Check previously unchecked catalog pages in landing order and return the findings.

    Each usable page becomes the baseline for the next, so a change raises one WARNING and reverting
    it raises another. An unusable page is reported as an error and does not update the baseline.
    """
    with store.transaction():
        checked_ids = store.read(CATALOG_CHECKS).select("page_id").distinct()
        unchecked_pages = catalog_pages.join(checked_ids, "page_id", "left_anti")
        if unchecked_pages.isEmpty():
            return store.read(CATALOG_CHECKS).limit(0)
        history = store.read(SCHEMA_BASELINE)
        findings, snapshots = check_catalog_pages(unchecked_pages, history)
        findings = store.append(CATALOG_CHECKS, findings)

        last_id = history.select(zeroifnull(F.max("baseline_id"))).scalar()
        last_checked_at = history.select(F.max("checked_at")).scalar()
        baseline_columns = {
            "baseline_id": last_id + col("copy_no"),
            "source": lit(LISTING_SOURCE),
            "check_type": lit(CATALOG_CHECK),
            "checked_at": greatest(timestamp_literal(now), last_checked_at),
            "drift_detected": col("drift_details").isNotNull(),
        }
        store.append(SCHEMA_BASELINE, snapshots.withColumns(baseline_columns))
        raise_alerts(
            store,
            now,
            "check-catalogs",
            "WARNING",
            _catalog_alerts(findings, snapshots),
        )
    return findings


def _ensure_page_schemas(store: Store, pages: DataFrame) -> DataFrame:
    """Store any missing schemas for the given index pages and return only those pages' schemas."""
    if not store.has(INDEX_PAGE_SCHEMAS):
        return store.append(INDEX_PAGE_SCHEMAS, extract_page_schemas(pages))
    months = INDEX_PAGE_SCHEMAS.months_in(pages)
    manifest = build_page_manifest(pages)
    unchecked_pages = manifest.join(
        store.read(INDEX_PAGE_SCHEMAS, months), "page_id", "left_anti"
    )
    store.append(
        INDEX_PAGE_SCHEMAS,
        extract_page_schemas(read_page_bodies(unchecked_pages, pages)),
    )
    return store.read(INDEX_PAGE_SCHEMAS, months).join(manifest, "page_id", "left_semi")


def _catalog_alerts(findings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build an alert title and message for each drifted or unusable page."""
    drift_alerts = snapshots.filter(col("drift_details").isNotNull()).select(
        format_string("Catalog page %d has drifted", "page_id"), "drift_details"
    )
    error_alerts = findings.filter(col("change") == "ERROR").select(
        format_string("Error: catalog page %d is unusable", "page_id"), "message"
    )
    return drift_alerts.union(error_alerts).toDF("title", "message")


def _raise_alerts(store: Store, report: DataFrame, now: datetime) -> None:
    is_unchecked = col("baseline_value").isNull().alias("unchecked")
    sources = sorted(
        report.select("source", "drift_details", "failed_pages", is_unchecked).collect()
    )
    errors = [
        f"Error: {row.source} could not be checked; it has {row.failed_pages} unusable pages "
        "and no usable one."
        for row in sources
        if row.unchecked
    ]
    drifted_sources = [row for row in sources if row.drift_details]
    for row in drifted_sources:
        message = "\n".join([row.drift_details, *errors])
        raise_alert(
            store, now, _JOB, "WARNING", f"The {row.source} feed has drifted", message
        )
    if not drifted_sources:
        no_drift_lines = [
            f"{row.source} has not changed." for row in sources if not row.unchecked
        ]
        title = "Drift could not be checked in full" if errors else "No drift"
        raise_alert(store, now, _JOB, "INFO", title, "\n".join(errors + no_drift_lines))

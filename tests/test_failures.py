"""Tests for reporting, recovering from and rolling back collection failures."""

from datetime import date

import pytest

from shelfgauge.operators.listing_requests import load_progress
from shelfgauge.plans.drift_check import check_catalogs
from shelfgauge.plans.failure_report import report_failures
from shelfgauge.plans.listing_load import load_listings
from shelfgauge.plans.marts import refresh_marts
from shelfgauge.plans.retraction import retract_failed_runs
from shelfgauge.sources.tables import (
    ALERTS,
    CATALOG_RESPONSES,
    DAILY_SUMMARY,
    INDEX_RESPONSES,
    LISTING_PAGE_LOG,
    LISTING_REJECTS,
    LISTING_RESPONSES,
    MONTHLY_INDEX,
    RAW_INDEX,
    RAW_LISTINGS,
    RUN_LOG,
    SCHEMA_BASELINE,
)
from shelfgauge.streaming.pages import ingest_listing_pages
from tests.support.builders import (
    LATER,
    NOW,
    make_catalog_page,
    make_json_error,
    make_json_page,
    listings,
    make_feed_listing,
    make_xml_page,
)
from tests.support.compare import values
from tests.support.stops import reopen_store, stopping_at_publish


def in_one_batch(store, landing, catalog_pages, now):
    load_listings(store, landing.read(LISTING_RESPONSES), catalog_pages, now=now)


@pytest.mark.parametrize("load", [in_one_batch, ingest_listing_pages])
def test_held_pages_load_exactly_once_when_catalog_arrives(tables, store, load):
    tables.add(
        LISTING_RESPONSES,
        {"body": make_xml_page(make_feed_listing(1), make_feed_listing(2, "soon"))},
        {"item_code": "B", "body": make_xml_page(make_feed_listing(3))},
        {"api_call_id": "empty", "body": make_xml_page(code="21")},
    )

    def load_with_catalog(catalog_body):
        previous_log_df = store.read(LISTING_PAGE_LOG)
        load(store, tables, tables.add(CATALOG_RESPONSES, {"body": catalog_body}), NOW)
        progress_df = load_progress(
            previous_log_df, store.read(LISTING_PAGE_LOG), store.read(RUN_LOG)
        )
        return values(progress_df, *progress_df.columns), values(
            store.read(LISTING_REJECTS), "reason"
        )

    assert load_with_catalog("<response>") == (
        [("empty", 0, 0, 0, "FAILED"), ("run", 0, 0, 2, "FAILED")],
        ["INACTIVE_ITEM", "INACTIVE_ITEM"],
    )
    assert values(store.read(ALERTS), "severity", "title") == [
        ("CRITICAL", "No usable catalog")
    ]
    with stopping_at_publish():
        load_with_catalog(make_catalog_page(A="tea"))
    assert load_with_catalog(make_catalog_page(A="tea")) == (
        [("empty", 0, 0, 0, "SUCCESS"), ("run", 1, 1, 1, "SUCCESS")],
        ["BAD_DATE", "INACTIVE_ITEM"],
    )
    assert load_with_catalog(make_catalog_page(B="rice")) == (
        [("empty", 0, 0, 0, "SUCCESS"), ("run", 1, 1, 0, "SUCCESS")],
        ["BAD_DATE"],
    )
    assert values(store.read(RAW_LISTINGS), "sale_price") == [1, 3]
    assert load is in_one_batch or values(
        store.read(DAILY_SUMMARY), "median_price"
    ) == [1, 3]


def test_failed_requests_are_reported_logged_and_deduplicated(tables, store):
    store.append(RUN_LOG, tables.add(RUN_LOG, {"id": "run"}, {"id": "fine"}))
    error_body = make_xml_page(code="30", message="key &amp; quota")
    listing_pages_df = tables.add(
        LISTING_RESPONSES,
        *[
            {"page_id": 7, "page_no": 2, "body": None},
            {"page_id": 8, "body": error_body},
        ]
        * 2,
        *({"item_code": item_code, "body": "<"} for item_code in "BCDEF"),
        {"api_call_id": "fine", "body": make_xml_page(code="21")},
    )
    index_pages_df = tables.add(
        INDEX_RESPONSES,
        *(
            {"api_call_id": "retried", "body": body}
            for body in (make_json_error("602"), make_json_page())
        ),
        {"api_call_id": "cpi", "body": make_json_error("INFO-100")},
    )
    report_df = report_failures(store, listing_pages_df, index_pages_df, NOW)
    failures = values(
        report_df, "item_code", "failed_pages", "reason", "result_code", "result_msg"
    )
    assert failures[:2] == [
        ("A", 2, "ERROR", "30", "key & quota"),
        ("B", 1, "MALFORMED", None, None),
    ]
    assert failures[6:] == [(None, 1, "AUTH", "INFO-100", "not now")]
    reasons = "A: ERROR 30 key & quota; " + "; ".join(
        f"{item_code}: MALFORMED" for item_code in "BCDE"
    )
    assert values(store.read(RUN_LOG), "id", "status", "error_message") == [
        ("cpi", "FAILED", "failed requests: 1 (AUTH INFO-100 not now)"),
        ("fine", "RUNNING", None),
        ("run", "FAILED", f"failed requests: 6 ({reasons})"),
    ]
    (alert,) = values(store.read(ALERTS), "message")
    assert [line.rpartition(" ")[2] for line in alert.splitlines()] == list("161111")
    version = store.version
    assert report_failures(store, listing_pages_df, index_pages_df, LATER).count() == 7
    assert store.version == version


def test_catalog_drift_alerts_once_and_again_when_reverted(tables, store):
    original_body = make_catalog_page(A="tea")
    updated_body = make_catalog_page(A="green tea", B="rice")
    bodies = [
        original_body,
        updated_body,
        make_xml_page(code="30", message="no key"),
        updated_body,
    ]
    page_rows = (
        {"page_id": page_id, "body": body} for page_id, body in enumerate(bodies)
    )
    pages_df = tables.add(CATALOG_RESPONSES, *page_rows)
    columns = ("page_id", "item_code", "change", "old_name", "new_name", "total_items")
    assert values(check_catalogs(store, pages_df, NOW), *columns) == [
        (0, "", "BASELINE", None, None, 1),
        (1, "A", "RENAMED", "tea", "green tea", 2),
        (1, "B", "ADDED", None, "rice", 2),
        (2, "", "ERROR", None, None, None),
        (3, "", "UNCHANGED", None, None, 2),
    ]
    assert values(store.read(ALERTS), "message") == [
        "added B: 'rice'; renamed A: 'tea' -> 'green tea'",
        "no items; result '30': no key",
    ]
    version = store.version
    assert check_catalogs(store, pages_df, LATER).isEmpty() and store.version == version

    pages_df = tables.add(CATALOG_RESPONSES, {"page_id": 4, "body": original_body})
    assert values(check_catalogs(store, pages_df, LATER), "change") == [
        "REMOVED",
        "RENAMED",
    ]
    drift_flags = values(store.read(SCHEMA_BASELINE), "baseline_id", "drift_detected")
    assert drift_flags == [(1, False), (2, True), (3, False), (4, True)]


def test_retraction_recomputes_only_affected_keys_and_recovers_from_crash(
    tables, store, either_plan
):
    failed_run = {"api_call_id": "failed"}
    unaffected_date = date(2026, 1, 4)
    store.append(RUN_LOG, tables.add(RUN_LOG, {"id": "failed", "status": "FAILED"}))
    listing_rows = [*listings([10]), *listings([7], price_date=unaffected_date)]
    listing_rows += [
        *listings([30, 0], **failed_run),
        *listings([5], item_code="B", **failed_run),
    ]
    store.append(RAW_LISTINGS, tables.add(RAW_LISTINGS, *listing_rows))
    revision = {"data_value": 101, "collected_at": NOW, **failed_run}
    store.append(RAW_INDEX, tables.add(RAW_INDEX, {"data_value": 100}, revision))
    refresh_marts(store, NOW)

    with stopping_at_publish():
        retract_failed_runs(store, LATER)
    store = reopen_store(store)
    report_df = retract_failed_runs(store, LATER)
    assert values(
        report_df, "old_value", "new_value", "removed_rows", "remaining_rows"
    ) == [*[(5, None, 1, 0), (20, 10, 1, 1), (101, 100, 1, 1)]]
    assert values(store.read(RAW_LISTINGS), "sale_price") == [7, 10]
    assert values(store.read(DAILY_SUMMARY), "max_price", "computed_at") == [
        (7, NOW),
        (10, LATER),
    ]
    assert values(store.read(MONTHLY_INDEX), "index_value") == [100]
    version = store.version
    assert retract_failed_runs(store, LATER).isEmpty() and store.version == version

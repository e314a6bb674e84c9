from datetime import timedelta

import pytest

from shelfgauge.plans.full_run import run_all
from shelfgauge.sources import tables as declared
from tests.support.builders import (
    LATER,
    NOW,
    make_catalog_page,
    make_index_row,
    make_json_page,
    make_feed_listing,
    make_xml_page,
)
from tests.support.compare import values
from tests.support.stops import reopen_store, stopping_at_publish

EXPECTED_METRICS = {
    "sources_with_drift": 1,
    "listings_added": 2,
    "items_with_data": 1,
    "index_rows_added": 1,
    "failures": 0,
    "warnings": 2,
    "listing_age_days": 22,
    "anomalies": 0,
    "summary_rows_added": 1,
    "index_keys_added": 1,
}

EXPECTED_ROW_COUNTS = {
    declared.SCHEMA_BASELINE: 3,
    declared.RAW_LISTINGS: 2,
    declared.RAW_INDEX: 1,
    declared.RUN_LOG: 2,
    declared.QUALITY_LOG: 6,
    declared.DAILY_SUMMARY: 1,
    declared.MONTHLY_INDEX: 1,
    declared.ALERTS: 3,
}


@pytest.fixture
def landing(tables, store):
    tables.add(declared.CATALOG_RESPONSES, {"body": make_catalog_page(A="tea")})
    tables.add(
        declared.LISTING_RESPONSES,
        {"body": make_xml_page(make_feed_listing(10), make_feed_listing(20))},
    )
    tables.add(
        declared.INDEX_RESPONSES,
        {"api_call_id": "cpi", "body": make_json_page(make_index_row(100))},
    )
    baseline_df = tables.add(declared.SCHEMA_BASELINE, {"baseline_value": "{}"})
    store.append(declared.SCHEMA_BASELINE, baseline_df)
    return tables


def test_run_resumed_days_after_crash_at_each_step_gives_same_results(store, landing):
    with stopping_at_publish():
        run_all(store, landing, NOW)
    for days in range(5):
        with stopping_at_publish(2):
            run_all(reopen_store(store), landing, NOW + timedelta(days=days))
    metrics_df = run_all(store, landing, NOW + timedelta(days=5))

    assert metrics_df.first().asDict() == EXPECTED_METRICS
    assert run_all(store, landing, NOW).first().asDict() == EXPECTED_METRICS
    assert {
        table: store.read(table).count() for table in EXPECTED_ROW_COUNTS
    } == EXPECTED_ROW_COUNTS
    assert values(store.read(declared.RUN_LOG), "status") == ["SUCCESS", "SUCCESS"]
    (summary_message,) = values(
        store.read(declared.ALERTS).filter("job = 'run-all'"), "message"
    )
    assert {"listings added: 2", "warnings: 2", "index keys added: 1"} <= set(
        summary_message.splitlines()
    )


def test_interrupted_run_can_be_abandoned_and_summary_alert_reports_failures(
    store, landing
):
    landing.add(
        declared.LISTING_RESPONSES,
        {"api_call_id": "bad", "body": make_xml_page(code="30")},
    )
    landing.add(
        declared.LISTING_RESPONSES, {"item_code": "B", "body": make_xml_page(code="21")}
    )
    with stopping_at_publish(2):
        run_all(store, landing, NOW)
    assert run_all(store, landing, LATER, afresh=True).first().listing_age_days == 23
    (summary_alert,) = store.read(declared.ALERTS).filter("job = 'run-all'").collect()
    expected_lines = {
        "KOSTAT failed runs: 1",
        "KOSTAT requests without data: 1",
        "ECOS failed runs: 0",
    }
    assert summary_alert.severity == "WARNING" and expected_lines <= set(
        summary_alert.message.splitlines()
    )


def test_next_run_catches_up_on_skipped_load(store, landing):
    first_run = run_all(store, landing, NOW, skip_listings=True).first()
    assert (first_run.listings_added, first_run.index_rows_added) == (0, 1)
    assert (first_run.failures, first_run.listing_age_days) == (2, None)

    second_run = run_all(store, landing, LATER, skip_index=True).first()
    assert (
        second_run.listings_added,
        second_run.index_rows_added,
        second_run.failures,
    ) == (2, 0, 0)

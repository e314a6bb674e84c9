from datetime import date, datetime
from decimal import Decimal

import pytest

from shelfgauge.plans.index_load import IndexScope, load_index
from shelfgauge.plans.item_mapping import build_item_mapping
from shelfgauge.plans.listing_load import ListingScope, backfill_listings, load_listings
from shelfgauge.plans.marts import refresh_summary
from shelfgauge.plans.run_log import merge_run_events
from shelfgauge.sources.tables import (
    CATALOG_RESPONSES,
    DAILY_SUMMARY,
    INDEX_REJECTS,
    INDEX_RESPONSES,
    LISTING_PAGE_LOG,
    LISTING_REJECTS,
    LISTING_RESPONSES,
    RAW_INDEX,
    RAW_LISTINGS,
    RUN_EVENTS,
    RUN_LOG,
)
from tests.support.builders import (
    DAY,
    COLLECTED_AT,
    LATER,
    NOW,
    make_catalog_page,
    make_index_row,
    make_json_error,
    make_json_page,
    listings,
    make_feed_listing,
    make_xml_page,
)
from tests.support.compare import collect_as_dicts, assert_rows_equal, values
from tests.support.plans import record_writes, written_frames
from tests.support.stops import reopen_store, stopping_at_publish

JAN_4 = date(2026, 1, 4)


@pytest.fixture
def feed(tables):
    """Listing and catalog pages for a successful run and a run with a truncated page."""
    pages_df = tables.add(
        LISTING_RESPONSES,
        {
            "api_call_id": "good",
            "body": make_xml_page(
                make_feed_listing(1),
                make_feed_listing(2, JAN_4),
                make_feed_listing(3, "soon"),
            ),
        },
        {
            "api_call_id": "good",
            "item_code": "B",
            "body": make_xml_page(make_feed_listing(4)),
        },
        {
            "api_call_id": "good",
            "item_code": "retired",
            "body": make_xml_page(make_feed_listing(5)),
        },
        {"api_call_id": "bad", "body": make_xml_page(make_feed_listing(6))},
        {"api_call_id": "bad", "page_no": 2, "body": "<response>"},
    )
    return pages_df, tables.add(
        CATALOG_RESPONSES, {"body": make_catalog_page(A="tea", B="rice")}
    )


@pytest.fixture
def index_pages(tables):
    rows = (
        make_index_row(1),
        make_index_row(2),
        make_index_row(3, period="202602"),
        make_index_row(4, period=None),
    )
    return tables.add(
        INDEX_RESPONSES,
        {"api_call_id": "good", "body": make_json_error("ERROR-602")},
        {
            "api_call_id": "good",
            "body": make_json_page(
                *rows, make_index_row(5, None), make_index_row(5, None)
            ),
        },
        {"api_call_id": "bad", "body": make_json_page(make_index_row(6))},
        {"api_call_id": "bad", "page_no": 2, "body": make_json_error("INFO-100")},
    )


def read_run_outcomes(store):
    return values(reopen_store(store).read(RUN_LOG), "id", "status", "records_fetched")


def test_listing_load_appends_rows_quarantines_rejects_and_finalizes_runs(
    tables, store, feed
):
    started_at = datetime(2026, 3, 15)
    store.append(
        RUN_LOG,
        tables.add(RUN_LOG, {"id": "good", "started_at": started_at}, {"id": "other"}),
    )

    assert values(load_listings(store, *feed), "sale_price") == [1, 2, 4, 6]

    assert store.months(RAW_LISTINGS) == ["202601", "202603"]
    reasons = values(store.read(LISTING_REJECTS), "reason")
    assert reasons == ["BAD_DATE", "INACTIVE_ITEM", "MALFORMED"]
    assert read_run_outcomes(store) == [
        ("bad", "FAILED", 0),
        ("good", "SUCCESS", 3),
        ("other", "RUNNING", None),
    ]
    failed_run, successful_run, _ = values(
        store.read(RUN_LOG), "id", "started_at", "http_status", "error_message"
    )
    assert successful_run == ("good", started_at, 200, None)
    assert failed_run == (
        "bad",
        COLLECTED_AT,
        None,
        "failed requests: 1 (A: MALFORMED)",
    )


def test_listing_load_is_restartable_and_idempotent(store, feed):
    with stopping_at_publish():
        load_listings(store, *feed)
    assert load_listings(reopen_store(store), *feed).count() == 4

    store = reopen_store(store)
    output_tables = RAW_LISTINGS, LISTING_REJECTS, LISTING_PAGE_LOG, RUN_LOG
    snapshots = {table: collect_as_dicts(store.read(table)) for table in output_tables}
    assert load_listings(store, *feed).isEmpty()
    for table, rows in snapshots.items():
        assert_rows_equal(store.read(table), rows)


def test_overlapping_scopes_do_not_duplicate_listings(store, feed):
    assert values(
        load_listings(store, *feed, ListingScope(JAN_4, JAN_4)), "sale_price"
    ) == [2]
    assert read_run_outcomes(store) == []
    assert values(
        load_listings(store, *feed, ListingScope(items=["A"])), "sale_price"
    ) == [1, 6]
    assert read_run_outcomes(store) == [("bad", "FAILED", 0)]
    assert values(load_listings(store, *feed), "sale_price") == [4]
    assert read_run_outcomes(store) == [("bad", "FAILED", 0), ("good", "SUCCESS", 3)]


def test_quarantined_pages_load_after_catalog_reactivates_item(tables, store, feed):
    load_listings(store, *feed)
    catalog_df = tables.add(
        CATALOG_RESPONSES, {"body": make_catalog_page(retired="back again")}
    )
    assert values(load_listings(store, feed[0], catalog_df), "sale_price") == [5]


def test_backfill_recomputes_only_its_date_range_and_is_idempotent(tables, store, feed):
    history_df = tables.add(
        RAW_LISTINGS, *listings([10], price_date=JAN_4), *listings([20])
    )
    store.append(RAW_LISTINGS, history_df)
    refresh_summary(store, NOW)
    january = date(2026, 1, 1), date(2026, 1, 31)

    with stopping_at_publish():
        backfill_listings(store, *feed, *january, LATER)
    report_df = backfill_listings(store, *feed, *january, LATER)
    assert values(report_df, "stored_rows", "added_rows", "median_price") == [(1, 1, 6)]

    backfill_listings(store, *feed, *january, LATER)
    assert values(store.read(RAW_LISTINGS), "sale_price") == [2, 10, 20]
    assert values(
        store.read(DAILY_SUMMARY), "price_date", "median_price", "computed_at"
    ) == [
        (JAN_4, 6, LATER),
        (DAY, 20, NOW),
    ]


def test_index_load_keeps_first_row_per_key_from_successful_runs(store, index_pages):
    with stopping_at_publish():
        load_index(store, index_pages)
    assert values(load_index(store, index_pages), "data_value") == [1, 3, 5, 5]
    assert load_index(store, index_pages).isEmpty()

    assert values(store.read(RAW_INDEX), "data_value") == [1, 3, 5, 5]
    assert values(store.read(INDEX_REJECTS), "data_value", "reason") == [
        (4, "MISSING_PERIOD")
    ]
    assert read_run_outcomes(store) == [("bad", "FAILED", 0), ("good", "SUCCESS", 4)]
    assert values(store.read(RUN_LOG), "error_message") == [
        "page 2: AUTH INFO-100 not now",
        None,
    ]


def test_index_load_filters_by_series_and_period_range(store, index_pages):
    assert load_index(store, index_pages, IndexScope(series="other")).isEmpty()
    february_scope = IndexScope(start_period="202602", end_period="202602")
    assert values(load_index(store, index_pages, february_scope), "data_value") == [
        Decimal(3)
    ]
    assert read_run_outcomes(store) == [("bad", "FAILED", 0)]
    assert values(load_index(store, index_pages), "data_value") == [1, 5, 5]


def test_incremental_listing_load_reads_only_new_response_bodies(
    tables, store, feed, either_plan
):
    load_listings(store, *feed)
    old_page = {
        "api_call_id": "old",
        "collected_at": datetime(2025, 7, 1),
        "body": make_xml_page(),
    }
    load_listings(store, tables.add(LISTING_RESPONSES, old_page), feed[1])
    tables.spoil_bodies(LISTING_RESPONSES)

    late_page = {
        "api_call_id": "good",
        "collected_at": datetime(2026, 4, 1),
        "body": make_xml_page(make_feed_listing(9)),
    }
    pages_df = tables.add(LISTING_RESPONSES, late_page)
    assert values(load_listings(store, pages_df, feed[1]), "sale_price") == [9]
    assert ("good", "SUCCESS", 4) in read_run_outcomes(store)

    batch_df = tables.add(LISTING_RESPONSES, late_page).filter(
        "collected_at >= '2026-04-01'"
    )
    with record_writes(), written_frames() as writes:
        load_listings(store, batch_df, feed[1])
    log_files = {
        file
        for write in writes
        for file in write.files
        if LISTING_PAGE_LOG.name in file
    }
    assert log_files and not any("month=202507" in file for file in log_files)


def test_late_retry_reprocesses_only_affected_run_and_partitions(
    tables, store, either_plan
):
    old_page = {"body": make_json_page(make_index_row(1, period="202501"))}
    load_index(store, tables.add(INDEX_RESPONSES, old_page))
    tables.spoil_bodies(INDEX_RESPONSES)
    second_page = {"api_call_id": "bad", "page_no": 2}
    first_page = {"api_call_id": "bad", "body": make_json_page(make_index_row(6))}
    pages_df = tables.add(
        INDEX_RESPONSES, first_page, {**second_page, "body": make_json_error("602")}
    )
    assert load_index(store, pages_df).isEmpty()

    pages_df = tables.add(
        INDEX_RESPONSES, {**second_page, "body": make_json_page(make_index_row(7, "B"))}
    )
    with record_writes(), written_frames() as writes:
        assert values(load_index(store, pages_df), "data_value") == [6, 7]
    assert read_run_outcomes(store) == [("bad", "SUCCESS", 2), ("run", "SUCCESS", 1)]
    assert not any("month=202501" in file for write in writes for file in write.files)

    tables.spoil_bodies(INDEX_RESPONSES)
    version = store.version
    assert (
        load_index(store, tables.read(INDEX_RESPONSES)).isEmpty()
        and store.version == version
    )


def test_run_log_merge_scans_unaffected_partitions_once(tables, store):
    runs_df = tables.add(
        RUN_LOG, {"id": "run"}, {"id": "old", "started_at": datetime(2025, 7, 1)}
    )
    store.append(RUN_LOG, runs_df)
    with record_writes(), written_frames() as writes:
        merge_run_events(store, tables.add(RUN_EVENTS, {"event_type": "SUCCESS"}))
    assert ["month=202507" in "".join(write.files) for write in writes] == [True, False]


def test_item_mapping_inserts_exact_code_matches_once(tables, store, feed):
    other_series = {"item_code1": "B", "stat_code": "other"}
    store.append(RAW_INDEX, tables.add(RAW_INDEX, {"item_name1": "Tea"}, other_series))
    mapping_df = build_item_mapping(store, feed[1])
    assert values(mapping_df, "kostat_name", "ecos_name", "confidence") == [
        ("tea", "Tea", "HIGH")
    ]
    assert build_item_mapping(store, feed[1]).isEmpty()


def test_run_log_merge_is_idempotent(generated, store):
    store.attach(RUN_LOG, generated["messy"].path_of(RUN_LOG))
    events_df = generated["messy"].read(RUN_EVENTS)
    assert not merge_run_events(store, events_df).isEmpty()
    version = store.version
    assert merge_run_events(store, events_df).isEmpty()
    assert store.version == version


def test_run_log_merge_handles_out_of_order_start_event(tables, store):
    finish_df = tables.add(RUN_EVENTS, {"event_type": "SUCCESS", "records_fetched": 42})
    merge_run_events(store, finish_df)
    start_df = tables.add(RUN_EVENTS, {"event_type": "START"}).filter(
        "event_type = 'START'"
    )
    merge_run_events(store, start_df)
    assert read_run_outcomes(store) == [("run", "SUCCESS", 42)]
    assert values(store.read(RUN_LOG), "started_at") == [COLLECTED_AT]

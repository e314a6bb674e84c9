"""Test that final stream state is independent of input order, batching, restarts and replays."""

from datetime import date
from functools import partial
from itertools import permutations

import pytest

from shelfgauge.operators.summary import daily_price_summary
from shelfgauge.plans.marts import refresh_index, refresh_summary
from shelfgauge.queries import feeds
from shelfgauge.queries.definitions import render_sql
from shelfgauge.sources import tables as declared
from shelfgauge.sources.tables import INDEX_RESPONSES, RAW_INDEX, RAW_LISTINGS
from shelfgauge.streaming.monitoring import track_response_health, track_runs
from shelfgauge.streaming.pages import ingest_index_pages, ingest_listing_pages
from shelfgauge.streaming.rows import follow_index, follow_listings
from tests.support.builders import LATER, NOW, make_index_row, make_json_page, listings
from tests.support.compare import (
    collect_as_dicts,
    assert_rows_equal,
    connect_duckdb,
    collect_rows_by_file,
    fetch_sql_rows,
    values,
)
from tests.support.plain_feeds import ReferenceFeeds
from tests.support.settings import configured
from tests.support.stops import reopen_store, stopping_at_publish


@pytest.fixture
def messy(generated):
    return generated["messy"]


def run_with_restarts(store, run_stream):
    """Run a stream with one file per batch, interrupting once before a commit and once after."""
    with stopping_at_publish(2):
        run_stream(reopen_store(store), files_per_batch=1)
    with stopping_at_publish(2, published=True):
        run_stream(reopen_store(store), files_per_batch=1)
    run_stream(store, files_per_batch=1)


def run_reference_query(folder, name):
    with connect_duckdb(folder.root) as connection:
        return fetch_sql_rows(connection, render_sql(name))


def test_listing_page_stream_matches_batch_results(spark, store, messy):
    store.attach(RAW_LISTINGS, messy.path_of(RAW_LISTINGS))
    refresh_summary(store, NOW)
    catalog_df = messy.read(declared.CATALOG_RESPONSES)

    run_with_restarts(
        store,
        partial(ingest_listing_pages, landing=messy, catalog_pages=catalog_df, now=NOW),
    )

    ingested_df = RAW_LISTINGS.conform(feeds.listings_normalized(spark, messy.root))
    all_listings_df = messy.read(RAW_LISTINGS).unionByName(ingested_df)
    assert_rows_equal(store.read(RAW_LISTINGS), collect_as_dicts(all_listings_df))
    summary_df = store.read(declared.DAILY_SUMMARY).drop("computed_at")
    assert_rows_equal(
        summary_df, collect_as_dicts(daily_price_summary(all_listings_df))
    )
    assert_rows_equal(
        store.read(declared.LISTING_REJECTS),
        ReferenceFeeds(messy.root).listing_rejects(),
    )


def test_index_page_stream_matches_reference(store, messy):
    store.attach(RAW_INDEX, messy.path_of(RAW_INDEX))
    refresh_index(store, NOW)
    run_with_restarts(store, partial(ingest_index_pages, landing=messy, now=NOW))
    mart_df = store.read(declared.MONTHLY_INDEX).drop("parent_code", "computed_at")
    assert_rows_equal(mart_df, ReferenceFeeds(messy.root).stream_index_ingest())


@pytest.mark.parametrize("order", list(permutations([follow_listings, follow_index])))
def test_price_flags_and_comparison_match_reference_in_any_stream_order(
    store, messy, order
):
    store.attach(declared.ITEM_MAPPING, messy.path_of(declared.ITEM_MAPPING))
    for run_stream in order:
        run_with_restarts(store, partial(run_stream, landing=messy, now=NOW))
    assert_rows_equal(
        store.read(declared.PRICE_COMPARISON),
        run_reference_query(messy, "stream_price_vs_cpi"),
    )
    flags_df = store.read(declared.PRICE_FLAGS).drop("item_name")
    assert_rows_equal(flags_df, run_reference_query(messy, "stream_price_anomalies"))


def test_run_state_matches_reference(store, messy):
    run_with_restarts(store, partial(track_runs, landing=messy))
    state_df = store.read(declared.RUN_STATE).select(*declared.RUN_LOG.columns)
    assert_rows_equal(state_df, run_reference_query(messy, "stream_run_state"))


def test_response_health_matches_reference(store, messy):
    run_with_restarts(store, partial(track_response_health, landing=messy))
    expected = ReferenceFeeds(messy.root).stream_response_health()
    assert_rows_equal(store.read(declared.RESPONSE_HEALTH), expected)


def test_late_arriving_listings_clear_and_raise_flags_in_other_months(tables, store):
    def ingest_and_read_flags(*rows):
        tables.add(RAW_LISTINGS, *rows)
        follow_listings(store, tables, NOW)
        return values(store.read(declared.PRICE_FLAGS), "previous_median")

    november = date(2025, 11, 2)
    january = date(2026, 1, 4)
    assert ingest_and_read_flags(
        *listings([100], price_date=november), *listings([200, 210])
    ) == [100]
    # Item B adds a date between item A's two dates, so those dates are no longer compared.
    assert (
        ingest_and_read_flags(*listings([1], item_code="B", price_date=january)) == []
    )
    assert ingest_and_read_flags(*listings([50], price_date=january)) == [50]
    assert ingest_and_read_flags(*listings([205, 205], price_date=january)) == []


def test_large_batch_for_single_item_and_date_is_split_across_files(
    tables, store, small_write_tasks
):
    previous_rows = listings([100], price_date=date(2026, 2, 22))
    source_df = tables.add(RAW_LISTINGS, *previous_rows, *listings([200, 210] * 8_000))
    follow_listings(store, tables, NOW)

    assert max(map(len, collect_rows_by_file(store.read(RAW_LISTINGS)))) < 8_000
    assert_rows_equal(store.read(RAW_LISTINGS), collect_as_dicts(source_df))
    flags_df = store.read(declared.PRICE_FLAGS)
    assert values(flags_df, "previous_median", "current_median", "iqr_range") == [
        (100, 205, 10)
    ]


@pytest.mark.parametrize("adaptive", [True, False], ids=["adaptive", "not-adaptive"])
def test_write_task_size_stays_bounded_as_batch_grows(spark, tables, store, adaptive):
    def ingest_and_get_max_rows_per_file(day, prices):
        rows = listings(prices, price_date=day)
        tables.add(
            RAW_LISTINGS, *({**row, "page_id": n // 50} for n, row in enumerate(rows))
        )
        follow_listings(store, tables, NOW)
        return max(
            map(len, collect_rows_by_file(store.read(RAW_LISTINGS, [f"{day:%Y%m}"])))
        )

    settings = {
        "spark.sql.adaptive.enabled": adaptive,
        "spark.shelfgauge.trivialBytes": 1024,
        "spark.shelfgauge.writeTaskBytes": 4096,
    }
    with configured(spark, settings):
        assert (
            ingest_and_get_max_rows_per_file(date(2026, 2, 22), [100] * 12_000) < 1_500
        )
        assert (
            ingest_and_get_max_rows_per_file(date(2026, 3, 1), [200, 210] * 24_000)
            < 1_500
        )

    stored_df = store.read(RAW_LISTINGS)
    source_df = tables.read(RAW_LISTINGS)
    assert sorted(stored_df.collect()) == sorted(source_df.collect())
    flags_df = store.read(declared.PRICE_FLAGS)
    assert values(flags_df, "previous_median", "current_median", "iqr_range") == [
        (100, 205, 10)
    ]


def test_earlier_page_with_missing_value_removes_key_from_mart(tables, store):
    second_page = make_json_page(make_index_row(100), make_index_row(7, "B"))
    tables.add(INDEX_RESPONSES, {"page_no": 2, "body": second_page})
    ingest_index_pages(store, tables, NOW)
    tables.add(
        INDEX_RESPONSES, {"page_no": 1, "body": make_json_page(make_index_row("-"))}
    )
    ingest_index_pages(store, tables, LATER)
    assert values(store.read(declared.MONTHLY_INDEX), "item_code", "computed_at") == [
        ("B", NOW)
    ]
    assert values(store.read(RAW_INDEX), "item_code1", "data_value") == [
        ("A", None),
        ("B", 7),
    ]


def test_stream_raises_when_checkpoint_is_missing(tables, store):
    store.set_mark("stream/listing_rows", 4)
    with pytest.raises(RuntimeError, match="is missing"):
        follow_listings(store, tables, NOW)

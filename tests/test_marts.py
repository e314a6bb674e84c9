from datetime import date, datetime
from unittest import mock

import pytest

from shelfgauge.operators import sizing
from shelfgauge.operators.index_values import monthly_cpi_index
from shelfgauge.plans import marts
from shelfgauge.plans.listing_load import load_listings
from shelfgauge.plans.retention import expire_listings
from shelfgauge.sources.literals import create_literal_df
from shelfgauge.sources.tables import (
    CATALOG_RESPONSES,
    DAILY_SUMMARY,
    INDEX_TREE,
    LISTING_RESPONSES,
    MONTHLY_INDEX,
    RAW_INDEX,
    RAW_LISTINGS,
)
from tests.support.builders import (
    DAY,
    LATER,
    NOW,
    make_catalog_page,
    listings,
    make_feed_listing,
    make_xml_page,
)
from tests.support.compare import (
    collect_as_dicts,
    assert_rows_equal,
    collect_rows_by_file,
    values,
)
from tests.support.plans import record_writes, find_shuffles, written_frames
from tests.support.settings import configured
from tests.support.stops import reopen_store, stopping_at_publish

JAN_4 = date(2026, 1, 4)


@pytest.fixture
def overtaken(tables, store):
    """A store with stale marts, built before a late listing and a revised index value arrived."""
    for table in (RAW_LISTINGS, RAW_INDEX):
        store.attach(table, tables.path_of(table))
    tables.add(RAW_LISTINGS, *listings([100]), *listings([100], price_date=JAN_4))
    tables.add(RAW_INDEX, {"data_value": 110, "weight": 5})
    marts.refresh_summary(store, NOW)
    marts.refresh_index(store, NOW, tree=tables.add(INDEX_TREE, {"parent_code": "X"}))
    tables.add(RAW_LISTINGS, *listings([200], collected_at=NOW))
    tables.add(
        RAW_INDEX, {"data_value": 111, "collected_at": NOW}, {"collected_at": LATER}
    )
    return store


def read_medians(store):
    return values(
        store.read(DAILY_SUMMARY), "price_date", "median_price", "computed_at"
    )


def read_index_rows(store):
    return values(
        store.read(MONTHLY_INDEX), "index_value", "weight", "parent_code", "computed_at"
    )


def test_default_refresh_skips_existing_keys(overtaken):
    assert set(marts.refresh_marts(overtaken, LATER).values()) == {0}
    assert read_medians(overtaken) == [(JAN_4, 100, NOW), (DAY, 100, NOW)]
    assert read_index_rows(overtaken) == [(110, 5, "X", NOW)]


def test_forced_refresh_includes_late_rows_and_preserves_parent_code(overtaken):
    for _ in range(2):
        assert set(marts.refresh_marts(overtaken, LATER, DAY, "202603").values()) == {1}
        assert read_medians(overtaken) == [(JAN_4, 100, NOW), (DAY, 150, LATER)]
        assert read_index_rows(overtaken) == [(111, None, "X", LATER)]


def test_repair_recomputes_keys_with_late_arriving_rows(overtaken):
    report_df = marts.repair_late_keys(overtaken, NOW, LATER)
    assert values(report_df, "period", "late_rows", "old_value", "new_value") == [
        ("2026-03-01", 1, 100, 150),
        ("202603", 1, 110, 111),
    ]
    assert read_medians(overtaken) == [(JAN_4, 100, NOW), (DAY, 150, LATER)]
    assert read_index_rows(overtaken) == [(111, None, "X", LATER)]


def test_refresh_updates_both_marts_atomically(overtaken):
    with stopping_at_publish():
        marts.refresh_marts(overtaken, LATER, DAY, "202603")
    store = reopen_store(overtaken)
    assert (read_medians(store)[1][1], read_index_rows(store)[0][0]) == (100, 110)
    marts.refresh_marts(store, LATER, DAY, "202603")
    assert (read_medians(store)[1][1], read_index_rows(store)[0][0]) == (150, 111)


def test_default_refresh_inserts_new_keys_after_each_load(tables, store):
    def load_and_refresh(code, value):
        df = tables.add(
            RAW_LISTINGS, *listings([value], item_code=code, product_id=str(value))
        )
        store.append(RAW_LISTINGS, df.filter(df.product_id == str(value)))
        df = tables.add(RAW_INDEX, {"item_code1": code, "data_value": value})
        store.append(RAW_INDEX, df.filter(df.data_value.eqNullSafe(value)))
        return list(marts.refresh_marts(store, NOW).values())

    assert load_and_refresh("A", None) == [0, 0]
    assert load_and_refresh("A", 1) == [1, 1]
    assert load_and_refresh("A", 2) == [0, 0]
    assert load_and_refresh("B", 3) == [1, 1]


def make_index_version(period, item_code, value, collected_at=NOW, **columns):
    key = {"time_period": period, "item_code1": item_code}
    return {**key, "data_value": value, "collected_at": collected_at, **columns}


def test_index_refresh_uses_single_shuffle(tables, store, either_plan):
    store.append(RAW_INDEX, tables.add(RAW_INDEX, make_index_version("202601", "A", 1)))
    with record_writes(), written_frames() as writes:
        marts.refresh_index(store, NOW)
    assert [len(find_shuffles(write.plan)) for write in writes] == [1]


def test_skewed_month_is_written_to_few_sorted_files_of_bounded_size(
    spark, tables, store
):
    large_month = (make_index_version("202601", f"K{n}", n) for n in range(2000))
    hot_key = (make_index_version("202602", "K7", n) for n in range(600))
    sparse_periods = (
        make_index_version(period, "K7", 1)
        for period in ("2025", "202512", "2025Q4", None)
    )
    versions_df = tables.add(RAW_INDEX, *large_month, *hot_key, *sparse_periods)
    store.attach(RAW_INDEX, tables.path_of(RAW_INDEX))
    with configured(spark, {sizing.ROWS_PER_RANGE.setting: 100}):
        mart_df = marts.refresh_index(store, NOW)

    assert_rows_equal(
        mart_df.drop("computed_at"), collect_as_dicts(monthly_cpi_index(versions_df))
    )
    codes_by_file = [
        [row["item_code"] for row in rows] for rows in collect_rows_by_file(mart_df)
    ]
    assert len(codes_by_file) < 30
    assert all(len(codes) <= 200 and codes == sorted(codes) for codes in codes_by_file)


def test_default_refresh_compares_only_candidate_versions_for_missing_keys(
    tables, store
):
    store.attach(RAW_INDEX, tables.path_of(RAW_INDEX))
    tables.add(
        RAW_INDEX,
        make_index_version("202601", "A", 1),
        make_index_version("202602", "A", 2),
    )
    marts.refresh_index(store, NOW)
    tables.add(RAW_INDEX, make_index_version("202601", "A", 3, LATER))
    tables.add(RAW_INDEX, make_index_version("202602", "B", 4, LATER))

    with mock.patch.object(
        marts, "monthly_cpi_index", wraps=monthly_cpi_index
    ) as index_spy:
        assert values(
            marts.refresh_index(store, LATER), "item_code", "index_value"
        ) == [("B", 4)]
    assert values(index_spy.call_args.args[0], "data_value") == [4]


def test_default_refresh_handles_index_version_edge_cases(tables, store, either_plan):
    def add_and_refresh(*versions):
        tables.add(RAW_INDEX, *versions)
        return values(
            marts.refresh_index(store, NOW), "index_value", "year_month", "item_code"
        )

    store.attach(RAW_INDEX, tables.path_of(RAW_INDEX))
    assert add_and_refresh() == []
    duplicates = [make_index_version("202601", "A", 1, index_id=900)] * 2
    invalid = make_index_version("202601", None, 9), make_index_version(
        "202601", "B", None, LATER
    )
    non_monthly = make_index_version(None, "A", 2), make_index_version(
        "2025Q3", "", 3, None
    )
    assert add_and_refresh(*duplicates, *invalid, *non_monthly) == [
        (1, "202601", "A"),
        (2, None, "A"),
        (3, "2025Q3", ""),
    ]
    revised = make_index_version("202601", "A", 9, LATER)
    backdated = make_index_version(
        "202601", "B", 4, datetime(2020, 1, 1, microsecond=1)
    )
    null_timestamps = make_index_version("202601", "B", 9, None), make_index_version(
        "2025Q4", "A", 5, None
    )
    # A null period never matches an existing key, so every refresh inserts that row again.
    assert add_and_refresh(revised, backdated, *null_timestamps) == [
        (2, None, "A"),
        (4, "202601", "B"),
        (5, "2025Q4", "A"),
    ]


@pytest.mark.parametrize(
    "collected_at", [None, "0001-01-01", "1582-10-10", "+12026-03-01"]
)
def test_missing_key_is_inserted_regardless_of_collected_at(
    spark, overtaken, collected_at
):
    new_version = make_index_version("202603", "B", 7, collected_at)
    overtaken.append(
        RAW_INDEX, create_literal_df(spark, RAW_INDEX.columns, [new_version])
    )
    assert values(
        marts.refresh_index(overtaken, LATER), "item_code", "index_value"
    ) == [("B", 7)]


def test_forced_refresh_accepts_non_monthly_period(tables, store):
    versions = (
        {"time_period": period, "data_value": 1} for period in ("2025Q3", "2025Q4")
    )
    store.append(RAW_INDEX, tables.add(RAW_INDEX, *versions))
    assert values(marts.refresh_index(store, NOW, "2025Q3"), "year_month") == ["2025Q3"]


def test_retention_summarises_then_drops_partitions_without_rewriting(tables, store):
    catalog_df = tables.add(CATALOG_RESPONSES, {"body": make_catalog_page(A="tea")})

    def ingest_listings(*feed_listings):
        pages_df = tables.add(
            LISTING_RESPONSES, {"body": make_xml_page(*feed_listings)}
        )
        return load_listings(store, pages_df, catalog_df)

    ingest_listings(make_feed_listing(100, JAN_4), make_feed_listing(7))
    marts.refresh_summary(store, NOW)
    ingest_listings(make_feed_listing(200, JAN_4))
    march_files = store.read(RAW_LISTINGS, ["202603"]).inputFiles()

    report_df = expire_listings(store, date(2026, 3, 1), LATER)

    assert sorted(map(tuple, report_df.collect())) == [
        ("202601", True, 2, 0, 1),
        ("202603", False, 1, 1, 1),
    ]
    assert read_medians(store) == [(JAN_4, 150, LATER), (DAY, 7, NOW)]
    assert store.read(RAW_LISTINGS).inputFiles() == march_files
    assert [path[-6:] for path in store.unused_folders(RAW_LISTINGS)] == [
        "202601",
        "202601",
    ]

    version = store.version
    expire_listings(store, date(2026, 3, 1), LATER)
    assert store.version == version

    # Expired pages are not reloaded, and a late-arriving row cannot overwrite the final summary.
    assert values(ingest_listings(make_feed_listing(1, JAN_4)), "sale_price") == [1]
    marts.refresh_summary(store, NOW, JAN_4)
    assert read_medians(store)[0] == (JAN_4, 150, LATER)

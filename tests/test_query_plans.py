"""Check query plans for scan pruning, repeated page parsing, Python UDFs and cross joins."""

import re
from datetime import date

import pytest

from shelfgauge.operators.summary import daily_price_summary, price_trend
from shelfgauge.plans import marts
from shelfgauge.queries import feeds, operations, quality
from shelfgauge.queries.lookup import all_queries
from shelfgauge.sources.tables import DAILY_SUMMARY, RAW_INDEX, RAW_LISTINGS
from tests.support.builders import NOW, listings
from tests.support.plans import get_physical_plan


def count_plan_operators(df, operator):
    """Count occurrences of the named operator in the physical plan."""
    return len(
        re.findall(rf"^\(\d+\) {operator}\b", get_physical_plan(df), re.MULTILINE)
    )


@pytest.mark.parametrize("name", sorted(all_queries()))
def test_queries_avoid_cross_joins_and_python_udfs_except_fallback_parser(
    answers, name
):
    for plan in answers[name].plans:
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
            "InPandas",
        ):
            assert operator not in plan
        udf_names = re.findall(
            r"^\(\d+\) ArrowEvalPython\n.*\nArguments: \[(\w+)", plan, re.MULTILINE
        )
        assert set(udf_names) == (
            {"read_unusual_pages"} if "EvalPython" in plan else set()
        )


def test_small_input_summary_uses_one_pruned_scan_and_one_shuffle(tables):
    summary_df = daily_price_summary(tables.add(RAW_LISTINGS, *listings([1])))
    assert (
        count_plan_operators(summary_df, "Scan"),
        count_plan_operators(summary_df, "Exchange"),
    ) == (1, 1)
    assert "GreaterThan(sale_price,0)" in get_physical_plan(summary_df)
    assert "product_name" not in get_physical_plan(summary_df)


def test_large_input_summary_does_not_buffer_groups(tables, large_input_plans):
    summary_df = daily_price_summary(tables.add(RAW_LISTINGS, *listings([1])))
    assert "percentile" not in get_physical_plan(summary_df)
    assert "discount_price" not in get_physical_plan(
        summary_df.select("item_code", "median_price")
    )


def test_read_by_date_prunes_other_month_partitions(tables, store):
    days = [date(2026, 1, 4), date(2026, 1, 11), date(2026, 2, 1)]
    store.append(
        RAW_LISTINGS, tables.add(RAW_LISTINGS, *({"price_date": day} for day in days))
    )
    listings_df = marts.read_listings_for_dates(store, days[:1])
    assert all("/month=202601/" in path for path in listings_df.inputFiles())
    assert "EqualTo(price_date,2026-01-04)" in get_physical_plan(listings_df)


@pytest.mark.parametrize(
    ("check", "pushed"),
    [
        (quality.check_listing_freshness, "ReadSchema: struct<price_date:date>"),
        (quality.check_index_freshness, "ReadSchema: struct<time_period:string>"),
        (quality.check_completeness, "EqualTo(price_date,2026-03-01)"),
        (quality.check_null_ratio, "EqualTo(price_date,2026-03-01)"),
        (quality.check_index_range, "EqualTo(time_period,202603)"),
    ],
)
def test_single_check_reads_only_latest_partition(spark, tables, store, check, pushed):
    store.append(
        RAW_LISTINGS, tables.add(RAW_LISTINGS, {}, {"price_date": date(2026, 1, 4)})
    )
    store.append(RAW_INDEX, tables.add(RAW_INDEX, {}, {"time_period": "202601"}))
    result_df = check(spark, store.root)
    assert pushed in get_physical_plan(result_df)
    assert [
        path for path in result_df.inputFiles() if "/month=202603/" not in path
    ] == []


def test_price_trend_pushes_down_item_filter(tables, store):
    store.append(RAW_LISTINGS, tables.add(RAW_LISTINGS, *listings([1])))
    marts.refresh_summary(store, NOW)
    assert "EqualTo(item_code,A)" in get_physical_plan(
        price_trend(store.read(DAILY_SUMMARY), "A")
    )


def test_recent_runs_avoids_global_sort(spark, tables):
    runs_df = operations.recent_runs(spark, tables.root)
    assert (
        count_plan_operators(runs_df, "TakeOrderedAndProject"),
        count_plan_operators(runs_df, "Exchange"),
    ) == (1, 0)


@pytest.mark.parametrize("query", [feeds.listings_normalized, feeds.catalog_snapshot])
def test_filters_do_not_reparse_xml(spark, tables, query):
    conditions = re.findall(
        r"^Condition : .*", get_physical_plan(query(spark, tables.root)), re.M
    )
    assert conditions
    assert not [condition for condition in conditions if "from_xml" in condition]

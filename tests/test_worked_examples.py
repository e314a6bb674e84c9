"""Edge-case tests for individual queries, using small inputs and hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from shelfgauge.queries.lookup import all_queries
from shelfgauge.sources.tables import (
    ANOMALY_LOG,
    INDEX_TREE,
    ITEM_MAPPING,
    QUALITY_LOG,
    RAW_INDEX,
    RAW_LISTINGS,
    RUN_LOG,
    SCHEMA_BASELINE,
)
from tests.support.builders import DAY, COLLECTED_AT, LATER, NOW, listings
from tests.support.compare import values

JAN, FEB, MAR, APR, MAY = (date(2025, month, 1) for month in range(1, 6))


@pytest.fixture
def answer(spark, tables):
    """Provide a function that runs a query on the test tables and returns sorted column values."""
    return lambda query_name, *columns, **options: values(
        all_queries()[query_name](spark, tables.root, **options), *columns
    )


def make_monthly_listings(prices, **overrides):
    """Build one listing per month from 2025-01-01, skipping months whose price is None or zero."""
    dates = (date(2025, month, 1) for month in range(1, 13))
    return [
        {"price_date": d, "sale_price": p, **overrides}
        for d, p in zip(dates, prices)
        if p
    ]


def make_monthly_index_rows(levels, item_code="A", year=2025, **overrides):
    return [
        {
            "item_code1": item_code,
            "time_period": f"{year}{month:02d}",
            "data_value": level,
            **overrides,
        }
        for month, level in enumerate(levels, start=1)
    ]


def make_rows(columns, rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def add_item_mappings(tables, *code_pairs):
    tables.add(
        ITEM_MAPPING,
        *({"kostat_code": kostat, "ecos_code": ecos} for kostat, ecos in code_pairs),
    )


def test_summary_items_selects_max_item_name_per_day(tables, answer):
    rows = [
        (JAN, "a", 1),
        (JAN, "b", 1),
        (FEB, None, 1),
        (FEB, "unpriced", 0),
        (MAR, "b", 1),
    ]
    tables.add(RAW_LISTINGS, *make_rows("price_date item_name sale_price", rows))
    assert answer("summary_items", "item_name") == ["b", None]


def test_backtest_uses_exclusive_thresholds_and_skips_items_missing_a_date(
    tables, answer
):
    # On the second date, Q1 is 115 and Q3 is 125, so item A's price change is exactly 2 * IQR.
    tables.add(
        RAW_LISTINGS,
        *make_monthly_listings([100]),
        *listings([110, 120, 130], price_date=FEB),
    )
    tables.add(RAW_LISTINGS, *make_monthly_listings([1], item_code="B"))
    tables.add(RAW_LISTINGS, *listings([900, 910], item_code="B", price_date=MAR))
    columns = ("compared", "flagged_mild", "flagged_default", "flagged_extreme")
    assert answer("anomaly_threshold_backtest", "previous_date", *columns) == [
        (JAN, 1, 1, 0, 0),
        (FEB, 0, 0, 0, 0),
    ]


def test_listing_outliers_excludes_prices_equal_to_iqr_bounds(tables, answer):
    tables.add(RAW_LISTINGS, *listings([79, 80, 100, 102, 105, 108, 110, 130, 131]))
    tables.add(RAW_LISTINGS, *listings([5, 5, 5, 5, 999], item_code="no spread"))
    assert answer(
        "listing_outliers", "sale_price", "low_fence", "high_fence", "side"
    ) == [
        (79, 80, 130, "LOW"),
        (131, 80, 130, "HIGH"),
    ]


def test_repeated_listings_deduplicates_products_keeping_latest_price(tables, answer):
    tables.add(
        RAW_LISTINGS,
        *listings([20], product_id="p", api_call_id="again", collected_at=NOW),
    )
    tables.add(
        RAW_LISTINGS,
        *listings([10, 10], product_id="p"),
        *listings([5], product_id="q"),
    )
    tables.add(
        RAW_LISTINGS,
        *listings([99, 99]),
        *listings([1], product_id="p", price_date=JAN),
    )
    columns = (
        "listings",
        "products",
        "across_runs",
        "conflicting",
        "median_all",
        "median_once",
    )
    assert answer("repeated_listings", *columns) == [(4, 2, 1, 1, 10, 12)]


def test_days_held_counts_from_previous_price_change(tables, answer):
    tables.add(
        RAW_LISTINGS, *make_monthly_listings([10, 10, 12, None, 10], product_id="p")
    )
    columns = ("price_date", "previous_date", "old_price", "new_price", "days_held")
    assert answer("product_price_changes", *columns) == [
        (MAR, FEB, 10, 12, 59),
        (MAY, MAR, 12, 10, 61),
    ]


def test_matched_index_ignores_new_products_and_links_only_consecutive_months(
    tables, answer
):
    prices_by_product = {"p": [10, 20, None, 80], "q": [10, 80], "new": [None, 999]}
    for product_id, prices in prices_by_product.items():
        tables.add(RAW_LISTINGS, *make_monthly_listings(prices, product_id=product_id))
    assert answer(
        "matched_product_index", "year_month", "matched", "link", "chained_index"
    ) == [
        ("202501", 0, None, 100),
        ("202502", 2, approx(4), approx(400)),
        ("202504", 0, None, approx(400)),
    ]


def test_anomaly_cause_requires_product_ids_on_both_dates(tables, answer):
    product_ids_by_item = {
        "same": "pp",
        "other": "pq",
        "none": (None, None),
        "half": ("p", None),
    }
    for item, (old_id, new_id) in product_ids_by_item.items():
        tables.add(
            RAW_LISTINGS,
            *listings([100], item_code=item, product_id=old_id, price_date=JAN),
        )
        tables.add(
            RAW_LISTINGS, *listings([200, 210], item_code=item, product_id=new_id)
        )
    assert dict(answer("anomaly_causes", "item_code", "cause")) == {
        "same": "REPRICING",
        "other": "ASSORTMENT",
        "none": "UNKNOWN",
        "half": "UNKNOWN",
    }


def test_unit_prices_parses_size_and_pack_count_from_product_name(
    tables, answer, either_plan
):
    expected = {
        "Tea 500G": ("g", 1200),
        "물 1.5　L x 4": ("ml", 100),
        "2x 100gx3 1kg": ("g", 2000),
        "200ml (2+1) x9": ("ml", 1000),
        "1kg 12팩": ("g", 50),
        "5 large 2 l": ("ml", 300),
        **dict.fromkeys(["1,000g", "300gr", "0g", "5g x0", None], ("none", None)),
    }
    rows = (
        {"item_code": str(name), "product_name": name, "sale_price": 6000}
        for name in expected
    )
    tables.add(RAW_LISTINGS, *rows)
    actual = answer("unit_prices", "item_code", "unit", "median_unit_price")
    assert {name: tuple(rest) for name, *rest in actual} == {
        str(k): v for k, v in expected.items()
    }


def test_reverted_index_value_counts_as_two_revisions(tables, answer, either_plan):
    history = enumerate([100, 100, 101, None, 100, 100])
    versions = (
        {"data_value": v, "collected_at": COLLECTED_AT + timedelta(days=i)}
        for i, v in history
    )
    tables.add(RAW_INDEX, *versions, *[{"item_code1": "steady", "data_value": 7}] * 2)
    assert answer(
        "index_revisions", "versions", "revisions", "net_change", "last_revised_at"
    ) == [(5, 2, 0, COLLECTED_AT + timedelta(days=4))]


def test_inflation_contributions_sum_to_headline_rate(tables, answer):
    weights = {"A": 30, "B": 70, "unweighted": 0}
    nodes = (
        {"item_code": code, "parent_code": "all", "weight": w}
        for code, w in weights.items()
    )
    tables.add(INDEX_TREE, *nodes, {"item_code": "all", "weight": 100})
    for code, level in {"all": 102.5, "A": 120, "B": 95, "unweighted": 150}.items():
        tables.add(
            RAW_INDEX,
            *make_monthly_index_rows([100], code, 2024),
            *make_monthly_index_rows([level, 1], code),
        )
    actual = answer(
        "inflation_contributions", "item_code", "inflation_pct", "contribution_points"
    )
    assert actual == [
        ("A", 20, 6),
        ("B", -5, -3.5),
        ("all", 2.5, 2.5),
        ("unweighted", 50, None),
    ]


def test_comparable_series_do_not_require_overlapping_dates(tables, answer):
    add_item_mappings(tables, "AA", "AB", "CA")
    tables.add(RAW_LISTINGS, *listings([2, 3]), *listings([0], item_code="C"))
    quarterly_row = {"time_period": "2025Q1", "data_value": 1}
    tables.add(
        RAW_INDEX,
        *make_monthly_index_rows([100]),
        *make_monthly_index_rows([None], "B"),
        quarterly_row,
    )
    assert answer("comparable_items", "kostat_code", "ecos_code") == [("A", "A")]
    assert answer("price_cpi_series", "series", "point_date", "point_value") == [
        ("CPI", date(2025, 1, 15), 100),
        ("PRICE", DAY, 2),
    ]


def test_pct_change_uses_per_series_endpoints_and_rounds_half_to_even(tables, answer):
    add_item_mappings(tables, "AA", "AB")
    tables.add(RAW_LISTINGS, *make_monthly_listings([None, 400, 1, 401]))
    tables.add(
        RAW_INDEX,
        *make_monthly_index_rows([100, 100.35]),
        *make_monthly_index_rows([0, 5], "B"),
    )
    columns = ("first_date", "last_month", "price_change_pct", "cpi_change_pct")
    assert answer("price_vs_cpi_change", *columns) == [
        (FEB, "202502", Decimal("0.2"), Decimal("0.4"))
    ]


def test_as_of_join_uses_index_value_on_or_after_collection_date(tables, answer):
    add_item_mappings(tables, "AA")
    tables.add(RAW_LISTINGS, *make_monthly_listings([1, 1, 1]))
    first_collected_at = datetime(2025, 2, 1, 23)
    tables.add(
        RAW_INDEX,
        *make_monthly_index_rows([100, None, None, 7], collected_at=first_collected_at),
    )
    tables.add(
        RAW_INDEX, *make_monthly_index_rows([101], collected_at=datetime(2025, 2, 2))
    )
    assert answer("price_vs_known_cpi", "price_date", "known_index") == [
        *[(JAN, None), (FEB, 100), (MAR, 101)]
    ]


def test_monthly_inflation_gap_and_weighted_basket_inflation(tables, answer):
    add_item_mappings(tables, "AA", "BB", "AB")
    tables.add(RAW_LISTINGS, *make_monthly_listings([100, 110, None, 130]))
    tables.add(RAW_LISTINGS, *make_monthly_listings([100, 90], item_code="B"))
    tables.add(RAW_INDEX, *make_monthly_index_rows([100, 104, 104, 104], weight=3))
    tables.add(RAW_INDEX, *make_monthly_index_rows([100, 100], "B", weight=1))
    assert answer(
        "monthly_inflation_gap", "kostat_code", "ecos_code", "gap_points"
    ) == [*[("A", "A", approx(6)), ("A", "B", approx(10)), ("B", "B", approx(-10))]]
    columns = ("year_month", "item_count", "online_change_pct", "official_change_pct")
    assert answer("basket_inflation", *columns) == [("202502", 2, approx(5), approx(3))]


def test_lead_lag_correlation_detects_one_month_cpi_lag(tables, answer):
    add_item_mappings(tables, "AA")
    prices = [100, 120, 90, 150, 140, 100, 130, 135]
    tables.add(RAW_LISTINGS, *make_monthly_listings(prices))
    tables.add(RAW_INDEX, *make_monthly_index_rows([100, *prices[:-1]]))
    lag_0_row, lag_1_row = answer(
        "price_cpi_lead_lag", "lag_months", "months", "correlation"
    )
    assert lag_0_row[:2] == (0, 7) and lag_0_row[2] < 0
    assert lag_1_row == (1, 6, approx(1))


def test_mapping_coverage_reports_each_status(tables, answer):
    add_item_mappings(tables, "AX", "AY", "BY", "CZ")
    for item in "ABCD":
        tables.add(RAW_LISTINGS, *make_monthly_listings([1, 1], item_code=item))
    tables.add(
        RAW_INDEX,
        *make_monthly_index_rows([1, 1], "X"),
        *make_monthly_index_rows([1, None], "Y"),
    )
    assert answer(
        "mapping_coverage", "item_code", "mappings", "matched_days", "coverage"
    ) == [
        *[("A", 2, 2, "FULL"), ("B", 1, 1, "PARTIAL")],
        *[("C", 1, 0, "NO_INDEX"), ("D", 0, 0, "UNMAPPED")],
    ]


def test_latest_record_queries_break_ties_by_id_and_preserve_nulls(tables, answer):
    rows = [(2, NOW, None), (1, NOW, "tied"), (3, COLLECTED_AT, "older")]
    tables.add(
        SCHEMA_BASELINE, *make_rows("baseline_id checked_at drift_details", rows)
    )
    tables.add(QUALITY_LOG, *make_rows("check_id checked_at details", rows))
    assert answer("latest_baseline", "baseline_id", "drift_details") == [(2, None)]
    assert answer("latest_check_results", "checked_at", "details") == [(NOW, None)]


def test_open_anomalies_applies_filter_before_limit(tables, answer):
    anomalies = [(1, "A", LATER, True), (2, "a", NOW, False), (4, "A", NOW, False)]
    anomalies += [(3, "A", NOW, False), (5, "A", COLLECTED_AT, False)]
    tables.add(
        ANOMALY_LOG, *make_rows("anomaly_id item_code flagged_at resolved", anomalies)
    )
    assert answer("open_anomalies", "rank_no", "anomaly_id", count=3) == [
        (1, 3),
        (2, 4),
        (3, 2),
    ]


def test_constraint_violations_flags_only_values_exceeding_limits(tables, answer):
    tables.add(RUN_LOG, {"id": "run"})
    tables.add(
        RAW_LISTINGS,
        {"item_code": "🍚" * 10},
        {"item_code": "x" * 11, "api_call_id": "?"},
    )
    base_row = {"item_name1": "tea", "data_value": 1}
    tables.add(
        RAW_INDEX,
        {**base_row, "weight": 999_999.99},
        {**base_row, "weight": -1_000_000},
        {},
    )
    tables.add(RAW_INDEX, *[{"item_code1": None, "data_value": 1}] * 2)
    violation_counts = answer("constraint_violations", "rule", "violations")
    assert len(violation_counts) == 13
    assert {rule: count for rule, count in violation_counts if count} == {
        "item_code_length": 1,
        "unknown_run": 1,
        "duplicate_key": 2,
        "mart_weight_overflow": 1,
    }


def test_quality_history_skips_null_metrics_and_incidents_end_unless_warn_or_fail(
    tables, answer
):
    results = [
        ("WARN", 0, COLLECTED_AT),
        ("FAIL", None, COLLECTED_AT),
        ("warn", -1, NOW),
        ("FAIL", -1, NOW),
    ]
    columns = ("status", "metric_value", "checked_at")
    rows = (
        {"check_id": i, **dict(zip(columns, row, strict=True))}
        for i, row in enumerate(results)
    )
    tables.add(QUALITY_LOG, *rows)
    assert answer("quality_history", "check_id", "point_no") == [(0, 1), (2, 2), (3, 3)]
    assert answer(
        "quality_incidents", "first_check_id", "recovered_at", "results", "failures"
    ) == [*[(0, NOW, 2, 1), (3, None, 1, 1)]]


def test_run_limit_is_applied_before_success_filter(tables, answer):
    finished_at = NOW + timedelta(seconds=2.5)
    tables.add(
        RUN_LOG,
        {"id": "a", "started_at": NOW, "status": "SUCCESS", "finished_at": finished_at},
        {"id": "b", "started_at": NOW, "status": "SUCCESS"},
        {"id": "c", "started_at": LATER},
    )
    history = answer("run_history", "rank_no", "id", "duration_s", count=2)
    assert history == [(1, "c", None), (2, "a", 3)]
    assert answer("run_throughput", "id", "records_fetched", count=2) == [("a", None)]


def test_run_reliability_percentiles_use_only_successful_nonnegative_durations(
    tables, answer, either_plan
):
    runs = [
        ("SUCCESS", 10, 5),
        ("SUCCESS", 30, None),
        ("SUCCESS", -1, 2),
        ("FAILED", 99, 9),
    ]
    for i, (status, seconds, records) in enumerate([*runs, ("PARTIAL", 1, 1)]):
        completion_fields = {
            "finished_at": COLLECTED_AT + timedelta(seconds=seconds),
            "records_fetched": records,
        }
        tables.add(RUN_LOG, {"id": str(i), "status": status, **completion_fields})
    columns = (
        "runs",
        "succeeded",
        "failed",
        "records",
        "median_seconds",
        "p95_seconds",
    )
    assert answer("run_reliability", *columns) == [(5, 3, 1, 7, 20, approx(29))]


def test_lineage_reconciliation_reports_each_status(tables, answer):
    logged_runs = [("MATCH", "SUCCESS", 2), ("MISMATCH", "SUCCESS", None)]
    tables.add(RUN_LOG, *make_rows("id status records_fetched", logged_runs))
    tables.add(RUN_LOG, {"id": "LEFTOVER", "status": "FAILED"}, {"id": "EMPTY"})
    tables.add(
        RAW_LISTINGS,
        *({"api_call_id": run_id} for run_id in ("MATCH", "MISMATCH", "UNLOGGED")),
    )
    tables.add(RAW_INDEX, {"api_call_id": "MATCH"}, {"api_call_id": "LEFTOVER"})
    actual = answer("lineage_reconciliation", "api_call_id", "verdict")
    assert len(actual) == 5 and all(run_id == status for run_id, status in actual)


def test_publication_lag_is_measured_from_price_date_or_mid_month(tables, answer):
    tables.add(RAW_LISTINGS, {}, {}, {"collected_at": NOW})
    tables.add(RAW_INDEX, {}, {"time_period": "2026Q1"})
    assert answer(
        "publication_lag", "source", "first_lag_days", "last_lag_days", "late_rows"
    ) == [*[("ECOS", 1, 1, 0), ("KOSTAT", 15, 22, 1)]]

"""Check queries that combine several jobs against equivalent steps in Python and DuckDB."""

from datetime import datetime
from decimal import Decimal
from operator import itemgetter

import pytest

from shelfgauge.queries.definitions import render_sql
from shelfgauge.queries.inputs import DEFAULT_AS_OF
from tests.support.compare import (
    append_rows_to_view,
    collect_as_dicts,
    assert_rows_equal,
    connect_duckdb,
    fetch_sql_rows,
)
from tests.support.plain_feeds import ReferenceFeeds, group_rows, parse_json_object


@pytest.fixture
def database(answers):
    with connect_duckdb(answers.path) as connection:
        yield connection


def run_reference_query(database, name):
    return fetch_sql_rows(database, render_sql(name))


def compute_expected_checks(database, anomaly_count, date_count):
    def make_result(name, metric, threshold, predicate):
        status = "FAIL" if metric is None else "PASS" if predicate(metric) else "WARN"
        metric_fields = {"metric_value": metric, "threshold": threshold}
        return {"check_name": name, "status": status, **metric_fields}

    latest_quality = next(
        (
            row
            for row in run_reference_query(database, "listing_quality_by_date")
            if row["is_latest"]
        ),
        {},
    )
    period_stats = run_reference_query(database, "index_range_by_period")
    latest_period = max((row["time_period"] for row in period_stats), default="")
    latest_stats = [
        row
        for row in period_stats
        if row["time_period"] == latest_period and row["value_count"]
    ]
    outlier_count = (
        sum(row["outliers"] for row in latest_stats) if latest_stats else None
    )
    listing_age = (
        (DEFAULT_AS_OF - latest_quality["price_date"]).days if latest_quality else None
    )
    try:
        index_age = (
            DEFAULT_AS_OF - datetime.strptime(f"{latest_period}-15", "%Y%m-%d").date()
        ).days
    except ValueError:
        index_age = None
    coverage_ok, null_ratio_ok = (
        latest_quality.get(f"{name}_status") == "PASS" for name in ("coverage", "null")
    )
    return [
        make_result("kostat_freshness", listing_age, 21, lambda age: age <= 21),
        make_result("ecos_freshness", index_age, 45, lambda age: age <= 45),
        make_result(
            "kostat_completeness",
            latest_quality.get("coverage_pct", Decimal(0)),
            90,
            lambda _: coverage_ok,
        ),
        make_result(
            "kostat_null_ratio",
            latest_quality.get("null_pct"),
            10,
            lambda _: null_ratio_ok,
        ),
        make_result(
            "ecos_value_range",
            outlier_count,
            0 if latest_stats else None,
            lambda count: count == 0,
        ),
        make_result(
            "price_anomalies",
            anomaly_count,
            0 if date_count == 2 else None,
            lambda count: count == 0,
        ),
    ]


def counts(database, *query_names):
    return [len(run_reference_query(database, name)) for name in query_names]


@pytest.mark.parametrize("name", ["validate_quality"])
def test_validate_quality(answers, database, name):
    expected = compute_expected_checks(
        database, *counts(database, "price_anomalies", "latest_two_dates")
    )
    results = collect_as_dicts(answers[name])
    assert all(result.pop("message") for result in results)
    assert results == expected


@pytest.mark.parametrize("name", ["run_all"])
def test_run_all(answers, database, name):
    feeds = ReferenceFeeds(answers.path)
    anomaly_count, date_count = counts(database, "price_anomalies", "latest_two_dates")
    counts_before = counts(database, "daily_price_summary", "monthly_cpi_index")
    listings = feeds.load_listings()
    index_rows = feeds.load_index()
    append_rows_to_view(database, "raw_listings", listings)
    append_rows_to_view(database, "raw_index", index_rows)
    counts_after = counts(database, "daily_price_summary", "monthly_cpi_index")
    results = compute_expected_checks(database, anomaly_count, date_count)
    expected = {
        "sources_with_drift": sum(
            source["drift"] for source in feeds.check_schema_drift()
        ),
        "listings_added": len(listings),
        "items_with_data": len({row["item_code"] for row in listings}),
        "index_rows_added": len(index_rows),
        "failures": sum(result["status"] == "FAIL" for result in results),
        "warnings": sum(result["status"] == "WARN" for result in results),
        "listing_age_days": results[0]["metric_value"],
        "anomalies": anomaly_count,
        "summary_rows_added": counts_after[0] - counts_before[0],
        "index_keys_added": counts_after[1] - counts_before[1],
    }
    assert_rows_equal(answers[name], [expected])


@pytest.mark.parametrize("name", ["backfill_listings"])
def test_backfill_listings(answers, database, name):
    append_rows_to_view(
        database, "raw_listings", ReferenceFeeds(answers.path).load_listings()
    )
    statement = """
        SELECT item_code, price_date,
               count(listing_id) AS stored_rows,
               count(*) - count(listing_id) AS added_rows,
               count(*) FILTER (sale_price > 0) AS product_count,
               round_even(median(sale_price::DOUBLE) FILTER (sale_price > 0), 0) AS median_price
        FROM raw_listings
        WHERE price_date BETWEEN '2025-12-01' AND '2026-01-31'
        GROUP BY item_code, price_date
    """
    assert_rows_equal(answers[name], fetch_sql_rows(database, statement))


@pytest.mark.parametrize("name", ["quality_alerts"])
def test_quality_alerts(answers, database, name):
    results = fetch_sql_rows(database, "SELECT * FROM quality_log ORDER BY check_id")
    alerts = {row.checked_at: row for row in answers[name].rows}
    validations = group_rows(results, itemgetter("checked_at"))
    assert alerts.keys() == validations.keys()
    marker_by_status = {"PASS": "+", "WARN": "!", "FAIL": "X"}
    for checked_at, rows in validations.items():
        markers = "".join(marker_by_status.get(row["status"], "?") for row in rows)
        failures = markers.count("X")
        warnings = markers.count("!")
        severity = "CRITICAL" if failures else "WARNING" if warnings else "INFO"
        passed = len(rows) - failures - warnings
        assert alerts[checked_at][1:-1] == (
            failures,
            warnings,
            passed,
            severity,
            markers,
        )

        *lines, summary_line = alerts[checked_at].report.splitlines()
        assert summary_line == f"{failures} failures, {warnings} warnings"
        for marker, row, line in zip(markers, rows, lines, strict=True):
            assert line.startswith(f"{marker} {row['check_name']}")
            assert (parse_json_object(row["details"]) or {}).get("message", "") in line
            metric_suffix = (
                f"(value {row['metric_value']}, threshold {row['threshold']})"
            )
            assert line.endswith(metric_suffix) == ("None" not in metric_suffix)

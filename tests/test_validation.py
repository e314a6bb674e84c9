import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from shelfgauge.operators import checks
from shelfgauge.plans.drift_check import check_schema_drift
from shelfgauge.plans.marts import refresh_summary
from shelfgauge.plans.validation import validate
from shelfgauge.queries import quality
from shelfgauge.settings import Thresholds
from shelfgauge.sources.json_pages import ROW_FIELDS
from shelfgauge.sources.tables import (
    ALERTS,
    ANOMALY_LOG,
    CATALOG_RESPONSES,
    INDEX_PAGE_SCHEMAS,
    INDEX_RESPONSES,
    QUALITY_LOG,
    RAW_INDEX,
    RAW_LISTINGS,
    SCHEMA_BASELINE,
)
from tests.support.builders import (
    ACTIVE,
    DAY,
    LATER,
    NOW,
    make_catalog_page,
    make_index_row,
    make_json_page,
    listings,
    make_xml_page,
)
from tests.support.compare import values


def verdict(result_df):
    (row,) = result_df.collect()
    assert row.message
    return row.status, row.metric_value


@pytest.mark.parametrize(
    ("age", "status"), [(5, "PASS"), (21, "PASS"), (22, "WARN"), (-1, "PASS")]
)
def test_listing_freshness(spark, tables, age, status):
    tables.add(RAW_LISTINGS, *listings([None]))
    result_df = quality.check_listing_freshness(
        spark, tables.root, DAY + timedelta(age)
    )
    assert verdict(result_df) == (status, age)


@pytest.mark.parametrize(
    ("period", "day", "expected"),
    [
        ("202601", 1, ("PASS", 45)),
        ("202601", 2, ("WARN", 46)),
        ("2026Q1", 1, ("FAIL", None)),
    ],
)
def test_index_freshness(spark, tables, period, day, expected):
    tables.add(RAW_INDEX, {"time_period": "202601"}, {"time_period": period})
    result_df = quality.check_index_freshness(spark, tables.root, date(2026, 3, day))
    assert verdict(result_df) == expected


@pytest.mark.parametrize(
    ("items", "status", "percent"),
    [
        (112, "PASS", "90.3"),
        (111, "WARN", "89.5"),
        (0, "WARN", "0"),
        (130, "PASS", "104.8"),
    ],
)
def test_completeness(spark, tables, items, status, percent):
    tables.add(RAW_LISTINGS, *({"item_code": str(n % items)} for n in range(2 * items)))
    assert verdict(quality.check_completeness(spark, tables.root)) == (
        status,
        Decimal(percent),
    )


@pytest.mark.parametrize(
    ("nulls", "others", "expected"),
    [
        (1, 9, ("PASS", 10)),
        (15, 85, ("WARN", 15)),
        (2001, 18008, ("WARN", 10)),
        (0, 0, ("FAIL", None)),
    ],
)
def test_null_ratio_is_compared_to_threshold_before_rounding(
    spark, tables, nulls, others, expected
):
    tables.add(RAW_LISTINGS, *listings([None] * nulls + [0] * others))
    assert verdict(quality.check_null_ratio(spark, tables.root)) == expected


@pytest.mark.parametrize(
    ("latest", "expected", "threshold"),
    [
        ([30, 250], ("PASS", 0), 0),
        ([29.99, 250.01], ("WARN", 2), 0),
        ([None], ("FAIL", None), None),
    ],
)
def test_index_range(spark, tables, latest, expected, threshold):
    older_row = {"time_period": "202501", "data_value": 999}
    tables.add(RAW_INDEX, older_row, *({"data_value": value} for value in latest))
    result_df = quality.check_index_range(spark, tables.root)
    assert (verdict(result_df), result_df.first().threshold) == (expected, threshold)


def test_anomaly_check_passes_with_null_threshold_for_single_date(spark, tables):
    tables.add(RAW_LISTINGS, *listings([1]))
    result_df = quality.check_price_anomalies(spark, tables.root)
    assert (verdict(result_df), result_df.first().threshold) == (("PASS", 0), None)


def test_invalid_thresholds_are_rejected():
    with pytest.raises(ValueError, match="expected_items"):
        Thresholds(expected_items=0)


@pytest.fixture
def jumped(tables, store):
    """Return an otherwise healthy store with one item's price spiking across a month boundary."""
    previous_rows = listings([100], price_date=DAY - timedelta(7))
    store.append(
        RAW_LISTINGS, tables.add(RAW_LISTINGS, *previous_rows, *listings([200, 210]))
    )
    store.append(RAW_INDEX, tables.add(RAW_INDEX, {"data_value": 100}))
    store.append(QUALITY_LOG, tables.add(QUALITY_LOG, {"check_id": 70}))
    refresh_summary(store, NOW)
    return store


def test_validation_logs_results_deduplicates_anomalies_and_raises_alerts(jumped):
    results = validate(jumped, NOW, DAY, Thresholds(expected_items=1)).collect()
    assert [row.status for row in results] == ["PASS"] * 5 + ["WARN"]

    log_entries = (
        jumped.read(QUALITY_LOG).filter("check_id > 70").orderBy("check_id").collect()
    )
    assert [row.check_id for row in log_entries] == list(range(71, 77))
    for result, entry in zip(results, log_entries, strict=True):
        assert (entry.check_name, entry.checked_at) == (result.check_name, NOW)
        assert entry.source == result.check_name.split("_")[0]
        assert json.loads(entry.details) == {"message": result.message}

    validate(jumped, LATER, DAY, Thresholds(expected_items=1))
    assert values(jumped.read(ANOMALY_LOG), "flagged_at", "resolved") == [(NOW, False)]
    validate(jumped, LATER, DAY, Thresholds(expected_items=1, iqr_multiplier=100))
    assert values(jumped.read(ALERTS), "severity") == ["INFO", "WARNING", "WARNING"]


def test_exception_in_one_check_does_not_affect_other_checks(spark, tmp_path, jumped):
    jumped.attach(RAW_INDEX, str(tmp_path / "vanished"))
    results_df = validate(
        jumped, NOW, extra_checks={"own_check": lambda: spark.table("missing")}
    )
    failed_checks = values(results_df.filter("status = 'FAIL'"), "check_name")
    assert failed_checks == [checks.INDEX_FRESHNESS, checks.INDEX_RANGE, "own_check"]
    assert jumped.read(QUALITY_LOG).count() == 1 + 7
    assert values(jumped.read(ALERTS), "severity") == ["CRITICAL"]


def check_drift(tables, store, now):
    page_dfs = tables.read(CATALOG_RESPONSES), tables.read(INDEX_RESPONSES)
    return values(check_schema_drift(store, *page_dfs, now), "source", "drift")


def test_catalog_drift_is_reported_once_and_field_drift_until_resolved(tables, store):
    tables.add(CATALOG_RESPONSES, {"body": make_catalog_page(A="tea")})
    tables.add(INDEX_RESPONSES, {"body": make_json_page(make_index_row(1))})
    assert check_drift(tables, store, NOW) == [("ECOS", False), ("KOSTAT", False)]
    assert values(store.read(ALERTS), "severity") == ["INFO"]
    assert [
        json.loads(text)
        for text in values(store.read(SCHEMA_BASELINE), "baseline_value")
    ] == [
        {"A": {"name": "tea", "ed": ACTIVE}},
        {"fields": sorted(ROW_FIELDS)},
    ]

    tables.add(CATALOG_RESPONSES, {"body": make_catalog_page(A="Tea", B="rice")})
    tables.add(INDEX_RESPONSES, {"body": make_json_page(make_index_row(1, NOTE=None))})
    assert check_drift(tables, store, LATER) == [("ECOS", True), ("KOSTAT", True)]
    details = ["added B: 'rice'; renamed A: 'tea' -> 'Tea'", "added: NOTE"]
    assert (
        values(store.read(SCHEMA_BASELINE).filter("drift_detected"), "drift_details")
        == details
    )
    assert (
        values(store.read(ALERTS).filter("severity = 'WARNING'"), "message") == details
    )

    assert check_drift(tables, store, LATER) == [("ECOS", True), ("KOSTAT", False)]
    assert values(store.read(SCHEMA_BASELINE), "baseline_id") == [1, 2, 3, 4, 5, 6]


def test_repeated_drift_check_decodes_only_new_index_pages(tables, store, either_plan):
    def check_index_drift(pages_df):
        report_df = check_schema_drift(
            store, tables.read(CATALOG_RESPONSES), pages_df, NOW
        )
        return values(report_df.filter("source = 'ECOS'"), "added", "failed_pages")

    invalid_page = {"page_id": 900, "body": None}
    pages_df = tables.add(
        INDEX_RESPONSES,
        {"body": make_json_page(make_index_row(1, OLD=1))},
        invalid_page,
        invalid_page,
    )
    assert check_index_drift(pages_df) == [("OLD", 1)]

    tables.spoil_bodies(INDEX_RESPONSES)
    new_page = {"page_id": 901, "body": make_json_page(make_index_row(1, NEW=1))}
    assert check_index_drift(
        tables.add(INDEX_RESPONSES, new_page, new_page, invalid_page)
    ) == [("NEW,OLD", 1)]

    tables.spoil_bodies(INDEX_RESPONSES)
    assert check_index_drift(tables.read(INDEX_RESPONSES).filter("page_id = 901")) == [
        ("NEW", 0)
    ]
    assert store.read(INDEX_PAGE_SCHEMAS).count() == 3


def test_unusable_pages_are_not_saved_as_baseline(tables, store):
    tables.add(CATALOG_RESPONSES, {"body": make_xml_page(code="30")}, {"body": None})
    tables.add(INDEX_RESPONSES, {"body": make_json_page()}, {"body": None})
    assert check_drift(tables, store, NOW) == [("ECOS", False), ("KOSTAT", False)]
    assert store.read(SCHEMA_BASELINE).isEmpty()
    (message,) = values(store.read(ALERTS), "message")
    assert "KOSTAT could not be checked" in message and "not changed" not in message

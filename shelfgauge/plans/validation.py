"""The validation job: run quality checks, log results and new anomalies, and raise an alert."""

import logging
from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import cache, partial
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from shelfgauge.functions.periods import is_in_dates, timestamp_literal
from shelfgauge.operators import checks
from shelfgauge.operators.anomalies import all_anomalies, compared_dates
from shelfgauge.operators.check_log import to_log_entries, quality_alerts
from shelfgauge.plans.alerts import raise_alert
from shelfgauge.plans.parallel import run_concurrently
from shelfgauge.settings import DEFAULT_THRESHOLDS, Thresholds
from shelfgauge.sources.literals import create_literal_df
from shelfgauge.sources.scratch import materialize
from shelfgauge.sources.store import Store
from shelfgauge.sources.tables import (
    ANOMALY_LOG,
    DAILY_SUMMARY,
    QUALITY_LOG,
    RAW_INDEX,
    RAW_LISTINGS,
)

logger = logging.getLogger(__name__)

# A check returns one row with status, metric_value, threshold and message.
Check = Callable[[], DataFrame]

_RESULT_COLUMNS = {
    "place": "int",
    "check_name": "string",
    "status": "string",
    "metric_value": "decimal(12,4)",
    "threshold": "decimal(12,4)",
    "message": "string",
}


def validate(
    store: Store,
    now: datetime,
    as_of: date | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    extra_checks: Mapping[str, Check] | None = None,
) -> DataFrame:
    """Run the six standard checks and any ``extra_checks``, and return their results.

    Freshness is measured against ``as_of``, which defaults to the date of ``now``. A check that
    raises an exception is recorded as FAIL, and the others still run.
    """
    suite = _standard_checks(store, now, as_of or now.date(), thresholds) | dict(
        extra_checks or {}
    )
    with store.transaction():
        outcomes = run_concurrently(
            store.spark, *(partial(_run_check, *entry) for entry in suite.items())
        )
        result_rows = [
            {**outcome, "place": position}
            for position, outcome in enumerate(outcomes, start=1)
        ]
        results = create_literal_df(store.spark, _RESULT_COLUMNS, result_rows)

        last_id = store.read(QUALITY_LOG).select(zeroifnull(F.max("check_id"))).scalar()
        audit_cols = {
            "check_id": last_id + col("place"),
            "checked_at": timestamp_literal(now),
        }
        log_entries = store.append(
            QUALITY_LOG, to_log_entries(results).withColumns(audit_cols)
        )

        alert = quality_alerts(log_entries).first()
        title = f"{alert.passed} of {len(suite)} quality checks passed"
        raise_alert(store, now, "validate", alert.severity, title, alert.report)
    return results.drop("place")


def append_anomalies(store: Store, anomalies: DataFrame, now: datetime) -> DataFrame:
    """Log anomalies as unresolved, skipping any whose item and date are already in the log."""
    flag_cols = {"flagged_at": timestamp_literal(now), "resolved": lit(False)}
    return store.insert_absent(ANOMALY_LOG, anomalies.withColumns(flag_cols))


def _standard_checks(
    store: Store, now: datetime, as_of: date, thresholds: Thresholds
) -> dict[str, Check]:
    """Return the standard checks in reporting order. Each raw table is read once, on first use."""

    @_memoize
    def get_day_stats() -> DataFrame:
        return materialize(checks.latest_day_stats(store.read_newest(RAW_LISTINGS)))

    @_memoize
    def get_period_stats() -> DataFrame:
        return materialize(
            checks.latest_period_stats(store.read_newest(RAW_INDEX), thresholds)
        )

    def run_anomaly_check() -> DataFrame:
        summary = store.read_newest(DAILY_SUMMARY, month_count=2)
        dates = compared_dates(summary)
        latest_summary = summary.filter(is_in_dates(col("price_date"), dates))
        anomalies = materialize(
            all_anomalies(latest_summary, thresholds.iqr_multiplier)
        )
        append_anomalies(store, anomalies, now)
        return checks.check_price_anomalies(anomalies, dates)

    return {
        checks.LISTING_FRESHNESS: lambda: checks.check_listing_freshness(
            get_day_stats(), as_of, thresholds
        ),
        checks.INDEX_FRESHNESS: lambda: checks.check_index_freshness(
            get_period_stats(), as_of, thresholds
        ),
        checks.COMPLETENESS: lambda: checks.check_completeness(
            get_day_stats(), thresholds
        ),
        checks.NULL_RATIO: lambda: checks.check_null_ratio(get_day_stats(), thresholds),
        checks.INDEX_RANGE: lambda: checks.check_index_range(get_period_stats()),
        checks.PRICE_ANOMALIES: run_anomaly_check,
    }


def _memoize(compute: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Cache the result of ``compute``. Concurrent callers block until the first call finishes."""
    lock, cached_compute = Lock(), cache(compute)

    def wrapper() -> DataFrame:
        with lock:
            return cached_compute()

    return wrapper


def _run_check(name: str, check: Check) -> dict[str, Any]:
    try:
        outcome = check().first().asDict()
    except Exception as error:
        logger.exception("check %s broke", name)
        outcome = {"status": "FAIL", "message": f"{type(error).__name__}: {error}"}
    return {**outcome, "check_name": name}

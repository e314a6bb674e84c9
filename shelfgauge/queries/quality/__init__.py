"""Data quality queries: checks, check history, anomaly flags and constraint audits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfgauge.operators import anomalies, check_log, checks, constraints
from shelfgauge.operators.summary import filter_priced_listings
from shelfgauge.plans import marts, validation
from shelfgauge.queries.inputs import (
    DEFAULT_AS_OF,
    QueryInputs,
    start_of_day,
    create_scratch_store,
)
from shelfgauge.queries.prices import price_anomalies
from shelfgauge.settings import DEFAULT_THRESHOLDS, Thresholds
from shelfgauge.sources.folder import Folder
from shelfgauge.sources.tables import (
    ANOMALY_LOG,
    QUALITY_LOG,
    RAW_INDEX,
    RAW_LISTINGS,
    RUN_LOG,
)


def validate_quality(
    spark: SparkSession,
    path: str,
    as_of: date = DEFAULT_AS_OF,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Summarise the two latest dates, run the validation job and return its six check results."""
    store = create_scratch_store(
        Folder(spark, path), RAW_LISTINGS, RAW_INDEX, QUALITY_LOG, ANOMALY_LOG
    )
    dates = anomalies.compared_dates(filter_priced_listings(store.read(RAW_LISTINGS)))
    marts.recompute_summaries(
        store, marts.read_listings_for_dates(store, dates), start_of_day(as_of)
    )
    return validation.validate(store, start_of_day(as_of), as_of, thresholds)


def check_listing_freshness(
    spark: SparkSession, path: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Check that the latest listing date is within the freshness threshold."""
    latest_date_df = checks.select_max(
        QueryInputs(spark, path).read_newest(RAW_LISTINGS), "price_date"
    )
    return checks.check_listing_freshness(latest_date_df, as_of)


def check_index_freshness(
    spark: SparkSession, path: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Check that the latest index period is within the freshness threshold."""
    latest_period_df = checks.select_max(
        QueryInputs(spark, path).read_newest(RAW_INDEX), "time_period"
    )
    return checks.check_index_freshness(latest_period_df, as_of)


def check_completeness(spark: SparkSession, path: str) -> DataFrame:
    """Check that item coverage on the latest date meets the threshold."""
    stats_df = checks.latest_day_stats(
        QueryInputs(spark, path).read_newest(RAW_LISTINGS)
    )
    return checks.check_completeness(stats_df)


def check_null_ratio(spark: SparkSession, path: str) -> DataFrame:
    """Check that the null price ratio on the latest date is within the threshold."""
    stats_df = checks.latest_day_stats(
        QueryInputs(spark, path).read_newest(RAW_LISTINGS)
    )
    return checks.check_null_ratio(stats_df)


def check_index_range(spark: SparkSession, path: str) -> DataFrame:
    """Check that the latest period's index values are within the expected range."""
    stats_df = checks.latest_period_stats(
        QueryInputs(spark, path).read_newest(RAW_INDEX)
    )
    return checks.check_index_range(stats_df)


def check_price_anomalies(spark: SparkSession, path: str) -> DataFrame:
    """Check for anomalous median price changes between the two latest dates."""
    summary_df, dates = QueryInputs(spark, path).latest_summary()
    return checks.check_price_anomalies(anomalies.all_anomalies(summary_df), dates)


def anomaly_append(
    spark: SparkSession, path: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Append new anomalies and return the full anomaly log, with new rows flagged ``added``."""
    store = create_scratch_store(Folder(spark, path), ANOMALY_LOG)
    validation.append_anomalies(
        store, price_anomalies(spark, path), start_of_day(as_of)
    )
    return store.read(ANOMALY_LOG).withColumn("added", col("anomaly_id").isNull())


def open_anomalies(spark: SparkSession, path: str, count: int = 50) -> DataFrame:
    """Return the most recent unresolved anomalies."""
    return anomalies.open_anomalies(QueryInputs(spark, path).read(ANOMALY_LOG), count)


def listing_quality_by_date(spark: SparkSession, path: str) -> DataFrame:
    """Return item coverage and the null price ratio for each price date."""
    return checks.listing_quality_by_date(QueryInputs(spark, path).read(RAW_LISTINGS))


def index_range_by_period(spark: SparkSession, path: str) -> DataFrame:
    """Report out-of-range index values by series and period."""
    return checks.index_range_by_period(QueryInputs(spark, path).read(RAW_INDEX))


def constraint_violations(spark: SparkSession, path: str) -> DataFrame:
    """Count the raw rows that violate each declared constraint."""
    inputs = QueryInputs(spark, path)
    return constraints.constraint_violations(
        *map(inputs.read, (RAW_LISTINGS, RAW_INDEX, RUN_LOG))
    )


def latest_check_results(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest result of each check."""
    return check_log.latest_check_results(QueryInputs(spark, path).read(QUALITY_LOG))


def quality_history(spark: SparkSession, path: str) -> DataFrame:
    """Return the metric history of each check."""
    return check_log.quality_history(QueryInputs(spark, path).read(QUALITY_LOG))


def quality_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Return the severity and report of each logged validation run."""
    return check_log.quality_alerts(QueryInputs(spark, path).read(QUALITY_LOG))


def quality_incidents(spark: SparkSession, path: str) -> DataFrame:
    """Return each check's streaks of warnings and failures, with start and recovery times."""
    return check_log.quality_incidents(QueryInputs(spark, path).read(QUALITY_LOG))

"""Queries on online prices: daily summaries, anomalies, outliers and product-level analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.models import item_classifier
from shelfgauge.operators import (
    anomalies,
    outliers,
    packs,
    products,
    sketches,
    summary,
    trimming,
)
from shelfgauge.queries.inputs import QueryInputs
from shelfgauge.settings import DEFAULT_THRESHOLDS
from shelfgauge.sources.tables import RAW_LISTINGS


def daily_price_summary(spark: SparkSession, path: str) -> DataFrame:
    """Return the count, quartiles, mean, range and median discount per item and date."""
    return QueryInputs(spark, path).summary()


def summary_items(spark: SparkSession, path: str) -> DataFrame:
    """List the items in the summary under each name they have had."""
    return summary.summary_items(QueryInputs(spark, path).price_days())


def price_trend(
    spark: SparkSession, path: str, item_code: str | None = None
) -> DataFrame:
    """Return price series from the stored summary, optionally filtered to one item."""
    return summary.price_trend(QueryInputs(spark, path).stored_summary(), item_code)


def latest_item_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Return each item's count, median, range and discount on its latest date."""
    return summary.latest_item_snapshot(QueryInputs(spark, path).summary_of_last_days())


def latest_two_dates(spark: SparkSession, path: str) -> DataFrame:
    """Return the two price dates that the anomaly check compares."""
    return anomalies.latest_dates(QueryInputs(spark, path).price_days())


def price_anomalies(
    spark: SparkSession,
    path: str,
    multiplier: float = DEFAULT_THRESHOLDS.iqr_multiplier,
) -> DataFrame:
    """Return the items with an anomalous median price change between the two latest dates."""
    latest_summary, _ = QueryInputs(spark, path).latest_summary()
    return anomalies.all_anomalies(latest_summary, multiplier)


def anomaly_causes(spark: SparkSession, path: str) -> DataFrame:
    """Attribute each of the latest anomalies to product repricing or an assortment change."""
    inputs = QueryInputs(spark, path)
    latest_summary, dates = inputs.latest_summary()
    anomalies_df = anomalies.all_anomalies(latest_summary)
    return products.anomaly_causes(anomalies_df, inputs.read(RAW_LISTINGS), dates)


def anomaly_threshold_backtest(spark: SparkSession, path: str) -> DataFrame:
    """Count the anomalies that mild, default and extreme IQR multipliers would flag per date."""
    return anomalies.threshold_backtest(QueryInputs(spark, path).summary())


def listing_outliers(spark: SparkSession, path: str) -> DataFrame:
    """Return the listings whose price is an outlier for their item and date."""
    return outliers.listing_outliers(QueryInputs(spark, path).read(RAW_LISTINGS))


def trimmed_price_summary(spark: SparkSession, path: str) -> DataFrame:
    """Compute a daily summary after iteratively removing outliers until none remain."""
    return trimming.trimmed_price_summary(QueryInputs(spark, path).read(RAW_LISTINGS))


def repeated_listings(spark: SparkSession, path: str) -> DataFrame:
    """Report same-day duplicate product listings and the median price after deduplication."""
    return products.repeated_listings(QueryInputs(spark, path).read(RAW_LISTINGS))


def product_price_changes(spark: SparkSession, path: str) -> DataFrame:
    """Return every product-level price change."""
    return products.product_price_changes(QueryInputs(spark, path).read(RAW_LISTINGS))


def matched_product_index(spark: SparkSession, path: str) -> DataFrame:
    """Compute a chained monthly index per item from products listed in consecutive months."""
    return products.matched_product_index(QueryInputs(spark, path).read(RAW_LISTINGS))


def unit_prices(spark: SparkSession, path: str) -> DataFrame:
    """Return each item's prices per 100 g or 100 ml, making different pack sizes comparable."""
    return packs.unit_prices(QueryInputs(spark, path).read(RAW_LISTINGS))


def approx_price_quartiles(spark: SparkSession, path: str) -> DataFrame:
    """Estimate price quartiles per item, by month and overall."""
    return sketches.approx_price_quartiles(QueryInputs(spark, path).read(RAW_LISTINGS))


def approx_distinct_products(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct product counts by item, by month, by both and in total."""
    return sketches.approx_distinct_products(
        QueryInputs(spark, path).read(RAW_LISTINGS)
    )


def listing_item_classifier(
    spark: SparkSession, path: str, trained_before: date = date(2025, 12, 1)
) -> DataFrame:
    """Predict the item for each new product name and flag mismatches with its assigned item."""
    listings = QueryInputs(spark, path).read(RAW_LISTINGS)
    return item_classifier.listing_item_classifier(listings, trained_before)

"""Data quality checks.

A check returns one row: ``check_name``, ``status``, ``metric_value``, ``threshold`` and
``message``. The status is PASS if the unrounded metric meets the threshold, WARN if it does not,
and FAIL if there is no data to compute it from.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    format_string,
    lit,
    min_by,
    when,
)

from shelfgauge.functions.periods import is_month, mid_month, is_in_dates
from shelfgauge.functions.rounding import decimal_literal, percentage
from shelfgauge.settings import (
    DEFAULT_THRESHOLDS,
    INDEX_SOURCE,
    LISTING_SOURCE,
    Thresholds,
)

# The names under which the checks are logged.
LISTING_FRESHNESS = "kostat_freshness"
INDEX_FRESHNESS = "ecos_freshness"
COMPLETENESS = "kostat_completeness"
NULL_RATIO = "kostat_null_ratio"
INDEX_RANGE = "ecos_value_range"
PRICE_ANOMALIES = "price_anomalies"


def is_out_of_range(value: Column, thresholds: Thresholds) -> Column:
    """Return whether an index value lies outside the plausible range."""
    return ~value.between(
        decimal_literal(thresholds.index_low), decimal_literal(thresholds.index_high)
    )


def _meets_coverage_threshold(thresholds: Thresholds) -> Column:
    required = decimal_literal(thresholds.min_coverage_pct) * thresholds.expected_items
    return col("item_count") * 100 >= required


def _coverage_pct(thresholds: Thresholds) -> Column:
    return percentage(col("item_count"), lit(thresholds.expected_items), 1)


def _meets_null_threshold(thresholds: Thresholds) -> Column:
    return col("null_prices") * 100 <= decimal_literal(thresholds.max_null_pct) * col(
        "listings"
    )


def _null_pct() -> Column:
    return percentage(col("null_prices"), col("listings"), 2)


def _pass_if(condition: Column) -> Column:
    return when(condition, "PASS").otherwise("WARN")


def _daily_count_aggs() -> list[Column]:
    return [
        count("*").alias("listings"),
        count_distinct("item_code").alias("item_count"),
        count_if(col("sale_price").isNull()).alias("null_prices"),
    ]


def _index_value_aggs(thresholds: Thresholds) -> list[Column]:
    value = col("data_value")
    return [
        count(value).alias("value_count"),
        count_if(is_out_of_range(value, thresholds)).alias("outliers"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def listing_quality_by_date(
    listings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Run the completeness and null-price checks for every price date."""
    latest_date = listings.select(F.max("price_date")).scalar()
    daily_counts = listings.groupBy("price_date").agg(*_daily_count_aggs())
    return daily_counts.select(
        "*",
        _coverage_pct(thresholds).cast("decimal(12,1)").alias("coverage_pct"),
        _null_pct().cast("decimal(5,2)").alias("null_pct"),
        _pass_if(_meets_coverage_threshold(thresholds)).alias("coverage_status"),
        _pass_if(_meets_null_threshold(thresholds)).alias("null_status"),
        (col("price_date") == latest_date).alias("is_latest"),
    )


def index_range_by_period(
    versions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Run the range check for every series and period, across all versions."""
    status = when(col("value_count") == 0, "FAIL").otherwise(
        _pass_if(col("outliers") == 0)
    )
    period_stats = versions.groupBy("stat_code", "time_period").agg(
        *_index_value_aggs(thresholds)
    )
    return period_stats.withColumn("status", status)


def source_freshness(
    listings: DataFrame, versions: DataFrame, as_of: date
) -> DataFrame:
    """Return the latest price date with its age in days, and the maximum index period."""
    prices = listings.agg(
        lit(LISTING_SOURCE).alias("source"),
        F.max("price_date").cast("string").alias("latest"),
        datediff(lit(as_of), F.max("price_date")).alias("age_days"),
    )
    index = versions.agg(
        lit(INDEX_SOURCE).alias("source"), F.max("time_period").alias("latest")
    )
    return prices.unionByName(index, allowMissingColumns=True)


def publication_lag(listings: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute the arrival lag of each price date and index month, for tuning freshness thresholds.

    ``first_lag_days`` and ``last_lag_days`` are measured from the date, or the middle of the month,
    to its first and last collection day. ``late_rows`` counts rows collected after the first day.
    """
    period = col("time_period")
    prices = listings.select(
        lit(LISTING_SOURCE).alias("source"),
        col("price_date").alias("covers"),
        "collected_at",
    )
    index = versions.filter(is_month(period)).select(
        lit(INDEX_SOURCE).alias("source"),
        mid_month(period).alias("covers"),
        "collected_at",
    )
    lag = datediff(col("collected_at").cast("date"), "covers")
    return (
        prices.unionByName(index)
        .groupBy("source", "covers", lag.alias("lag"))
        .agg(count("*").alias("n"))
        .groupBy("source", "covers")
        .agg(
            F.min("lag").alias("first_lag_days"),
            F.max("lag").alias("last_lag_days"),
            F.sum("n").alias("row_count"),
            (F.sum("n") - min_by("n", "lag")).alias("late_rows"),
        )
    )


def select_max(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the maximum of ``column``, which is all that a freshness check needs."""
    return df.agg(F.max(column).alias(column))


def latest_day_stats(listings: DataFrame) -> DataFrame:
    """Return one row of counts for the latest price date, shared by the three listing checks.

    The date is collected first, so that the aggregation's scan can skip all other dates.
    """
    dates = [day for day in select_max(listings, "price_date").first() if day]
    latest = listings.filter(is_in_dates(col("price_date"), dates))
    return latest.agg(F.max("price_date").alias("price_date"), *_daily_count_aggs())


def latest_period_stats(
    versions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row of stats for the lexicographically last period, used by both index checks."""
    (period,) = select_max(versions, "time_period").first()
    latest = versions.filter(col("time_period") == lit(period))
    return latest.agg(
        F.max("time_period").alias("time_period"), *_index_value_aggs(thresholds)
    )


def _build_check_result(
    stats: DataFrame,
    name: str,
    metric: Column,
    threshold: Column,
    passed: Column,
    message: Column,
) -> DataFrame:
    return stats.select(
        lit(name).alias("check_name"),
        when(metric.isNull(), "FAIL").otherwise(_pass_if(passed)).alias("status"),
        metric.try_cast("decimal(12,4)").alias("metric_value"),
        threshold.cast("decimal(12,4)").alias("threshold"),
        message.alias("message"),
    )


def _format_message(*parts: str | Column, otherwise: str) -> Column:
    """Concatenate ``parts`` as strings, falling back to ``otherwise`` if any is null."""
    return coalesce(
        concat(*(lit(part).cast("string") for part in parts)), lit(otherwise)
    )


def check_listing_freshness(
    stats: DataFrame, as_of: date, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Check the age in days of the price date in ``latest_day_stats``."""
    age = datediff(lit(as_of), "price_date")
    limit = lit(thresholds.max_listing_age_days)
    message = _format_message(
        "listings reach ",
        col("price_date"),
        ", ",
        age,
        " days ago",
        otherwise="no listings",
    )
    return _build_check_result(
        stats, LISTING_FRESHNESS, age, limit, age <= limit, message
    )


def check_index_freshness(
    stats: DataFrame, as_of: date, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Check the age in days of the period in ``latest_period_stats``.

    The period must be a month. Its age is measured from mid-month.
    """
    period = col("time_period")
    age = datediff(lit(as_of), mid_month(period))
    limit = lit(thresholds.max_index_age_days)
    age_text = _format_message(age, " days ago", otherwise="which is not a month")
    message = _format_message(
        "the index reaches ", period, ", ", age_text, otherwise="no index values"
    )
    return _build_check_result(
        stats, INDEX_FRESHNESS, age, limit, age <= limit, message
    )


def check_completeness(
    stats: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Check the item count in ``latest_day_stats`` as a percentage of the expected count."""
    expected = f" of {thresholds.expected_items} items listed on "
    message = _format_message(
        col("item_count"), expected, col("price_date"), otherwise="no listings"
    )
    metric = _coverage_pct(thresholds)
    limit = decimal_literal(thresholds.min_coverage_pct)
    return _build_check_result(
        stats,
        COMPLETENESS,
        metric,
        limit,
        _meets_coverage_threshold(thresholds),
        message,
    )


def check_null_ratio(
    stats: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Check the percentage of listings with a null sale price, using ``latest_day_stats``."""
    counts = col("null_prices"), " of ", col("listings"), " listings have no price on "
    message = _format_message(*counts, col("price_date"), otherwise="no listings")
    limit = decimal_literal(thresholds.max_null_pct)
    return _build_check_result(
        stats,
        NULL_RATIO,
        _null_pct(),
        limit,
        _meets_null_threshold(thresholds),
        message,
    )


def check_index_range(stats: DataFrame) -> DataFrame:
    """Check the number of out-of-range values in ``latest_period_stats``."""
    has_values = col("value_count") > 0
    outliers = col("outliers")
    counts = (
        outliers,
        " of ",
        col("value_count"),
        " values are out of range; they run from ",
    )
    value_range = col("min_value"), " to ", col("max_value")
    message = _format_message(
        *counts, *value_range, otherwise="the latest period has no values"
    )
    metric = when(has_values, outliers)
    limit = when(has_values, 0)
    return _build_check_result(
        stats, INDEX_RANGE, metric, limit, outliers == 0, message
    )


def check_price_anomalies(anomalies: DataFrame, dates: list[date]) -> DataFrame:
    """Check the anomaly count between two ``dates``, latest first. Passes with fewer dates."""
    anomaly_count = col("flagged")
    if len(dates) < 2:
        limit = lit(None)
        message = lit("fewer than two dates to compare")
    else:
        limit = lit(0)
        message = format_string(
            f"%d unusual moves from {dates[1]} to {dates[0]}", anomaly_count
        )
    stats = anomalies.agg(count("*").alias("flagged"))
    return _build_check_result(
        stats, PRICE_ANOMALIES, anomaly_count, limit, anomaly_count == 0, message
    )

"""Detect anomalous changes in an item's median price between consecutive price dates."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    get,
    lag,
    posexplode,
    sort_array,
)

from shelfgauge.functions.rounding import decimal_literal, percent_change
from shelfgauge.operators.ordering import top_rows
from shelfgauge.operators.sizing import prepare_for_reuse
from shelfgauge.settings import DEFAULT_THRESHOLDS

BACKTEST_MULTIPLIERS = {
    "flagged_mild": 1.5,
    "flagged_default": 2.0,
    "flagged_extreme": 3.0,
}

_QUARTILE_COLUMNS = (
    "item_code",
    "price_date",
    "p25_price",
    "median_price",
    "p75_price",
)


def latest_dates(df: DataFrame, limit: int = 2) -> DataFrame:
    """Return the latest ``limit`` distinct values of ``price_date``, in descending order."""
    return df.select("price_date").distinct().orderBy(desc("price_date")).limit(limit)


def compared_dates(df: DataFrame) -> list[date]:
    """Collect the current and previous price dates so scans can use them for file pruning."""
    return [row.price_date for row in latest_dates(df).collect()]


def _consecutive_date_pairs(summary: DataFrame) -> DataFrame:
    """Pair each price date except the first with its table-wide ``previous_date``.

    The calendar bounds the number of distinct dates, so they are safe to collect into one row.
    """
    calendar = summary.agg(sort_array(collect_set("price_date")).alias("dates"))
    return (
        calendar.select("dates", posexplode("dates").alias("place", "price_date"))
        .filter(col("place") > 0)
        .select("price_date", get("dates", col("place") - 1).alias("previous_date"))
    )


def _item_price_changes(summary: DataFrame) -> DataFrame:
    """Pair each item's median with its previous one, keeping rows with a positive IQR."""
    item_window = Window.partitionBy("item_code").orderBy("price_date")
    change_columns = {
        "previous_date": lag("price_date").over(item_window),
        "previous_median": lag("median_price").over(item_window),
        "current_median": col("median_price"),
        "iqr_range": col("p75_price") - col("p25_price"),
    }
    return summary.withColumns(change_columns).filter(col("iqr_range") > 0)


def _exceeds_iqr_threshold(multiplier: float) -> Column:
    abs_change = F.abs(col("current_median") - col("previous_median"))
    return abs_change > decimal_literal(multiplier) * col("iqr_range")


def all_anomalies(
    summary: DataFrame, multiplier: float = DEFAULT_THRESHOLDS.iqr_multiplier
) -> DataFrame:
    """Return median changes exceeding ``multiplier`` times the later date's interquartile range.

    Only dates that are consecutive across the whole table are compared: an item missing on the
    previous date is not compared with an earlier one.
    """
    summary = prepare_for_reuse(summary.select(*_QUARTILE_COLUMNS, "item_name"))
    pct_change = percent_change(col("previous_median"), col("current_median"), 2)
    return (
        _item_price_changes(summary)
        .filter(_exceeds_iqr_threshold(multiplier))
        .join(
            _consecutive_date_pairs(summary),
            ["price_date", "previous_date"],
            "left_semi",
        )
        .select(
            "item_code",
            "price_date",
            "item_name",
            "previous_median",
            "current_median",
            pct_change.try_cast("decimal(8,2)").alias("pct_change"),
            "iqr_range",
        )
    )


def threshold_backtest(
    summary: DataFrame, multipliers: Mapping[str, float] = BACKTEST_MULTIPLIERS
) -> DataFrame:
    """Count, per date, the items compared and the items each named multiplier would flag."""
    summary = prepare_for_reuse(summary.select(*_QUARTILE_COLUMNS))
    keys = ["price_date", "previous_date"]
    flagged = (
        count_if(_exceeds_iqr_threshold(factor)).alias(name)
        for name, factor in multipliers.items()
    )
    counts = (
        _item_price_changes(summary)
        .groupBy(*keys)
        .agg(count("*").alias("compared"), *flagged)
    )
    return _consecutive_date_pairs(summary).join(counts, keys, "left").fillna(0)


def open_anomalies(anomaly_log: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most recently flagged unresolved anomalies."""
    order = [desc("flagged_at"), "item_code", "price_date", "anomaly_id"]
    return top_rows(anomaly_log.filter(~col("resolved")).drop("resolved"), order, limit)

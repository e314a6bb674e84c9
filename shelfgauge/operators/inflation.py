"""Compare month-on-month changes in online prices and the official index."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    first,
    median,
    posexplode,
    try_divide,
)

from shelfgauge.functions.aggregates import correlation, weighted_mean
from shelfgauge.functions.periods import month_key, month_number
from shelfgauge.functions.rounding import to_hundredths
from shelfgauge.operators.comparison import (
    PAIR_KEYS,
    filter_monthly_periods,
    join_mapping_on_index_item,
)


def value_at_month_offset(column: str, keys: Sequence[str], offset: int) -> Column:
    """Return the key's ``column`` value ``offset`` calendar months from ``year_month``, or null.

    Unlike ``lag`` and ``lead``, this never skips over missing months. Requires one row per key and month.
    """
    month_window = Window.partitionBy(*keys).orderBy(month_number(col("year_month")))
    return first(column).over(month_window.rangeBetween(offset, offset))


def _change_pct(previous: Column, current: Column) -> Column:
    return try_divide(100 * (current - previous), previous)


def _monthly_changes(
    summary: DataFrame, index: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Return the month-on-month price and index changes and the index weight per pair and month."""
    previous = col("previous")
    price_changes = (
        summary.groupBy(
            col("item_code").alias("kostat_code"),
            month_key(col("price_date")).alias("year_month"),
        )
        .agg(median("median_price").alias("month_price"))
        .withColumn(
            "previous", value_at_month_offset("month_price", ["kostat_code"], -1)
        )
        .filter(previous.isNotNull())
        .withColumn("price_change_pct", _change_pct(previous, col("month_price")))
        .drop("previous")
    )
    cpi_change = _change_pct(to_hundredths(previous), to_hundredths(col("index_value")))
    index_changes = (
        join_mapping_on_index_item(filter_monthly_periods(index), mapping)
        .filter(col("index_value") > 0)
        .withColumn("previous", value_at_month_offset("index_value", PAIR_KEYS, -1))
        .filter(previous.isNotNull())
        .select(
            *PAIR_KEYS,
            "year_month",
            "index_value",
            "weight",
            cpi_change.alias("cpi_change_pct"),
        )
    )
    return price_changes.join(index_changes, ["kostat_code", "year_month"])


def monthly_inflation_gap(
    summary: DataFrame, index: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Compute online minus official inflation, in percentage points, per pair and month.

    The monthly price is the median of the item's daily medians.
    """
    return _monthly_changes(summary, index, mapping).select(
        *PAIR_KEYS,
        "year_month",
        "month_price",
        col("index_value").alias("cpi_index"),
        "price_change_pct",
        "cpi_change_pct",
        (col("price_change_pct") - col("cpi_change_pct")).alias("gap_points"),
    )


def basket_inflation(
    summary: DataFrame, index: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Compute online and official monthly inflation for the same items using official weights.

    Only pairs with equal codes are included, to avoid double-counting items.
    """
    weight = col("weight")
    return (
        _monthly_changes(summary, index, mapping.filter("kostat_code = ecos_code"))
        .filter(weight > 0)
        .groupBy("year_month")
        .agg(
            count("*").alias("item_count"),
            F.sum(weight).alias("total_weight"),
            weighted_mean(col("price_change_pct"), weight).alias("online_change_pct"),
            weighted_mean(col("cpi_change_pct"), weight).alias("official_change_pct"),
        )
    )


def price_cpi_lead_lag(
    gaps: DataFrame, max_lag: int = 3, min_months: int = 6
) -> DataFrame:
    """Correlate each pair's price changes with its index changes 0 to ``max_lag`` months later.

    ``gaps`` is the result of ``monthly_inflation_gap``.
    """
    cpi_leads = array(
        *(
            value_at_month_offset("cpi_change_pct", PAIR_KEYS, lag)
            for lag in range(max_lag + 1)
        )
    )
    return (
        gaps.withColumn("later", cpi_leads)
        .select(
            *PAIR_KEYS,
            "price_change_pct",
            posexplode("later").alias("lag_months", "followed_by"),
        )
        .filter(col("followed_by").isNotNull())
        .groupBy(*PAIR_KEYS, "lag_months")
        .agg(
            count("*").alias("months"),
            correlation(col("price_change_pct"), col("followed_by")).alias(
                "correlation"
            ),
        )
        .filter(col("months") >= min_months)
    )

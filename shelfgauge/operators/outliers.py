"""Detect price outliers per item and date, such as bulk packs and placeholder prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from shelfgauge.operators.joins import lookup_join
from shelfgauge.operators.summary import (
    ITEM_DAY_KEY,
    daily_price_summary,
    filter_priced_listings,
)

# The Tukey fences are this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 2


def listing_outliers(listings: DataFrame) -> DataFrame:
    """Return the listings priced strictly outside the Tukey fences for their item and date."""
    iqr = (col("p75_price") - col("p25_price")).cast("bigint")
    fences = (
        daily_price_summary(listings)
        .filter(iqr > 0)
        .select(
            *ITEM_DAY_KEY,
            (col("p25_price") - IQR_MULTIPLIER * iqr).alias("low_fence"),
            (col("p75_price") + IQR_MULTIPLIER * iqr).alias("high_fence"),
        )
    )
    columns = ["listing_id", *ITEM_DAY_KEY, "product_id", "sale_price"]
    price = col("sale_price")
    low = col("low_fence")
    high = col("high_fence")
    return (
        lookup_join(
            filter_priced_listings(listings).select(*columns), fences, ITEM_DAY_KEY
        )
        .filter(~price.between(low, high))
        .select(
            *columns,
            low,
            high,
            when(price < low, "LOW").otherwise("HIGH").alias("side"),
        )
    )

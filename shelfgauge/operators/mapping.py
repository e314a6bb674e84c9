"""Map listing items to index items and measure mapping coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when, zeroifnull

from shelfgauge.functions.periods import month_key
from shelfgauge.operators.comparison import join_mapping_on_index_item
from shelfgauge.settings import CPI_SERIES


def match_items_by_code(
    items: DataFrame, versions: DataFrame, series: str = CPI_SERIES
) -> DataFrame:
    """Return a HIGH-confidence mapping for each catalog item whose code also appears in ``series``."""
    index_items = (
        versions.filter(col("stat_code") == series)
        .groupBy(col("item_code1").alias("item_code"))
        .agg(F.max("item_name1").alias("ecos_name"))
    )
    return items.join(index_items, "item_code").select(
        col("item_code").alias("kostat_code"),
        col("item_code").alias("ecos_code"),
        col("item_name").alias("kostat_name"),
        "ecos_name",
        lit("HIGH").alias("confidence"),
    )


def mapping_coverage(
    prices: DataFrame, index: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Classify the index coverage of each item's price dates as FULL, PARTIAL, NO_INDEX or UNMAPPED.

    ``prices`` may be the daily summary or the priced listings themselves.
    """
    item_code = col("kostat_code").alias("item_code")
    days_per_month = (
        prices.select("item_code", "price_date")
        .distinct()
        .groupBy("item_code", month_key(col("price_date")).alias("year_month"))
        .agg(count("*").alias("days"))
    )
    index_months = join_mapping_on_index_item(index, mapping).select(
        item_code, "year_month", lit(1).alias("indexed")
    )
    mapping_counts = mapping.groupBy(item_code).agg(
        count_distinct("ecos_code").alias("links")
    )
    matched_days = col("matched_days")
    coverage = (
        when(col("mappings") == 0, "UNMAPPED")
        .when(matched_days == 0, "NO_INDEX")
        .when(matched_days == col("price_days"), "FULL")
        .otherwise("PARTIAL")
    )
    return (
        days_per_month.join(
            index_months.distinct(), ["item_code", "year_month"], "left"
        )
        .join(mapping_counts, "item_code", "left")
        .groupBy("item_code")
        .agg(
            F.sum("days").alias("price_days"),
            zeroifnull(F.max("links")).alias("mappings"),
            zeroifnull(F.sum(col("days") * col("indexed"))).alias("matched_days"),
        )
        .withColumn("coverage", coverage)
    )

"""Compare online prices with the official index, joined through the item mapping.

These operators work on the marts, which hold one row per item and day or month. Every window
partitioned by item or mapping pair is therefore bounded by the number of days or months.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, max_by, min_by, struct, trunc

from shelfgauge.functions.periods import is_month, mid_month, month_key
from shelfgauge.functions.rounding import to_hundredths, percent_change
from shelfgauge.operators.index_values import VERSION_ORDER, filter_valid_versions
from shelfgauge.operators.ordering import first_per_key

PAIR_KEYS = ("kostat_code", "ecos_code")


def deduplicate_mapping(mapping: DataFrame) -> DataFrame:
    """Deduplicate the mapping, keeping the first entry for each pair."""
    return first_per_key(mapping, PAIR_KEYS, ["mapping_id"])


def join_mapping_on_listing_item(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Join the mapping on the listing item code, returning each row once per matching pair."""
    renamed = df.withColumnRenamed("item_code", "kostat_code")
    return renamed.join(mapping.select(*PAIR_KEYS).distinct(), "kostat_code")


def join_mapping_on_index_item(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Join the mapping on the index item code, returning each row once per matching pair."""
    renamed = df.withColumnRenamed("item_code", "ecos_code")
    # Few index items are mapped. Catalyst can push a semi join below the aggregation that built
    # the rows, which it cannot do with the inner join.
    mapped = renamed.join(mapping.select("ecos_code"), "ecos_code", "left_semi")
    return mapped.join(mapping.select(*PAIR_KEYS).distinct(), "ecos_code")


def filter_monthly_periods(index: DataFrame) -> DataFrame:
    """Drop quarterly, annual and unparseable periods from the index mart."""
    return index.filter(is_month(col("year_month")))


def price_vs_cpi(summary: DataFrame, index: DataFrame, mapping: DataFrame) -> DataFrame:
    """Join each daily median to the index value for the same month, once per mapping pair.

    Unmapped items and months without a value are dropped; there is no fallback to another month.
    """
    prices = summary.select(
        col("item_code").alias("kostat_code"),
        col("item_name").alias("kostat_item_name"),
        "price_date",
        "median_price",
        "product_count",
        month_key(col("price_date")).alias("year_month"),
    )
    return prices.join(
        join_mapping_on_index_item(index, mapping), ["kostat_code", "year_month"]
    ).select(
        col("kostat_code").alias("kostat_item_code"),
        "kostat_item_name",
        "price_date",
        "median_price",
        "product_count",
        col("ecos_code").alias("cpi_item_code"),
        col("item_name").alias("cpi_item_name"),
        col("index_value").alias("cpi_index"),
        "year_month",
        *PAIR_KEYS,
    )


def comparable_items(
    prices: DataFrame, index_values: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Return mapping pairs with a price and an index value, whether or not the months overlap."""
    price_codes = prices.select(col("item_code").alias("kostat_code")).distinct()
    index_codes = index_values.select(col("item_code").alias("ecos_code")).distinct()
    return (
        deduplicate_mapping(mapping)
        .join(price_codes, "kostat_code", "left_semi")
        .join(index_codes, "ecos_code", "left_semi")
        .select(*PAIR_KEYS, "kostat_name", "ecos_name")
    )


def price_cpi_series(
    summary: DataFrame, index: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Union the price and CPI series of pairs that have both. Monthly values are dated the 15th."""
    prices = join_mapping_on_listing_item(summary, mapping).select(
        *PAIR_KEYS,
        lit("PRICE").alias("series"),
        col("price_date").alias("point_date"),
        col("median_price").cast("decimal(12,2)").alias("point_value"),
    )
    index_values = join_mapping_on_index_item(
        filter_monthly_periods(index), mapping
    ).select(
        *PAIR_KEYS,
        lit("CPI").alias("series"),
        mid_month(col("year_month")).alias("point_date"),
        col("index_value").cast("decimal(12,2)").alias("point_value"),
    )
    pair_window = Window.partitionBy(*PAIR_KEYS)
    has_both = F.min("series").over(pair_window) != F.max("series").over(pair_window)
    points = prices.unionByName(index_values).withColumn("has_both", has_both)
    return points.filter("has_both").drop("has_both")


def price_vs_cpi_change(
    summary: DataFrame, index: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Compute the overall percentage change in price and index for each mapping pair.

    Each series uses its own endpoints. They are returned, because the date ranges can differ.
    """
    price_endpoints = summary.groupBy(col("item_code").alias("kostat_code")).agg(
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        min_by("median_price", "price_date").alias("first_price"),
        max_by("median_price", "price_date").alias("last_price"),
    )
    index_endpoints = (
        join_mapping_on_index_item(filter_monthly_periods(index), mapping)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.min("year_month").alias("first_month"),
            F.max("year_month").alias("last_month"),
            min_by("index_value", "year_month").alias("first_index"),
            max_by("index_value", "year_month").alias("last_index"),
        )
    )
    price_change = percent_change(col("first_price"), col("last_price"), 1)
    first_index = to_hundredths(col("first_index"))
    last_index = to_hundredths(col("last_index"))
    cpi_change = percent_change(first_index, last_index, 1)
    return (
        price_endpoints.join(index_endpoints, "kostat_code")
        .filter(
            "first_date < last_date AND first_month < last_month AND first_index > 0"
        )
        .select(
            *PAIR_KEYS,
            "first_date",
            "last_date",
            "first_price",
            "last_price",
            "first_month",
            "last_month",
            "first_index",
            "last_index",
            price_change.cast("decimal(16,1)").alias("price_change_pct"),
            cpi_change.cast("decimal(16,1)").alias("cpi_change_pct"),
        )
    )


def price_vs_known_cpi(
    summary: DataFrame, versions: DataFrame, mapping: DataFrame
) -> DataFrame:
    """As-of join each daily median to the latest index value collected by that day.

    A version is effective from the later of its collection date and the start of its month.
    Versions are reduced to the latest per effective date, unioned with the prices and
    forward-filled, which avoids joining each price to every earlier version.
    """
    period = col("time_period")
    month_start = trunc(mid_month(period), "month")
    effective_date = greatest(col("collected_at").cast("date"), month_start)
    updates = (
        filter_valid_versions(versions)
        .filter(is_month(period))
        .groupBy("item_code", effective_date.alias("price_date"))
        .agg(F.max(struct(period, *VERSION_ORDER, "data_value")).alias("version"))
    )
    prices = join_mapping_on_listing_item(
        summary.select("item_code", "price_date", "median_price"), mapping
    )
    timeline = prices.unionByName(
        join_mapping_on_index_item(updates, mapping), allowMissingColumns=True
    )
    as_of_window = Window.partitionBy(*PAIR_KEYS).orderBy("price_date")
    return (
        timeline.withColumn("known", F.max("version").over(as_of_window))
        .filter(col("version").isNull())
        .select(
            *PAIR_KEYS,
            "price_date",
            "median_price",
            col("known.time_period").alias("known_month"),
            col("known.data_value").alias("known_index"),
            col("known.collected_at").alias("known_at"),
        )
    )

"""Approximate profiles in one scan. Tasks shuffle small mergeable sketches instead of rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    xxhash64,
)

from shelfgauge.functions.periods import month_key
from shelfgauge.operators.checks import is_out_of_range
from shelfgauge.operators.quantiles import QUARTILES
from shelfgauge.operators.summary import filter_priced_listings
from shelfgauge.settings import DEFAULT_THRESHOLDS, Thresholds

# A KLL sketch of this size has a normalized rank error below 0.3% with 99% confidence.
_PRICE_SKETCH_SIZE = 1_000
# The rank error of an index percentile is at most the series size divided by this value.
_INDEX_ACCURACY = 5_000
# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
_TASKS_PER_PART = 1_000


def _coalesce_to_all(name: str) -> Column:
    return coalesce(name, lit("ALL")).alias(name)


def _estimate_columns(*names: str) -> list[Column]:
    return [col("estimates")[i].alias(name) for i, name in enumerate(names)]


def _sketch_by_item_month(listings: DataFrame, sketch: Column) -> DataFrame:
    """Pre-aggregate ``listings`` into partial counts and sketches per item and month.

    Each partial aggregate covers a bounded number of scan tasks, so no single reducer has to merge
    the sketches of every task for a hot item.
    """
    salt = floor(spark_partition_id() / _TASKS_PER_PART)
    return (
        listings.select(
            "item_code", "price_date", "sale_price", "product_id", salt.alias("part")
        )
        .groupBy(trunc("price_date", "month").alias("month"), "item_code", "part")
        .agg(count("*").alias("listings"), sketch.alias("sketch"))
        .withColumn("year_month", month_key(col("month")))
    )


def approx_price_quartiles(listings: DataFrame) -> DataFrame:
    """Estimate price quartiles per item and month, and per item over ``ALL`` months.

    Listings are scanned only to build the monthly sketches, which are merged for the rollup.
    """
    sketch = kll_sketch_agg_bigint("sale_price", _PRICE_SKETCH_SIZE)
    merged = kll_merge_agg_bigint("sketch", _PRICE_SKETCH_SIZE)
    estimates = kll_sketch_get_quantile_bigint(merged, lit(list(QUARTILES))).cast(
        "array<int>"
    )
    return (
        _sketch_by_item_month(filter_priced_listings(listings), sketch)
        .groupingSets(
            [["item_code", "year_month"], ["item_code"]], "item_code", "year_month"
        )
        .agg(F.sum("listings").alias("listings"), estimates.alias("estimates"))
        .select(
            "item_code",
            _coalesce_to_all("year_month"),
            "listings",
            *_estimate_columns("p25_price", "median_price", "p75_price"),
        )
    )


def approx_distinct_products(listings: DataFrame) -> DataFrame:
    """Estimate distinct product counts per item and month, per item, per month and in total.

    Listings are scanned only at the finest grain; coarser levels merge those sketches.
    """
    # Hash the id because the HLL sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("product_id"), _REGISTER_BITS)
    sketches = _sketch_by_item_month(
        listings.filter(col("product_id").isNotNull()), sketch
    )
    level = get(
        lit(["ITEM_MONTH", "ITEM", "MONTH", "TOTAL"]), grouping_id().cast("int")
    )
    return (
        sketches.cube("item_code", "year_month")
        .agg(
            level.alias("level"),
            F.sum("listings").alias("listings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("products"),
        )
        .select(
            "level",
            _coalesce_to_all("item_code"),
            _coalesce_to_all("year_month"),
            "listings",
            "products",
        )
    )


def approx_index_range(
    versions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Estimate each series' 1st, 50th and 99th percentiles for calibrating the range check."""
    value = col("data_value")
    return (
        versions.filter(value.isNotNull())
        .groupBy("stat_code")
        .agg(
            count("*").alias("value_count"),
            count_if(is_out_of_range(value, thresholds)).alias("outside_default"),
            percentile_approx(value, [0.01, 0.5, 0.99], _INDEX_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", *_estimate_columns("low_value", "mid_value", "high_value"))
        .drop("estimates")
    )

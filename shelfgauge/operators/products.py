"""Product-level price history and metrics. Products are keyed by item code and product id."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    expm1,
    lag,
    least,
    log,
    max_by,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from shelfgauge.functions.periods import month_key, is_in_dates
from shelfgauge.functions.rounding import round_price
from shelfgauge.operators.grouping import apply_by_key_range
from shelfgauge.operators.joins import lookup_join
from shelfgauge.operators.quantiles import (
    MEDIAN,
    group_quantiles,
    small_group_quantiles,
)
from shelfgauge.operators.sizing import prepare_for_reuse
from shelfgauge.operators.summary import ITEM_DAY_KEY, filter_priced_listings

PRODUCT_KEY = ("item_code", "product_id")

# Sorts oldest to newest. Imported listings have a null page_id, so loaded listings win ties.
LOAD_ORDER = ("collected_at", "page_id", "pos", "listing_id")


def _filter_priced_products(listings: DataFrame) -> DataFrame:
    return filter_priced_listings(listings).filter(col("product_id").isNotNull())


def _last_loaded_price(condition: Column | None = None) -> Column:
    sort_key = struct(*LOAD_ORDER)
    return max_by(
        "sale_price", sort_key if condition is None else when(condition, sort_key)
    )


def product_price_changes(listings: DataFrame) -> DataFrame:
    """Return each product's price changes and the number of days the old price was in effect.

    Listings are first deduplicated to one price per day, which bounds each window partition.
    """
    return apply_by_key_range(
        _filter_priced_products(listings), PRODUCT_KEY, _price_changes
    )


def _price_changes(rows: DataFrame) -> DataFrame:
    window = Window.partitionBy(*PRODUCT_KEY).orderBy("price_date")
    lag_cols = {
        "previous_date": lag("price_date").over(window),
        "old_price": lag("new_price").over(window),
    }
    return (
        rows.groupBy(*PRODUCT_KEY, "price_date")
        .agg(_last_loaded_price().alias("new_price"))
        .withColumns(lag_cols)
        .filter(~col("old_price").eqNullSafe(col("new_price")))
        .withColumn("days_held", datediff("price_date", lag("price_date").over(window)))
        .filter(col("old_price").isNotNull())
        .select(
            *PRODUCT_KEY,
            "price_date",
            "previous_date",
            "old_price",
            "new_price",
            "days_held",
        )
    )


def repeated_listings(listings: DataFrame) -> DataFrame:
    """Report item-days with duplicate products, with the median before and after deduplication."""
    rows = _filter_priced_products(listings)
    products = apply_by_key_range(
        rows, [*ITEM_DAY_KEY, "product_id"], _daily_duplicate_stats
    )
    totals = [
        F.sum("copies").alias("listings"),
        count("*").alias("products"),
        count_if("several_runs").alias("across_runs"),
        count_if("several_prices").alias("conflicting"),
    ]
    products = prepare_for_reuse(products.drop("product_id"))
    deduped_stats = group_quantiles(
        products, ITEM_DAY_KEY, "sale_price", MEDIAN, totals=totals
    )
    raw_stats = group_quantiles(rows, ITEM_DAY_KEY, "sale_price", MEDIAN)
    median = round_price(col("quantiles")[0])
    return (
        deduped_stats.filter(col("listings") > col("products"))
        .join(
            raw_stats.select(*ITEM_DAY_KEY, median.alias("median_all")),
            list(ITEM_DAY_KEY),
        )
        .withColumn("median_once", median)
        .drop("quantiles")
    )


def _daily_duplicate_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ITEM_DAY_KEY, "product_id").agg(
        count("*").alias("copies"),
        (F.min("api_call_id") != F.max("api_call_id")).alias("several_runs"),
        (F.min("sale_price") != F.max("sale_price")).alias("several_prices"),
        _last_loaded_price().alias("sale_price"),
    )


def anomaly_causes(
    anomalies: DataFrame, listings: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Attribute each anomaly to repricing or to a change in assortment.

    ``dates`` are the two compared dates, newest first. ``matched_change_pct`` is the geometric mean
    change of the products listed on both. The cause is REPRICING if that explains at least half of
    the median's change on a log scale, and ASSORTMENT otherwise. It is UNKNOWN if either date has
    no listing with a product id.
    """
    is_current = is_in_dates(col("price_date"), dates[:1])
    candidates = _filter_priced_products(listings).filter(
        is_in_dates(col("price_date"), dates)
    )
    anomalies = prepare_for_reuse(anomalies)
    old_price = col("before")
    new_price = col("after")
    match_stats = (
        lookup_join(
            candidates, anomalies.select("item_code"), ["item_code"], "left_semi"
        )
        .groupBy(*PRODUCT_KEY)
        .agg(
            _last_loaded_price(~is_current).alias("before"),
            _last_loaded_price(is_current).alias("after"),
        )
        .groupBy("item_code")
        .agg(
            count(new_price / old_price).alias("matched"),
            count_if(old_price.isNull()).alias("arrived"),
            count_if(new_price.isNull()).alias("departed"),
            avg(log(new_price / old_price)).alias("log_change"),
        )
    )
    explained_share = col("log_change") / log(
        col("current_median") / col("previous_median")
    )
    has_product_ids = col("matched") + least("arrived", "departed") > 0
    cause = (
        when(explained_share >= 0.5, "REPRICING")
        .when(has_product_ids, "ASSORTMENT")
        .otherwise("UNKNOWN")
    )
    return anomalies.join(match_stats, "item_code", "left").select(
        *ITEM_DAY_KEY,
        "pct_change",
        *(zeroifnull(name).alias(name) for name in ("matched", "arrived", "departed")),
        (100 * expm1("log_change")).alias("matched_change_pct"),
        cause.alias("cause"),
    )


def matched_links(listings: DataFrame) -> DataFrame:
    """Compute the mean month-over-month log price ratio of matched products per item and month.

    A product is matched if it was also priced in the previous month. Its monthly price is the
    median for that month. The metric columns are ``products``, ``matched`` and ``log_link``.
    """
    rows = _filter_priced_products(listings).withColumn(
        "month", trunc("price_date", "month")
    )
    monthly_prices = small_group_quantiles(
        rows, [*PRODUCT_KEY, "month"], "sale_price", MEDIAN, PRODUCT_KEY
    )
    price = col("quantiles")[0]
    window = Window.partitionBy(*PRODUCT_KEY).orderBy("month")
    is_consecutive = add_months(lag("month").over(window), 1) == col("month")
    log_ratio = when(is_consecutive, log(price / lag(price).over(window)))
    # Sum as decimal so the result is deterministic regardless of task completion order.
    log_sum = F.sum(col("log_ratio").cast("decimal(20,17)")).cast("double")
    return (
        monthly_prices.withColumn("log_ratio", log_ratio)
        .groupBy("item_code", "month")
        .agg(
            count("*").alias("products"),
            count("log_ratio").alias("matched"),
            try_divide(log_sum, count("log_ratio")).alias("log_link"),
        )
        .withColumn("year_month", month_key(col("month")))
        .drop("month")
    )


def matched_product_index(listings: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per item, so assortment changes do not count as inflation."""
    window = Window.partitionBy("item_code").orderBy("year_month")
    return matched_links(listings).select(
        "item_code",
        "year_month",
        "products",
        "matched",
        exp("log_link").alias("link"),
        (100 * exp(zeroifnull(F.sum("log_link").over(window)))).alias("chained_index"),
    )

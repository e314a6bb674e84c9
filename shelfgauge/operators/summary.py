"""The daily price summary, and the views of it that the price trends page shows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    percentile,
    try_divide,
    when,
    zeroifnull,
)

from shelfgauge.functions.rounding import (
    clamp,
    divide_half_away,
    from_scaled_integer,
    round_price,
)
from shelfgauge.operators.ordering import last_per_key
from shelfgauge.operators.quantiles import QUARTILES, value_band, banded_quantiles
from shelfgauge.operators.sizing import DIRECT_QUANTILE_BYTES, is_input_within_limit
from shelfgauge.sources.scratch import materialize

ITEM_DAY_KEY = ("item_code", "price_date")

# A discount rate of this many hundredths no longer fits the summary's decimal(5,2).
_DISCOUNT_OVERFLOW_BUCKET = 100_000


def filter_priced_listings(listings: DataFrame) -> DataFrame:
    """The listings that carry a real price. Null, zero and negative prices are placeholders."""
    return listings.filter(col("sale_price") > 0)


def daily_price_summary(listings: DataFrame) -> DataFrame:
    """Per item and date: count, exact quartiles, mean, range and median discount of real prices.

    Repeated listings all count. The day's name is the greatest among its listings.
    """
    rows = filter_priced_listings(listings)
    direct = is_input_within_limit(rows, DIRECT_QUANTILE_BYTES)
    measures = _aggregate_directly(rows) if direct else _aggregate_in_bands(rows)
    p25, median, p75 = (round_price(col("quantiles")[i]) for i in range(3))
    mean = divide_half_away(col("price_sum") * 100, col("size"))
    # The first rounding removes binary noise, so that a rate of exactly 0.035 rounds up.
    discount = col("discount").cast("decimal(25,14)").try_cast("decimal(5,2)")
    return measures.select(
        *ITEM_DAY_KEY,
        "item_name",
        col("size").alias("product_count"),
        median.alias("median_price"),
        from_scaled_integer(mean, 2).cast("decimal(12,2)").alias("mean_price"),
        "min_price",
        "max_price",
        p25.alias("p25_price"),
        p75.alias("p75_price"),
        discount.alias("median_discount"),
    )


def _discount_amount() -> Column:
    return col("sale_price").cast("bigint") - col("discount_price")


def _discount_rate() -> Column:
    return try_divide(_discount_amount(), col("sale_price"))


def _aggregate_directly(rows: DataFrame) -> DataFrame:
    """All measures in one aggregation, for input of a checked, modest size."""
    return rows.groupBy(*ITEM_DAY_KEY).agg(
        count("*").alias("size"),
        percentile("sale_price", list(QUARTILES)).alias("quantiles"),
        F.max("item_name").alias("item_name"),
        F.sum("sale_price").cast("decimal(30,0)").alias("price_sum"),
        F.min("sale_price").alias("min_price"),
        F.max("sale_price").alias("max_price"),
        percentile(_discount_rate(), 0.5).alias("discount"),
    )


def _aggregate_in_bands(rows: DataFrame) -> DataFrame:
    """The same measures with a bounded amount of state per item and date.

    The median discount is needed to two places only, so rates are counted per cent that they round
    to, with the extremes of each cent. If the two middle rates fall in different cents, they are
    the greatest of one and the least of the other. If they share a cent, any rate between its
    extremes rounds as their mean does.
    """
    cent = divide_half_away(100 * _discount_amount(), col("sale_price").cast("bigint"))
    cent = clamp(cent, -_DISCOUNT_OVERFLOW_BUCKET, _DISCOUNT_OVERFLOW_BUCKET)
    # One scan counts both by cent and by price band. With the name in the key, all buffers have a
    # fixed width, and rows are hashed, not sorted.
    by_cent = [*ITEM_DAY_KEY, "item_name", "cent"]
    by_band = [*ITEM_DAY_KEY, "band"]
    counted = materialize(
        rows.withColumns({"cent": cent, "band": value_band("sale_price")})
        .groupingSets([by_cent, by_band], *by_cent, "band")
        .agg(
            count("*").alias("n"),
            count("discount_price").alias("rates"),
            F.min(_discount_rate()).alias("min_rate"),
            F.max(_discount_rate()).alias("max_rate"),
            F.sum(col("sale_price").cast("decimal(10,0)")).alias("price_sum"),
            F.min("sale_price").alias("min_price"),
            F.max("sale_price").alias("max_price"),
        )
    )
    cells = counted.filter(col("band").isNull())
    bands = counted.filter(col("band").isNotNull()).select(*by_band, "n")

    def rates_through(last_cent: int) -> Column:
        frame = Window.partitionBy(*ITEM_DAY_KEY).orderBy("cent")
        return F.sum("rates").over(
            frame.rangeBetween(Window.unboundedPreceding, last_cent)
        )

    middle = (rates_through(Window.unboundedFollowing) - 1) / 2
    halves = {
        "lower": when(zeroifnull(rates_through(-1)) <= floor(middle), col("max_rate")),
        "upper": when(rates_through(Window.currentRow) > ceil(middle), col("min_rate")),
    }
    totals = (
        cells.withColumns(halves)
        .groupBy(*ITEM_DAY_KEY)
        .agg(
            F.max("item_name").alias("item_name"),
            F.sum("price_sum").alias("price_sum"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            ((F.max("lower") + F.min("upper")) / 2).alias("discount"),
        )
    )
    quartiles = banded_quantiles(
        rows, ITEM_DAY_KEY, "sale_price", QUARTILES, band_counts=bands
    )
    # Catalyst drops a left join for readers that need only count and quartiles.
    return quartiles.join(totals, list(ITEM_DAY_KEY), "left")


def summary_items(prices: DataFrame) -> DataFrame:
    """The distinct codes and names of the summary. A renamed item appears under each name.

    ``prices`` may be the daily summary or the priced listings themselves.
    """
    names = prices.select(*ITEM_DAY_KEY, "item_name").distinct()
    days = names.groupBy(*ITEM_DAY_KEY).agg(F.max("item_name").alias("item_name"))
    return days.select("item_code", "item_name").distinct()


def price_trend(summary: DataFrame, item_code: str | None = None) -> DataFrame:
    """The numbered price series of every item, or of the one given."""
    return summary.sparkSession.sql(
        """
        SELECT item_code, price_date,
               row_number() OVER (PARTITION BY item_code ORDER BY price_date) AS point_no,
               product_count, median_price, mean_price, min_price, max_price,
               p25_price, p75_price, median_discount
        FROM {summary}
        WHERE :item_code IS NULL OR item_code = :item_code
        """,
        args={"item_code": item_code},
        summary=summary,
    )


def latest_item_snapshot(summary: DataFrame) -> DataFrame:
    """Each item on its own latest date, with its discount as a percentage where it has one."""
    discount = col("median_discount")
    days = summary.select(
        *ITEM_DAY_KEY,
        "product_count",
        "median_price",
        "min_price",
        "max_price",
        when(discount > 0, discount * 100).cast("decimal(7,1)").alias("discount_pct"),
    )
    return last_per_key(days, ["item_code"], ["price_date"])

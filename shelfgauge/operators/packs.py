"""Compute prices per 100 g or 100 ml using pack sizes parsed from product names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    nanvl,
    regexp_replace,
    split,
    try_divide,
    when,
)

from shelfgauge.functions.evaluation import evaluate_once
from shelfgauge.operators.quantiles import QUARTILES, group_quantiles
from shelfgauge.operators.sizing import prepare_for_reuse
from shelfgauge.operators.summary import ITEM_DAY_KEY, filter_priced_listings

NO_UNIT = "none"

_SPACES_PATTERN = r"[\x20\u3000]*+"
# The Korean word for "pack" in composed, partially composed and decomposed Unicode forms.
_PACK_PATTERN = r"(?: 팩 | 패\u11A8 | \u1111\u1162\u11A8 )"
# Matches the first size in a name and the first pack count after it: x3, 3 packs, or 2+1.
_SIZE_AND_PACKS_PATTERN = rf"""(?isx)
    ^ .*? (?<![\d.,]) (\d++ (?:\.\d++)?) {_SPACES_PATTERN} (kg|g|ml|l) (?![a-wyz])
    (?: .*? (?: x {_SPACES_PATTERN} (\d++) | (?<!\d) (\d++) (?: {_PACK_PATTERN} | \+ (\d++) ) ) )? .*
"""


def unit_prices(listings: DataFrame) -> DataFrame:
    """Return the listing count and unit price quartiles per item, date and ``unit`` (g or ml).

    Listings with no size in their name, or a quantity of 0, are counted under the unit ``none``.
    """
    name = col("product_name")
    parts = col("parts")
    # Pre-aggregate duplicates so that each name is parsed once per item, date and price.
    offers = (
        filter_priced_listings(listings)
        .groupBy(*ITEM_DAY_KEY, name, "sale_price")
        .agg(count("*").alias("n"))
    )
    fields = split(regexp_replace(name, _SIZE_AND_PACKS_PATTERN, "$1 $2 $3$4 $5"), " ")

    def parse_number(index: int, default: int) -> Column:
        return coalesce(parts[index].try_cast("double"), lit(default))

    raw_unit = lower(parts[1])
    size = parse_number(0, 0) * when(raw_unit.isin("kg", "l"), 1000).otherwise(1)
    quantity = nanvl(size * (parse_number(2, 1) + parse_number(3, 0)), lit(0.0))
    unit = (
        when(quantity == 0, NO_UNIT).when(raw_unit.endswith("g"), "g").otherwise("ml")
    )
    parsed_offers = offers.withColumn(
        "parts", evaluate_once(when(name.rlike(_SIZE_AND_PACKS_PATTERN), fields))
    )
    prices = parsed_offers.select(
        *ITEM_DAY_KEY,
        unit.alias("unit"),
        try_divide(col("sale_price") * 100.0, quantity).alias("unit_price"),
        "n",
    )
    prices = prepare_for_reuse(prices)
    keys = [*ITEM_DAY_KEY, "unit"]
    totals = [F.sum("n").alias("listings")]
    group_stats = group_quantiles(
        prices, keys, "unit_price", QUARTILES, weight="n", totals=totals
    )
    quartile_columns = ("p25_unit_price", "median_unit_price", "p75_unit_price")
    quartiles = (
        col("quantiles")[index].alias(name)
        for index, name in enumerate(quartile_columns)
    )
    return group_stats.select(*keys, "listings", *quartiles)

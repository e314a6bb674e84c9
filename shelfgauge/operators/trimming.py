"""Daily price summary with IQR outliers removed iteratively until convergence.

Listings are scanned once and aggregated to a count per item, date and price. Nearly all groups have
few enough distinct prices to be trimmed as arrays within a single row. Larger groups are trimmed in
distributed passes. Neither strategy limits the number of iterations.
"""

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    array_size,
    ceil,
    col,
    collect_list,
    element_at,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from shelfgauge.functions.evaluation import bind, evaluate_once
from shelfgauge.functions.rounding import round_price
from shelfgauge.operators.joins import lookup_join
from shelfgauge.operators.outliers import IQR_MULTIPLIER
from shelfgauge.operators.quantiles import QUARTILES, group_quantiles
from shelfgauge.operators.sizing import VALUES_PER_ROW, prepare_for_reuse
from shelfgauge.operators.summary import ITEM_DAY_KEY, filter_priced_listings
from shelfgauge.sources.scratch import materialize

_MEASURES = (
    "rounds",
    "kept",
    "removed",
    "min_price",
    "max_price",
    "mean_price",
    "median_price",
)


def trimmed_price_summary(listings: DataFrame) -> DataFrame:
    """Return trimmed price statistics per item and date, with outlier and iteration counts."""
    prices = (
        filter_priced_listings(listings)
        .groupBy(*ITEM_DAY_KEY, "sale_price")
        .agg(F.count("*").alias("n"))
    )
    prices = materialize(prices)
    exceeds_limit = col("count") > VALUES_PER_ROW.of(prices)
    large_groups = prices.groupBy(*ITEM_DAY_KEY).count().filter(exceeds_limit)
    if large_groups.isEmpty():
        return _trim_with_arrays(prices)
    small_group_prices = lookup_join(prices, large_groups, ITEM_DAY_KEY, "left_anti")
    large_group_prices = materialize(
        lookup_join(prices, large_groups, ITEM_DAY_KEY, "left_semi")
    )
    return _trim_with_arrays(small_group_prices).unionByName(
        _trim_iteratively(large_group_prices)
    )


def _iqr_bounds(p25: Column, p75: Column) -> tuple[Column, Column]:
    """Return the inclusive lower and upper bounds for non-outliers, or nulls if the IQR is zero."""
    margin = when(p75 > p25, IQR_MULTIPLIER * (p75 - p25))
    return p25 - margin, p75 + margin


def _trim_with_arrays(prices: DataFrame) -> DataFrame:
    """Narrow an index range (``span``) over each group's sorted ``prices`` until it converges.

    ``before[i]`` is the number of listings priced below ``prices[i]``; the last entry is the total.
    """
    cumulative_count = F.sum("n").over(
        Window.partitionBy(*ITEM_DAY_KEY).orderBy("sale_price")
    )
    groups = (
        prices.withColumn("upto", cumulative_count)
        .groupBy(*ITEM_DAY_KEY)
        .agg(
            sort_array(collect_list("sale_price")).alias("prices"),
            array_prepend(sort_array(collect_list("upto")), 0).alias("before"),
        )
    )
    initial_span = _build_span(lit(0), array_size("prices"), lit(0), lit(False))
    # Each iteration converges or removes at least one distinct price, so one per price is enough.
    final_span = aggregate(
        "prices",
        initial_span,
        lambda span, _: when(span["settled"], span).otherwise(_trim_span(span)),
    )
    span, offsets = col("span"), col("before")
    price_sum = aggregate(
        sequence(span["start"], span["stop"] - 1),
        lit(0).cast("decimal(38,0)"),
        lambda acc, i: acc
        + _weighted_price(offsets[i + 1] - offsets[i], col("prices")[i]),
    )
    return groups.withColumn("span", evaluate_once(final_span)).select(
        *ITEM_DAY_KEY,
        span["rounds"].alias("rounds"),
        _span_size(span).alias("kept"),
        (element_at(offsets, -1) - _span_size(span)).alias("removed"),
        col("prices")[span["start"]].alias("min_price"),
        col("prices")[span["stop"] - 1].alias("max_price"),
        (price_sum.cast("double") / _span_size(span)).alias("mean_price"),
        round_price(_span_quantile(span, 0.5)).alias("median_price"),
    )


def _weighted_price(listing_count: Column, price: Column) -> Column:
    return listing_count.cast("decimal(16,0)") * price


def _build_span(
    start: Column, stop: Column, iterations: Column, converged: Column
) -> Column:
    fields = {"start": start, "stop": stop, "rounds": iterations, "settled": converged}
    return struct(*(value.alias(name) for name, value in fields.items()))


def _span_size(span: Column) -> Column:
    return col("before")[span["stop"]] - col("before")[span["start"]]


def _count_matching(array_col: str, predicate: Callable[[Column], Column]) -> Column:
    return array_size(F.filter(array_col, predicate))


def _span_quantile(span: Column, probability: float) -> Column:
    def price_at(rank: Column) -> Column:
        return col("prices")[
            _count_matching("before", lambda offset: offset <= rank) - 1
        ]

    rank = col("before")[span["start"]] + (_span_size(span) - 1) * probability
    lower = bind(floor(rank), price_at)
    upper = bind(ceil(rank), price_at)
    return lower * (1 - rank % 1) + upper * (rank % 1)


def _trim_span(span: Column) -> Column:
    def bounds_to_indices(bounds: Column) -> Column:
        start = _count_matching("prices", lambda price: price < bounds[0])
        stop = array_size("prices") - _count_matching(
            "prices", lambda price: price > bounds[1]
        )
        return array(greatest(span["start"], start), least(span["stop"], stop))

    def build_next_span(indices: Column) -> Column:
        changed = indices != array(span["start"], span["stop"])
        return _build_span(
            indices[0], indices[1], span["rounds"] + changed.cast("int"), ~changed
        )

    quartiles = array(_span_quantile(span, 0.25), _span_quantile(span, 0.75))
    bounds = bind(quartiles, lambda q: array(*_iqr_bounds(q[0], q[1])))
    return bind(bind(bounds, bounds_to_indices), build_next_span)


def _trim_iteratively(prices: DataFrame) -> DataFrame:
    """Trim outliers in distributed passes, recomputing only the groups that have not converged."""
    remaining, pass_results = prices, []
    for iteration in count():
        stats = materialize(_compute_group_stats(remaining))
        pass_results.append(stats.withColumn("rounds", lit(iteration)))
        unconverged = stats.filter("low > min_price OR high < max_price")
        if unconverged.isEmpty():
            break
        with_bounds = lookup_join(
            prices, unconverged.select(*ITEM_DAY_KEY, "low", "high"), ITEM_DAY_KEY
        )
        remaining = prepare_for_reuse(
            with_bounds.filter("sale_price BETWEEN low AND high").drop("low", "high")
        )
    return (
        reduce(DataFrame.unionByName, pass_results)
        .withColumn(
            "removed",
            F.max("kept").over(Window.partitionBy(*ITEM_DAY_KEY)) - col("kept"),
        )
        .filter("low = min_price AND high = max_price")
        .select(*ITEM_DAY_KEY, *_MEASURES)
    )


def _compute_group_stats(prices: DataFrame) -> DataFrame:
    """Compute each group's measures and the ``low`` and ``high`` bounds of the prices to keep."""
    price_sum = F.sum(_weighted_price(col("n"), col("sale_price")))
    totals = [
        F.sum("n").alias("kept"),
        F.min("sale_price").alias("min_price"),
        F.max("sale_price").alias("max_price"),
        (price_sum.cast("double") / F.sum("n")).alias("mean_price"),
    ]
    stats = group_quantiles(
        prices, ITEM_DAY_KEY, "sale_price", QUARTILES, weight="n", totals=totals
    )
    p25, median, p75 = (col("quantiles")[i] for i in range(3))
    low, high = _iqr_bounds(p25, p75)
    bounds = {"low": greatest("min_price", low), "high": least("max_price", high)}
    return stats.withColumns({**bounds, "median_price": round_price(median)}).drop(
        "quantiles"
    )

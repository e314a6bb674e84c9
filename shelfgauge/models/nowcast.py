"""Predict an item's official index for a month from online prices, before it is published.

The model is a linear regression of the index's log change on this and last month's matched-product
price change and on last month's index change. It minimises absolute errors, because both prices
and index values contain extreme outliers.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, exp, greatest, lit, trunc, zeroifnull

from shelfgauge.functions.periods import mid_month, month_key
from shelfgauge.models.movements import log_change, clamp_log_change
from shelfgauge.operators.comparison import (
    PAIR_KEYS,
    filter_monthly_periods,
    join_mapping_on_index_item,
)
from shelfgauge.operators.inflation import value_at_month_offset
from shelfgauge.operators.products import matched_links
from shelfgauge.operators.summary import filter_priced_listings
from shelfgauge.sources.scratch import materialize

FEATURES = ("intercept", "price_change", "last_price_change", "last_index_change")

# Errors below this all get the same weight, which keeps the reweighting stable.
_ERROR_FLOOR = 0.002
_IRLS_ITERATIONS = 5
# Shrinks the coefficients towards zero (no change) when there are very few training rows.
_RIDGE_PENALTY = 0.02


def cpi_nowcast(
    listings: DataFrame, index: DataFrame, mapping: DataFrame, trained_through: str
) -> DataFrame:
    """Fit on the months up to ``trained_through`` and predict each mapping pair's later months."""
    examples = materialize(_build_examples(listings, index, mapping))
    is_training = col("year_month") <= trained_through
    coefficients = fit(examples.filter(is_training & col("index_change").isNotNull()))
    predicted_change = clamp_log_change(_linear_predictor(coefficients))
    return examples.filter(~is_training).select(
        *PAIR_KEYS,
        "year_month",
        "previous_index",
        "actual_index",
        (col("previous_index") * exp(predicted_change)).alias("predicted_index"),
    )


def fit(training: DataFrame) -> np.ndarray:
    """Fit coefficients for ``FEATURES`` by iteratively reweighted least squares.

    Each iteration computes the sums for the normal equations in one aggregation. The sums use
    decimals, so they do not depend on row order.
    """
    terms = [*FEATURES, "index_change"]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = [
        f"sum(CAST(weight * {terms[i]} * {terms[j]} AS decimal(28,14)))"
        for i, j in pairs
    ]
    coefficients = np.zeros(len(FEATURES))
    for _ in range(_IRLS_ITERATIONS):
        abs_error = F.abs(col("index_change") - _linear_predictor(coefficients))
        weighted = training.withColumn(
            "weight", 1 / greatest(abs_error, lit(_ERROR_FLOOR))
        )
        moments = np.zeros((len(terms), len(terms)))
        for (i, j), total in zip(
            pairs, weighted.selectExpr(*sums).first(), strict=True
        ):
            moments[i, j] = moments[j, i] = total or 0
        penalty = _RIDGE_PENALTY * np.eye(len(FEATURES))
        coefficients = np.linalg.solve(moments[:-1, :-1] + penalty, moments[:-1, -1])
    return coefficients


def _linear_predictor(coefficients: np.ndarray) -> Column:
    return sum(
        col(name) * float(coef)
        for name, coef in zip(FEATURES, coefficients, strict=True)
    )


def _build_examples(
    listings: DataFrame, index: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Build one row of features and target per mapping pair and month.

    The previous month must have prices and a positive index value.
    """
    prices = (
        filter_priced_listings(listings)
        .select("item_code", trunc("price_date", "month").alias("month"))
        .distinct()
        .select("item_code", month_key(col("month")).alias("year_month"))
        .join(matched_links(listings), ["item_code", "year_month"], "left")
        .withColumn("price_change", clamp_log_change(zeroifnull("log_link")))
        .withColumn(
            "last_price_change",
            value_at_month_offset("price_change", ["item_code"], -1),
        )
        .filter(col("last_price_change").isNotNull())
        .withColumnRenamed("item_code", "kostat_code")
    )
    # Each index row supplies features for the next month, whose value is used only as the target.
    current = col("index_value")
    lagged, target = (
        value_at_month_offset("index_value", PAIR_KEYS, offset) for offset in (-1, 1)
    )
    cpi = join_mapping_on_index_item(filter_monthly_periods(index), mapping).select(
        *PAIR_KEYS,
        month_key(add_months(mid_month(col("year_month")), 1)).alias("next_month"),
        current.alias("previous_index"),
        target.alias("actual_index"),
        lit(1.0).alias("intercept"),
        zeroifnull(log_change(lagged, current)).alias("last_index_change"),
        log_change(current, target).alias("index_change"),
    )
    cpi = cpi.filter(col("previous_index") > 0).withColumnRenamed(
        "next_month", "year_month"
    )
    return prices.join(cpi, ["kostat_code", "year_month"])

"""Aggregate expressions shared across operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    covar_pop,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from shelfgauge.functions.rounding import clamp


def concat_ordered(text: Column, sort_key: Column, separator: str) -> Column:
    """Concatenate non-null strings by ascending ``sort_key``. Only for groups of bounded size."""
    entry = when(text.isNotNull(), struct(sort_key.alias("at"), text.alias("text")))
    return array_join(sort_array(collect_list(entry))["text"], separator)


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_variance, clamp(pearson, -1.0, 1.0))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean, clamped to the input range to guard against rounding error.

    Weights must be positive.
    """
    mean = F.sum(value * weight.cast("double")) / F.sum(weight).cast("double")
    return clamp(mean, F.min(value), F.max(value))

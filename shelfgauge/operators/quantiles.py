"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` merges all of a group's distinct values in one task. That is fastest for
small inputs but a bottleneck for large ones, which instead use a two-pass selection that shuffles
only counts:

1. Count each group's values in coarse bands, and find the bands that contain the target ranks.
2. Count each distinct value in those bands, and locate the ranks using cumulative counts.

A value's band is the floor of its square root, so a group of 32-bit prices has at most 46,341
bands of at most 92,681 distinct values each, regardless of its row count.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    floor,
    lit,
    percentile,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from shelfgauge.operators.joins import lookup_join
from shelfgauge.operators.sizing import (
    DIRECT_QUANTILE_BYTES,
    ROWS_PER_TASK,
    is_input_within_limit,
)
from shelfgauge.sources.scratch import materialize

QUARTILES = (0.25, 0.5, 0.75)
MEDIAN = (0.5,)

_BUCKETS = 2**20


def group_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Sequence[float],
    *,
    weight: str | None = None,
    totals: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per key with a ``quantiles`` array and any extra aggregates in ``totals``.

    The ``value`` column must be non-negative; nulls are ignored. ``weight`` names an optional
    frequency column. Keys must not be null.
    """
    frequency = col(weight) if weight else lit(1)
    if is_input_within_limit(rows, DIRECT_QUANTILE_BYTES):
        quantiles = percentile(value, list(probabilities), frequency).alias("quantiles")
        return rows.groupBy(*keys).agg(*totals, quantiles)
    quantiles_df = banded_quantiles(rows, keys, value, probabilities, weight).drop(
        "size"
    )
    if not totals:
        return quantiles_df
    return rows.groupBy(*keys).agg(*totals).join(quantiles_df, list(keys), "left")


def value_band(value: str) -> Column:
    return floor(sqrt(value))


def banded_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Sequence[float],
    weight: str | None = None,
    band_counts: DataFrame | None = None,
) -> DataFrame:
    """Compute ``size`` and ``quantiles`` by two-pass selection for each key with a non-null value.

    To skip the first pass, supply precomputed ``band_counts`` with the keys, ``band`` and ``n``.
    """
    values = rows.filter(col(value).isNotNull()).select(
        *keys,
        value_band(value).alias("band"),
        col(value).alias("value"),
        (col(weight) if weight else lit(1)).alias("n"),
    )
    if band_counts is None:
        band_counts = values.groupBy(*keys, "band").agg(F.sum("n").alias("n"))
    bands = _with_cumulative_counts(band_counts, keys, "band")
    offset = col("upto") - col("n")
    rank_conditions = (
        (offset <= ceil(_quantile_rank(q))) & (floor(_quantile_rank(q)) < col("upto"))
        for q in probabilities
    )
    target_bands = (
        bands.filter(reduce(or_, rank_conditions))
        .withColumn("below", offset)
        .drop("upto", "n")
    )

    band_window = Window.partitionBy(*keys, "band").orderBy("value")
    value_counts = (
        lookup_join(values, target_bands, [*keys, "band"])
        .groupBy(*keys, "band", "size", "below", "value")
        .agg(F.sum("n").alias("n"))
        .withColumn("upto", col("below") + F.sum("n").over(band_window))
    )
    return _interpolate(value_counts, keys, probabilities)


def small_group_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Sequence[float],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``quantiles`` per key, optimized for high-cardinality keys with mostly small groups.

    Rows are first counted per hash bucket, which needs only a small shuffle. No group is larger
    than its bucket, so only groups in skewed buckets use two-pass selection; the rest are sorted.
    ``partition_by`` may be a subset of the keys, so a downstream step can reuse the partitioning.
    ``value`` must not be null.
    """
    if is_input_within_limit(rows, DIRECT_QUANTILE_BYTES):
        return group_quantiles(rows, keys, value, probabilities)
    partition_by = partition_by or keys
    bucket = pmod(xxhash64(*partition_by), _BUCKETS).alias("bucket")
    rows = rows.select(*keys, bucket, col(value).alias("value"), lit(1).alias("n"))

    def compute_by_sorting(df: DataFrame) -> DataFrame:
        ranked = _with_cumulative_counts(df.repartition(*partition_by), keys, "value")
        return _interpolate(ranked, keys, probabilities)

    bucket_counts = rows.groupBy("bucket").count()
    skewed_buckets = materialize(
        bucket_counts.filter(col("count") > ROWS_PER_TASK.of(rows))
    )
    if skewed_buckets.isEmpty():
        return compute_by_sorting(rows).drop("size")
    unskewed_quantiles = compute_by_sorting(
        lookup_join(rows, skewed_buckets, ["bucket"], "left_anti")
    )
    skewed_rows = lookup_join(rows, skewed_buckets, ["bucket"], "left_semi")
    return unskewed_quantiles.unionByName(
        banded_quantiles(skewed_rows, keys, "value", probabilities)
    ).drop("size")


def _with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add each group's cumulative count (``upto``) and total count (``size``)."""
    window = Window.partitionBy(*keys).orderBy(order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {"upto": F.sum("n").over(window), "size": F.sum("n").over(full_window)}
    )


def _quantile_rank(probability: float) -> Column:
    """Return the quantile's zero-based fractional rank within the group's sorted values."""
    return (col("size") - 1) * probability


def _interpolate(
    ranked: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    def value_at(rank: Column) -> Column:
        return F.min(when(col("upto") > rank, col("value")))

    def compute_quantile(probability: float) -> Column:
        rank = _quantile_rank(probability)
        lower = value_at(floor(rank))
        upper = value_at(ceil(rank))
        # Use the exact formula from Spark's ``percentile`` so both plans are bit-identical.
        interpolated = (ceil(rank) - rank) * lower + (rank - floor(rank)) * upper
        return when(lower == upper, lower).otherwise(interpolated)

    quantiles = array(*map(compute_quantile, probabilities)).alias("quantiles")
    return ranked.groupBy(*keys, "size").agg(quantiles)

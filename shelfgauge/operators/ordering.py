"""Skew-resistant ordering operations that avoid shuffling all rows of a key to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from shelfgauge.sources.scratch import materialize


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``. Nulls sort first."""
    return _select_one_per_key(df, keys, order_by, max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``."""
    return _select_one_per_key(df, keys, order_by, min_by)


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Deduplicate with ``agg_func``. With partial aggregation, each task shuffles one row per key."""
    non_key_struct = struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(non_key_struct, struct(*order_by)).alias("chosen")
    )
    return deduplicated.select(*keys, "chosen.*")


def top_rows(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows, numbered from 1 in a leading ``rank_no`` column."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )


def with_block_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition each key's ordered rows into task-sized blocks and add the ``block`` number.

    A window partitioned by key and block is safe under skew. Cross-block results can then be
    computed from one row per block. Range boundaries are sampled, so read the result only once
    or materialize it.
    """
    blocks = df.repartitionByRange(*keys, *order_by).withColumn(
        "block", spark_partition_id()
    )
    # Give each block its own partition; the window's hash shuffle would put several in one task.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartitionById(num_partitions, "block")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``amount`` per key, including the current row, as ``output_col``.

    ``order_by`` must have no ties, and ``keys`` must not contain nulls.
    """
    window = Window.partitionBy(*keys, "block").orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    partial_sums = materialize(
        with_block_number(df, keys, order_by).withColumn(
            output_col, F.sum(amount).over(window)
        )
    )

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        partial_sums.groupBy(*keys, "block")
        .agg(F.sum(amount).alias("subtotal"))
        .select(
            *keys,
            "block",
            zeroifnull(F.sum("subtotal").over(preceding_window)).alias("carried")
        )
    )
    totals = partial_sums.join(block_offsets, [*keys, "block"])
    return totals.select(
        *df.columns, (col(output_col) + col("carried")).alias(output_col)
    )

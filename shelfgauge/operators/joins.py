"""Join a large, possibly skewed table to a lookup table using broadcasting or salting."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from shelfgauge.operators import sizing
from shelfgauge.sources.scratch import materialize

LookupJoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Skew is measured per hash bucket, which bounds the size of the broadcast salt counts.
_SALT_BUCKETS = 1_000_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: LookupJoinType = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup``, which must have one row per key, handling skewed join keys.

    Unless ``df`` is trivially small, ``lookup`` is materialized and sized first. A small lookup is
    broadcast to avoid shuffling ``df``; adaptive execution alone would only switch to a broadcast
    after that shuffle. Otherwise the skewed keys are salted.
    """
    on = list(on)
    if sizing.is_input_within_limit(df, sizing.TRIVIAL_BYTES):
        return df.join(lookup, on, how)
    lookup = materialize(lookup)
    if _can_broadcast(lookup):
        return df.join(broadcast(lookup), on, how)
    return _salted_join(df, lookup, on, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it is within the byte and row limits."""
    materialized = materialize(df)
    return broadcast(materialized) if _can_broadcast(materialized) else materialized


def _can_broadcast(materialized: DataFrame) -> bool:
    within_byte_limit = sizing.is_input_within_limit(
        materialized, sizing.BROADCAST_BYTES
    )
    return within_byte_limit and materialized.count() <= sizing.BROADCAST_ROWS.of(
        materialized
    )


def _salted_join(
    df: DataFrame, lookup: DataFrame, on: list[str], how: LookupJoinType
) -> DataFrame:
    """Salt skewed buckets in proportion to their size, replicate their lookup rows, and join."""
    # Cast to string so that equal keys of different types, such as int and bigint, hash the same.
    bucket = pmod(xxhash64(*(col(key).cast("string") for key in on)), _SALT_BUCKETS)
    skewed_buckets = materialize(
        df.groupBy(bucket.alias("salt_bucket"))
        .agg(ceil(count("*") / sizing.ROWS_PER_TASK.of(df)).alias("salts"))
        .filter(col("salts") > 1)
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        bucketed = side.withColumn("salt_bucket", bucket)
        bucketed = bucketed.join(broadcast(skewed_buckets), "salt_bucket", "left")
        return bucketed.withColumn("salt", salt).drop("salt_bucket", "salts")

    salt_count = coalesce("salts", lit(1))
    # A retried task keeps its partition id, so this salt is deterministic, unlike a random one.
    salted_df = add_salt(df, pmod(spark_partition_id(), salt_count))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), salt_count - 1)))
    return salted_df.join(replicated_lookup, [*on, "salt"], how).drop("salt")

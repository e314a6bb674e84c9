"""Stored intermediate tables, and the input rules that several operators share."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from typing import ParamSpec

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from shelfgauge.operators.sizing import Limit, is_input_within_limit
from shelfgauge.sources.scratch import new_scratch_folder, short_lived_scratch

Arguments = ParamSpec("Arguments")

# A stored table is broadcast only if it is within both of these.
BROADCAST_BYTES = Limit("spark.shelfgauge.llm.broadcastBytes", 8 * 1024 * 1024)
BROADCAST_ROWS = Limit("spark.shelfgauge.llm.broadcastRows", 500_000)

_STAGING_CONF = {
    # Once a result is in shared storage, nothing can need the shuffle files that led to it.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split a join's hot keys even where the step after it then needs its own shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_SAMPLE_BUCKETS = 1 << 48


def store(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` into the shared scratch folder, where they outlive any executor."""
    return _write(rows, new_scratch_folder(rows.sparkSession, "rows"))


def stored(step: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Make ``step`` store its result, and then remove the tables that it stored on the way."""

    @wraps(step)
    def run(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        given = next(a for a in (*args, *kwargs.values()) if isinstance(a, DataFrame))
        folder = new_scratch_folder(given.sparkSession, step.__name__.strip("_"))
        with short_lived_scratch():
            return _write(step(*args, **kwargs), folder)

    return run


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Measure a stored table, and mark it for broadcast if it is within the limits.

    Beyond them both sides of the join are shuffled, and adaptive execution splits the hot keys.
    It cannot do that for a side that comes straight from an aggregation, hence the storing.
    """
    small = is_input_within_limit(
        table, BROADCAST_BYTES
    ) and table.count() <= BROADCAST_ROWS.of(table)
    return broadcast(table) if small else table


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Leave out rows without an id, and of rows that share one keep the greatest ``content``."""
    rows = rows.filter(col(key).isNotNull())
    repeated = rows.groupBy(key).count().filter(col("count") > 1).select(key)
    if repeated.isEmpty():
        return rows
    whole = struct("*")
    chosen = (
        rows.join(repeated, key, "left_semi")
        .groupBy(key)
        .agg(max_by(whole, struct(content, to_json(whole))).alias("row"))
        .select("row.*")
    )
    return chosen.unionByName(rows.join(repeated, key, "left_anti"))


def sample_filter(population: int, size: int, *identity: str) -> Column:
    """A repeatable condition that about ``size`` of ``population`` rows meet; all do, if fewer."""
    slots = math.ceil(_SAMPLE_BUCKETS * min(1.0, size / max(population, 1)))
    return pmod(xxhash64(*identity), lit(_SAMPLE_BUCKETS)) < slots


def _write(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    with _temporary_conf_defaults(spark, _STAGING_CONF):
        rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, values: dict[str, str]
) -> Iterator[None]:
    """Apply, for the length of a block, those of the settings that the user has not made."""
    unset = [name for name in values if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, values[name])
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)

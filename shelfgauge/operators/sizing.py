"""Input size checks for choosing between a simple query plan and a scalable one.

Both plans always return the same rows. Each limit can be overridden in the Spark session config.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfgauge.sources.scratch import materialize

_MEGABYTE = 1024 * 1024


@dataclass(frozen=True)
class Limit:
    """A Spark session config key and its default value."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum input size for which recomputing a result is cheaper than materializing it.
TRIVIAL_BYTES = Limit("spark.shelfgauge.trivialBytes", 16 * _MEGABYTE)
# Maximum input size for which any group's distinct values fit in one aggregation buffer.
DIRECT_QUANTILE_BYTES = Limit("spark.shelfgauge.directQuantileBytes", 256 * _MEGABYTE)
# A table is broadcast only if it is within both of these limits.
BROADCAST_BYTES = Limit("spark.shelfgauge.broadcastBytes", 32 * _MEGABYTE)
BROADCAST_ROWS = Limit("spark.shelfgauge.broadcastRows", 1_000_000)
# A key with more rows than this is treated as skewed and split across tasks.
ROWS_PER_TASK = Limit("spark.shelfgauge.rowsPerTask", 2_000_000)
# Target rows per key range when shuffling small groups. Each range is sorted by one task.
ROWS_PER_RANGE = Limit("spark.shelfgauge.rowsPerRange", 200_000)
# Maximum number of values per group to collect into a single row's arrays.
VALUES_PER_ROW = Limit("spark.shelfgauge.valuesPerRow", 200_000)
# On-disk input size per range in a range-partitioned write. Sorting needs many times this size.
WRITE_TASK_BYTES = Limit("spark.shelfgauge.writeTaskBytes", 8 * _MEGABYTE)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source files of ``df`` without triggering a Spark job.

    Spark reports a very large default for sources of unknown size.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def is_input_within_limit(df: DataFrame, limit: Limit) -> bool:
    """Return whether the total source file size of ``df`` is known to be within ``limit``."""
    return estimate_input_bytes(df) <= limit.of(df)


def prepare_for_reuse(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame shared by several plan branches, unless it is cheap to recompute."""
    return df if is_input_within_limit(df, TRIVIAL_BYTES) else materialize(df)

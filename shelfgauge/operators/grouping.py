"""Process high-cardinality grouping keys with a single shuffle of unaggregated rows.

Spark runs a partial aggregation before it shuffles. When most groups have a single row, that
removes almost no rows and widens each with the aggregation buffers. Hash partitioning then
separates adjacent rows, which would have compressed well together.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from shelfgauge.operators.sizing import ROWS_PER_RANGE

# Number of hash buckets used to detect skew, which bounds the counts collected to the driver.
_BUCKETS = 2**14
# Enough partitions to keep a machine's cores busy with modest input.
_MIN_RANGE_PARTITIONS = 16


def apply_by_key_range(
    df: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to ``df`` by key range. It must never combine rows with different keys.

    The input is range-partitioned by ``keys``, so the task count scales with its size, and
    aggregations and windows whose keys include these need no further shuffle.

    Range partitioning cannot split a group, so rows are first counted per hash bucket to detect
    skew. A bucket that exceeds the average by a quarter of the target partition size may hold a hot
    key. Its rows go to ``transform`` without repartitioning, so ``transform`` should start with an
    aggregation that reduces them before the shuffle.
    """
    bucket = pmod(xxhash64(*keys), _BUCKETS)
    counts = dict(df.groupBy(bucket).count().collect())
    total = sum(counts.values())
    target_rows = ROWS_PER_RANGE.of(df)
    skewed = {
        bucket_id: n
        for bucket_id, n in counts.items()
        if n > total / _BUCKETS + target_rows / 4
    }
    num_partitions = max(
        _MIN_RANGE_PARTITIONS, math.ceil((total - sum(skewed.values())) / target_rows)
    )
    is_skewed = bucket.isin(list(skewed))
    non_skewed_df = transform(
        df.filter(~is_skewed).repartitionByRange(num_partitions, *keys)
    )
    return (
        non_skewed_df.unionByName(transform(df.filter(is_skewed)))
        if skewed
        else non_skewed_df
    )

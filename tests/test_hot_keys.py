"""Tests that the operators for large and skewed inputs match their direct equivalents."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, spark_partition_id, when

from shelfgauge.operators import sizing, trimming
from shelfgauge.operators.joins import lookup_join
from shelfgauge.operators.ordering import with_block_number, with_running_total
from shelfgauge.operators.quantiles import group_quantiles, small_group_quantiles
from shelfgauge.queries import operations, prices
from shelfgauge.sources.tables import RAW_LISTINGS
from tests.support.builders import listings
from tests.support.compare import collect_as_dicts, assert_rows_equal
from tests.support.plans import get_physical_plan
from tests.support.settings import configured

QUANTILE_PROBABILITIES = (0.0, 0.25, 0.5, 0.95, 1.0)
NON_NEGATIVE_INTEGERS = st.one_of(
    st.integers(0, 30), st.integers(9_700, 10_300), st.integers(0, 2**40)
)


@pytest.fixture
def skewed(spark):
    """6,000 rows in 12 partitions. Half have the hot key 0, and a few have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 99 != 0, col("id") % 50)
    return spark.range(6000, numPartitions=12).withColumn("key", key)


@pytest.mark.parametrize("quantiles_of", [group_quantiles, small_group_quantiles])
@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    groups=st.lists(
        st.lists(NON_NEGATIVE_INTEGERS, min_size=1), min_size=20, max_size=40
    )
)
def test_group_quantiles_are_exact(spark, large_input_plans, quantiles_of, groups):
    df = spark.createDataFrame(
        list(enumerate(groups)), "key int, numbers array<bigint>"
    )
    df = df.select("key", explode("numbers").alias("number"))
    actual = dict(quantiles_of(df, ["key"], "number", QUANTILE_PROBABILITIES).collect())
    for key, numbers in enumerate(groups):
        assert actual[key] == pytest.approx(
            np.quantile(numbers, QUANTILE_PROBABILITIES), rel=1e-12
        )


@pytest.mark.parametrize("query", [operations.run_reliability, prices.unit_prices])
def test_small_and_large_input_plans_match_exactly(request, spark, data_dir, query):
    expected = query(spark, str(data_dir / "sf0.1")).collect()
    request.getfixturevalue("large_input_plans")
    assert set(query(spark, str(data_dir / "sf0.1")).collect()) == set(expected)


def test_array_and_iterative_trimmed_means_match_exactly(spark):
    counts_df = spark.range(50).selectExpr(
        "'A' AS item_code",
        "DATE '2026-03-01' AS price_date",
        "int(2000000011 + id * 7919) AS sale_price",
        "1000000007 + id AS n",
    )
    assert (
        trimming._trim_with_arrays(counts_df).collect()
        == trimming._trim_iteratively(counts_df).collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_rows", [1000, 3], ids=["broadcast", "salted"])
def test_lookup_join_matches_plain_join(
    spark, large_input_plans, skewed, how, broadcast_rows
):
    lookup_df = spark.range(20).selectExpr("id AS key", "id * 2 AS fact")
    limits = {
        sizing.BROADCAST_ROWS.setting: broadcast_rows,
        sizing.ROWS_PER_TASK.setting: 250,
    }
    with configured(spark, limits):
        joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert ("salt" in get_physical_plan(joined_df)) == (broadcast_rows < 20)
    assert_rows_equal(joined_df, collect_as_dicts(skewed.join(lookup_df, "key", how)))


def test_salting_distributes_hot_key_across_partitions(
    spark, large_input_plans, skewed
):
    with configured(
        spark, {sizing.BROADCAST_ROWS.setting: 0, sizing.ROWS_PER_TASK.setting: 250}
    ):
        joined_df = lookup_join(skewed, spark.range(1).toDF("key"), ["key"])
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] <= 1500


def test_hot_key_is_split_into_balanced_blocks(large_input_plans, skewed):
    block_sizes_df = (
        with_block_number(skewed, ["key"], ["id"]).groupBy("key", "block").count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] <= 1200


def test_running_total_matches_window_sum_across_blocks(large_input_plans, skewed):
    df, amount = skewed.dropna(), col("id") % 7
    expected_df = df.withColumn(
        "total", F.sum(amount).over(Window.partitionBy("key").orderBy("id"))
    )
    assert_rows_equal(
        with_running_total(df, ["key"], ["id"], amount, "total"),
        collect_as_dicts(expected_df),
    )


def test_is_input_within_limit_requires_known_size(spark, tables):
    file_df = tables.add(RAW_LISTINGS, *listings([1])).select("item_code")
    unknown_size_df = spark.createDataFrame([("A",)], "item_code string")
    assert sizing.is_input_within_limit(
        file_df.join(file_df, "item_code"), sizing.TRIVIAL_BYTES
    )
    assert not sizing.is_input_within_limit(
        file_df.union(unknown_size_df), sizing.TRIVIAL_BYTES
    )

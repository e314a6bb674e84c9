"""Tests that small groups are range-partitioned in one shuffle and large ones are pre-aggregated."""

from datetime import date

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from shelfgauge.operators import products, sizing
from shelfgauge.operators.grouping import apply_by_key_range
from shelfgauge.sources.tables import RAW_LISTINGS
from tests.support.builders import DAY, NOW, listings
from tests.support.compare import collect_as_dicts, assert_rows_equal, values
from tests.support.plans import get_physical_plan, find_shuffles
from tests.support.settings import configured

MAR_8 = date(2026, 3, 8)
MAR_15 = date(2026, 3, 15)


@pytest.fixture
def short_ranges(spark):
    with configured(spark, {sizing.ROWS_PER_RANGE.setting: 100}):
        yield


@pytest.fixture(params=[8, 1000], ids=["some-groups-heavy", "all-groups-light"])
def odd_listings(request, spark, tables):
    """Edge-case listings: null keys and run IDs, placeholder prices, and a duplicate listing ID."""
    with configured(spark, {sizing.ROWS_PER_RANGE.setting: request.param}):
        yield tables.add(
            RAW_LISTINGS,
            *listings([40], product_id="p", api_call_id="later", collected_at=NOW),
            *listings([10, 10], product_id="p", listing_id=900),
            *listings([12], product_id="p", collected_at=None),
            *listings([40, None, 0], product_id="p", price_date=MAR_8),
            *listings([45], product_id="p", price_date=MAR_15),
            *listings([20, 20], product_id="", api_call_id=None),
            *listings([25], product_id="", price_date=None),
            *listings([1, 2, 3], product_id=None),
            *listings([5, 6, 7], product_id="p", item_code=None),
            *listings([8], product_id="p", item_code=None, price_date=MAR_8),
        )


def group_sizes(rows):
    return rows.groupBy("key").count()


def create_keyed_range_df(spark, key_expr, num_rows=6000):
    return spark.range(num_rows, numPartitions=30).withColumn("key", expr(key_expr))


@pytest.mark.parametrize(
    "key", ["id div 2", "if(id % 5 = 0, 0, id)", "if(id % 5 = 0, NULL, id)"]
)
def test_apply_by_key_range_matches_direct_aggregation(spark, short_ranges, key):
    df = create_keyed_range_df(spark, key)
    assert_rows_equal(
        apply_by_key_range(df, ["key"], group_sizes), collect_as_dicts(group_sizes(df))
    )


@pytest.mark.parametrize("count", [2000, 6000])
def test_partition_size_stays_bounded_as_skewed_input_grows(spark, short_ranges, count):
    def count_by_partition(rows):
        return rows.groupBy(spark_partition_id()).count()

    df = create_keyed_range_df(spark, "if(id % 5 = 0, 0, id)", count)
    assert (
        max(values(apply_by_key_range(df, ["key"], count_by_partition), "count")) <= 200
    )


def test_repeated_listings_range_partitions_only_required_columns(tables):
    df = tables.add(RAW_LISTINGS, *listings([1, 2], product_id="p"))
    plan = get_physical_plan(products.repeated_listings(df))
    [product_shuffle] = [
        shuffle for shuffle in find_shuffles(plan) if "product_id" in shuffle.columns
    ]
    required_cols = {
        *products.PRODUCT_KEY,
        *products.LOAD_ORDER,
        "price_date",
        "sale_price",
        "api_call_id",
    }
    assert product_shuffle == ("rangepartitioning", required_cols)


def test_repeated_listings_handles_edge_cases(odd_listings, either_plan):
    duplicates_df = products.repeated_listings(odd_listings)
    assert values(duplicates_df, *duplicates_df.columns) == [
        ("A", DAY, 6, 2, 1, 1, 16, 30)
    ]
    assert products.repeated_listings(odd_listings.limit(0)).isEmpty()


def test_product_price_changes_uses_single_shuffle(tables):
    df = tables.add(RAW_LISTINGS, *listings([1, 2], product_id="p"))
    plan = get_physical_plan(products.product_price_changes(df))
    required_cols = {
        *products.PRODUCT_KEY,
        *products.LOAD_ORDER,
        "price_date",
        "sale_price",
    }
    assert find_shuffles(plan) == [("rangepartitioning", required_cols)]


def test_product_price_changes_handles_edge_cases(odd_listings):
    changes_df = products.product_price_changes(odd_listings)
    assert values(changes_df, *changes_df.columns) == [
        ("A", "", DAY, None, 25, 20, None),
        ("A", "p", MAR_15, MAR_8, 40, 45, 14),
        (None, "p", MAR_8, DAY, 7, 8, 7),
    ]
    assert products.product_price_changes(odd_listings.limit(0)).isEmpty()

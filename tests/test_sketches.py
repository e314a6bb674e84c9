"""Test sketch error bounds, including on groups large enough to trigger sketch compression."""

import math

import pytest
from pyspark.sql.functions import col, exp, expr, least, lit, randn

from shelfgauge.queries import index, prices
from shelfgauge.sources.tables import RAW_INDEX, RAW_LISTINGS
from tests.support.compare import connect_duckdb


@pytest.fixture(scope="module")
def long_groups(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("long")
    lognormal_value = exp(randn(1) + 9)
    columns = {
        "item_code": least(col("id") % 9, lit(2)),
        "stat_code": col("id") % 2,
        "price_date": expr("date_add(DATE '2026-01-01', CAST(id % 59 AS INT))"),
        "product_id": col("id") % 200_003,
        "sale_price": lognormal_value,
        "data_value": lognormal_value / 100,
    }
    df = spark.range(600_000, numPartitions=16).withColumns(columns)
    for table in (RAW_LISTINGS, RAW_INDEX):
        table.conform(df).write.parquet(f"{folder}/{table.name}.parquet")
    return str(folder)


@pytest.fixture(params=["long", "messy", "empty"])
def folder(request, generated, long_groups):
    return long_groups if request.param == "long" else generated[request.param].root


def fetch_exact_values(folder, query):
    """Run the query in DuckDB and return its last column, keyed by the preceding columns."""
    with connect_duckdb(folder) as connection:
        return {row[:-1]: row[-1] for row in connection.sql(query).fetchall()}


def assert_within_rank_error(estimates, sorted_values, quantiles, rank_error):
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = max(1, math.floor((quantile - rank_error) * len(sorted_values)))
        max_rank = min(
            len(sorted_values),
            math.ceil((quantile + rank_error) * len(sorted_values)) + 1,
        )
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_price_quartiles_are_within_rank_error(spark, folder):
    query = """
        SELECT item_code, slice, list_sort(list(sale_price))
        FROM raw_listings, unnest([strftime(price_date, '%Y%m'), 'ALL']) slices (slice)
        WHERE sale_price > 0
        GROUP BY ALL
    """
    exact_by_group = fetch_exact_values(folder, query)
    rows = prices.approx_price_quartiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact_by_group)
    for row in rows:
        assert row.listings == len(exact_by_group[row[:2]])
        assert_within_rank_error(
            row[3:], exact_by_group[row[:2]], (0.25, 0.5, 0.75), 0.01
        )


def test_approx_index_range_is_within_rank_error(spark, folder):
    query = """
        SELECT stat_code, list_sort(list(data_value))
        FROM raw_index WHERE data_value IS NOT NULL GROUP BY ALL
    """
    exact_by_group = fetch_exact_values(folder, query)
    rows = index.approx_index_range(spark, folder).collect()
    assert sorted(row[:1] for row in rows) == sorted(exact_by_group)
    for row in rows:
        sorted_values = exact_by_group[row[:1]]
        assert row[1:3] == (
            len(sorted_values),
            sum(not 30 <= value <= 250 for value in sorted_values),
        )
        assert_within_rank_error(row[3:], sorted_values, (0.01, 0.5, 0.99), 0.002)


def test_approx_distinct_product_counts_are_within_five_percent(spark, folder):
    query = """
        SELECT ['ITEM_MONTH', 'ITEM', 'MONTH', 'TOTAL'][grouping(item_code, slice) + 1],
               coalesce(item_code, 'ALL'), coalesce(slice, 'ALL'),
               count(*), count(DISTINCT product_id)
        FROM (SELECT *, strftime(price_date, '%Y%m') AS slice FROM raw_listings)
        WHERE product_id IS NOT NULL
        GROUP BY CUBE (item_code, slice)
        HAVING count(*) > 0
    """
    exact_by_group = fetch_exact_values(folder, query)
    rows = prices.approx_distinct_products(spark, folder).collect()
    assert sorted(row[:-1] for row in rows) == sorted(exact_by_group)
    for row in rows:
        assert row.products == pytest.approx(exact_by_group[row[:-1]], rel=0.05)

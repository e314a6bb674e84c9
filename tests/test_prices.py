import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from shelfgauge.operators.summary import daily_price_summary
from shelfgauge.operators.trimming import trimmed_price_summary
from shelfgauge.queries import prices
from shelfgauge.sources.tables import RAW_LISTINGS
from tests.support.builders import DAY, listings
from tests.support.compare import assert_rows_equal, values

INT_MAX = 2**31 - 1
WEEK = timedelta(weeks=1)

pytestmark = pytest.mark.usefixtures("either_plan")


def make_listings_by_item(prices_by_item, **columns):
    return [
        row
        for item_code, item_prices in prices_by_item.items()
        for row in listings(item_prices, item_code=item_code, **columns)
    ]


def test_quartiles_round_half_even_and_mean_rounds_half_up(tables):
    prices_by_item = {
        "A": [100, 101],
        "B": [101, 102],
        "C": [1] * 7 + [2],
        "D": [INT_MAX, INT_MAX - 1, INT_MAX],
        "placeholders": [None, 0, -1],
    }
    summary_df = daily_price_summary(
        tables.add(RAW_LISTINGS, *make_listings_by_item(prices_by_item))
    )
    assert values(
        summary_df, "item_code", "p25_price", "median_price", "p75_price", "mean_price"
    ) == [
        ("A", 100, 100, 101, Decimal("100.50")),
        ("B", 101, 102, 102, Decimal("101.50")),
        ("C", 1, 1, 1, Decimal("1.13")),
        ("D", INT_MAX - 1, INT_MAX, INT_MAX, Decimal("2147483646.67")),
    ]


def test_median_discount_is_unclamped_and_rounds_ties_away_from_zero(tables):
    cases = [
        ([None], None),
        ([0], "1.00"),
        ([1200, None], "-0.20"),
        ([965], "0.04"),
        ([1035], "-0.04"),
        ([970, 960], "0.04"),
        ([974, 971, 960, 956], "0.03"),
        ([1_000_990], "-999.99"),
        ([1_000_995], None),
        ([5_000_000, -4_998_000], "0.00"),
    ]
    rows = [
        {"item_code": str(case_index), "sale_price": 1000, "discount_price": price}
        for case_index, (discount_prices, _) in enumerate(cases)
        for price in discount_prices
    ]
    summary_df = daily_price_summary(tables.add(RAW_LISTINGS, *rows))
    actual = [
        discount for _, discount in values(summary_df, "item_code", "median_discount")
    ]
    assert actual == [expected and Decimal(expected) for _, expected in cases]


def test_anomaly_requires_change_above_twice_iqr_since_previous_date_in_table(
    spark, tables
):
    def make_prices(median):
        return [median - 100, median, median + 100]

    previous = {
        "on-the-line": [1000],
        "up": [1000],
        "down": [1000],
        "flat": [1000],
        "huge": [1],
    }
    current = {
        "on-the-line": make_prices(1200),
        "up": make_prices(1201),
        "down": make_prices(799),
        "flat": [5000, 5000],
        "huge": make_prices(INT_MAX - 100),
        "skipped-a-week": make_prices(5000),
    }
    tables.add(
        RAW_LISTINGS,
        *make_listings_by_item({"skipped-a-week": [1000]}, price_date=DAY - 2 * WEEK),
    )
    tables.add(
        RAW_LISTINGS,
        *make_listings_by_item(previous, price_date=DAY - WEEK),
        *make_listings_by_item(current),
    )
    assert values(
        prices.price_anomalies(spark, tables.root), "item_code", "pct_change"
    ) == [
        ("down", Decimal("-20.10")),
        ("huge", None),
        ("up", Decimal("20.10")),
    ]


def test_anomaly_causes_distinguish_repricing_from_assortment_change(spark, tables):
    def make_product_listings(item_code, price_date, **prices_by_product):
        base_row = {"item_code": item_code, "price_date": price_date}
        return [
            {**base_row, "product_id": p, "sale_price": price}
            for p, price in prices_by_product.items()
        ]

    for item_code in ("dearer", "restocked"):
        tables.add(
            RAW_LISTINGS, *make_product_listings(item_code, DAY - WEEK, a=100, b=110)
        )
    tables.add(RAW_LISTINGS, *make_product_listings("dearer", DAY, a=200, b=220))
    tables.add(
        RAW_LISTINGS,
        *make_product_listings("restocked", DAY, a=100, c=500, d=501, e=502, f=503),
    )
    causes_df = prices.anomaly_causes(spark, tables.root)
    assert values(
        causes_df, "item_code", "matched", "arrived", "departed", "cause"
    ) == [
        ("dearer", 2, 0, 0, "REPRICING"),
        ("restocked", 1, 4, 1, "ASSORTMENT"),
    ]
    assert values(causes_df, "matched_change_pct") == pytest.approx([0, 100])


def test_price_trend_binds_item_code_as_parameter(spark, tables):
    sql_injection = "A' OR '1'='1"
    for day in (date(2026, 1, 4), date(2026, 3, 1)):
        tables.add(
            RAW_LISTINGS,
            *make_listings_by_item({"A": [1], sql_injection: [2]}, price_date=day),
        )
    trend_df = prices.price_trend(spark, tables.root, sql_injection)
    assert values(trend_df, "item_code", "point_no") == [
        (sql_injection, 1),
        (sql_injection, 2),
    ]


def compute_expected_trim(item_code, item_prices):
    retained, iterations = np.array(item_prices), 0
    while True:
        q1, q3 = np.percentile(retained, [25, 75])
        inliers = retained[
            (retained >= q1 - 2 * (q3 - q1)) & (retained <= q3 + 2 * (q3 - q1))
        ]
        if q1 == q3 or len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    return {
        "item_code": item_code,
        "price_date": DAY,
        "rounds": iterations,
        "kept": len(retained),
        "removed": len(item_prices) - len(retained),
        "min_price": retained.min(),
        "max_price": retained.max(),
        "mean_price": retained.mean(),
        "median_price": round(np.median(retained)),
    }


def test_outlier_trimming_iterates_until_convergence(tables):
    rng = random.Random(3)
    prices_by_item = {
        f"skewed-{n}": [
            int(rng.lognormvariate(8, 2)) + 1 for _ in range(rng.randrange(1, 200))
        ]
        for n in range(25)
    }
    prices_by_item |= {
        "doubling": [2**n for n in range(31)],
        "no-spread": [5] * 9 + [9999],
        "on-the-fence": [80, 100, 105, 110, 130],
        "low": [1, 1000, 1001, 1002, 1003],
        "top": [INT_MAX, INT_MAX - 1, INT_MAX - 2, INT_MAX - 3, 1],
    }
    expected = [
        compute_expected_trim(item_code, item_prices)
        for item_code, item_prices in prices_by_item.items()
    ]
    assert max(row["rounds"] for row in expected) >= 5
    listings_df = tables.add(
        RAW_LISTINGS,
        *make_listings_by_item(prices_by_item),
        *make_listings_by_item({"low": [None, 0, -4]}),
    )
    assert_rows_equal(trimmed_price_summary(listings_df), expected)

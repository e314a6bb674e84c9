from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from shelfgauge.functions import parsing, periods, rounding
from shelfgauge.sources.literals import create_literal_df
from tests.support.settings import configured


def apply_column_function(spark, function, cases, data_type="string"):
    df = create_literal_df(
        spark, {"given": data_type}, [{"given": value} for value in cases]
    )
    return dict(df.select("given", function(col("given"))).collect())


def test_parse_price(spark):
    cases = {
        "15000": 15000,
        "1,500,000": 1500000,
        " -7 ": -7,
        "+2147483647": 2147483647,
    }
    cases |= dict.fromkeys(
        [None, "", "N/A", "12.5", "1e3", "1 000", "2147483648", "12L"]
    )
    assert apply_column_function(spark, parsing.parse_price, cases) == cases


def test_parse_decimal(spark):
    texts = {
        "115.71": "115.71",
        "0.5": "0.50",
        "2.675": "2.68",
        "-2.675": "-2.68",
        " 1e2 ": "100",
    }
    cases = {text: Decimal(number) for text, number in texts.items()}
    cases |= {"1e-999999999": 0, "0e50": 0}
    cases |= dict.fromkeys(
        [None, "", "-", "null", "NaN", "1,000", "1e8", "1e999999999"]
    )
    assert apply_column_function(spark, parsing.parse_decimal, cases) == cases


def test_parse_date(spark):
    cases = {"2026-1-5": date(2026, 1, 5), "2024-02-29": date(2024, 2, 29)}
    invalid_dates = [
        "2026-02-30",
        "2026-01",
        "2026-01-05 10:00",
        "2026-01-05\n",
        "20260105",
    ]
    cases |= dict.fromkeys(invalid_dates)
    assert apply_column_function(spark, parsing.parse_date, cases) == cases


def test_parse_json_object_requires_single_valid_object(spark):
    cases = {
        " {} ": {},
        '{"a": 1, "b": null, "c": [2]}': {"a": "1", "b": None, "c": "[2]"},
    }
    # Synthetic documents, deliberately malformed for this test.
    malformed = ["", "[]", "null", "{} x", "{}}", "{},{}", "{}]}"]
    malformed += ["{'a': 1}", '{"a": NaN}', '{"a": 01}']
    cases |= dict.fromkeys(malformed)
    assert apply_column_function(spark, parsing.parse_json_object, cases) == cases


def test_mid_month_returns_null_for_invalid_months(spark):
    cases = {"202602": date(2026, 2, 15)}
    cases |= dict.fromkeys(
        ["2026Q1", "2026", "202613", "202600", "000001", "202602\n", ""]
    )
    assert apply_column_function(spark, periods.mid_month, cases) == cases


def test_month_range():
    assert periods.month_range(date(2025, 12, 31), date(2026, 1, 1)) == [
        "202512",
        "202601",
    ]
    assert periods.month_range(date(2026, 2, 1), date(2026, 1, 1)) == []


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_timestamp_functions_ignore_session_time_zone(spark, zone):
    # Daylight saving time starts in New York on this date: clocks skip from 02:00 to 03:00.
    start = periods.timestamp_literal(datetime(2026, 3, 8, 1, 30))
    end = periods.timestamp_literal(datetime(2026, 3, 8, 2, 45, 0, 1))
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        df = spark.range(1).select(
            periods.hour_start(end), periods.seconds_between(start, end)
        )
        assert tuple(df.first()) == (datetime(2026, 3, 8, 2), Decimal("4500.000001"))


def test_integer_division_rounding_matches_exact_fractions(spark):
    operands_df = spark.range(-400, 400).selectExpr(
        "id div 8 AS n", "pmod(id, 8) + 1 AS d"
    )
    n, d = col("n"), col("d")
    result_df = operands_df.select(
        n, d, rounding.divide_half_even(n, d), rounding.divide_half_away(n, d)
    )
    for numerator, denominator, half_even, half_away in result_df.collect():
        exact = Fraction(numerator, denominator)
        assert half_even == round(exact)
        assert half_away == int(exact + Fraction(1 if numerator > 0 else -1, 2))

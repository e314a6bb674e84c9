"""Audit the raw tables for constraint violations, since Parquet does not enforce constraints."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, when, zeroifnull

from shelfgauge.operators.index_pages import VERSION_KEY

_FACETS = range(1, 5)


def _any_null(*columns: str) -> Column:
    return reduce(or_, (col(name).isNull() for name in columns))


def _any_longer_than(max_length: int, *columns: str) -> Column:
    return reduce(or_, (length(name) > max_length for name in columns))


def _listing_rules() -> dict[str, Column]:
    return {
        "required_null": _any_null(
            "collected_at", "item_code", "price_date", "api_call_id"
        ),
        "item_code_length": _any_longer_than(10, "item_code"),
        "item_name_length": _any_longer_than(100, "item_name"),
        "product_id_length": _any_longer_than(30, "product_id"),
    }


def _index_rules() -> dict[str, Column]:
    code_columns = ["stat_code", *(f"item_code{n}" for n in _FACETS)]
    name_columns = ["stat_name", *(f"item_name{n}" for n in _FACETS)]
    is_mart_input = ~_any_null("item_code1", "data_value")
    return {
        "required_null": _any_null(
            "collected_at", "stat_code", "time_period", "api_call_id"
        ),
        "code_length": _any_longer_than(20, *code_columns)
        | _any_longer_than(10, "time_period"),
        "name_length": _any_longer_than(200, *name_columns)
        | _any_longer_than(50, "unit_name"),
        "mart_name_null": is_mart_input & _any_null("item_name1"),
        "mart_weight_overflow": is_mart_input & (F.abs("weight") >= 1_000_000),
        "mart_period_length": is_mart_input & _any_longer_than(6, "time_period"),
    }


def _count_violations(
    df: DataFrame, rules: Mapping[str, Column], run_log: DataFrame
) -> DataFrame:
    """Count violations of each rule and of ``unknown_run`` in one scan, pre-aggregated by run."""
    counts = (
        count_if(is_violation).alias(rule) for rule, is_violation in rules.items()
    )
    per_run = df.groupBy("api_call_id").agg(count("*").alias("rows"), *counts)
    return (
        per_run.join(run_log, col("api_call_id") == col("id"), "left")
        .withColumn("unknown_run", when(col("id").isNull(), col("rows")))
        .agg(*(zeroifnull(F.sum(rule)).alias(rule) for rule in [*rules, "unknown_run"]))
        .unpivot([], None, "rule", "violations")
    )


def constraint_violations(
    listings: DataFrame, versions: DataFrame, run_log: DataFrame
) -> DataFrame:
    """Count the violating rows per raw table and rule. A row may violate several rules."""
    duplicates = (
        versions.filter(col("item_code1").isNotNull())
        .groupBy(*VERSION_KEY)
        .agg((count("*") - 1).alias("surplus"))
        .agg(zeroifnull(F.sum("surplus")).alias("violations"))
        .withColumn("rule", lit("duplicate_key"))
    )
    audits = {
        "raw_listings": _count_violations(listings, _listing_rules(), run_log),
        "raw_index": _count_violations(versions, _index_rules(), run_log).unionByName(
            duplicates
        ),
    }
    tagged = (
        audit.select(lit(name).alias("table_name"), "*")
        for name, audit in audits.items()
    )
    return reduce(DataFrame.unionByName, tagged)

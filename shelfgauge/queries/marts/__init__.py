"""Queries that show the effect of each refresh mode on stale marts.

A refresh query rebuilds the marts from the raw rows collected before ``built_on``, and then
refreshes them from all raw rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfgauge.functions.periods import timestamp_literal
from shelfgauge.plans import marts, retraction
from shelfgauge.queries.inputs import DEFAULT_AS_OF, start_of_day, create_scratch_store
from shelfgauge.sources.folder import Folder
from shelfgauge.sources.literals import create_literal_df
from shelfgauge.sources.store import Store
from shelfgauge.sources.tables import (
    DAILY_SUMMARY,
    INDEX_TREE,
    MONTHLY_INDEX,
    RAW_INDEX,
    RAW_LISTINGS,
    RUN_LOG,
    Table,
)

DEFAULT_BUILT_ON = date(2026, 2, 1)
DEFAULT_FORCED_DATE = date(2026, 1, 4)
DEFAULT_FORCED_MONTH = "202512"

_PASS_COLUMNS = {
    "pass_no": "int",
    "mart": "string",
    "rows_written": "bigint",
    "rows_total": "bigint",
}


def summary_incremental(
    spark: SparkSession,
    path: str,
    built_on: date = DEFAULT_BUILT_ON,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the summary after an incremental refresh, flagging inserted rows as ``added``."""
    store = create_scratch_store(Folder(spark, path), RAW_LISTINGS)
    marts.refresh_summary(store, start_of_day(built_on), collected_before=built_on)
    marts.refresh_summary(store, start_of_day(as_of))
    return _read_mart_with_flag(store, DAILY_SUMMARY, as_of, "added")


def refresh_summary_date(
    spark: SparkSession,
    path: str,
    price_date: date = DEFAULT_FORCED_DATE,
    built_on: date = DEFAULT_BUILT_ON,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the summary after recomputing one date, flagging its rows as ``refreshed``."""
    store = create_scratch_store(Folder(spark, path), RAW_LISTINGS)
    marts.refresh_summary(store, start_of_day(built_on), collected_before=built_on)
    marts.refresh_summary(store, start_of_day(as_of), price_date)
    return _read_mart_with_flag(store, DAILY_SUMMARY, as_of, "refreshed")


def index_incremental(
    spark: SparkSession,
    path: str,
    built_on: date = DEFAULT_BUILT_ON,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the index mart after an incremental refresh, flagging inserted rows as ``added``."""
    store = create_scratch_store(Folder(spark, path), RAW_INDEX)
    marts.refresh_index(store, start_of_day(built_on), collected_before=built_on)
    marts.refresh_index(store, start_of_day(as_of))
    return _read_mart_with_flag(store, MONTHLY_INDEX, as_of, "added").drop(
        "parent_code"
    )


def refresh_index_month(
    spark: SparkSession,
    path: str,
    year_month: str = DEFAULT_FORCED_MONTH,
    built_on: date = DEFAULT_BUILT_ON,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the index mart with parent codes, flagging one recomputed month as ``refreshed``."""
    folder = Folder(spark, path)
    store = create_scratch_store(folder, RAW_INDEX)
    tree = folder.read(INDEX_TREE)
    marts.refresh_index(
        store, start_of_day(built_on), collected_before=built_on, tree=tree
    )
    marts.refresh_index(store, start_of_day(as_of), year_month)
    return _read_mart_with_flag(store, MONTHLY_INDEX, as_of, "refreshed")


def late_data_refresh(
    spark: SparkSession,
    path: str,
    built_on: date = DEFAULT_BUILT_ON,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Recompute mart keys affected by late-arriving data and return their old and new values."""
    store = create_scratch_store(Folder(spark, path), RAW_LISTINGS, RAW_INDEX)
    marts.refresh_marts(store, start_of_day(built_on), collected_before=built_on)
    return marts.repair_late_keys(store, built_on, start_of_day(as_of))


def refresh_marts(
    spark: SparkSession,
    path: str,
    price_date: date = DEFAULT_FORCED_DATE,
    year_month: str = DEFAULT_FORCED_MONTH,
    built_on: date = DEFAULT_BUILT_ON,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Count written and total rows per mart for initial, incremental, repeat and forced passes."""
    store = create_scratch_store(Folder(spark, path), RAW_LISTINGS, RAW_INDEX)
    passes = [
        {"now": start_of_day(built_on), "collected_before": built_on},
        {"now": start_of_day(as_of)},
        {"now": start_of_day(as_of)},
        {
            "now": start_of_day(as_of),
            "price_date": price_date,
            "year_month": year_month,
        },
    ]
    counts = []
    for pass_no, kwargs in enumerate(passes, start=1):
        rows_written = marts.refresh_marts(store, **kwargs)
        for mart in (DAILY_SUMMARY, MONTHLY_INDEX):
            values = (
                pass_no,
                mart.name,
                rows_written[mart.name],
                store.read(mart).count(),
            )
            counts.append(dict(zip(_PASS_COLUMNS, values, strict=True)))
    return create_literal_df(spark, _PASS_COLUMNS, counts)


def retract_failed_runs(
    spark: SparkSession, path: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Retract failed runs and return the affected mart keys with their old and new values."""
    store = create_scratch_store(Folder(spark, path), RAW_LISTINGS, RAW_INDEX, RUN_LOG)
    marts.refresh_marts(store, start_of_day(as_of))
    return retraction.retract_failed_runs(store, start_of_day(as_of))


def _read_mart_with_flag(
    store: Store, mart: Table, computed_on: date, flag_name: str
) -> DataFrame:
    is_computed_on_date = col("computed_at") == timestamp_literal(computed_on)
    return (
        store.read(mart).withColumn(flag_name, is_computed_on_date).drop("computed_at")
    )

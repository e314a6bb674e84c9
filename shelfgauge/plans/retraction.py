"""Delete rows loaded by failed runs so that re-collecting the data does not double-count it."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct, zeroifnull

from shelfgauge.operators.index_values import ITEM_MONTH_KEY, filter_valid_versions
from shelfgauge.operators.joins import lookup_join
from shelfgauge.operators.summary import filter_priced_listings
from shelfgauge.plans.marts import (
    EXPIRED_MONTHS_KEY,
    recompute_index_keys,
    recompute_summary_keys,
)
from shelfgauge.plans.parallel import run_concurrently
from shelfgauge.sources.scratch import materialize
from shelfgauge.sources.store import Store
from shelfgauge.sources.tables import (
    DAILY_SUMMARY,
    MONTHLY_INDEX,
    RAW_INDEX,
    RAW_LISTINGS,
    RUN_LOG,
    Table,
)


def retract_failed_runs(store: Store, now: datetime) -> DataFrame:
    """Delete the raw rows of every FAILED run and recompute the affected keys in both marts.

    Returns one row per mart key that lost a contributing row, with its old and new value. Keys with
    no remaining rows are deleted from their mart. All four tables are updated atomically.
    """
    with store.transaction():
        failed_runs = store.read(RUN_LOG).filter(col("status") == "FAILED")
        failed_run_ids = materialize(
            failed_runs.select(col("id").alias("api_call_id")).distinct()
        )
        summary_report, index_report = run_concurrently(
            store.spark,
            lambda: _retract_listings(store, failed_run_ids, now),
            lambda: _retract_versions(store, failed_run_ids, now),
        )
    return summary_report.unionByName(index_report)


def _retract_listings(
    store: Store, failed_run_ids: DataFrame, now: datetime
) -> DataFrame:
    keys = _find_affected_keys(
        store,
        DAILY_SUMMARY,
        filter_priced_listings(_delete_run_rows(store, RAW_LISTINGS, failed_run_ids)),
    )
    # Keep the summaries of expired months: their raw listings are no longer there to recompute from.
    months = set(DAILY_SUMMARY.months_in(keys)) - set(
        store.mark(EXPIRED_MONTHS_KEY) or ()
    )
    store.delete(DAILY_SUMMARY, keys.select(*DAILY_SUMMARY.key), months)
    recomputed = recompute_summary_keys(store, keys, now).withColumnRenamed(
        "product_count", "count"
    )
    return _build_retraction_report(DAILY_SUMMARY, keys, recomputed, "median_price")


def _retract_versions(
    store: Store, failed_run_ids: DataFrame, now: datetime
) -> DataFrame:
    def select_contributing_versions(versions: DataFrame) -> DataFrame:
        return filter_valid_versions(versions).withColumnRenamed(
            "time_period", "year_month"
        )

    keys = _find_affected_keys(
        store,
        MONTHLY_INDEX,
        select_contributing_versions(
            _delete_run_rows(store, RAW_INDEX, failed_run_ids)
        ),
    )
    remaining = select_contributing_versions(
        store.read(RAW_INDEX, MONTHLY_INDEX.months_in(keys))
    )
    remaining_counts = remaining.groupBy(*ITEM_MONTH_KEY).count()
    recomputed = recompute_index_keys(store, keys, now).join(
        remaining_counts, list(ITEM_MONTH_KEY)
    )
    return _build_retraction_report(MONTHLY_INDEX, keys, recomputed, "index_value")


def _delete_run_rows(store: Store, table: Table, run_ids: DataFrame) -> DataFrame:
    """Delete and return the runs' rows. Reads are snapshots, so the result survives the delete."""
    deleted_rows = lookup_join(store.read(table), run_ids, run_ids.columns, "left_semi")
    store.delete(table, run_ids)
    return deleted_rows


def _find_affected_keys(
    store: Store, mart: Table, deleted_rows: DataFrame
) -> DataFrame:
    deleted_counts = deleted_rows.groupBy(*mart.key).agg(
        count("*").alias("removed_rows")
    )
    existing_rows = store.read(mart).select(*mart.key, struct("*").alias("old"))
    return materialize(deleted_counts.join(existing_rows, list(mart.key), "left"))


def _build_retraction_report(
    mart: Table, keys: DataFrame, recomputed: DataFrame, measure: str
) -> DataFrame:
    return keys.join(recomputed, list(mart.key), "left").select(
        lit(mart.name).alias("mart"),
        "item_code",
        col(mart.month_of).cast("string").alias("period"),
        "removed_rows",
        zeroifnull("count").alias("remaining_rows"),
        col("old")[measure].cast("decimal(12,2)").alias("old_value"),
        col(measure).cast("decimal(12,2)").alias("new_value"),
    )

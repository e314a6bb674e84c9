"""Refresh the daily price summary and monthly index marts.

The default refresh is incremental: it inserts missing keys and leaves existing ones unchanged. To
apply late-arriving listings or revised values to an existing key, force a refresh of its date or
month, or run a repair. Written rows have ``computed_at`` set to ``now`` and are returned unless
documented otherwise.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit

from shelfgauge.functions.periods import (
    month_key_from_date,
    month_range,
    is_in_dates,
    timestamp_literal,
)
from shelfgauge.operators.grouping import apply_by_key_range
from shelfgauge.operators.hierarchy import parent_codes
from shelfgauge.operators.index_values import (
    ITEM_MONTH_KEY,
    monthly_cpi_index,
    filter_valid_versions,
)
from shelfgauge.operators.joins import lookup_join
from shelfgauge.operators.sizing import prepare_for_reuse
from shelfgauge.operators.summary import (
    ITEM_DAY_KEY,
    daily_price_summary,
    filter_priced_listings,
)
from shelfgauge.plans.parallel import run_concurrently
from shelfgauge.sources.scratch import materialize
from shelfgauge.sources.store import Store
from shelfgauge.sources.tables import (
    DAILY_SUMMARY,
    MONTHLY_INDEX,
    DEFAULT_MONTH_PARTITION,
    RAW_INDEX,
    RAW_LISTINGS,
    Table,
)

# State key under which the retention job records the months whose listings were dropped.
EXPIRED_MONTHS_KEY = "retention/expired_months"


def refresh_marts(
    store: Store,
    now: datetime,
    price_date: date | None = None,
    year_month: str | None = None,
    collected_before: date | None = None,
) -> dict[str, int]:
    """Refresh both marts in one transaction and return the number of rows written to each.

    ``price_date`` and ``year_month`` recompute that period instead of refreshing incrementally.
    ``collected_before`` excludes newer raw rows, for a point-in-time rebuild of the marts.
    """
    with store.transaction():
        summary_count, index_count = run_concurrently(
            store.spark,
            lambda: refresh_summary(store, now, price_date, collected_before).count(),
            lambda: refresh_index(store, now, year_month, collected_before).count(),
        )
    return {DAILY_SUMMARY.name: summary_count, MONTHLY_INDEX.name: index_count}


def refresh_summary(
    store: Store,
    now: datetime,
    price_date: date | None = None,
    collected_before: date | None = None,
) -> DataFrame:
    """Insert missing item-days into the summary, or upsert those for ``price_date``."""
    with store.transaction():
        if price_date:
            listings = _filter_collected_before(
                read_listings_for_dates(store, [price_date]), collected_before
            )
            return recompute_summaries(store, listings, now)
        listings = _read_incremental_rows(store, RAW_LISTINGS, collected_before)
        if store.has(DAILY_SUMMARY):
            existing_rows = store.read(DAILY_SUMMARY)
            missing_keys = item_day_keys(listings).join(
                existing_rows, list(ITEM_DAY_KEY), "left_anti"
            )
            listings = _filter_collected_before(
                _read_listings_for_keys(store, missing_keys), collected_before
            )
        return store.append(
            DAILY_SUMMARY, _with_computed_at(daily_price_summary(listings), now)
        )


def recompute_summaries(store: Store, listings: DataFrame, now: datetime) -> DataFrame:
    """Upsert the summaries for the item-days in ``listings``, which must contain all their rows.

    Existing summaries for expired months are preserved, since their source listings were dropped.
    """
    with store.transaction():
        summaries = daily_price_summary(listings)
        if expired_months := store.mark(EXPIRED_MONTHS_KEY):
            summaries = summaries.join(
                store.read(DAILY_SUMMARY, expired_months),
                list(ITEM_DAY_KEY),
                "left_anti",
            )
        return store.upsert(DAILY_SUMMARY, _with_computed_at(summaries, now))


def recompute_summary_keys(store: Store, keys: DataFrame, now: datetime) -> DataFrame:
    """Recompute the summaries for the given item-day keys, which must be distinct."""
    with store.transaction():
        return recompute_summaries(store, _read_listings_for_keys(store, keys), now)


def refresh_index(
    store: Store,
    now: datetime,
    year_month: str | None = None,
    collected_before: date | None = None,
    tree: DataFrame | None = None,
) -> DataFrame:
    """Insert missing item-months into the index mart, or upsert those for ``year_month``.

    Existing parent codes are preserved. Missing ones are looked up in ``tree``, if provided.
    """
    with store.transaction():
        if year_month:
            months = [year_month, DEFAULT_MONTH_PARTITION]
            rows = monthly_cpi_index(
                _filter_collected_before(
                    store.read(RAW_INDEX, months), collected_before
                )
            )
            rows = _with_tree_parent(rows.filter(col("year_month") == year_month), tree)
            rows = _with_stored_parent(rows, store.read(MONTHLY_INDEX, months))
            return store.upsert(MONTHLY_INDEX, _with_computed_at(rows, now))
        # A key missing from the mart had no value at the last refresh, so all its values are new.
        versions = _read_incremental_rows(store, RAW_INDEX, collected_before)
        if store.has(MONTHLY_INDEX):
            rows = _missing_index_rows(store, versions)
        elif tree is None:
            return _build_index(store, versions, now)
        else:
            rows = monthly_cpi_index(versions)
        return store.append(
            MONTHLY_INDEX, _with_computed_at(_with_tree_parent(rows, tree), now)
        )


def recompute_index_keys(store: Store, keys: DataFrame, now: datetime) -> DataFrame:
    """Recompute the given distinct item-month keys, deleting any that no longer have a value."""
    with store.transaction():
        keys = prepare_for_reuse(keys.select(*ITEM_MONTH_KEY))
        months = MONTHLY_INDEX.months_in(keys)
        # Aggregate first to reduce skew. Catalyst pushes the join down if the keys can be broadcast.
        rows = monthly_cpi_index(store.read(RAW_INDEX, months))
        rows = rows.join(keys, keys.columns, "left_semi")
        rows = _with_stored_parent(rows, store.read(MONTHLY_INDEX, months))
        store.delete(MONTHLY_INDEX, keys, months)
        return store.append(MONTHLY_INDEX, _with_computed_at(rows, now))


def repair_late_keys(store: Store, since: date, now: datetime) -> DataFrame:
    """Recompute existing keys in both marts that have raw rows collected at or after ``since``.

    Returns one row per repaired key, with its late-arriving row count and its old and new values.
    """
    is_late = col("collected_at") >= timestamp_literal(since)

    def repair_summary() -> DataFrame:
        listings = filter_priced_listings(store.read(RAW_LISTINGS)).filter(is_late)
        keys = _find_late_keys(store, DAILY_SUMMARY, listings, "median_price")
        return _build_repair_report(
            DAILY_SUMMARY,
            keys,
            recompute_summary_keys(store, keys, now),
            "median_price",
        )

    def repair_index() -> DataFrame:
        versions = filter_valid_versions(store.read(RAW_INDEX)).withColumnRenamed(
            "time_period", "year_month"
        )
        keys = _find_late_keys(
            store, MONTHLY_INDEX, versions.filter(is_late), "index_value"
        )
        return _build_repair_report(
            MONTHLY_INDEX, keys, recompute_index_keys(store, keys, now), "index_value"
        )

    with store.transaction():
        summary_report, index_report = run_concurrently(
            store.spark, repair_summary, repair_index
        )
    return summary_report.unionByName(index_report)


def item_day_keys(listings: DataFrame) -> DataFrame:
    """Return the distinct summary keys affected by ``listings``."""
    return filter_priced_listings(listings).select(*ITEM_DAY_KEY).distinct()


def item_month_keys(versions: DataFrame) -> DataFrame:
    """Return the distinct index mart keys affected by ``versions``, with or without a value."""
    key_columns = col("time_period").alias("year_month"), col("item_code1").alias(
        "item_code"
    )
    return (
        versions.filter(col("item_code1").isNotNull()).select(*key_columns).distinct()
    )


def read_listings_between(store: Store, start: date, end: date) -> DataFrame:
    """Read the listings in an inclusive date range, scanning only its month partitions."""
    listings = store.read(RAW_LISTINGS, month_range(start, end))
    return listings.filter(col("price_date").between(start, end))


def read_listings_for_dates(store: Store, dates: Collection[date]) -> DataFrame:
    """Read the listings for the given price dates, scanning only their month partitions."""
    months = {month_key_from_date(day) for day in dates}
    return store.read(RAW_LISTINGS, months).filter(
        is_in_dates(col("price_date"), dates)
    )


def _read_listings_for_keys(store: Store, keys: DataFrame) -> DataFrame:
    """Read all listings for the given item-day keys.

    The distinct dates have low cardinality, so they are collected and used to prune the scan.
    """
    keys = prepare_for_reuse(keys.select(*ITEM_DAY_KEY))
    dates = [row.price_date for row in keys.select("price_date").distinct().collect()]
    return lookup_join(
        read_listings_for_dates(store, dates), keys, ITEM_DAY_KEY, "left_semi"
    )


def _build_index(store: Store, versions: DataFrame, now: datetime) -> DataFrame:
    """Populate an empty index mart in one shuffle: each task aggregates and writes a period range.

    This does not help when parent codes are joined, as the join would lose the range partitioning.
    """
    rows = apply_by_key_range(
        versions, ["time_period", "item_code1"], monthly_cpi_index
    )
    return store.append(MONTHLY_INDEX, _with_computed_at(rows, now), in_ranges=True)


def _missing_index_rows(store: Store, versions: DataFrame) -> DataFrame:
    """Return index rows for item-months that have a value in ``versions`` but are not in the mart.

    The missing keys are found without shuffling names or values. ``versions`` is then pruned by
    their months (few enough to collect) and by the minimum of each key's latest ``collected_at``.
    """
    collected_at = col("collected_at")
    valid_versions = filter_valid_versions(versions).withColumnRenamed(
        "time_period", "year_month"
    )
    existing_keys = (
        store.read(MONTHLY_INDEX)
        .select(*ITEM_MONTH_KEY, lit(True).alias("stored"))
        .dropna()
    )
    # One aggregation over the union uses less memory than an aggregation plus a sort-merge join.
    missing_keys = (
        valid_versions.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*ITEM_MONTH_KEY)
        .agg(F.max(collected_at).alias("newest"), F.max("stored").alias("stored"))
        .filter(col("stored").isNull())
    )
    # Collect the timestamp as a string, since it may be outside Python's datetime range.
    min_collected_at = F.min("newest").cast("string")
    months, since = missing_keys.agg(
        collect_set(MONTHLY_INDEX.month()), min_collected_at
    ).first()
    is_candidate = (
        collected_at >= lit(since).cast("timestamp_ntz")
    ) | collected_at.isNull()
    rows = monthly_cpi_index(
        versions.filter(is_candidate & RAW_INDEX.month().isin(months))
    )
    return rows.join(
        store.read(MONTHLY_INDEX, months), list(ITEM_MONTH_KEY), "left_anti"
    )


def _read_incremental_rows(
    store: Store, table: Table, collected_before: date | None
) -> DataFrame:
    """Read the raw rows no default refresh has consumed, or all rows before ``collected_before``."""
    if collected_before:
        return _filter_collected_before(store.read(table), collected_before)
    return store.take_unseen(table, "refresh")


def _filter_collected_before(rows: DataFrame, cutoff: date | None) -> DataFrame:
    return (
        rows.filter(col("collected_at") < timestamp_literal(cutoff)) if cutoff else rows
    )


def _with_computed_at(rows: DataFrame, now: datetime) -> DataFrame:
    return rows.withColumn("computed_at", timestamp_literal(now))


def _with_tree_parent(rows: DataFrame, tree: DataFrame | None) -> DataFrame:
    if tree is None:
        return rows
    return rows.drop("parent_code").join(parent_codes(tree), "item_code", "left")


def _with_stored_parent(rows: DataFrame, existing_rows: DataFrame) -> DataFrame:
    parents = existing_rows.select(
        *ITEM_MONTH_KEY, col("parent_code").alias("stored_parent")
    )
    parents = parents.filter(col("stored_parent").isNotNull())
    parent_code = coalesce("stored_parent", "parent_code")
    return rows.join(parents, list(ITEM_MONTH_KEY), "left").withColumn(
        "parent_code", parent_code
    )


def _find_late_keys(
    store: Store, mart: Table, late_rows: DataFrame, measure: str
) -> DataFrame:
    late_counts = late_rows.groupBy(*mart.key).agg(count("*").alias("late_rows"))
    old_values = store.read(mart).select(*mart.key, col(measure).alias("old_value"))
    return materialize(late_counts.join(old_values, list(mart.key)))


def _build_repair_report(
    mart: Table, late_keys: DataFrame, updated_rows: DataFrame, measure: str
) -> DataFrame:
    return late_keys.join(updated_rows, list(mart.key)).select(
        lit(mart.name).alias("mart"),
        "item_code",
        col(mart.month_of).cast("string").alias("period"),
        "late_rows",
        col("old_value").cast("decimal(12,2)"),
        col(measure).cast("decimal(12,2)").alias("new_value"),
    )

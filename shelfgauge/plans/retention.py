"""Drop expired listing partitions once their summaries are stored."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfgauge.functions.periods import month_key, month_key_from_date
from shelfgauge.plans.marts import (
    EXPIRED_MONTHS_KEY,
    refresh_summary,
    recompute_summaries,
)
from shelfgauge.sources.store import Store
from shelfgauge.sources.tables import DAILY_SUMMARY, RAW_LISTINGS


def expire_listings(store: Store, cutoff_date: date, now: datetime) -> DataFrame:
    """Drop the listing partitions older than the month of ``cutoff_date``.

    Summaries for the expiring months are first recomputed to include late-arriving listings, and
    are final from then on. No other partition is rewritten, and the dropped folders appear in
    ``Store.unused_folders``. Returns each month's row counts before and after.
    """
    cutoff_month = month_key_from_date(cutoff_date)
    with store.transaction():
        listings_before = store.read(RAW_LISTINGS)
        expiring_months = [
            month for month in store.months(RAW_LISTINGS) if month < cutoff_month
        ]
        if store.has(DAILY_SUMMARY):
            recompute_summaries(store, store.read(RAW_LISTINGS, expiring_months), now)
        refresh_summary(store, now)
        store.drop_months(RAW_LISTINGS, expiring_months)
        store.set_mark(
            EXPIRED_MONTHS_KEY,
            sorted({*expiring_months, *(store.mark(EXPIRED_MONTHS_KEY) or ())}),
        )

    def count_by_month(rows: DataFrame, count_column: str) -> DataFrame:
        daily_counts = rows.groupBy("price_date").count()
        month = month_key(col("price_date")).alias("price_month")
        return daily_counts.groupBy(month).agg(F.sum("count").alias(count_column))

    return (
        count_by_month(listings_before, "rows_before")
        .select(
            "price_month",
            (col("price_month") < cutoff_month).alias("expired"),
            "rows_before",
        )
        .join(
            count_by_month(store.read(RAW_LISTINGS), "rows_after"),
            "price_month",
            "left",
        )
        .join(
            count_by_month(store.read(DAILY_SUMMARY), "summary_rows"),
            "price_month",
            "left",
        )
        .fillna(0)
    )

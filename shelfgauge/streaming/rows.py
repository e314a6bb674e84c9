"""Stream typed rows and incrementally update the marts, price flags and price comparison.

Listings and index versions are separate streams. Each joins its new mart rows to the other side's
stored mart, so they may arrive in either order and with any delay.
"""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame

from shelfgauge.operators.anomalies import all_anomalies
from shelfgauge.operators.comparison import price_vs_cpi
from shelfgauge.plans.marts import (
    item_day_keys,
    item_month_keys,
    recompute_index_keys,
    recompute_summary_keys,
)
from shelfgauge.settings import DEFAULT_THRESHOLDS, Thresholds
from shelfgauge.sources.folder import Folder
from shelfgauge.sources.store import Store
from shelfgauge.sources.tables import (
    DAILY_SUMMARY,
    ITEM_MAPPING,
    MONTHLY_INDEX,
    PRICE_COMPARISON,
    PRICE_FLAGS,
    RAW_INDEX,
    RAW_LISTINGS,
)
from shelfgauge.streaming.runner import run_available_now


def follow_listings(
    store: Store,
    landing: Folder,
    now: datetime,
    files_per_batch: int | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Append newly landed listing rows, and update their summaries, flags and comparison rows."""

    def process_batch(listings: DataFrame) -> None:
        summaries = recompute_summary_keys(
            store, item_day_keys(store.append(RAW_LISTINGS, listings)), now
        )
        months = DAILY_SUMMARY.months_in(summaries)
        _recompute_anomaly_flags(store, months, thresholds.iqr_multiplier)
        _upsert_price_comparison(store, summaries, store.read(MONTHLY_INDEX, months))

    run_available_now(
        store,
        "listing_rows",
        landing.stream(RAW_LISTINGS, files_per_batch),
        process_batch,
    )


def follow_index(
    store: Store, landing: Folder, now: datetime, files_per_batch: int | None = None
) -> None:
    """Append newly landed index versions, and update their mart and comparison rows."""

    def process_batch(versions: DataFrame) -> None:
        index_rows = recompute_index_keys(
            store, item_month_keys(store.append(RAW_INDEX, versions)), now
        )
        _upsert_price_comparison(
            store,
            store.read(DAILY_SUMMARY, MONTHLY_INDEX.months_in(index_rows)),
            index_rows,
        )

    run_available_now(
        store, "index_rows", landing.stream(RAW_INDEX, files_per_batch), process_batch
    )


def _recompute_anomaly_flags(
    store: Store, changed_months: list[str], iqr_multiplier: float
) -> None:
    """Recompute anomaly flags for the months affected by changed summaries.

    A month's first date is compared with the last date of the previous stored month. A change
    therefore also affects the next stored month, and each affected month needs the previous one.
    """
    month_pairs = list(pairwise(store.months(DAILY_SUMMARY)))
    affected_months = {
        *changed_months,
        *(later for earlier, later in month_pairs if earlier in changed_months),
    }
    input_months = affected_months | {
        earlier for earlier, later in month_pairs if later in affected_months
    }
    flags = all_anomalies(store.read(DAILY_SUMMARY, input_months), iqr_multiplier)
    store.replace_months(PRICE_FLAGS, affected_months, flags)


def _upsert_price_comparison(
    store: Store, summary: DataFrame, index: DataFrame
) -> None:
    if all(map(store.has, (DAILY_SUMMARY, MONTHLY_INDEX, ITEM_MAPPING))):
        store.upsert(
            PRICE_COMPARISON, price_vs_cpi(summary, index, store.read(ITEM_MAPPING))
        )

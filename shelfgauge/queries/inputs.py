"""Read a query's input tables from a store or a plain folder."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfgauge.functions.periods import is_in_dates
from shelfgauge.operators.anomalies import compared_dates
from shelfgauge.operators.index_values import monthly_cpi_index
from shelfgauge.operators.summary import daily_price_summary, filter_priced_listings
from shelfgauge.plans.marts import refresh_summary
from shelfgauge.plans.setup import get_landing_folder
from shelfgauge.sources.folder import Folder
from shelfgauge.sources.scratch import new_scratch_folder
from shelfgauge.sources.store import Store
from shelfgauge.sources.tables import (
    DAILY_SUMMARY,
    ITEM_MAPPING,
    MONTHLY_INDEX,
    RAW_INDEX,
    RAW_LISTINGS,
    Table,
)

# Queries default to this date instead of reading the system clock, so results are reproducible.
DEFAULT_AS_OF = date(2026, 3, 23)


def start_of_day(day: date) -> datetime:
    """Return midnight on ``day``, the timestamp that a query's job writes to its rows."""
    return datetime.combine(day, time.min)


class QueryInputs:
    """Reader for the tables at a path. Marts are read from a store, or computed for a folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        store = Store(spark, path)
        self._store = store if store.exists() else None
        self._folder = get_landing_folder(store) or Folder(spark, path)

    def read(self, table: Table) -> DataFrame:
        """Read a table as stored. A store's landing tables come from its landing folder."""
        if self._store and table.layer != "landing":
            return self._store.read(table)
        return self._folder.read(table)

    def read_newest(self, table: Table) -> DataFrame:
        """Read a raw table's latest month partition from a store, or all rows from a folder."""
        return (
            self._store.read_newest(table) if self._store else self._folder.read(table)
        )

    def summary(self) -> DataFrame:
        """Return the daily price summary."""
        if self._store:
            return self.read(DAILY_SUMMARY).drop("computed_at")
        return daily_price_summary(self.read(RAW_LISTINGS))

    def stored_summary(self) -> DataFrame:
        """Read the stored summary. For a plain folder, build it in a scratch store first."""
        if self._store:
            return self.read(DAILY_SUMMARY)
        store = create_scratch_store(self._folder, RAW_LISTINGS)
        refresh_summary(store, start_of_day(DEFAULT_AS_OF))
        return store.read(DAILY_SUMMARY)

    def price_days(self) -> DataFrame:
        """Return rows covering exactly the summary's items and dates, skipping the aggregation."""
        return (
            self.read(DAILY_SUMMARY)
            if self._store
            else filter_priced_listings(self.read(RAW_LISTINGS))
        )

    def latest_summary(self) -> tuple[DataFrame, list[date]]:
        """Return the summary for the two latest price dates, along with those dates."""
        dates = compared_dates(self.price_days())
        return self._summary_on(dates), dates

    def summary_of_last_days(self) -> DataFrame:
        """Return the summary for dates that are any item's latest. Collects only one row per date."""
        latest_dates = (
            self.price_days().groupBy("item_code").agg(F.max("price_date").alias("day"))
        )
        return self._summary_on(
            [row.day for row in latest_dates.select("day").distinct().collect()]
        )

    def _summary_on(self, dates: list[date]) -> DataFrame:
        df = self.price_days().filter(is_in_dates(col("price_date"), dates))
        return df if self._store else daily_price_summary(df)

    def index(self) -> DataFrame:
        """Return the monthly index mart."""
        if self._store:
            return self.read(MONTHLY_INDEX).drop("computed_at")
        return monthly_cpi_index(self.read(RAW_INDEX))

    def marts(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the daily summary, the monthly index and the item mapping."""
        return self.summary(), self.index(), self.read(ITEM_MAPPING)


def create_scratch_store(folder: Folder, *tables: Table) -> Store:
    """Create a temporary, application-scoped store seeded with the folder's ``tables``."""
    store = Store(folder.spark, new_scratch_folder(folder.spark, "store"))
    with store.transaction():
        for table in tables:
            store.attach(table, folder.path_of(table))
    return store

"""Initialise a store from historical data and expose its tables as SQL views."""

from collections.abc import Mapping
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from shelfgauge.operators.comparison import price_vs_cpi
from shelfgauge.plans.parallel import run_concurrently
from shelfgauge.sources.files import Location
from shelfgauge.sources.folder import Folder
from shelfgauge.sources.store import Store
from shelfgauge.sources.tables import (
    DAILY_SUMMARY,
    HISTORY_TABLES,
    ITEM_MAPPING,
    MONTHLY_INDEX,
    RAW_LISTINGS,
    STORED_TABLES,
    Table,
)

COMPARISON_VIEW = "price_vs_cpi"

_IMPORTED_FROM_KEY = "setup/imported_from"
_LANDING_PATH_KEY = "setup/landing"


def create_store(
    store: Store, history: Folder | None = None, landing: Folder | None = None
) -> None:
    """Create all tables, import ``history`` unchanged and record the landing path.

    The import is atomic and runs only once, so this function is idempotent.
    """
    with store.transaction():
        for table in STORED_TABLES:
            store.create(table)
        if landing is not None:
            store.set_mark(
                _LANDING_PATH_KEY, Location(store.spark, landing.root).absolute()
            )
        if history is not None and store.mark(_IMPORTED_FROM_KEY) is None:
            import_tasks = (
                partial(store.append, table, history.read(table))
                for table in HISTORY_TABLES
            )
            run_concurrently(store.spark, *import_tasks)
            store.set_mark(_IMPORTED_FROM_KEY, history.root)


def get_landing_folder(store: Store) -> Folder | None:
    """Return the store's configured landing folder, if any."""
    path = store.mark(_LANDING_PATH_KEY)
    return Folder(store.spark, path) if path else None


def describe_store(store: Store) -> DataFrame:
    """Return row and run counts for the history tables, with listings broken down by month."""

    def count_rows_and_runs(table: Table) -> DataFrame:
        df = store.read(table)
        has_run_id = "api_call_id" in table.columns
        run_count = (
            count_distinct("api_call_id") if has_run_id else lit(None).cast("bigint")
        )
        aggregations = count("*").alias("row_count"), run_count.alias("run_count")
        if table is RAW_LISTINGS:
            counts = df.groupBy(table.month().alias("slice")).agg(*aggregations)
        else:
            counts = df.agg(lit("all").alias("slice"), *aggregations)
        return counts.select(lit(table.name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(count_rows_and_runs, HISTORY_TABLES))


def register_views(store: Store) -> None:
    """Register temp views for each table's current snapshot and for the price comparison."""
    for table in STORED_TABLES:
        store.read(table).createOrReplaceTempView(table.name)
    marts = map(store.read, (DAILY_SUMMARY, MONTHLY_INDEX, ITEM_MAPPING))
    price_vs_cpi(*marts).createOrReplaceTempView(COMPARISON_VIEW)


def run_sql(
    store: Store, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run SQL on the store. ``:name`` markers are bound to ``parameters``, never interpolated."""
    register_views(store)
    return store.spark.sql(statement, args=dict(parameters or {}))

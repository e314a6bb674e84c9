"""Queries for monitoring collection: run history, reliability, lineage and data freshness."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.operators import checks, runs
from shelfgauge.plans.run_log import merge_run_events
from shelfgauge.queries.inputs import DEFAULT_AS_OF, QueryInputs, create_scratch_store
from shelfgauge.sources.folder import Folder
from shelfgauge.sources.tables import RAW_INDEX, RAW_LISTINGS, RUN_EVENTS, RUN_LOG


def recent_runs(spark: SparkSession, path: str, count: int = 10) -> DataFrame:
    """Return the latest collection runs with their outcome, record count and duration."""
    return runs.recent_runs(QueryInputs(spark, path).read(RUN_LOG), count)


def run_history(spark: SparkSession, path: str, count: int = 50) -> DataFrame:
    """Return a timeline of the latest collection runs."""
    return runs.run_history(QueryInputs(spark, path).read(RUN_LOG), count)


def run_throughput(spark: SparkSession, path: str, count: int = 50) -> DataFrame:
    """Return the record count of each successful run among the latest runs."""
    return runs.run_throughput(QueryInputs(spark, path).read(RUN_LOG), count)


def run_reliability(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate run outcomes, volume and durations by source and month."""
    return runs.run_reliability(QueryInputs(spark, path).read(RUN_LOG))


def lineage_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Reconcile each run's stored row count with the count in the run log."""
    inputs = QueryInputs(spark, path)
    return runs.lineage_reconciliation(
        *map(inputs.read, (RUN_LOG, RAW_LISTINGS, RAW_INDEX))
    )


def source_freshness(
    spark: SparkSession, path: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report the freshness of each source's stored data."""
    inputs = QueryInputs(spark, path)
    return checks.source_freshness(
        inputs.read(RAW_LISTINGS), inputs.read(RAW_INDEX), as_of
    )


def publication_lag(spark: SparkSession, path: str) -> DataFrame:
    """Report the arrival lag in days and late-arriving volume per price date and index month."""
    inputs = QueryInputs(spark, path)
    return checks.publication_lag(inputs.read(RAW_LISTINGS), inputs.read(RAW_INDEX))


def run_log_merge(spark: SparkSession, path: str) -> DataFrame:
    """Return the full run log after merging in the landed start and finish events."""
    folder = Folder(spark, path)
    store = create_scratch_store(folder, RUN_LOG)
    merge_run_events(store, folder.read(RUN_EVENTS))
    return store.read(RUN_LOG)

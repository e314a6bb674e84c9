"""Derive collection run state from events and build reports on the run log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_if,
    desc,
    max_by,
    min_by,
    struct,
    substring,
    when,
    zeroifnull,
)

from shelfgauge.functions.periods import month_key, seconds_between
from shelfgauge.operators.ordering import top_rows
from shelfgauge.operators.quantiles import group_quantiles

START_FIELDS = ("source", "endpoint", "request_params", "started_at")
OUTCOME_FIELDS = (
    "finished_at",
    "status",
    "records_fetched",
    "error_message",
    "http_status",
)

# The status report truncates error messages to this many characters.
MAX_ERROR_LENGTH = 100

_MICROSECONDS_PER_SECOND = 1_000_000


def outcome_columns(
    status: Column, record_count: Column, http_status: Column
) -> dict[str, Column]:
    """Build the run log's outcome columns. Successes have no error; failures have zero records."""
    is_success = status == "SUCCESS"
    return {
        "status": status,
        "records_fetched": when(is_success, zeroifnull(record_count))
        .otherwise(0)
        .try_cast("int"),
        "error_message": when(~is_success, col("error_message")),
        "http_status": coalesce(http_status, when(is_success, 200)),
    }


def events_to_states(events: DataFrame) -> DataFrame:
    """Convert each START, SUCCESS or FAILED event into a partial run state."""
    event_type = col("event_type")
    start_cols = {
        "source": col("source"),
        "endpoint": col("endpoint"),
        "request_params": col("request_params"),
        "started_at": col("event_at"),
        "start_event_id": col("event_id"),
    }
    finish_cols = {
        "finished_at": col("event_at"),
        "finish_event_id": col("event_id"),
        **outcome_columns(event_type, col("records_fetched"), col("http_status")),
    }
    return events.filter(event_type.isin("START", "SUCCESS", "FAILED")).select(
        col("api_call_id").alias("id"),
        *(
            when(event_type == "START", value).alias(name)
            for name, value in start_cols.items()
        ),
        *(
            when(event_type != "START", value).alias(name)
            for name, value in finish_cols.items()
        ),
    )


def merge_run_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per run, using its earliest start and latest finish.

    A run without a finish is RUNNING. The merge is idempotent and order-independent, so its output
    can be merged again with new states.
    """

    def build_sort_key(timestamp_col: str, event_id_col: str) -> Column:
        return when(col(timestamp_col).isNotNull(), struct(timestamp_col, event_id_col))

    start = struct(*START_FIELDS, "start_event_id")
    finish = struct(*OUTCOME_FIELDS, "finish_event_id")
    return (
        states.groupBy("id")
        .agg(
            min_by(start, build_sort_key("started_at", "start_event_id")).alias(
                "start"
            ),
            max_by(finish, build_sort_key("finished_at", "finish_event_id")).alias(
                "finish"
            ),
        )
        .select("id", "start.*", "finish.*")
        .fillna({"status": "RUNNING", "records_fetched": 0})
    )


def changed_runs(run_log: DataFrame, states: DataFrame) -> DataFrame:
    """Return the new or changed rows to upsert into the run log for ``states``.

    An existing start is preserved, while an incoming finish overwrites the stored outcome.
    ``old_start`` holds the previously stored start, or null for a new run.
    """
    start = struct(*START_FIELDS)
    outcome = struct(*OUTCOME_FIELDS)
    has_start = col("started_at").isNotNull()
    has_finish = col("finished_at").isNotNull()
    existing = run_log.select(
        "id", struct(start.alias("start"), outcome.alias("end")).alias("old")
    )
    old_start = col("old.start")
    old_outcome = col("old.end")
    # Events can arrive out of order, so a stored run may still be missing its start.
    has_new_start = has_start & old_start["started_at"].isNull()
    merged = struct(
        coalesce(when(~has_new_start, old_start), start).alias("start"),
        coalesce(when(~has_finish, old_outcome), outcome).alias("end"),
    )
    return (
        states.join(existing, "id", "left")
        .withColumn("new", merged)
        .filter(~col("new").eqNullSafe(col("old")))
        .select("id", "new.start.*", "new.end.*", old_start.alias("old_start"))
    )


def _duration() -> Column:
    return seconds_between(col("started_at"), col("finished_at"))


def _get_latest_runs(run_log: DataFrame, limit: int) -> DataFrame:
    return top_rows(run_log, [desc("started_at"), "id"], limit)


def recent_runs(run_log: DataFrame, limit: int = 10) -> DataFrame:
    """Report the latest runs with their status, record count, duration and truncated error."""
    return _get_latest_runs(run_log, limit).select(
        "rank_no",
        "id",
        "source",
        "endpoint",
        "status",
        zeroifnull("records_fetched").alias("records"),
        "started_at",
        bround(_duration(), 1).cast("decimal(14,1)").alias("duration_s"),
        substring("error_message", 1, MAX_ERROR_LENGTH).alias("error"),
    )


def run_history(run_log: DataFrame, limit: int = 50) -> DataFrame:
    """Return a timeline of the latest runs, with durations rounded to whole seconds."""
    return _get_latest_runs(run_log, limit).select(
        "rank_no",
        "id",
        "source",
        "endpoint",
        "status",
        "records_fetched",
        "started_at",
        "finished_at",
        F.round(_duration()).cast("bigint").alias("duration_s"),
        "error_message",
    )


def run_throughput(run_log: DataFrame, limit: int = 50) -> DataFrame:
    """Return record counts of recent successful runs. The limit applies before the status filter."""
    successful_runs = _get_latest_runs(run_log, limit).filter(
        col("status") == "SUCCESS"
    )
    return successful_runs.select("id", "source", "started_at", "records_fetched")


def run_reliability(run_log: DataFrame) -> DataFrame:
    """Count runs by status per source and month, with volume and durations of successful runs."""
    status = col("status")
    is_success = status == "SUCCESS"
    duration_us = when(
        is_success & (_duration() >= 0),
        (_duration() * _MICROSECONDS_PER_SECOND).cast("bigint"),
    )
    runs = run_log.withColumns(
        {"run_month": month_key(col("started_at")), "micros": duration_us}
    )
    totals = [
        count("*").alias("runs"),
        count_if(is_success).alias("succeeded"),
        count_if(status == "FAILED").alias("failed"),
        count_if(status == "RUNNING").alias("running"),
        zeroifnull(F.sum(when(is_success, col("records_fetched")))).alias("records"),
    ]
    monthly_stats = group_quantiles(
        runs, ["source", "run_month"], "micros", (0.5, 0.95), totals=totals
    )
    median, p95 = (col("quantiles")[i] / _MICROSECONDS_PER_SECOND for i in range(2))
    return monthly_stats.withColumns(
        {"median_seconds": median, "p95_seconds": p95}
    ).drop("quantiles")


def lineage_reconciliation(
    run_log: DataFrame, listings: DataFrame, versions: DataFrame
) -> DataFrame:
    """Reconcile each run's stored row count with its logged count and assign a ``verdict``."""

    def count_rows_per_run(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("api_call_id").agg(count("*").alias(count_col))

    status = col("status")
    stored_count = col("listing_rows") + col("index_rows")
    verdict = (
        when(status.isNull(), "UNLOGGED")
        .when(
            (status == "SUCCESS") & (zeroifnull("records_fetched") == stored_count),
            "MATCH",
        )
        .when(status == "SUCCESS", "MISMATCH")
        .when(stored_count > 0, "LEFTOVER")
        .otherwise("EMPTY")
    )
    return (
        run_log.select(col("id").alias("api_call_id"), "status", "records_fetched")
        .join(count_rows_per_run(listings, "listing_rows"), "api_call_id", "full")
        .join(count_rows_per_run(versions, "index_rows"), "api_call_id", "full")
        .fillna({"listing_rows": 0, "index_rows": 0})
        .withColumn("verdict", verdict)
    )

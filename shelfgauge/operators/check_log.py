"""Build quality log entries and derive alerts, history and incidents from the log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    format_string,
    get_json_object,
    lit,
    map_from_arrays,
    min_by,
    struct,
    substring_index,
    to_json,
    when,
)

from shelfgauge.functions.aggregates import concat_ordered
from shelfgauge.operators.ordering import last_per_key, with_running_total

LOG_ORDER = ("checked_at", "check_id")

# Report marker for each status. Any other status is marked "?".
STATUS_MARKERS = {"PASS": "+", "WARN": "!", "FAIL": "X"}

# Reports are aggregated in chunks of at most this many results.
_RESULTS_PER_CHUNK = 4096


def to_log_entries(results: DataFrame) -> DataFrame:
    """Add ``source`` (the check name's prefix) and ``details`` (the message as JSON) to results."""
    check_name = col("check_name")
    log_columns = {
        "source": when(check_name.contains("_"), substring_index(check_name, "_", 1)),
        "details": to_json(struct("message")),
    }
    return results.withColumns(log_columns)


def latest_check_results(quality_log: DataFrame) -> DataFrame:
    """Return the latest result of each check."""
    return last_per_key(quality_log.drop("source"), ["check_name"], LOG_ORDER).drop(
        "check_id"
    )


def quality_history(quality_log: DataFrame) -> DataFrame:
    """Return the results with a non-null metric, numbered chronologically within each check."""
    columns = ["check_id", "check_name", "status", "metric_value", "checked_at"]
    with_metric = quality_log.filter(col("metric_value").isNotNull()).select(*columns)
    numbered = with_running_total(
        with_metric, ["check_name"], LOG_ORDER, lit(1), "point_no"
    )
    return numbered.select(*columns[:2], "point_no", *columns[2:])


def quality_incidents(quality_log: DataFrame) -> DataFrame:
    """Group each check's consecutive warnings and failures into incidents, with recovery times.

    Results are grouped by the number of preceding passes, so a group holds one incident and the
    passing result that ends it.
    """
    is_unhealthy = col("status").isin("WARN", "FAIL")
    pass_flag = (~is_unhealthy).cast("int")
    results = quality_log.select("check_name", "status", *LOG_ORDER)
    return (
        with_running_total(results, ["check_name"], LOG_ORDER, pass_flag, "good_so_far")
        .groupBy("check_name", (col("good_so_far") - pass_flag).alias("good_before"))
        .agg(
            min_by("check_id", struct(*LOG_ORDER)).alias("first_check_id"),
            F.min("checked_at").alias("started_at"),
            F.max(when(is_unhealthy, col("checked_at"))).alias("last_seen_at"),
            F.max(when(~is_unhealthy, col("checked_at"))).alias("recovered_at"),
            count_if(is_unhealthy).alias("results"),
            count_if(col("status") == "FAIL").alias("failures"),
        )
        .filter(col("results") > 0)
        .drop("good_before")
    )


def _status_marker() -> Column:
    by_status = map_from_arrays(
        lit(list(STATUS_MARKERS)), lit(list(STATUS_MARKERS.values()))
    )
    return coalesce(by_status[col("status")], lit("?"))


def _report_line() -> Column:
    message = concat(lit("- "), get_json_object("details", "$.message"))
    metric_text = expr(
        "concat('(value ', metric_value, ', threshold ', threshold, ')')"
    )
    return concat_ws(" ", _status_marker(), "check_name", message, metric_text)


def quality_alerts(quality_log: DataFrame) -> DataFrame:
    """Build one alert per validation run, with counts, severity, status markers and a report."""
    chunk_id = call_function("div", col("check_id"), lit(_RESULTS_PER_CHUNK)).alias(
        "piece"
    )
    chunks = quality_log.groupBy("checked_at", chunk_id).agg(
        count_if(col("status") == "FAIL").alias("failures"),
        count_if(col("status") == "WARN").alias("warnings"),
        count_if(~col("status").isin("FAIL", "WARN")).alias("passed"),
        concat_ordered(_status_marker(), col("check_id"), "").alias("markers"),
        concat_ordered(_report_line(), col("check_id"), "\n").alias("lines"),
    )
    failures = F.sum("failures")
    warnings = F.sum("warnings")
    severity = (
        when(failures > 0, "CRITICAL").when(warnings > 0, "WARNING").otherwise("INFO")
    )
    totals = format_string("\n%d failures, %d warnings", failures, warnings)
    return chunks.groupBy("checked_at").agg(
        failures.alias("failures"),
        warnings.alias("warnings"),
        F.sum("passed").alias("passed"),
        severity.alias("severity"),
        concat_ordered(col("markers"), col("piece"), "").alias("markers"),
        concat(concat_ordered(col("lines"), col("piece"), "\n"), totals).alias(
            "report"
        ),
    )

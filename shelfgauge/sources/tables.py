"""Schema, key and storage layout definitions for every table. Schemas are never inferred."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when, xxhash64

from shelfgauge.functions.periods import is_month, month_key

# The partition for rows with no calendar month: quarters, years and null dates or timestamps.
DEFAULT_MONTH_PARTITION = "other"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    ``key`` lists the columns that upserts match on. ``month_of`` names the column whose calendar
    month partitions the stored table. ``sort_by`` orders the rows within each file, so that
    filters can skip row groups. Small writes to a ``bulk`` table skip the shuffle by month.
    Large writes distribute a month's rows across many tasks, but co-locate rows with equal values
    for the ``spread_by`` SQL expressions, because short runs of similar rows compress well.
    """

    name: str
    layer: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    month_of: str | None = None
    sort_by: tuple[str, ...] = ()
    bulk: bool = False
    spread_by: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def month(self) -> Column:
        """Return each row's partition value: ``YYYYMM`` or ``DEFAULT_MONTH_PARTITION``."""
        source_col = col(self.month_of)
        is_period = self.columns[self.month_of] == "string"
        month = (
            when(is_month(source_col), source_col)
            if is_period
            else month_key(source_col)
        )
        return coalesce(month, lit(DEFAULT_MONTH_PARTITION))

    def spread(self) -> Column:
        """Return a high-cardinality hash of ``spread_by``, or of all columns if it is empty."""
        return xxhash64(
            *(map(expr, self.spread_by) if self.spread_by else self.columns)
        )

    def months_in(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``. Months are few, so collecting is safe."""
        return sorted(row[0] for row in df.select(self.month()).distinct().collect())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns in schema order, filling missing ones with null."""
        input_columns = set(df.columns)
        exprs = {
            name: f"`{name}`" if name in input_columns else "NULL"
            for name in self.columns
        }
        return df.selectExpr(
            *(
                f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def scan(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read Parquet paths with this table's schema. With no paths, return an empty DataFrame."""
        if not paths:
            return self.conform(spark.range(0)).limit(0)
        return spark.read.schema(self.schema).parquet(*paths)


# Landing layer: input delivered by the collectors.

LISTING_RESPONSES = Table(
    "listing_responses",
    "landing",
    {
        "page_id": "bigint",
        "api_call_id": "string",
        "item_code": "string",
        "start_date": "date",
        "end_date": "date",
        "page_no": "int",
        "page_size": "int",
        "collected_at": "timestamp_ntz",
        "body": "string",
    },
)

CATALOG_RESPONSES = Table(
    "catalog_responses",
    "landing",
    {"page_id": "bigint", "collected_at": "timestamp_ntz", "body": "string"},
)

INDEX_RESPONSES = Table(
    "index_responses",
    "landing",
    {
        "page_id": "bigint",
        "api_call_id": "string",
        "page_no": "int",
        "page_size": "int",
        "collected_at": "timestamp_ntz",
        "body": "string",
    },
)

INDEX_TREE = Table(
    "index_tree",
    "landing",
    {
        "stat_code": "string",
        "item_code": "string",
        "item_name": "string",
        "parent_code": "string",
        "weight": "decimal(10,2)",
    },
)

RUN_EVENTS = Table(
    "run_events",
    "landing",
    {
        "event_id": "bigint",
        "api_call_id": "string",
        "event_type": "string",
        "event_at": "timestamp_ntz",
        "source": "string",
        "endpoint": "string",
        "request_params": "string",
        "records_fetched": "int",
        "error_message": "string",
        "http_status": "int",
    },
)

# Raw layer: source rows and histories. Imported listings and index versions keep their
# listing_id or index_id; rows loaded from pages are identified by page_id and pos instead.

RAW_LISTINGS = Table(
    "raw_listings",
    "raw",
    {
        "listing_id": "bigint",
        "page_id": "bigint",
        "pos": "int",
        "api_call_id": "string",
        "collected_at": "timestamp_ntz",
        "item_code": "string",
        "item_name": "string",
        "product_id": "string",
        "product_name": "string",
        "sale_price": "int",
        "discount_price": "int",
        "benefit_price": "int",
        "price_date": "date",
    },
    month_of="price_date",
    sort_by=("price_date", "item_code"),
    bulk=True,
    spread_by=("listing_id div 1024", "page_id"),
)

_INDEX_ROW_COLUMNS = {
    "page_id": "bigint",
    "pos": "int",
    "page_no": "int",
    "api_call_id": "string",
    "collected_at": "timestamp_ntz",
    "stat_code": "string",
    "stat_name": "string",
    "item_code1": "string",
    "item_name1": "string",
    "item_code2": "string",
    "item_name2": "string",
    "item_code3": "string",
    "item_name3": "string",
    "item_code4": "string",
    "item_name4": "string",
    "unit_name": "string",
    "weight": "decimal(10,2)",
    "time_period": "string",
    "data_value": "decimal(10,2)",
}

RAW_INDEX = Table(
    "raw_index",
    "raw",
    {"index_id": "bigint", **_INDEX_ROW_COLUMNS},
    month_of="time_period",
    spread_by=("index_id div 1024", "page_id"),
)

INDEX_REJECTS = Table(
    "index_rejects",
    "raw",
    {**_INDEX_ROW_COLUMNS, "reason": "string"},
    key=("page_id", "pos"),
)

LISTING_REJECTS = Table(
    "listing_rejects",
    "raw",
    {
        "page_id": "bigint",
        "pos": "int",
        "api_call_id": "string",
        "collected_at": "timestamp_ntz",
        "item_code": "string",
        "reason": "string",
        "detail": "string",
    },
    key=("page_id", "pos"),
    month_of="collected_at",
)

# Records what each load ingested from each listing page. This makes loads idempotent without a
# join against the listings, and prevents expired months from being reloaded. A page is unfinished
# while a load scope excludes part of it, its item is inactive, or no load has had a catalog for it.
LISTING_PAGE_LOG = Table(
    "listing_page_log",
    "raw",
    {
        "page_id": "bigint",
        "api_call_id": "string",
        "item_code": "string",
        "start_date": "date",
        "end_date": "date",
        "page_no": "int",
        "collected_at": "timestamp_ntz",
        "status": "string",
        "result_code": "string",
        "result_msg": "string",
        "records": "bigint",
        "loaded_dates": "array<date>",
        "had_catalog": "boolean",
        "finished": "boolean",
    },
    month_of="collected_at",
)

# Maps each run to the listing page log partitions that contain its pages.
LISTING_RUN_MONTHS = Table(
    "listing_run_months",
    "raw",
    {"api_call_id": "string", "landing_month": "string"},
    key=("api_call_id", "landing_month"),
)

# The pages of the index runs that a load has closed. A reopened run is logged again in full.
INDEX_PAGE_LOG = Table(
    "index_page_log",
    "raw",
    {
        "page_id": "bigint",
        "api_call_id": "string",
        "page_no": "int",
        "collected_at": "timestamp_ntz",
        "status": "string",
        "result_code": "string",
        "result_msg": "string",
        "row_count": "int",
    },
    month_of="collected_at",
)

# The schema observed on each index page, cached so that the drift check decodes a page only once.
INDEX_PAGE_SCHEMAS = Table(
    "index_page_shapes",
    "raw",
    {
        "page_id": "bigint",
        "collected_at": "timestamp_ntz",
        "outcome": "string",
        "fields": "array<string>",
    },
    month_of="collected_at",
)

# The results of comparing each catalog page with the previous one.
CATALOG_CHECKS = Table(
    "catalog_checks",
    "raw",
    {
        "page_id": "bigint",
        "item_code": "string",
        "collected_at": "timestamp_ntz",
        "change": "string",
        "old_name": "string",
        "new_name": "string",
        "total_items": "bigint",
        "message": "string",
    },
    key=("page_id", "item_code"),
)

PAGE_STATUSES = Table(
    "page_statuses",
    "raw",
    {
        "feed": "string",
        "page_id": "bigint",
        "hour_start": "timestamp_ntz",
        "status": "string",
        "entries": "bigint",
    },
    key=("feed", "page_id"),
    month_of="hour_start",
)

RUN_LOG = Table(
    "run_log",
    "raw",
    {
        "id": "string",
        "source": "string",
        "endpoint": "string",
        "request_params": "string",
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "status": "string",
        "records_fetched": "int",
        "error_message": "string",
        "http_status": "int",
    },
    key=("id",),
    month_of="started_at",
)

# Each run's state with its start and finish event ids, used to rank late-arriving events.
RUN_STATE = Table(
    "run_state",
    "raw",
    {**RUN_LOG.columns, "start_event_id": "bigint", "finish_event_id": "bigint"},
    key=("id",),
    month_of="started_at",
)

QUALITY_LOG = Table(
    "quality_log",
    "raw",
    {
        "check_id": "bigint",
        "check_name": "string",
        "source": "string",
        "status": "string",
        "metric_value": "decimal(12,4)",
        "threshold": "decimal(12,4)",
        "details": "string",
        "checked_at": "timestamp_ntz",
    },
)

SCHEMA_BASELINE = Table(
    "schema_baseline",
    "raw",
    {
        "baseline_id": "bigint",
        "source": "string",
        "check_type": "string",
        "baseline_value": "string",
        "checked_at": "timestamp_ntz",
        "drift_detected": "boolean",
        "drift_details": "string",
    },
)

ALERTS = Table(
    "alerts",
    "raw",
    {
        "raised_at": "timestamp_ntz",
        "job": "string",
        "severity": "string",
        "title": "string",
        "message": "string",
    },
)

# Mart layer: derived and curated tables.

DAILY_SUMMARY = Table(
    "daily_price_summary",
    "mart",
    {
        "item_code": "string",
        "price_date": "date",
        "item_name": "string",
        "product_count": "bigint",
        "median_price": "int",
        "mean_price": "decimal(12,2)",
        "min_price": "int",
        "max_price": "int",
        "p25_price": "int",
        "p75_price": "int",
        "median_discount": "decimal(5,2)",
        "computed_at": "timestamp_ntz",
    },
    key=("item_code", "price_date"),
    month_of="price_date",
    sort_by=("item_code", "price_date"),
)

MONTHLY_INDEX = Table(
    "monthly_cpi_index",
    "mart",
    {
        "year_month": "string",
        "item_code": "string",
        "item_name": "string",
        "index_value": "decimal(10,2)",
        "weight": "decimal(8,2)",
        "parent_code": "string",
        "computed_at": "timestamp_ntz",
    },
    key=("year_month", "item_code"),
    month_of="year_month",
    sort_by=("item_code",),
)

ITEM_MAPPING = Table(
    "item_mapping",
    "mart",
    {
        "mapping_id": "bigint",
        "kostat_code": "string",
        "kostat_name": "string",
        "ecos_code": "string",
        "ecos_name": "string",
        "mapping_notes": "string",
        "confidence": "string",
    },
    key=("kostat_code", "ecos_code"),
)

_PRICE_CHANGE_COLUMNS = {
    "item_code": "string",
    "price_date": "date",
    "item_name": "string",
    "previous_median": "int",
    "current_median": "int",
    "pct_change": "decimal(8,2)",
    "iqr_range": "int",
}

ANOMALY_LOG = Table(
    "anomaly_log",
    "mart",
    {
        "anomaly_id": "bigint",
        **_PRICE_CHANGE_COLUMNS,
        "flagged_at": "timestamp_ntz",
        "resolved": "boolean",
    },
    key=("item_code", "price_date"),
)

# Price anomalies based on the current summary. Unlike anomaly log entries, flags can be retracted.
PRICE_FLAGS = Table(
    "price_flags",
    "mart",
    _PRICE_CHANGE_COLUMNS,
    key=("item_code", "price_date"),
    month_of="price_date",
)

PRICE_COMPARISON = Table(
    "price_comparison",
    "mart",
    {
        "kostat_code": "string",
        "ecos_code": "string",
        "price_date": "date",
        "year_month": "string",
        "median_price": "int",
        "product_count": "bigint",
        "cpi_index": "decimal(10,2)",
    },
    key=("kostat_code", "ecos_code", "price_date"),
    month_of="price_date",
)

RESPONSE_HEALTH = Table(
    "response_health",
    "mart",
    {
        "feed": "string",
        "hour_start": "timestamp_ntz",
        "status": "string",
        "pages": "bigint",
        "entries": "bigint",
    },
    key=("feed", "hour_start", "status"),
    month_of="hour_start",
)

# Tables imported from an existing installation.
HISTORY_TABLES = (
    RAW_LISTINGS,
    RAW_INDEX,
    RUN_LOG,
    ITEM_MAPPING,
    QUALITY_LOG,
    ANOMALY_LOG,
    SCHEMA_BASELINE,
)

STORED_TABLES = (
    *HISTORY_TABLES,
    LISTING_PAGE_LOG,
    LISTING_RUN_MONTHS,
    INDEX_PAGE_LOG,
    INDEX_PAGE_SCHEMAS,
    CATALOG_CHECKS,
    LISTING_REJECTS,
    INDEX_REJECTS,
    PAGE_STATUSES,
    RUN_STATE,
    ALERTS,
    DAILY_SUMMARY,
    MONTHLY_INDEX,
    PRICE_FLAGS,
    PRICE_COMPARISON,
    RESPONSE_HEALTH,
)

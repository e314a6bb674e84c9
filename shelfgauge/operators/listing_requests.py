"""Plan listing feed requests, summarize their outcomes and find pagination resume points."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from shelfgauge.functions.aggregates import concat_ordered
from shelfgauge.operators.catalog import INGESTION_ORDER
from shelfgauge.operators.listing_pages import item_dates
from shelfgauge.operators.sizing import prepare_for_reuse
from shelfgauge.settings import MAX_REQUEST_DAYS
from shelfgauge.sources.xml_pages import FAILED_STATUSES, decode_listing_pages

REQUEST_KEY = ["api_call_id", "item_code", "start_date", "end_date"]

# Maximum number of failed requests listed in a run summary.
MAX_REPORTED_FAILURES = 5

# Pages are joined in blocks of this size so that a request with many pages does not cause skew.
_PAGES_PER_BLOCK = 4096


def collection_plan(
    items: DataFrame,
    listings: DataFrame,
    start: date,
    end: date,
    chunk_days: int = MAX_REQUEST_DAYS,
) -> DataFrame:
    """Plan one request per item and chunk of the inclusive range, ``pending`` if nothing is stored."""
    chunk_count = max(0, (end - start).days // chunk_days + 1)
    chunk_numbers = F.slice(sequence(lit(1), lit(chunk_count)), 1, chunk_count)
    chunk_start = date_add(lit(start), (col("chunk_no") - 1) * chunk_days)
    listing_chunk_no = (
        floor(datediff("price_date", lit(start)) / chunk_days) + 1
    ).cast("int")
    stored_counts = (
        listings.filter(col("price_date").between(start, end))
        .groupBy("item_code", listing_chunk_no.alias("chunk_no"))
        .agg(count("*").alias("stored_rows"))
    )
    return (
        items.withColumn("chunk_no", explode(chunk_numbers))
        .join(stored_counts, ["item_code", "chunk_no"], "left")
        .select(
            "item_code",
            "chunk_no",
            "item_name",
            chunk_start.alias("chunk_start"),
            least(date_add(chunk_start, chunk_days - 1), lit(end)).alias("chunk_end"),
            zeroifnull("stored_rows").alias("stored_rows"),
            col("stored_rows").isNull().alias("pending"),
        )
    )


def listing_run_stats(pages: DataFrame) -> DataFrame:
    """Count each landed run's records and its requests by outcome, without checking the catalog.

    A request fails if any of its pages fails, and a run fails if any of its requests fails.
    """
    is_failed = col("failed")
    record_count = col("records")
    dated_item_count = zeroifnull(array_size(item_dates()))
    requests = prepare_for_reuse(
        decode_listing_pages(pages)
        .select("page_id", *REQUEST_KEY, "status", dated_item_count.alias("records"))
        .distinct()
        .groupBy(*REQUEST_KEY)
        .agg(
            bool_or(col("status").isin(*FAILED_STATUSES)).alias("failed"),
            F.sum("records").alias("records"),
        )
    )
    run_stats = requests.groupBy("api_call_id").agg(
        count_distinct("item_code").alias("items_total"),
        count_if(~is_failed & (record_count > 0)).alias("with_data"),
        count_if(~is_failed & (record_count == 0)).alias("without_data"),
        F.sum(record_count).alias("total_records"),
        count_if(is_failed).alias("errors"),
        when(bool_or(is_failed), "FAILED").otherwise("SUCCESS").alias("status"),
    )
    order_by = ["start_date", "item_code", "end_date"]
    # Spark applies the row_number limit both before and after the shuffle.
    reported_failures = (
        requests.filter(is_failed)
        .withColumn(
            "nth",
            row_number().over(Window.partitionBy("api_call_id").orderBy(*order_by)),
        )
        .filter(col("nth") <= MAX_REPORTED_FAILURES)
        .groupBy("api_call_id")
        .agg(concat_ordered(col("item_code"), col("nth"), "; ").alias("first_failed"))
    )
    return run_stats.join(reported_failures, "api_call_id", "left")


def load_progress(
    previous_log: DataFrame, page_log: DataFrame, run_log: DataFrame
) -> DataFrame:
    """Return each run's load counts since ``previous_log``, its pending page count and its status."""

    def aggregate_by_run(log: DataFrame) -> DataFrame:
        has_items = col("status") == "OK"
        is_finished = col("finished")
        pages = log.groupBy("api_call_id", "page_id", "status").agg(
            bool_or(is_finished).alias("finished"), F.sum("records").alias("records")
        )
        return pages.groupBy("api_call_id").agg(
            count_if(has_items & is_finished).alias("loaded"),
            F.sum("records").alias("records"),
            count_if(has_items & ~is_finished).alias("pages_held"),
        )

    previous_totals = aggregate_by_run(previous_log).select(
        "api_call_id", struct("*").alias("earlier")
    )
    return (
        aggregate_by_run(page_log)
        .join(previous_totals, "api_call_id", "left")
        .join(
            run_log.select(col("id").alias("api_call_id"), "status"),
            "api_call_id",
            "left",
        )
        .select(
            "api_call_id",
            (col("loaded") - zeroifnull("earlier.loaded")).alias("pages_loaded"),
            (col("records") - zeroifnull("earlier.records")).alias("listings_added"),
            "pages_held",
            "status",
        )
    )


def paging_resume_points(pages: DataFrame) -> DataFrame:
    """Return whether each request's pagination is complete, and the page to resume from if not.

    Pagination stops at the first page that is missing or not full. It is complete if that page was
    fetched successfully. Only the latest attempt at each page is considered.
    """
    slots = prepare_for_reuse(_page_slots(pages))
    slot, stop_page = col("slot"), col("stop")
    stop_pages = (
        slots.filter(~col("full"))
        .groupBy(*REQUEST_KEY)
        .agg(F.min(slot).alias("stop"), min_by("good", slot).alias("complete"))
        .withColumn(
            "stretch", explode(sequence(lit(0), floor(stop_page / _PAGES_PER_BLOCK)))
        )
    )
    resume_page = when(~col("complete"), stop_page).cast("int")
    return (
        slots.withColumn("stretch", floor(slot / _PAGES_PER_BLOCK))
        .join(stop_pages, [*REQUEST_KEY, "stretch"])
        .filter(slot <= stop_page)
        .groupBy(*REQUEST_KEY, "complete", resume_page.alias("resume_page"))
        .agg(F.sum("item_count").alias("items_seen"))
    )


def _page_slots(pages: DataFrame) -> DataFrame:
    """Return the latest attempt per page number, plus placeholder rows where a gap could begin."""
    page_no = col("page_no").cast("bigint")
    attempt = struct(
        *INGESTION_ORDER,
        "item_count",
        (col("item_count") >= col("page_size")).alias("full"),
        (~col("status").isin(*FAILED_STATUSES)).alias("good"),
    )
    return (
        decode_listing_pages(pages)
        .withColumn("slot", explode(array(lit(1), page_no, page_no + 1)))
        .filter(col("slot") >= 1)
        .groupBy(*REQUEST_KEY, "slot")
        .agg(F.max(when(col("slot") == page_no, attempt)).alias("last"))
        .select(*REQUEST_KEY, "slot", "last.item_count", "last.full", "last.good")
        .fillna({"item_count": 0, "full": False, "good": False})
    )

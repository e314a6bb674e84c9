"""Parse landed listing pages into typed listings, rejected records and data profiles."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode_outer,
    transform,
    when,
    zeroifnull,
)

from shelfgauge.functions.parsing import parse_date, parse_price
from shelfgauge.operators.catalog import Catalog
from shelfgauge.sources.xml_pages import (
    FAILED_STATUSES,
    LISTING_TAGS,
    decode_catalog_pages,
    decode_listing_pages,
)

# The feed publishes with a delay. These bound the lookback window for its latest date.
MIN_LAG_DAYS = 2
MAX_LAG_DAYS = 90


def item_dates() -> Column:
    """Return an array of a decoded page's item dates, omitting missing and invalid ones."""
    return array_compact(transform("items", lambda item: parse_date(item["sd"])))


def xml_envelopes(listing_pages: DataFrame, catalog_pages: DataFrame) -> DataFrame:
    """Return the result code, message, counts and status of each distinct XML page."""
    columns = [
        "page_id",
        "result_code",
        "result_msg",
        "total_count",
        "item_count",
        "status",
    ]
    listing = decode_listing_pages(listing_pages).select(
        lit("listing").alias("feed"), *columns
    )
    catalog = decode_catalog_pages(catalog_pages).select(
        lit("catalog").alias("feed"), *columns
    )
    # Duplicates decode identically, so deduplicate after decoding to avoid shuffling page bodies.
    return listing.unionByName(catalog).distinct()


def extract_page_entries(pages: DataFrame, catalog: Catalog) -> DataFrame:
    """Flatten distinct pages to one typed row per item, with a rejection ``reason`` if invalid.

    ``pos`` is the item's 1-based position in its page. An empty or fully rejected page yields one
    row with ``pos`` 0. Other page columns are passed through. An invalid price does not reject a row.
    """
    status = col("status")
    item = col("item")
    pos = col("pos")
    is_inactive = (status == "OK") & col("item_name").isNull()
    page_reason = when(status.isin(*FAILED_STATUSES), status).when(
        is_inactive, "INACTIVE_ITEM"
    )
    parsed_columns = {
        "pos": coalesce(pos + 1, lit(0)),
        "product_id": nullif(item["pi"], lit("")),
        "product_name": nullif(item["pn"], lit("")),
        "sale_price": parse_price(item["sp"]),
        "discount_price": parse_price(item["dp"]),
        "benefit_price": parse_price(item["bp"]),
        "price_date": parse_date(item["sd"]),
    }
    reason = (
        when(pos == 0, page_reason)
        .when(coalesce(item["sd"], lit("")) == "", "MISSING_DATE")
        .when(col("price_date").isNull(), "BAD_DATE")
    )
    detail = when(col("reason") == "ERROR", col("result_code"))
    detail = detail.when(col("reason") == "BAD_DATE", item["sd"])
    accepted_items = when(page_reason.isNull(), col("items"))
    return (
        decode_listing_pages(pages)
        .join(catalog.items, "item_code", "left")
        .select("*", posexplode_outer(accepted_items).alias("pos", "item"))
        .withColumns(parsed_columns)
        .withColumn("reason", reason)
        .withColumn("detail", detail)
        .drop("items", "item", "total_count", "item_count")
    )


def accepted_listings(entries: DataFrame) -> DataFrame:
    """Return the ``extract_page_entries`` rows that have an active item and a valid date."""
    return entries.filter(col("price_date").isNotNull()).select(
        "page_id",
        "pos",
        "api_call_id",
        "collected_at",
        "item_code",
        "item_name",
        "product_id",
        "product_name",
        "sale_price",
        "discount_price",
        "benefit_price",
        "price_date",
    )


def rejected_entries(entries: DataFrame) -> DataFrame:
    """Return the ``extract_page_entries`` rows that have a rejection reason."""
    return entries.filter(col("reason").isNotNull()).select(
        "page_id", "pos", "api_call_id", "collected_at", "item_code", "reason", "detail"
    )


def latest_available_date(pages: DataFrame, as_of: date) -> DataFrame:
    """Return each requested item's latest landed date within the lookback window, or null."""

    def is_in_lookback(day: Column) -> Column:
        return datediff(lit(as_of), day).between(MIN_LAG_DAYS, MAX_LAG_DAYS)

    return (
        decode_listing_pages(pages)
        .select(
            "item_code",
            array_max(F.filter(item_dates(), is_in_lookback)).alias("latest_date"),
        )
        .groupBy("item_code")
        .agg(F.max("latest_date").alias("latest_date"))
        .withColumn("lag_days", datediff(lit(as_of), "latest_date"))
    )


def listing_tag_profile(pages: DataFrame) -> DataFrame:
    """Count the items in which each tag is present, and in which it is empty, per landing date."""
    page_items = decode_listing_pages(pages).select(
        "page_id",
        col("collected_at").cast("date").alias("landing_date"),
        # Count each delivery separately and deduplicate the counts to avoid shuffling page bodies.
        monotonically_increasing_id().alias("delivery"),
        "items",
    )
    # Each item yields exactly one row at position 0, or at a null position if it has no tags.
    tags = page_items.withColumn("item", explode("items")).select(
        "*", posexplode_outer("item").alias("place", "tag", "text")
    )
    page_counts = tags.groupBy("landing_date", "tag", "page_id", "delivery").agg(
        count_if(zeroifnull("place") == 0).alias("items_begun"),
        count("*").alias("present"),
        count_if(coalesce("text", lit("")) == "").alias("empty"),
    )
    totals = (F.sum(name).alias(name) for name in ("items_begun", "present", "empty"))
    daily_counts = (
        page_counts.drop("delivery")
        .distinct()
        .groupBy("landing_date", "tag")
        .agg(*totals)
    )
    return daily_counts.select(
        "landing_date",
        "tag",
        col("tag").isin(*LISTING_TAGS).alias("expected"),
        F.sum("items_begun").over(Window.partitionBy("landing_date")).alias("listings"),
        "present",
        "empty",
    ).filter(col("tag").isNotNull())

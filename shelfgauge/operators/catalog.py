"""The listing feed's item catalog. Each landed page is a full snapshot of the catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    min_by,
    posexplode,
    row_number,
)

from shelfgauge.operators.joins import broadcast_if_small
from shelfgauge.operators.ordering import last_per_key, with_running_total
from shelfgauge.settings import ACTIVE_MARKER
from shelfgauge.sources.xml_pages import decode_catalog_pages

INGESTION_ORDER = ("collected_at", "page_id")


def _filter_valid_pages(decoded_pages: DataFrame) -> DataFrame:
    return decoded_pages.filter(col("status") == "OK").select(*INGESTION_ORDER, "items")


def latest_catalog_page(decoded_pages: DataFrame) -> DataFrame:
    """Return the latest well-formed page with items, or an empty DataFrame if there is none."""
    return (
        _filter_valid_pages(decoded_pages).orderBy(*map(desc, INGESTION_ORDER)).limit(1)
    )


def catalog_entries(decoded_pages: DataFrame) -> DataFrame:
    """Return the item name and edition for each page and item code.

    Blank codes are dropped. Duplicate codes within a page keep their last entry.
    """
    entry = col("entry")
    entries = decoded_pages.select(
        "page_id", posexplode("items").alias("pos", "entry")
    ).select(
        "page_id",
        "pos",
        entry["ic"].alias("item_code"),
        coalesce(entry["in"], lit("")).alias("item_name"),
        coalesce(entry["ed"], lit("")).alias("edition"),
    )
    valid_entries = entries.filter(col("item_code") != "")
    return last_per_key(valid_entries, ["page_id", "item_code"], ["pos"]).drop("pos")


def catalog_snapshot(catalog_pages: DataFrame) -> DataFrame:
    """Return the current catalog, with an ``active`` flag for the items being collected."""
    return _snapshot(latest_catalog_page(decode_catalog_pages(catalog_pages)))


def _snapshot(page: DataFrame) -> DataFrame:
    entries = catalog_entries(page).drop("page_id")
    return entries.withColumn("active", col("edition").contains(ACTIVE_MARKER))


def active_items(catalog_pages: DataFrame) -> DataFrame:
    """Return the code and name of each item being collected."""
    return (
        catalog_snapshot(catalog_pages)
        .filter("active")
        .select("item_code", "item_name")
    )


@dataclass(frozen=True)
class Catalog:
    """The ``active_items``, materialized and sized for joins, and whether any page was valid."""

    items: DataFrame
    usable: bool

    @classmethod
    def of(cls, catalog_pages: DataFrame) -> "Catalog":
        items = broadcast_if_small(active_items(catalog_pages))
        pages = _filter_valid_pages(decode_catalog_pages(catalog_pages))
        return cls(items, usable=not (items.isEmpty() and pages.isEmpty()))


def catalog_history(catalog_pages: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of the catalog.

    Each row covers consecutive snapshots in which an item has the same name and edition.
    """
    pages = _filter_valid_pages(decode_catalog_pages(catalog_pages))
    snapshots = pages.select(*INGESTION_ORDER).distinct()
    snapshots = with_running_total(snapshots, [], INGESTION_ORDER, lit(1), "copy_no")

    version_keys = ["item_code", "item_name", "edition"]
    # Gaps and islands: copy_no minus the row number is constant across consecutive snapshots.
    row_num = row_number().over(Window.partitionBy(*version_keys).orderBy("copy_no"))
    intervals = (
        catalog_entries(pages)
        .join(snapshots, "page_id")
        .withColumn("stretch", col("copy_no") - row_num)
        .groupBy(*version_keys, "stretch")
        .agg(
            min_by("page_id", "copy_no").alias("first_page_id"),
            F.min("collected_at").alias("valid_from"),
            (F.max("copy_no") + 1).alias("ended_by"),
            count("*").alias("snapshots"),
        )
    )
    end_times = snapshots.selectExpr("copy_no AS ended_by", "collected_at AS valid_to")
    return intervals.join(end_times, "ended_by", "left").select(
        "item_code",
        "first_page_id",
        "item_name",
        "edition",
        "valid_from",
        "valid_to",
        "snapshots",
    )

"""Queries that compare online prices with the official index and maintain the item mapping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfgauge.models import mapping_suggestions as suggestions
from shelfgauge.models import nowcast
from shelfgauge.operators import catalog, comparison, inflation, mapping
from shelfgauge.plans import item_mapping
from shelfgauge.queries.inputs import QueryInputs, create_scratch_store
from shelfgauge.sources.folder import Folder
from shelfgauge.sources.tables import (
    CATALOG_RESPONSES,
    INDEX_TREE,
    ITEM_MAPPING,
    RAW_INDEX,
    RAW_LISTINGS,
)


def price_vs_cpi(spark: SparkSession, path: str) -> DataFrame:
    """Join each item's daily median price to the official index value for the same month."""
    return comparison.price_vs_cpi(*QueryInputs(spark, path).marts())


def comparable_items(spark: SparkSession, path: str) -> DataFrame:
    """Return the mapped pairs that have both prices and index values."""
    inputs = QueryInputs(spark, path)
    mapping_df = inputs.read(ITEM_MAPPING)
    return comparison.comparable_items(inputs.price_days(), inputs.index(), mapping_df)


def price_cpi_series(spark: SparkSession, path: str) -> DataFrame:
    """Combine each mapped pair's daily medians and monthly index values into one time series."""
    return comparison.price_cpi_series(*QueryInputs(spark, path).marts())


def price_vs_cpi_change(spark: SparkSession, path: str) -> DataFrame:
    """Compare each mapped pair's overall price change with its overall index change."""
    return comparison.price_vs_cpi_change(*QueryInputs(spark, path).marts())


def price_vs_known_cpi(spark: SparkSession, path: str) -> DataFrame:
    """Join each daily median to the latest index value known on that date (an as-of join)."""
    inputs = QueryInputs(spark, path)
    versions = inputs.read(RAW_INDEX)
    mapping_df = inputs.read(ITEM_MAPPING)
    return comparison.price_vs_known_cpi(inputs.summary(), versions, mapping_df)


def monthly_inflation_gap(spark: SparkSession, path: str) -> DataFrame:
    """Compare each mapped pair's month-on-month price change with its index change."""
    return inflation.monthly_inflation_gap(*QueryInputs(spark, path).marts())


def basket_inflation(spark: SparkSession, path: str) -> DataFrame:
    """Compare monthly inflation of the whole online basket with the official rate."""
    return inflation.basket_inflation(*QueryInputs(spark, path).marts())


def price_cpi_lead_lag(spark: SparkSession, path: str, max_lag: int = 3) -> DataFrame:
    """Correlate each mapped pair's online price changes with index changes at each monthly lag."""
    return inflation.price_cpi_lead_lag(monthly_inflation_gap(spark, path), max_lag)


def cpi_nowcast(
    spark: SparkSession, path: str, trained_through: str = "202511"
) -> DataFrame:
    """Predict index values after the training period from online prices."""
    inputs = QueryInputs(spark, path)
    listings = inputs.read(RAW_LISTINGS)
    mapping_df = inputs.read(ITEM_MAPPING)
    return nowcast.cpi_nowcast(listings, inputs.index(), mapping_df, trained_through)


def mapping_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Report how much of each item's price history the comparison covers, with reasons for gaps."""
    inputs = QueryInputs(spark, path)
    return mapping.mapping_coverage(
        inputs.price_days(), inputs.index(), inputs.read(ITEM_MAPPING)
    )


def mapping_suggestions(spark: SparkSession, path: str, per_item: int = 3) -> DataFrame:
    """Suggest mappings to review for active items whose code is missing from the index."""
    inputs = QueryInputs(spark, path)
    tables = map(inputs.read, (ITEM_MAPPING, INDEX_TREE, RAW_LISTINGS, RAW_INDEX))
    items = catalog.active_items(inputs.read(CATALOG_RESPONSES))
    return suggestions.mapping_suggestions(items, *tables, per_item)


def build_item_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Return the full mapping after merging in exact code matches, flagged as ``added``."""
    folder = Folder(spark, path)
    store = create_scratch_store(folder, ITEM_MAPPING, RAW_INDEX)
    item_mapping.build_item_mapping(store, folder.read(CATALOG_RESPONSES))
    return comparison.deduplicate_mapping(store.read(ITEM_MAPPING)).select(
        *comparison.PAIR_KEYS,
        "kostat_name",
        "ecos_name",
        "mapping_notes",
        "confidence",
        col("mapping_id").isNull().alias("added"),
    )

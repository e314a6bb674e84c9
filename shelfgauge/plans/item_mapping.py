"""Extend the curated item mapping with automatic matches on item code."""

from pyspark.sql import DataFrame

from shelfgauge.operators.catalog import active_items
from shelfgauge.operators.mapping import match_items_by_code
from shelfgauge.sources.store import Store
from shelfgauge.sources.tables import ITEM_MAPPING, RAW_INDEX


def build_item_mapping(store: Store, catalog_pages: DataFrame) -> DataFrame:
    """Map active items to the CPI items with the same code and return the new mappings."""
    with store.transaction():
        mappings = match_items_by_code(
            active_items(catalog_pages), store.read(RAW_INDEX)
        )
        return store.insert_absent(ITEM_MAPPING, mappings)

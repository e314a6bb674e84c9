"""Derive the latest index values and their revision statistics from stored versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from shelfgauge.operators.joins import lookup_join
from shelfgauge.operators.ordering import with_block_number
from shelfgauge.operators.sizing import prepare_for_reuse

# Oldest to newest. Imported versions have a null page_id, so loaded versions win ties.
VERSION_ORDER = ("collected_at", "api_call_id", "page_id", "pos", "index_id")

ITEM_MONTH_KEY = ("year_month", "item_code")
SERIES_ITEM_PERIOD_KEY = ("stat_code", "item_code", "time_period")


def filter_valid_versions(versions: DataFrame) -> DataFrame:
    """Keep versions with a non-null item and value, renaming ``item_code1`` to ``item_code``.

    Filtering before deduplication prevents a newer null from replacing an older value.
    """
    is_valid = col("item_code1").isNotNull() & col("data_value").isNotNull()
    return versions.filter(is_valid).withColumnRenamed("item_code1", "item_code")


def _get_latest_versions(
    versions: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    latest = max_by(struct(*columns), struct(*VERSION_ORDER)).alias("newest")
    return (
        filter_valid_versions(versions)
        .groupBy(*keys)
        .agg(latest)
        .select(*keys, "newest.*")
    )


def monthly_cpi_index(versions: DataFrame) -> DataFrame:
    """Return the latest value per period and item, across all series that share the item code."""
    latest = _get_latest_versions(
        versions, ["time_period", "item_code"], "item_name1", "data_value", "weight"
    )
    return latest.select(
        col("time_period").alias("year_month"),
        "item_code",
        col("item_name1").alias("item_name"),
        col("data_value").alias("index_value"),
        col("weight").try_cast("decimal(8,2)").alias("weight"),
        lit(None).cast("string").alias("parent_code"),
    )


def latest_series_values(versions: DataFrame) -> DataFrame:
    """Return the latest ``data_value`` per series, item and period."""
    return _get_latest_versions(versions, SERIES_ITEM_PERIOD_KEY, "data_value")


def index_revisions(versions: DataFrame) -> DataFrame:
    """Return the revision count, net change and last revision time of each revised index value.

    Only keys whose value changed are sorted. Revisions are counted within blocks of versions and
    then across block boundaries, so a key with many versions is still distributed across tasks.
    """
    keys = SERIES_ITEM_PERIOD_KEY
    sort_key = struct(*VERSION_ORDER)
    history = filter_valid_versions(versions).select(
        *keys, *VERSION_ORDER, "data_value"
    )
    has_revisions = (F.min("data_value") < F.max("data_value")).alias("varies")
    revised_keys = (
        history.groupBy(*keys).agg(has_revisions).filter("varies").select(*keys)
    )
    history = prepare_for_reuse(lookup_join(history, revised_keys, keys, "left_semi"))
    block_window = Window.partitionBy(*keys, "block").orderBy(*VERSION_ORDER)
    is_revision = col("data_value") != lag("data_value").over(block_window)
    block_stats = (
        with_block_number(history, keys, VERSION_ORDER)
        .withColumn("revised_at", when(is_revision, col("collected_at")))
        .groupBy(*keys, "block")
        .agg(
            count("*").alias("versions"),
            count("revised_at").alias("revisions"),
            F.max("revised_at").alias("revised_at"),
            F.min("collected_at").alias("opened_at"),
            min_by("data_value", sort_key).alias("opening"),
            max_by("data_value", sort_key).alias("closing"),
        )
    )
    previous_closing = lag("closing").over(Window.partitionBy(*keys).orderBy("block"))
    boundary_revised_at = when(col("opening") != previous_closing, col("opened_at"))
    first_value = min_by("opening", "block")
    latest_value = max_by("closing", "block")
    return (
        block_stats.withColumn("border_revised_at", boundary_revised_at)
        .groupBy(*keys)
        .agg(
            F.sum("versions").alias("versions"),
            (F.sum("revisions") + count("border_revised_at")).alias("revisions"),
            first_value.alias("first_value"),
            latest_value.alias("latest_value"),
            (latest_value - first_value).alias("net_change"),
            F.max(greatest("revised_at", "border_revised_at")).alias("last_revised_at"),
        )
        .filter(col("revisions") > 0)
    )

"""Queries on the official index: current values, revisions, item hierarchies and trends."""

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.models import trend_clusters
from shelfgauge.operators import hierarchy, index_values, sketches
from shelfgauge.queries.inputs import QueryInputs
from shelfgauge.sources.tables import INDEX_TREE, RAW_INDEX


def monthly_cpi_index(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest collected value for each index item and period."""
    return QueryInputs(spark, path).index()


def index_revisions(spark: SparkSession, path: str) -> DataFrame:
    """Return the revised index values with the number and size of their revisions."""
    return index_values.index_revisions(QueryInputs(spark, path).read(RAW_INDEX))


def index_hierarchy(spark: SparkSession, path: str) -> DataFrame:
    """Return each index item's parent, root, depth and path."""
    return hierarchy.index_hierarchy(QueryInputs(spark, path).read(INDEX_TREE))


def index_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Roll up weighted leaf items into each group's index and compare with the published value."""
    inputs = QueryInputs(spark, path)
    return hierarchy.index_rollup(inputs.read(INDEX_TREE), inputs.read(RAW_INDEX))


def inflation_contributions(spark: SparkSession, path: str) -> DataFrame:
    """Return year-on-year change and points contributed to headline inflation per item and group."""
    inputs = QueryInputs(spark, path)
    return hierarchy.inflation_contributions(
        inputs.read(INDEX_TREE), inputs.read(RAW_INDEX)
    )


def approx_index_range(spark: SparkSession, path: str) -> DataFrame:
    """Estimate the typical value range of each series."""
    return sketches.approx_index_range(QueryInputs(spark, path).read(RAW_INDEX))


def index_trend_clusters(
    spark: SparkSession, path: str, year: int = 2025, clusters: int = 6
) -> DataFrame:
    """Cluster index items by their trend over a year, such as seasonal or steady."""
    return trend_clusters.index_trend_clusters(
        QueryInputs(spark, path).read(RAW_INDEX), year, clusters
    )

"""Resolve the item hierarchy of each index series and roll up leaf values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    struct,
    when,
)

from shelfgauge.functions.periods import is_month, month_number
from shelfgauge.operators.index_values import (
    SERIES_ITEM_PERIOD_KEY,
    latest_series_values,
)
from shelfgauge.operators.joins import lookup_join
from shelfgauge.operators.sizing import prepare_for_reuse
from shelfgauge.sources.scratch import materialize

NODE_KEY = ["stat_code", "item_code"]


def _resolve(tree: DataFrame) -> DataFrame:
    """Return each node with its ``state`` and, if rooted, its ``ancestors`` from the root down.

    Uses pointer jumping: an unresolved node points to an ancestor through ``next_code``. Each
    iteration adopts that ancestor's pointer and doubles the distance covered, so a depth of n needs
    about log2(n) joins. Every iteration resolves a node while any acyclic chain remains. Once an
    iteration resolves none, the remaining nodes are in a cycle or descend from one.
    """
    parent = col("parent_code")
    nodes = materialize(
        tree.groupBy(*NODE_KEY)
        .agg(F.min("parent_code").alias("parent_code"), F.max("weight").alias("weight"))
        .select(
            "*",
            parent.alias("next_code"),
            when(parent.isNull(), "ROOTED").alias("state"),
            array().cast("array<string>").alias("ancestors"),
        )
    )
    unresolved_count = _count_unresolved_nodes(nodes)
    previous_count = None
    while unresolved_count and unresolved_count != previous_count:
        nodes = materialize(_advance_ancestor_pointers(nodes))
        unresolved_count, previous_count = (
            _count_unresolved_nodes(nodes),
            unresolved_count,
        )

    parents = nodes.select(
        "stat_code", parent.alias("item_code"), lit(False).alias("is_leaf")
    )
    return nodes.join(parents.distinct(), NODE_KEY, "left").fillna(
        {"state": "LOOP", "is_leaf": True}
    )


def _count_unresolved_nodes(nodes: DataFrame) -> int:
    return nodes.filter(col("state").isNull()).count()


def _advance_ancestor_pointers(nodes: DataFrame) -> DataFrame:
    """Run one pointer-jumping iteration. Nodes that share an ancestor can heavily skew the join."""
    ancestor_struct = struct("next_code", "state", "ancestors").alias("above")
    targets = nodes.select(
        "stat_code", col("item_code").alias("next_code"), ancestor_struct
    )
    ancestor = col("above")
    ancestor_path = concat(ancestor["ancestors"], array("next_code"), "ancestors")
    state = (
        when(ancestor.isNull(), "ORPHAN")
        .when(ancestor["state"].isNotNull(), ancestor["state"])
        .when(array_contains(ancestor_path, ancestor["next_code"]), "LOOP")
    )
    updates = {
        "ancestors": when(state.isNull() | (state == "ROOTED"), ancestor_path),
        "state": state,
        "next_code": ancestor["next_code"],
    }
    is_unresolved = col("state").isNull()
    joined = lookup_join(
        nodes.filter(is_unresolved), targets, ["stat_code", "next_code"], "left"
    )
    return nodes.filter(~is_unresolved).unionByName(
        joined.withColumns(updates).drop("above")
    )


def index_hierarchy(tree: DataFrame) -> DataFrame:
    """Return each node's parent, root, depth and path.

    If a node has several parents, the smallest code is used. The state is ROOTED, ORPHAN (the chain
    reaches an unknown code) or LOOP; only rooted nodes have a root, depth and path.
    """
    lineage = when(col("state") == "ROOTED", concat("ancestors", array("item_code")))
    return _resolve(tree).select(
        *NODE_KEY,
        "parent_code",
        "state",
        get(lineage, 0).alias("root_code"),
        (array_size(lineage) - 1).alias("depth"),
        array_join(lineage, "/").alias("path"),
        "is_leaf",
    )


def index_rollup(tree: DataFrame, versions: DataFrame) -> DataFrame:
    """Recompute each group's index as the weighted mean of its leaves and join the published value."""
    values = latest_series_values(versions)
    leaves = _resolve(tree).filter("state = 'ROOTED' AND is_leaf AND weight > 0")
    contributions = leaves.join(values, NODE_KEY).withColumn(
        "item_code", explode("ancestors")
    )
    weighted_sum = F.sum(col("weight") * col("data_value")).cast("double")
    rollup = contributions.groupBy(*SERIES_ITEM_PERIOD_KEY).agg(
        count("*").alias("leaves"),
        F.sum("weight").alias("leaf_weight"),
        (weighted_sum / F.sum("weight").cast("double")).alias("rebuilt_value"),
    )
    published = values.withColumnRenamed("data_value", "published_value")
    return rollup.join(published, list(SERIES_ITEM_PERIOD_KEY), "left")


def inflation_contributions(tree: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute each rooted node's year-on-year change and its contribution to the root's rate.

    Uses only positive monthly values and does not fill missing months. The contribution is in
    percentage points, and is null without positive weights or a root value from a year earlier.
    """
    positive_weight = when(col("weight") > 0, col("weight").cast("double")).alias(
        "weight"
    )
    root = coalesce(get("ancestors", 0), "item_code").alias("root_code")
    nodes = (
        _resolve(tree)
        .filter("state = 'ROOTED'")
        .select(*NODE_KEY, root, positive_weight)
    )
    period = col("time_period")
    value = col("data_value")
    year_ago = col("year_ago_value")
    monthly_values = prepare_for_reuse(
        latest_series_values(versions.filter(is_month(period)))
        .filter(value > 0)
        .withColumn("month", month_number(period))
        .join(nodes, NODE_KEY)
    )
    root_bases = monthly_values.filter("item_code = root_code").select(
        "stat_code",
        "root_code",
        (col("month") + 12).alias("month"),
        (col("weight") * value).alias("base"),
    )
    year_ago_window = (
        Window.partitionBy(*NODE_KEY).orderBy("month").rangeBetween(-12, -12)
    )
    changes = monthly_values.withColumn(
        "year_ago_value", F.max(value).over(year_ago_window)
    )
    changes = changes.filter(year_ago.isNotNull())
    scaled_change = 100 * (value - year_ago).cast("double")
    return lookup_join(
        changes, root_bases, ["stat_code", "root_code", "month"], "left"
    ).select(
        *NODE_KEY,
        period.alias("year_month"),
        "root_code",
        value.alias("index_value"),
        year_ago,
        (scaled_change / year_ago).alias("inflation_pct"),
        (col("weight") * scaled_change / col("base")).alias("contribution_points"),
    )


def parent_codes(tree: DataFrame) -> DataFrame:
    """Return each item's smallest parent code across series, as the index mart has no series key."""
    return tree.groupBy("item_code").agg(F.min("parent_code").alias("parent_code"))

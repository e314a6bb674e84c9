"""Suggest index items for listing items whose code is missing from the index.

Candidates are generated by name similarity, and price correlation adjusts their scores. Matching
ignores item codes, so suggestions remain valid when the two sources use different coding schemes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    row_number,
    struct,
    when,
    zeroifnull,
)

from shelfgauge.functions.aggregates import correlation
from shelfgauge.models.movements import log_change, clamp_log_change
from shelfgauge.operators.comparison import (
    PAIR_KEYS,
    filter_monthly_periods,
    join_mapping_on_index_item,
)
from shelfgauge.operators.index_values import monthly_cpi_index
from shelfgauge.operators.inflation import value_at_month_offset
from shelfgauge.operators.joins import broadcast_if_small, lookup_join
from shelfgauge.operators.products import matched_links
from shelfgauge.operators.sizing import prepare_for_reuse
from shelfgauge.settings import CPI_SERIES
from shelfgauge.sources.scratch import materialize

# Name similarity is the Dice coefficient of the names' character bigrams.
MIN_SIMILARITY = 0.3
FAIR_SIMILARITY = 0.5
STRONG_SIMILARITY = 0.8
STRONG_CORRELATION = 0.5
MIN_MONTHS = 6

# The parent class of a matched item inherits this fraction of its similarity.
_CLASS_WEIGHT = 0.5
# Weight of name similarity in the score; the remainder goes to price correlation.
_NAME_WEIGHT = 0.7


def mapping_suggestions(
    items: DataFrame,
    mapping: DataFrame,
    tree: DataFrame,
    listings: DataFrame,
    versions: DataFrame,
    top_n: int = 3,
    series: str = CPI_SERIES,
) -> DataFrame:
    """Return the ``top_n`` new mappings for each item whose code is missing from the series.

    Confidence is MEDIUM if the names are nearly identical, or are similar and the price changes
    are correlated. Otherwise it is LOW. Index items with no values are never suggested.
    """
    versions = versions.filter(col("stat_code") == series)
    index = prepare_for_reuse(monthly_cpi_index(versions))
    series_codes = versions.select(col("item_code1").alias("item_code")).distinct()
    index_items = (
        tree.filter(col("stat_code") == series)
        .groupBy(col("item_code").alias("ecos_code"))
        .agg(
            F.max("item_name").alias("ecos_name"),
            F.min("parent_code").alias("parent_code"),
        )
    )
    candidates = materialize(
        _match_by_name(items.join(series_codes, "item_code", "left_anti"), index_items)
        .join(
            index.select(col("item_code").alias("ecos_code")), "ecos_code", "left_semi"
        )
        .join(mapping, list(PAIR_KEYS), "left_anti")
    )
    similarity = col("name_similarity")
    price_corr = zeroifnull("correlation")
    score = F.round(_NAME_WEIGHT * similarity + (1 - _NAME_WEIGHT) * price_corr, 4)
    corroborated = (similarity >= FAIR_SIMILARITY) & (price_corr >= STRONG_CORRELATION)
    confidence = when(
        (similarity >= STRONG_SIMILARITY) | corroborated, "MEDIUM"
    ).otherwise("LOW")
    rank_window = Window.partitionBy("kostat_code").orderBy(score.desc(), "ecos_code")
    return (
        candidates.join(
            _correlate_monthly_changes(listings, index, candidates),
            list(PAIR_KEYS),
            "left",
        )
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .join(index_items, "ecos_code", "left")
        .join(items.toDF("kostat_code", "kostat_name"), "kostat_code")
        .select(
            *PAIR_KEYS,
            "rank_no",
            "kostat_name",
            "ecos_name",
            confidence.alias("confidence"),
            "basis",
            "name_similarity",
            zeroifnull("months").alias("months"),
            "correlation",
            score.alias("score"),
        )
    )


def _correlate_monthly_changes(
    listings: DataFrame, index: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Correlate each pair's monthly price and index changes; null below ``MIN_MONTHS`` months.

    Price changes come from matched products, since a median mostly reflects assortment changes.
    """
    items = pairs.selectExpr("kostat_code AS item_code").distinct()
    price_changes = matched_links(
        lookup_join(listings, items, ["item_code"], "left_semi")
    ).select(
        col("item_code").alias("kostat_code"),
        "year_month",
        clamp_log_change(col("log_link")).alias("online"),
    )
    cpi_change = log_change(
        value_at_month_offset("index_value", PAIR_KEYS, -1), col("index_value")
    )
    pearson = F.round(correlation(col("online"), col("official")), 4)
    return (
        join_mapping_on_index_item(filter_monthly_periods(index), pairs)
        .withColumn("official", cpi_change)
        .join(price_changes, ["kostat_code", "year_month"])
        .dropna(subset=["online", "official"])
        .groupBy(*PAIR_KEYS)
        .agg(
            count("*").alias("months"),
            when(count("*") >= MIN_MONTHS, pearson).alias("correlation"),
        )
    )


def _char_bigrams(column: str) -> Column:
    """Return the distinct bigrams of a name's letters and digits, with start and end markers."""
    normalized = nullif(regexp_replace(lower(column), r"[^\p{L}\p{N}]", ""), lit(""))
    padded = concat(lit("^"), normalized, lit("$"))
    return array_distinct(regexp_extract_all(padded, lit("(?=(..))"), 1))


def _match_by_name(items: DataFrame, index_items: DataFrame) -> DataFrame:
    """Fuzzy-match items to index items by name, adding each match's parent class as a candidate.

    Only names that share a bigram are compared.
    """
    item_bigrams = items.select(
        col("item_code").alias("kostat_code"),
        array_size(_char_bigrams("item_name")).alias("own_pairs"),
        explode(_char_bigrams("item_name")).alias("letters"),
    )
    index_bigrams = index_items.select(
        "ecos_code",
        "parent_code",
        array_size(_char_bigrams("ecos_name")).alias("other_pairs"),
        explode(_char_bigrams("ecos_name")).alias("letters"),
    )
    dice = 2 * count("*") / F.max(col("own_pairs") + col("other_pairs"))

    def build_match(code_col: str, basis: str, weight: float) -> Column:
        similarity = F.round(col("dice") * weight, 4).alias("name_similarity")
        return struct(
            col(code_col).alias("ecos_code"), similarity, lit(basis).alias("basis")
        )

    matches = array(
        build_match("ecos_code", "NAME", 1),
        build_match("parent_code", "CLASS", _CLASS_WEIGHT),
    )
    return (
        index_bigrams.join(broadcast_if_small(item_bigrams), "letters")
        .groupBy(*PAIR_KEYS, "parent_code")
        .agg(dice.alias("dice"))
        .filter(col("dice") >= MIN_SIMILARITY)
        .select("kostat_code", inline(matches))
        .groupBy(*PAIR_KEYS)
        .agg(F.max(struct("name_similarity", "basis")).alias("best"))
        .select(*PAIR_KEYS, "best.*")
    )

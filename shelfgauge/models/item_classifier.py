"""Predict a listing's item from its product name to detect misclassified listings.

A word votes for each item whose probability given that word clearly exceeds its prior, weighted by
the excess. Sizes and stop words follow the priors and cast no votes, while a brand and a product
word that each occur in a few items combine to identify one. The model is a table with one row per
word, so it scales with the vocabulary.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline_outer,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    trim,
    upper,
    when,
)

from shelfgauge.operators.joins import lookup_join
from shelfgauge.operators.sizing import prepare_for_reuse

# Added to every name, so this token's item probabilities are the class priors.
_BIAS_TOKEN = ""
# A smaller excess over the prior is treated as noise. This also keeps each word below 20 votes.
_MIN_EXCESS = 0.05
# Votes are fixed-point integers, so their sum does not depend on row order.
_VOTE_SCALE = 1_000_000


def _words() -> Column:
    casefolded = lower(upper("product_name"))
    words = regexp_extract_all(casefolded, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_union(words, array(lit(_BIAS_TOKEN)))


def learn_votes(labelled: DataFrame) -> DataFrame:
    """Compute the ``votes`` of each ``word`` from distinct (product name, item) pairs."""
    counts = (
        labelled.select("item_code", explode(_words()).alias("word"))
        .groupBy("word", "item_code")
        .agg(count("*").alias("names"))
    )
    # Smooth by adding one to the denominator, so a word seen once weighs less than a common one.
    probability = col("names") / (F.sum("names").over(Window.partitionBy("word")) + 1)
    probabilities = prepare_for_reuse(counts.withColumn("share", probability))
    is_bias_token = col("word") == _BIAS_TOKEN
    priors = probabilities.filter(is_bias_token).select(
        "item_code", col("share").alias("overall")
    )
    excess = (col("share") - col("overall")) / (1 - col("overall"))
    weights = (
        lookup_join(probabilities, priors, ["item_code"])
        .filter(excess > _MIN_EXCESS)
        .select("word", "item_code", ceil(excess * _VOTE_SCALE).alias("vote"))
    )
    # Fall back to the most frequent item for names with no informative words.
    top_item = (
        probabilities.filter(is_bias_token).orderBy(desc("names"), "item_code").limit(1)
    )
    fallback = top_item.select("word", "item_code", lit(0).alias("vote"))
    vote = struct(col("item_code").alias("candidate"), "vote")
    return (
        weights.unionByName(fallback)
        .groupBy("word")
        .agg(collect_list(vote).alias("votes"))
    )


def predict_items(names: DataFrame, votes: DataFrame) -> DataFrame:
    """Add ``predicted_item`` to distinct rows with a ``product_name``; null if there are no votes.

    Ties are broken by the smallest item code.
    """
    words = lookup_join(
        names.withColumn("word", explode(_words())), votes, ["word"], "left"
    )
    score = col("score")
    sort_key = when(score.isNotNull(), struct((-score).alias("behind"), "candidate"))
    return (
        words.select(*names.columns, inline_outer("votes"))
        .groupBy(*names.columns, "candidate")
        .agg(F.sum("vote").alias("score"))
        .groupBy(*names.columns)
        .agg(min_by("candidate", sort_key).alias("predicted_item"))
    )


def listing_item_classifier(listings: DataFrame, trained_before: date) -> DataFrame:
    """Train on listings before ``trained_before`` and classify names first seen on or after it."""
    is_training = col("price_date") < trained_before
    pairs = prepare_for_reuse(
        listings.filter(trim("product_name") != "")
        .groupBy("product_name", "item_code")
        .agg(bool_or(is_training).alias("in_training"), count("*").alias("listings"))
    )
    training = pairs.filter("in_training")
    unseen = pairs.filter(~col("in_training")).join(
        training, "product_name", "left_anti"
    )
    predictions = predict_items(unseen.drop("in_training"), learn_votes(training))
    return predictions.withColumn("suspect", col("predicted_item") != col("item_code"))

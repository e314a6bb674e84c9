"""Find and remove benchmark passages in training documents, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    format_string,
    greatest,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from shelfgauge.functions.evaluation import bind, evaluate_once
from shelfgauge.llm.staging import broadcast_if_small, store, stored
from shelfgauge.llm.text import SEPARATORS, normalized_words

# First words are hashed into this many slots, which bounds the table of lengths worth trying.
_FIRST_WORD_BUCKETS = 1 << 16


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Mark the words of ``docs`` that lie in an occurrence of ``window`` words of an item.

    Adds ``n_words``, ``hit_words`` (their sorted positions, from 0), ``n_hit``, ``item_ids``
    (sorted, of the items that occur) and ``contaminated``. ``benchmark`` has ``item_id`` and
    ``text``. Case in A to Z and ASCII punctuation are ignored. An item with fewer words than the
    window must occur whole, and one without words matches nothing.

    Each row is judged on its own whole text, so repeated rows and null ids get their results too.
    A null or empty text has no words. An item without an id marks words but is not listed.
    """
    marked = _with_hits(docs, benchmark, window)
    return marked.withColumns(
        {
            "n_words": regexp_count(_text_or_empty(), lit(f"[^{SEPARATORS}]+")).cast(
                "long"
            ),
            "n_hit": size("hit_words").cast("long"),
            "contaminated": size("hit_words") > 0,
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """The rows of ``docs`` in which ``find_contamination`` finds nothing, unchanged."""
    hits = store(_hits(docs, benchmark, window).select("row_key"))
    return docs.join(
        broadcast_if_small(hits), _row_key() == hits["row_key"], "left_anti"
    )


def remove_contaminated_words(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Cut the words that ``find_contamination`` marks, each with the separators after it.

    The rest of ``text`` stays as it is. ``hit_words`` and ``item_ids`` tell what went.
    """
    marked = _with_hits(docs, benchmark, window)
    opening = regexp_extract("text", f"^[{SEPARATORS}]*", 0)
    pieces = regexp_extract_all("text", lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), 0)

    def clean_ones(pieces: Column) -> Column:
        places = array_except(sequence(lit(0), size(pieces) - 1), "hit_words")
        return transform(places, lambda place: pieces[place])

    shortened = concat(opening, array_join(bind(pieces, clean_ones), ""))
    return marked.withColumn(
        "text", when(size("hit_words") > 0, shortened).otherwise(col("text"))
    )


def _with_hits(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    hits = _hits(docs, benchmark, window)
    return (
        docs.drop("hit_words", "item_ids")
        .join(broadcast_if_small(hits), _row_key() == hits["row_key"], "left")
        .drop(hits["row_key"])
        .withColumns(
            {name: coalesce(name, array()) for name in ("hit_words", "item_ids")}
        )
    )


@stored
def _hits(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Scan all windows against the hashes of the test n-grams, and verify matches by their words.

    While the hash set is small enough to broadcast, only matches leave the task that scans.
    """
    grams = store(_benchmark_ngrams(benchmark, window))
    hashes = store(grams.select(xxhash64("gram").alias("hash")).distinct())
    openings = grams.select(
        _word_bucket(col("gram")[0]).alias("slot"), size("gram").alias("length")
    )
    matches = (
        docs.select(_row_key().alias("row_key"), _words())
        .select("row_key", "words", posexplode("words").alias("start", "word"))
        .withColumn("slot", _word_bucket(col("word")))
        .join(broadcast(openings.distinct()), "slot")
        .select(
            "row_key",
            "start",
            F.slice("words", col("start") + 1, "length").alias("gram"),
        )
        .join(broadcast_if_small(hashes), xxhash64("gram") == col("hash"), "left_semi")
    )
    places = sequence("start", col("start") + size("gram") - 1)
    return (
        store(matches)
        .join(broadcast_if_small(grams), "gram")
        .groupBy("row_key")
        .agg(
            _sorted_union(places).alias("hit_words"),
            _sorted_union(col("item_ids")).alias("item_ids"),
        )
    )


def _benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct window of the benchmark as ``gram``, with the ``item_ids`` that have it."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    last_start = greatest(size("words") - window + 1, lit(1))
    return (
        benchmark.select("item_id", _words())
        .filter(size("words") > 0)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .groupBy(F.slice("words", "start", window).alias("gram"))
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _words() -> Column:
    return evaluate_once(normalized_words(col("text"))).alias("words")


def _row_key() -> Column:
    """Tells rows apart even if ids repeat or are null, and keeps copies of a text apart too."""
    return sha2(concat(format_string("%s ", col("doc_id")), _text_or_empty()), 256)


def _word_bucket(word: Column) -> Column:
    return pmod(F.hash(word), lit(_FIRST_WORD_BUCKETS))


def _sorted_union(lists: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(lists))))

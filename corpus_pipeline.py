"""Pipeline that turns raw documents into training tokens.

Each stage consumes the output of the previous one. Stage output is materialized as Parquet in
the shared scratch directory, so losing an executor recomputes at most one stage's tasks.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from shelfgauge.llm import decontamination, jaccard, substrings
from shelfgauge.llm.queries import (
    QUALITY_THRESHOLD,
    read_table,
    train_quality_classifier,
)
from shelfgauge.llm.staging import stored
from shelfgauge.llm.tokenization import Tokenizer

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier. Null text is scored as empty."""
    classifier = train_quality_classifier(spark, sf_dir)
    return classifier.keep_good(docs.select(*DOCUMENT_COLUMNS), QUALITY_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on five-word shingles), keeping the lowest ID.

    Documents with no words are kept. Null IDs are dropped and repeated IDs are deduplicated.
    """
    return jaccard.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also appear in a document with a lower ID.

    Documents that lose all their words are dropped, but those that had none are kept. Null IDs
    are dropped and repeated IDs are deduplicated.
    """
    deduplicated = substrings.remove_duplicate_substrings(
        docs.select(*DOCUMENT_COLUMNS)
    )
    is_unchanged = col("n_removed") == 0
    return (
        deduplicated.filter(is_unchanged | (col("n_removed") < col("n_words")))
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token IDs, verified by decoding. Null or empty text yields no tokens."""
    return Tokenizer(spark).encode(docs.select(*DOCUMENT_COLUMNS), verify=True)


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Drops extra columns; empty input yields empty output."""
    return _through(STAGES, read_table(spark, sf_dir, "documents"), sf_dir)


@stored
def _through(
    stages: list[tuple[str, Stage]], docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Run the stages in order, deleting each intermediate output once the next is written."""
    *upstream, (_, stage) = stages
    return stage(
        docs.sparkSession,
        _through(upstream, docs, sf_dir) if upstream else docs,
        sf_dir,
    )

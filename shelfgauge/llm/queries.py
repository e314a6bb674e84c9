"""Queries that run each corpus operator with production settings on a data directory."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from shelfgauge.llm import archives, decontamination, jaccard, search, substrings, urls
from shelfgauge.llm.licenses import LicenseScanner
from shelfgauge.llm.quality import QualityClassifier
from shelfgauge.llm.staging import store
from shelfgauge.llm.tokenization import Tokenizer
from shelfgauge.sources.files import Location
from shelfgauge.sources.literals import create_literal_df
from shelfgauge.sources.scratch import new_scratch_folder

QUALITY_THRESHOLD = 0.3

# Active URL rules as (verdict, host, path).
URL_RULES = (
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named query."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def document_tokens(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the input text."""
    encoded_docs = Tokenizer(spark, model_path).encode(
        read_table(spark, sf_dir, "documents"), True
    )
    return encoded_docs.select("doc_id", "n_tokens", "token_ids", "round_trip")


def train_quality_classifier(spark: SparkSession, sf_dir: str) -> QualityClassifier:
    """Train the quality classifier, holding out 20% of the labels for evaluation."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    return QualityClassifier.fit(read_table(spark, sf_dir, "documents"), train_labels)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored_docs = train_quality_classifier(spark, sf_dir).score(
        read_table(spark, sf_dir, "documents")
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licence families declared in each document and the matching paragraphs."""
    docs = read_table(spark, sf_dir, "documents")
    return LicenseScanner.fit(docs).scan(docs)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    schema = dict.fromkeys(("verdict", "host", "path"), "string")
    rules = create_literal_df(
        spark, schema, [dict(zip(schema, r, strict=True)) for r in URL_RULES]
    )
    verdicts = urls.apply_url_rules(read_table(spark, sf_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many of each document's words overlap benchmark items, and which items match."""
    contamination = decontamination.find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% Jaccard threshold on four-word shingles."""
    config = jaccard.SimilarityConfig(shingle_words=4, percent=85)
    return jaccard.find_similar_groups(read_table(spark, sf_dir, "documents"), config)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of removed duplicate words and a hash of the remaining text."""
    deduplicated = substrings.remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r" \s+|[\x09-\x0D]\s*", " "
    )
    digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages to the shared scratch folder, then read back and audit the archives."""
    folder = Location(spark, new_scratch_folder(spark, "archives")).absolute()
    archives.archive_pages(read_table(spark, sf_dir, "pages"), folder)
    return archives.audit_archives(spark, folder)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for each ``vec_id`` divisible by 100."""
    vectors = store(search.quantize_embeddings(read_table(spark, sf_dir, "embeddings")))
    return search.top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def _is_held_out() -> Column:
    """Flag 20% of ids as holdout. Null ids are not held out, but their labels are never used."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)

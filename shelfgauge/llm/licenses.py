"""Detect licence statements with a paragraph classifier and confirm them by template matching.

A logistic regression on unigrams and bigrams classifies each paragraph as a licence family,
``unknown`` (a licence outside those families) or ``none``. The scan uses only built-in Spark
functions. The vocabulary is limited to n-grams from the bundled texts, which bounds the broadcast
size, and paragraphs with no in-vocabulary n-grams are never shuffled.
"""

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_max,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    exp,
    explode,
    flatten,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    map_values,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from shelfgauge.functions.evaluation import evaluate_once
from shelfgauge.llm import license_texts as texts
from shelfgauge.llm.license_model import FOLDS, Example, fit_calibrated
from shelfgauge.llm.staging import deduplicate_by_id, sample_filter
from shelfgauge.llm.text import normalized_words

NONE, UNKNOWN = "none", "unknown"
CLASSES = (NONE, UNKNOWN, *texts.FAMILIES)

# Split only at newlines that end a sentence or precede a blank line, to keep wrapped notices intact.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|(?=[ \t\r]*\n))"
# Exclude n-grams that occur in more than both this fraction and this count of background paragraphs.
_COMMON_SHARE, _COMMON_COUNT = 0.01, 20
# Sample weight for examples that occur once, since names are repeated for every citation template.
_SINGLE_WEIGHT = 4.0
# Length in words of the excerpts taken from long notices as extra training examples.
_EXCERPT_WORDS = 10


@dataclass(frozen=True)
class LicenseScanner:
    """A trained classifier with class weights per hashed n-gram and templates per family."""

    weights: dict[int, list[float]]
    intercepts: list[float]
    templates: dict[str, dict[str, list[int]]]

    @classmethod
    def fit(cls, docs: DataFrame, max_paragraphs: int = 4_000) -> "LicenseScanner":
        """Train on the bundled texts and at most ``max_paragraphs`` paragraphs from ``docs``.

        The paragraphs are a deterministic sample without legal terms. They serve as negative
        examples and identify n-grams that are too frequent in this corpus to be informative.
        """
        spark = docs.sparkSession
        labelled = list(_generate_training_examples())
        template_texts = list(_template_texts())
        ngrams_by_text = _ngrams_by_text(
            spark, [row[0] for row in (*labelled, *template_texts)]
        )
        known_ngrams = set().union(*ngrams_by_text.values())
        background = _sample_background_ngrams(docs, known_ngrams, max_paragraphs)
        ngram_counts = Counter(ngram for paragraph in background for ngram in paragraph)
        max_count = max(_COMMON_COUNT, _COMMON_SHARE * len(background))
        vocabulary = sorted(
            ngram for ngram in known_ngrams if ngram_counts[ngram] <= max_count
        )
        feature_index = {ngram: i for i, ngram in enumerate(vocabulary)}

        def featurize(ngrams: Sequence[int]) -> tuple[int, ...]:
            return tuple(
                sorted(
                    feature_index[ngram] for ngram in ngrams if ngram in feature_index
                )
            )

        examples = [
            Example(featurize(ngrams_by_text[text]), CLASSES.index(label), fold, weight)
            for text, label, fold, weight in labelled
        ]
        # Paragraphs without features are not scored, so the model must predict "none" for them.
        negative_counts = Counter(map(featurize, background)) + Counter(
            {(): max_paragraphs + 100}
        )
        examples += [
            Example(features, CLASSES.index(NONE), -1, count**0.5)
            for features, count in sorted(negative_counts.items())
        ]
        model = fit_calibrated(
            examples, len(vocabulary), len(CLASSES), CLASSES.index(UNKNOWN)
        )
        *weights, intercepts = model.astype(float).round(4).tolist()
        templates: dict[str, dict[str, list[int]]] = {
            family: {} for family in texts.FAMILIES
        }
        for text, family in template_texts:
            if template_ngrams := sorted(feature_index.keys() & ngrams_by_text[text]):
                templates[family][text] = template_ngrams
        return cls(dict(zip(vocabulary, weights, strict=True)), intercepts, templates)

    def statements(self, docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
        """Return one row per paragraph and detected licence.

        The columns are ``doc_id``, ``paragraph`` (zero-based), the ``predicted`` class with its
        calibrated ``probability``, the family's closest ``template``, its ``similarity`` (the
        fraction of the template's n-grams found in the paragraph) and ``family``, which is the
        prediction if the similarity reaches ``min_similarity`` and ``unknown`` otherwise. Ties
        prefer the earlier entry in ``CLASSES`` and the longer template.

        A paragraph may state several licences. A lower-ranked family is included if it scores
        above ``none`` and fully matches a template, unless higher-ranked families already cover
        all of that template's n-grams, as "CC BY-SA" does for "CC BY".
        """
        spark = docs.sparkSession
        weights = _table(
            spark, "gram long, weights array<double>", self.weights.items()
        )
        templates = _table(
            spark,
            "predicted string, templates map<string, array<long>>",
            self.templates.items(),
        )
        logits = aggregate(
            col("found.weights"),
            lit(self.intercepts).cast("array<double>"),
            lambda acc, x: zip_with(acc, x, lambda a, b: a + b),
        )
        candidates = (
            _extract_ngrams(
                _split_paragraphs(deduplicate_by_id(docs.select("doc_id", "text")))
            )
            .join(broadcast(weights), "gram")
            .groupBy("doc_id", "paragraph")
            .agg(sort_array(collect_set(struct("gram", "weights"))).alias("found"))
            .withColumn("logits", evaluate_once(logits))
            .filter(array_max("logits") > col("logits")[CLASSES.index(NONE)])
            .select(
                "*", posexplode(_rank_predictions(col("logits"))).alias("rank", "guess")
            )
            .withColumn("predicted", lit(list(CLASSES))[col("guess.label")])
            .join(broadcast(templates), "predicted", "left")
            .withColumn("closest", evaluate_once(_closest_template(col("found.gram"))))
        )
        is_confirmed = col("closest.similarity") >= min_similarity
        return _select_predictions(candidates).select(
            "doc_id",
            "paragraph",
            when(is_confirmed, col("predicted")).otherwise(UNKNOWN).alias("family"),
            "predicted",
            _probability(col("logits"), col("guess.label")).alias("probability"),
            "closest.template",
            "closest.similarity",
        )

    def scan(self, docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
        """Return one row per document with ``doc_id``, sorted ``families`` and ``statements``.

        Every paragraph is scanned, regardless of text length. Null and empty texts yield no
        statements. Rows with a null id are dropped, and duplicate ids keep the maximum text value.
        """
        statements = self.statements(docs, min_similarity)
        per_document = statements.groupBy("doc_id").agg(
            sort_array(collect_set("family")).alias("families"),
            sort_array(collect_list(struct(*statements.columns[1:]))).alias(
                "statements"
            ),
        )
        return (
            docs.select("doc_id")
            .dropna()
            .distinct()
            .join(per_document, "doc_id", "left")
            .withColumns(
                {name: coalesce(name, array()) for name in ("families", "statements")}
            )
        )


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    paragraphs = posexplode(split("text", _PARAGRAPH_BREAK_PATTERN))
    return docs.select("doc_id", paragraphs.alias("paragraph", "text"))


def _extract_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per unigram and bigram, hashed into the ``gram`` column."""
    key_cols = [name for name in df.columns if name != "text"]
    next_word = coalesce(get("words", col("place") + 1), lit(""))
    unigram = xxhash64("word", lit(""))
    bigram = xxhash64("word", next_word)
    return (
        df.select(
            *key_cols, evaluate_once(normalized_words(col("text"))).alias("words")
        )
        .select(*key_cols, "words", posexplode("words").alias("place", "word"))
        .select(*key_cols, explode(array(unigram, bigram)).alias("gram"))
    )


def _rank_predictions(logits: Column) -> Column:
    """Return a struct with the ``label`` of each class scoring above ``none``, highest first."""

    def build_candidate(logit: Column, label: Column) -> Column:
        return struct(
            (logits[CLASSES.index(NONE)] - logit).alias("doubt"), label.alias("label")
        )

    return sort_array(
        F.filter(transform(logits, build_candidate), lambda x: x["doubt"] < 0)
    )


def _probability(logits: Column, label: Column) -> Column:
    return 1 / aggregate(logits, lit(0.0), lambda acc, x: acc + exp(x - logits[label]))


def _select_predictions(candidates: DataFrame) -> DataFrame:
    """Keep each paragraph's top prediction, plus any full template matches that add new n-grams."""
    is_top = col("rank") == 0
    window = Window.partitionBy("doc_id", "paragraph").orderBy("rank")
    template_ngrams = collect_list(flatten(map_values("templates")))
    covered = flatten(
        template_ngrams.over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    new_ngrams = array_except(col("templates")[col("closest.template")], covered)
    eligible = candidates.filter(is_top | (col("closest.similarity") == 1))
    return eligible.withColumn("own", new_ngrams).filter(
        is_top | (array_size("own") > 0)
    )


def _closest_template(ngrams: Column) -> Column:
    def score_template(template: Column) -> Column:
        size = F.size(template["value"])
        similarity = F.size(array_intersect(template["value"], ngrams)) / size
        return struct(
            similarity.alias("similarity"), size, template["key"].alias("template")
        )

    return array_max(transform(map_entries("templates"), score_template))


def _generate_training_examples() -> Iterator[tuple[str, str, int, float]]:
    """Yield (text, label, fold, weight), with one fold per unknown name to mimic unseen licences."""
    for label, family in {**texts.FAMILIES, UNKNOWN: texts.OTHER_LICENSES}.items():
        for i, name in enumerate(family.names):
            for j, citation in enumerate(texts.CITATION_TEMPLATES):
                yield citation.format(name), label, (
                    i if label == UNKNOWN else j
                ) % FOLDS, 1
        for text in (*map(texts.SPDX_TAG.format, family.spdx_ids), *family.notices):
            yield text, label, -1, _SINGLE_WEIGHT
        for notice in family.notices:
            words = notice.split()
            for start in range(0, len(words) - _EXCERPT_WORDS + 1, _EXCERPT_WORDS // 2):
                yield " ".join(words[start : start + _EXCERPT_WORDS]), label, -1, 1
    for i, text in enumerate(texts.NEGATIVE_EXAMPLES):
        yield text, NONE, i % FOLDS, _SINGLE_WEIGHT


def _template_texts() -> Iterator[tuple[str, str]]:
    spdx_formats = (texts.SPDX_TAG, *texts.SPDX_OPERANDS)
    for label, family in texts.FAMILIES.items():
        tags = (
            fmt.format(spdx_id) for fmt in spdx_formats for spdx_id in family.spdx_ids
        )
        for text in (*family.names, *tags, *family.notices):
            yield text, label


def _ngrams_by_text(spark: SparkSession, raw_texts: list[str]) -> dict[str, list[int]]:
    df = _table(
        spark, "wording string, text string", [(text, text) for text in set(raw_texts)]
    )
    return dict(
        _extract_ngrams(df).groupBy("wording").agg(collect_set("gram")).collect()
    )


def _sample_background_ngrams(
    docs: DataFrame, ngrams: set[int], max_paragraphs: int
) -> list[list[int]]:
    """Return the ``ngrams`` found in each sampled paragraph, omitting paragraphs with no match."""
    docs = docs.select("doc_id", "text")
    sample = (
        _split_paragraphs(
            docs.filter(sample_filter(docs.count(), max_paragraphs // 4, "doc_id"))
        )
        .filter(~col("text").rlike(texts.LEGAL_TERMS_PATTERN))
        .orderBy(xxhash64("doc_id", "paragraph", "text"))
        .limit(max_paragraphs)
    )
    vocabulary = _table(
        docs.sparkSession, "gram long", [(ngram,) for ngram in sorted(ngrams)]
    )
    grouped = (
        _extract_ngrams(sample)
        .join(broadcast(vocabulary), "gram")
        .groupBy("doc_id", "paragraph")
    )
    return [
        row.grams for row in grouped.agg(collect_set("gram").alias("grams")).collect()
    ]


def _table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from a single JSON literal, so that reading it needs no Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    parsed = from_json(lit(rows_json), ArrayType(row_type))
    return spark.range(1, numPartitions=1).select(inline(parsed))

"""Score document quality with attention-based multiple-instance learning.

Each document is a bag of passages, labelled only at the bag level. The model encodes each passage,
learns an attention weight for it, and scores the weighted mean of the encodings.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, length, xxhash64

from shelfgauge.llm import arrays
from shelfgauge.llm.attention import AttentionNetwork
from shelfgauge.llm.passages import N_FEATURES, passage_features
from shelfgauge.llm.staging import deduplicate_by_id, sample_filter, store
from shelfgauge.llm.workers import prepare_workers, text_slices, with_fields
from shelfgauge.sources.scratch import short_lived_scratch

_PASSAGE_BYTES = N_FEATURES * np.dtype(np.float16).itemsize


@dataclass(frozen=True)
class QualityClassifier:
    """A trained quality model. Its few thousand weights are serialised with each task."""

    network: AttentionNetwork
    passage_words: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        passage_words: int = 64,
        max_documents: int = 8_000,
        max_passages: int = 120_000,
    ) -> "QualityClassifier":
        """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1), using only text features.

        Training uses a deterministic sample of at most ``max_documents`` whole documents and
        ``max_passages`` passages in total. Null labels are ignored, and multiple labels for a
        document are averaged. If no documents are labelled, every score is 0.5.
        """
        prepare_workers(docs.sparkSession)
        with short_lived_scratch():
            rows = _sample_training_data(
                docs, labels, passage_words, max_documents, max_passages
            )
        targets = np.array([row.quality for row in rows])
        network = AttentionNetwork.untrained(
            N_FEATURES, (targets.sum() + 1) / (len(rows) + 2)
        )
        if rows:
            bags = [
                np.frombuffer(row.bag, np.float16).reshape(-1, N_FEATURES)
                for row in rows
            ]
            network.train(bags, targets)
        return cls(network, passage_words)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1) and per-passage ``attention`` weights.

        Rows are scored independently on their full text, without a shuffle, so identical texts get
        identical scores. A null or empty text is treated as one empty passage.
        """
        return with_fields(docs, self._judged(docs), "score", "attention")

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter ``docs`` to rows that score at least ``threshold``, without adding columns."""
        return docs.filter(self._judged(docs)["score"] >= threshold)

    def _judged(self, docs: DataFrame) -> Column:
        prepare_workers(docs.sparkSession)

        @arrow_udf("score double, attention array<float>")
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._judge(texts[rows]) for rows in text_slices(texts)]
            )

        return score_texts("text")

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        features, sizes = passage_features(texts, self.passage_words)
        output = self.network.forward(features, sizes)
        attention = arrays.list_array(
            arrays.counts_to_offsets(sizes), output.attention.astype(np.float32)
        )
        # Round because the low-order bits of a matrix product depend on the batch's other rows.
        return pa.StructArray.from_arrays(
            [output.score.round(10), attention], ["score", "attention"]
        )


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    passage_words: int,
    max_documents: int,
    max_passages: int,
) -> list[Row]:
    """Sample labelled documents and extract their passage features on the executors."""
    labels = labels.select("doc_id", "quality").dropna()
    sampled_labels = store(
        labels.filter(sample_filter(labels.count(), 2 * max_documents, "doc_id"))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .withColumn("lot", xxhash64("doc_id"))
        .orderBy("lot")
        .limit(max_documents)
    )

    @arrow_udf("binary")
    def encode_bags(texts: pa.Array) -> pa.Array:
        bags = []
        for rows in text_slices(texts):
            features, sizes = passage_features(texts[rows], passage_words)
            bags += np.split(features.astype(np.float16), np.cumsum(sizes))[:-1]
        return pa.array([bag.tobytes() for bag in bags], pa.binary())

    labelled_docs = store(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    )
    bags = store(
        deduplicate_by_id(labelled_docs).select(
            "lot", "quality", encode_bags("text").alias("bag")
        )
    )
    remaining_bytes = max_passages * _PASSAGE_BYTES
    skipped_hashes = []
    for id_hash, bag_bytes in sorted(bags.select("lot", length("bag")).collect()):
        if bag_bytes <= remaining_bytes:
            remaining_bytes -= bag_bytes
        else:
            skipped_hashes.append(id_hash)
    return sorted(bags.filter(~col("lot").isin(skipped_hashes)).collect())

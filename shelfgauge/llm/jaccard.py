"""Exact Jaccard self-join on word shingles, using vertical partitioning.

Shingles are ordered by their 64-bit hash, and the hash range is partitioned into fragments. Each
document's set is split into one segment per fragment. The overlap of two sets is counted in each
fragment separately, and the partial counts are summed per pair (Rong et al., "Fast and Scalable
Distributed Set Similarity Joins for Big Data Analytics", 2017).

Four filters prune most pairs before that step, without introducing false negatives:

1. Documents with identical sets are deduplicated to one representative.
2. A set is dropped if its first fragments contain too many shingles that are unique to it.
3. Prefix and positional filtering: two sets can only match if they share one of their rarest
   shingles, with enough shingles remaining after it.
4. When only the groups are needed, sets already in the same component are not compared.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from shelfgauge.llm import arrays
from shelfgauge.llm.components import connected_components
from shelfgauge.llm.staging import broadcast_if_small, deduplicate_by_id, store, stored
from shelfgauge.llm.words import Words
from shelfgauge.llm.workers import prepare_workers, text_slices

# The fragments used by filter 2 cover this multiple of the maximum allowed Jaccard distance.
_SIEVE_MARGIN = 1.6
# A bucket is resolved in one pass if at most this many sets are outside its largest component.
_FEW_OUTSIDERS = 4
# Other buckets are first compared against one leader per pass, for at most this many passes.
_LEADER_PASSES = 4
# Bucket joins are salted into tiles of about this many sets.
_SETS_PER_TILE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. ``percent`` is the minimum Jaccard similarity of shingle sets."""

    shingle_words: int = 5
    percent: int = 80
    fragments: int = 12

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.fragments) < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"out of range: {self}")

    @property
    def sieve_fragments(self) -> int:
        fraction = _SIEVE_MARGIN * (100 - self.percent) / 100
        return min(self.fragments, max(1, math.ceil(fraction * self.fragments)))


def find_similar_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles`` and ``component_id``.

    Each document gets one row, labelled with the smallest id in its connected component, which may
    be its own. Text is split on ASCII whitespace and ASCII letters are lowercased. A text shorter
    than the shingle size forms a single shingle. A null or blank text has no shingles and matches
    nothing. Texts are never truncated. Rows with a null id are dropped, and rows that share an id
    are deduplicated, keeping the greatest text.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    exact_groups = _classes(docs, config)
    labels = _components(docs, exact_groups, config).toDF("representative", "component")
    return exact_groups.join(
        broadcast_if_small(labels), "representative", "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component", "representative").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to sets.

    The pairs have ``doc_id``, a greater ``other_id``, ``overlap`` and ``jaccard``. Both ids refer
    to representatives; the second DataFrame maps each ``doc_id`` to its ``representative``. Input
    is handled as in ``find_similar_groups``, which is far cheaper if large groups are expected.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    exact_groups = _classes(docs, config)
    shingle_sets = _linkable_sets(docs, exact_groups, config)
    entries = _open_buckets(
        _prefixes(shingle_sets, config).withColumn("component", col("doc_id"))
    )
    similar_pairs = _links(entries, ~col("in_majority"), shingle_sets, config)
    return similar_pairs, exact_groups.select("doc_id", "representative")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document in each ``find_similar_groups`` group, with all its columns."""
    docs = deduplicate_by_id(docs)
    groups = find_similar_groups(docs, config)
    duplicate_ids = store(
        groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


@stored
def _classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each document's set size, its representative and whether it needs to be compared."""
    partial_sets = store(_shingle_sets(docs, config, config.sieve_fragments))
    duplicate_fingerprints = store(
        partial_sets.filter(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("representative"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    duplicates = broadcast_if_small(
        store(
            partial_sets.join(broadcast_if_small(duplicate_fingerprints), "fingerprint")
            .filter(col("doc_id") != col("representative"))
            .select("doc_id", "representative")
        )
    )
    unique_shingle_counts = (
        _postings(partial_sets.join(duplicates, "doc_id", "left_anti"))
        .groupBy("shingle")
        .agg(count("*").alias("sets"), F.min("doc_id").alias("doc_id"))
        .filter(col("sets") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("private"))
    )
    set_size = col("n_shingles")
    can_meet_threshold = (
        100 * (set_size - coalesce("private", lit(0))) >= config.percent * set_size
    )
    return (
        partial_sets.join(duplicates, "doc_id", "left")
        .join(unique_shingle_counts, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            coalesce("representative", "doc_id").alias("representative"),
            (
                col("representative").isNull() & (set_size > 0) & can_meet_threshold
            ).alias("linkable"),
        )
    )


@stored
def _linkable_sets(
    docs: DataFrame, exact_groups: DataFrame, config: SimilarityConfig
) -> DataFrame:
    candidate_ids = broadcast_if_small(
        store(exact_groups.filter("linkable").select("doc_id"))
    )
    return _shingle_sets(
        docs.join(candidate_ids, "doc_id", "left_semi"), config, config.fragments
    )


@stored
def _prefixes(shingle_sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Index each set by its prefix: the shingles that could be the rarest it shares with a match.

    ``rest`` counts the set's shingles from that position on, which bounds the overlap. ``reach`` is
    the maximum size of another set for which that overlap still meets the threshold.
    """
    postings = _postings(shingle_sets)
    shared_shingles = store(
        postings.groupBy("shingle").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("count"), desc("shingle")
    )
    percent = config.percent
    return (
        postings.join(broadcast_if_small(shared_shingles), "shingle")
        .withColumn("rest", row_number().over(frequency_window).cast("long"))
        .filter(100 * col("rest") >= percent * col("n_shingles"))
        .withColumn("reach", expr(f"rest * {100 + percent} div {percent} - n_shingles"))
        .select("shingle", "doc_id", "n_shingles", "reach")
    )


@stored
def _components(
    docs: DataFrame, exact_groups: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find the connected components of the representatives without an all-pairs comparison.

    A bucket holds the sets that share a prefix shingle. Comparing its most central set (the leader)
    with the others connects a group of near-duplicates at linear cost. Sets still in different
    components after a few leader passes are compared exhaustively.
    """
    shingle_sets = _linkable_sets(docs, exact_groups, config)
    entries = _prefixes(shingle_sets, config).withColumn("component", col("doc_id"))
    labels = entries.select("doc_id", "component").limit(0)
    remaining_passes = _LEADER_PASSES
    while not (entries := _open_buckets(entries)).isEmpty():
        is_exhaustive = (col("outsiders") <= _FEW_OUTSIDERS) | lit(
            remaining_passes == 0
        )
        is_probe = when(is_exhaustive, ~col("in_majority")).otherwise(col("is_leader"))
        edges = _links(entries, is_probe, shingle_sets, config).select(
            "doc_id", "other_id"
        )
        if edges.isEmpty():
            remaining_passes = 0
        else:
            labels = connected_components(edges.union(labels)).toDF(
                "doc_id", "component"
            )
            remaining_passes -= 1
        entries = (
            entries.filter(~is_exhaustive & ~col("is_leader"))
            .select("shingle", "doc_id", "n_shingles", "reach")
            .join(broadcast_if_small(labels), "doc_id", "left")
            .withColumn("component", coalesce("component", "doc_id"))
        )
    return labels


@stored
def _open_buckets(entries: DataFrame) -> DataFrame:
    """Return the index entries that could still merge two components, with bucket statistics."""
    centrality = struct((col("reach") / col("n_shingles")).alias("slack"), "doc_id")
    bucket_stats = store(
        entries.groupBy("shingle", "component")
        .agg(
            count("*").alias("sets"),
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("farthest"),
            F.max(centrality).alias("leader"),
        )
        .groupBy("shingle")
        .agg(
            F.sum("sets").alias("bucket_sets"),
            (F.sum("sets") - F.max("sets")).alias("outsiders"),
            F.max(struct("sets", "component"))["component"].alias("majority"),
            F.min("smallest").alias("smallest"),
            F.max("farthest").alias("farthest"),
            F.max("leader")["doc_id"].alias("leader"),
        )
        .filter((col("outsiders") > 0) & (col("smallest") <= col("farthest")))
    )
    return (
        entries.join(broadcast_if_small(bucket_stats), "shingle")
        .filter(
            (col("reach") >= col("smallest")) & (col("n_shingles") <= col("farthest"))
        )
        .select(
            *entries.columns,
            "outsiders",
            ceil(col("bucket_sets") / _SETS_PER_TILE).alias("tiles"),
            (col("component") == col("majority")).alias("in_majority"),
            (col("doc_id") == col("leader")).alias("is_leader"),
        )
    )


def _candidates(entries: DataFrame, is_probe: Column) -> DataFrame:
    """Pair each probe with the size-compatible sets from other components in its bucket."""
    probes = entries.filter(is_probe).select(
        "shingle",
        explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
        struct("doc_id", "n_shingles", "reach", "component").alias("probe"),
    )
    id_cols = ("doc_id", "probe.doc_id")
    pairs = (
        entries.withColumn("tile", pmod(xxhash64("doc_id"), "tiles"))
        .join(probes, ["shingle", "tile"])
        .filter(
            (col("component") != col("probe.component"))
            & (col("n_shingles") <= col("probe.reach"))
            & (col("probe.n_shingles") <= col("reach"))
        )
        .groupBy(least(*id_cols).alias("low"), greatest(*id_cols).alias("high"))
        .agg(F.min("probe.doc_id").alias("probe_id"))
    )
    candidate_id = when(col("probe_id") == col("low"), col("high")).otherwise(
        col("low")
    )
    return pairs.select(candidate_id.alias("doc_id"), "probe_id")


@stored
def _links(
    entries: DataFrame,
    is_probe: Column,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Sum each candidate pair's overlap across fragments and keep pairs that meet the threshold."""
    pairs = broadcast_if_small(store(_candidates(entries, is_probe)))
    candidate_segments = shingle_sets.join(pairs, "doc_id").select(
        "doc_id",
        "probe_id",
        "n_shingles",
        posexplode("segments").alias("fragment", "segment"),
    )
    probe_segments = (
        shingle_sets.withColumnsRenamed(
            {"doc_id": "probe_id", "n_shingles": "probe_size"}
        )
        .join(pairs, "probe_id", "left_semi")
        .select(
            "probe_id", "probe_size", posexplode("segments").alias("fragment", "other")
        )
    )
    union_size = col("sizes") - col("overlap")
    return (
        candidate_segments.join(probe_segments, ["probe_id", "fragment"])
        .groupBy(
            "doc_id", "probe_id", (col("n_shingles") + col("probe_size")).alias("sizes")
        )
        .agg(F.sum(size(array_intersect("segment", "other"))).alias("overlap"))
        .filter(100 * col("overlap") >= config.percent * union_size)
        .select(
            least("doc_id", "probe_id").alias("doc_id"),
            greatest("doc_id", "probe_id").alias("other_id"),
            "overlap",
            (col("overlap") / union_size).alias("jaccard"),
        )
    )


def _postings(shingle_sets: DataFrame) -> DataFrame:
    return shingle_sets.select(
        "doc_id", "n_shingles", explode(flatten("segments")).alias("shingle")
    )


def _shingle_sets(
    docs: DataFrame, config: SimilarityConfig, n_fragments: int
) -> DataFrame:
    """Compute each shingle set's size, 128-bit fingerprint and first ``n_fragments`` segments."""
    prepare_workers(docs.sparkSession)

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                yield _build_shingle_segments(batch[row_slice], config, n_fragments)

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        shingle_partition,
        "doc_id long, n_shingles long, fingerprint binary, segments array<array<long>>",
    )


def _build_shingle_segments(
    batch: pa.RecordBatch, config: SimilarityConfig, n_fragments: int
) -> pa.RecordBatch:
    shingles, row_indices = _distinct_shingles(batch["text"], config.shingle_words)
    set_sizes = np.bincount(row_indices, minlength=len(batch))
    fingerprints = [
        hashlib.blake2b(shingles[start:stop].tobytes(), digest_size=16).digest()
        for start, stop in pairwise(arrays.counts_to_offsets(set_sizes).tolist())
    ]
    fragment_ids = (
        (shingles >> np.uint64(32)).astype(np.int64) * config.fragments
    ) >> 32
    keep_mask = fragment_ids < n_fragments
    segment_lengths = np.bincount(
        (row_indices * n_fragments + fragment_ids)[keep_mask],
        minlength=len(batch) * n_fragments,
    )
    segments = arrays.list_array(
        arrays.counts_to_offsets(segment_lengths), shingles[keep_mask].view(np.int64)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": set_sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "segments": arrays.list_array(
                np.arange(len(batch) + 1) * n_fragments, segments
            ),
        }
    )


def _distinct_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and their row indices."""
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    row_starts = words.offsets[:-1]
    word_counts = words.counts
    window_counts = np.maximum(word_counts - shingle_size + 1, 0)
    is_short = (word_counts > 0) & (word_counts < shingle_size)
    row_indices = np.repeat(np.arange(len(texts)), window_counts + is_short)
    shingles = np.empty(len(row_indices), np.uint64)
    shingles[~is_short[row_indices]] = arrays.hash_windows(word_hashes, shingle_size)[
        arrays.concat_ranges(row_starts, window_counts)
    ]
    shingles[is_short[row_indices]] = arrays.hash_sequences(
        word_hashes[arrays.concat_ranges(row_starts[is_short], word_counts[is_short])],
        word_counts[is_short],
    )
    for start, stop in pairwise(
        arrays.counts_to_offsets(window_counts + is_short).tolist()
    ):
        shingles[start:stop].sort()
    distinct_mask = np.ones(len(row_indices), bool)
    distinct_mask[1:] = (shingles[1:] != shingles[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    return shingles[distinct_mask], row_indices[distinct_mask]

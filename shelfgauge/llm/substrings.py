"""Deduplicate long substrings across documents using recompression.

Each sliding window of words gets an anchor, a high-level symbol shared by identical windows.
Consecutive windows with the same anchor form a run, and only runs are shuffled, not words. An
anchor found in multiple documents marks a candidate duplicate. Identical runs confirm all their
windows at once. Where an anchor's runs differ, such as at the edges of a duplicate passage, one
copy of each is compared window by window. Word sequences are considered equal if both their
anchors and their 64-bit content hashes match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
)

from shelfgauge.llm import arrays
from shelfgauge.llm.recompression import window_anchors
from shelfgauge.llm.staging import broadcast_if_small, deduplicate_by_id, store, stored
from shelfgauge.llm.words import Words
from shelfgauge.llm.workers import prepare_workers, text_slices, with_fields

_WINDOW_RUN_SCHEMA = "doc_id long, anchor long, content long, start int, windows int"


def remove_duplicate_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns ``docs`` with the deduplicated ``text``, the original ``n_words``, ``n_removed`` and
    ``removed_spans``, whose ``start`` and exclusive ``stop`` are zero-based word offsets. Words
    are split on ASCII whitespace and compared without normalisation. Windows are matched against
    the original input, so the first document with a passage keeps all its occurrences of it.
    Whitespace following a removed word is also removed; all other text is preserved, regardless
    of length.

    Null, empty and short texts are unchanged. Rows with a null id are dropped, and rows are
    deduplicated by id, keeping the greatest text.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    prepare_workers(docs.sparkSession)
    docs = deduplicate_by_id(docs).drop("removed_spans")
    spans = broadcast_if_small(_repeated_spans(docs.select("doc_id", "text"), window))
    result_struct = arrow_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    )("text", "removed_spans")
    joined_df = docs.join(spans, "doc_id", "left")
    joined_df = joined_df.withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    return with_fields(joined_df, result_struct, "text", "n_words", "n_removed")


@stored
def _repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    docs = docs.withColumn("doc_id", col("doc_id").cast("long"))
    runs = _mark_copies(_revealed_stretches(docs, window))
    unresolved_runs = store(
        runs.filter(~col("is_copy") & col("varies"))
        .groupBy("doc_id")
        .agg(collect_list(struct("anchor", "start", "windows")).alias("stretches"))
    )

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                yield _split_runs_into_windows(batch[rows], window)

    unresolved_docs = docs.join(
        broadcast_if_small(store(unresolved_runs.select("doc_id"))),
        "doc_id",
        "left_semi",
    )
    windows = unresolved_docs.join(unresolved_runs, "doc_id").mapInArrow(
        split_runs, _WINDOW_RUN_SCHEMA
    )
    duplicates = (
        _mark_copies(store(windows)).unionByName(runs.drop("varies")).filter("is_copy")
    )
    stop = col("start") + col("windows") + (window - 1)
    return _merge_spans(duplicates.select("doc_id", "start", stop.alias("stop")))


@stored
def _revealed_stretches(docs: DataFrame, window: int) -> DataFrame:
    """Return the runs whose anchor occurs in multiple documents.

    ``varies`` flags anchors whose runs have different content hashes.
    """

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                yield _extract_window_runs(batch[rows], window)

    runs = store(docs.mapInArrow(extract_runs, _WINDOW_RUN_SCHEMA))
    shared_anchors = store(
        runs.groupBy("anchor")
        .agg(
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
            (F.min("content") < F.max("content")).alias("varies"),
        )
        .filter("shared")
        .drop("shared")
    )
    return runs.join(shared_anchors, "anchor")


@stored
def _mark_copies(runs: DataFrame) -> DataFrame:
    """Add ``is_copy``, which is true if the same run occurs in a document with a smaller id."""
    join_keys = ["anchor", "content"]
    first_occurrences = store(
        runs.groupBy(*join_keys)
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter(col("first") < col("last"))
        .drop("last")
    )
    is_duplicate = coalesce(col("first") < col("doc_id"), lit(False))
    joined_df = runs.join(first_occurrences, join_keys, "left")
    return joined_df.withColumn("is_copy", is_duplicate).drop("first", "content")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return them as a sorted array per document."""
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", prev_max_stop < col("start"))
        .withColumn("span", count_if("after_gap").over(window_spec))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("removed_spans"))
    )


def _extract_window_runs(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = Words.of(docs["text"])
    word_hashes = words.hashes()
    window_counts = np.maximum(words.counts - window + 1, 0)
    positions = arrays.concat_ranges(0, window_counts)
    doc_indices = np.repeat(np.arange(len(docs)), window_counts)
    starts = words.offsets[doc_indices] + positions
    anchors = window_anchors(word_hashes, starts, window)
    run_starts = np.flatnonzero((positions == 0) | (anchors != np.roll(anchors, 1)))
    run_lengths = np.diff(run_starts, append=len(starts))
    content_hashes = arrays.hash_sequences(
        arrays.hash_windows(word_hashes, window)[starts], run_lengths
    )
    doc_ids = docs["doc_id"].take(doc_indices[run_starts])
    return _build_run_batch(
        doc_ids, anchors[run_starts], content_hashes, positions[run_starts], run_lengths
    )


def _split_runs_into_windows(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Split the runs in each document's ``stretches`` column into single-window runs."""
    words = Words.of(docs["text"])
    runs = docs["stretches"].flatten()
    run_lengths = runs.field("windows").to_numpy()
    doc_indices = np.repeat(_parent_row_indices(docs["stretches"]), run_lengths)
    positions = arrays.concat_ranges(runs.field("start").to_numpy(), run_lengths)
    anchors = np.repeat(runs.field("anchor").to_numpy(), run_lengths)
    content_hashes = arrays.hash_windows(words.hashes(), window)[
        words.offsets[doc_indices] + positions
    ]
    doc_ids = docs["doc_id"].take(doc_indices)
    return _build_run_batch(
        doc_ids, anchors, content_hashes, positions, np.ones_like(positions)
    )


def _build_run_batch(
    doc_ids: pa.Array,
    anchors: np.ndarray,
    content_hashes: np.ndarray,
    starts: np.ndarray,
    run_lengths: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "anchor": anchors.view(np.int64),
            "content": content_hashes.view(np.int64),
            "start": starts.astype(np.int32),
            "windows": run_lengths.astype(np.int32),
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_in_slice(texts[rows], spans[rows])
            for rows in text_slices(texts)
        ]
    )


def _remove_spans_in_slice(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    doc_indices = _parent_row_indices(spans)
    flat_spans = spans.flatten()
    word_starts, word_stops = (
        words.offsets[doc_indices] + flat_spans.field(n).to_numpy()
        for n in ("start", "stop")
    )
    text_ends = words.byte_offsets[1:] - 1
    byte_starts = words.starts[word_starts]
    byte_stops = np.minimum(
        np.append(words.starts, len(words.content))[word_stops], text_ends[doc_indices]
    )
    keep_mask = np.ones(len(words.content), bool)
    keep_mask[text_ends] = keep_mask[
        arrays.concat_ranges(byte_starts, byte_stops - byte_starts)
    ] = False

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(texts)).astype(np.int64)

    lengths = np.diff(words.byte_offsets) - 1 - sum_per_text(byte_stops - byte_starts)
    cleaned = arrays.binary_array(
        words.content[keep_mask], arrays.counts_to_offsets(lengths)
    )
    cleaned = pc.if_else(
        texts.is_valid(), cleaned.cast(pa.binary()).view(pa.string()), None
    )
    return pa.StructArray.from_arrays(
        [
            cleaned,
            pa.array(words.counts),
            pa.array(sum_per_text(word_stops - word_starts)),
        ],
        ["text", "n_words", "n_removed"],
    )


def _parent_row_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each flattened list element."""
    return np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )

"""Exact top-k inner product search using tiled matrix multiplication and tree aggregation."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from shelfgauge.llm import arrays
from shelfgauge.llm.staging import deduplicate_by_id
from shelfgauge.llm.workers import prepare_workers

# Queries are batched so that a task holds at most this many scores in memory.
_MAX_SCORES_PER_BATCH = 1 << 21
_LONG_MAX = 2**63 - 1


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing ``embedding`` values as ``floor(scale * x)``.

    Integer arithmetic makes scores and ranks independent of summation order. Rows with a null id
    are dropped, as are vectors that are null or contain a null, NaN or infinity. Rows are
    deduplicated by id, keeping the greatest vector.
    """
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_df = embeddings.filter(is_finite).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )
    return deduplicate_by_id(valid_df, "vec_id", "vector")


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    tile_rows: int = 4096,
    fan_in: int = 32,
) -> DataFrame:
    """Return each query's top ``k`` corpus matches: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs must be in the format returned by ``quantize_embeddings``. A query never matches
    its own id. Ties go to the smaller id, and a query with fewer than ``k`` candidates returns all
    of them. Shorter vectors are zero-padded, and scores are clamped to the 64-bit range.

    Queries are hash-partitioned into blocks and the corpus into shards, of about ``tile_rows``
    rows each. Each tile (one block and one shard) yields ``k`` rows per query. These partial
    results are merged ``fan_in`` at a time, so per-task memory does not grow with either input.
    """
    if k < 1 or tile_rows < 1 or fan_in < 2:
        raise ValueError("k and tile_rows must be at least 1, and fan_in at least 2")
    prepare_workers(corpus.sparkSession)
    n_blocks, n_shards = (
        max(1, math.ceil(df.count() / tile_rows)) for df in (queries, corpus)
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _top_k_in_tile(block, shard, k)

    top_matches = (
        _replicate_to_tiles(queries, "block", n_blocks, "shard", n_shards)
        .groupBy("block", "shard")
        .cogroup(
            _replicate_to_tiles(corpus, "shard", n_shards, "block", n_blocks).groupBy(
                "block", "shard"
            )
        )
        .applyInArrow(
            search_tile,
            "query_id long, shard long, best array<struct<cost: long, vec_id: long>>",
        )
    )
    while n_shards > 1:
        merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k)
        parent_shard = expr(f"shard div {fan_in}").alias("shard")
        top_matches = top_matches.groupBy("query_id", parent_shard).agg(
            merged.alias("best")
        )
        n_shards = math.ceil(n_shards / fan_in)
    return top_matches.select(
        "query_id", posexplode("best").alias("place", "found")
    ).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        col("found.vec_id").alias("vec_id"),
        (-col("found.cost")).alias("score"),
    )


def _replicate_to_tiles(
    df: DataFrame, axis: str, n_partitions: int, other_axis: str, n_replicas: int
) -> DataFrame:
    """Hash-partition rows along ``axis`` and replicate them to every tile along ``other_axis``."""
    replica_index = explode(sequence(lit(0).cast("long"), lit(n_replicas - 1)))
    # The aliases avoid ambiguous columns when the queries are derived from the corpus.
    return df.select(
        col("vec_id").alias("vec_id"),
        col("vector").alias("vector"),
        pmod(xxhash64("vec_id"), lit(n_partitions)).alias(axis),
        replica_index.alias(other_axis),
    )


def _top_k_in_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    corpus_ids = shard["vec_id"].to_numpy()
    queries, candidates = _cast_for_exact_matmul(_to_matrix(block), _to_matrix(shard))
    matches = [np.empty((3, 0), np.int64)]
    batch_size = max(1, _MAX_SCORES_PER_BATCH // max(len(corpus_ids), 1))
    for start in range(0, len(query_ids) if len(corpus_ids) else 0, batch_size):
        scores = queries[start : start + batch_size] @ candidates.T
        if scores.dtype == object:
            scores = scores.clip(-_LONG_MAX, _LONG_MAX).astype(np.int64)
        # Take k + 1 because the results may include a self-match.
        rows, columns = _top_k_indices(scores, min(k + 1, len(corpus_ids)))
        matches.append(
            [start + rows, -scores[rows, columns].astype(np.int64), corpus_ids[columns]]
        )
    rows, costs, vec_ids = np.concatenate(matches, axis=1)
    order = np.lexsort((vec_ids, costs, rows))
    order = order[vec_ids[order] != query_ids[rows[order]]]
    counts = np.bincount(rows[order], minlength=len(query_ids))
    order = order[arrays.concat_ranges(0, counts) < k]
    top_matches = pa.StructArray.from_arrays(
        [costs[order], vec_ids[order]], ["cost", "vec_id"]
    )
    match_lists = arrays.list_array(
        arrays.counts_to_offsets(np.minimum(counts, k)), top_matches
    )
    return pa.table(
        {"query_id": query_ids, "shard": block["shard"], "best": match_lists}
    )


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` scores, unsorted. Ties go to the lower index."""
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > threshold
    is_tied = scores == threshold
    n_remaining = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= n_remaining))
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _cast_for_exact_matmul(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast to float64 for BLAS if every partial sum stays exact, otherwise to Python integers."""
    width = min(left.shape[1], right.shape[1])
    operands = left[:, :width], right[:, :width]
    bound = width * math.prod(
        np.abs(operand.astype(float)).max(initial=1) for operand in operands
    )
    dtype = float if bound < 2**52 else object
    return operands[0].astype(dtype), operands[1].astype(dtype)

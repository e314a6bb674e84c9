import math
import random

import pytest

from shelfgauge.llm.search import quantize_embeddings, top_k
from tests.llm.support import create_df, with_extra_columns
from tests.support.compare import values

RESULT = ("query_id", "rank", "vec_id", "score")


def create_quantized_vectors_df(spark, data):
    data = create_df(spark, "vec_id long, embedding array<float>", data)
    return quantize_embeddings(with_extra_columns(data, "vector", "shard", "score"))


@pytest.mark.parametrize(("tile_rows", "fan_in"), [(4096, 32), (7, 3)])
def test_top_k_matches_brute_force_regardless_of_tiling(spark, tile_rows, fan_in):
    rng = random.Random(2)
    rows = [
        (vec_id, [rng.randint(-2, 2) / 4 for _ in range(3)])
        for vec_id in range(-20, 130)
    ]
    expected = []
    for query_id, query in rows[::10]:
        candidates = [
            (-sum(a * b for a, b in zip(query, vector)) * 2**20, vec_id)
            for vec_id, vector in rows
        ]
        neighbors = sorted(
            candidate for candidate in candidates if candidate[1] != query_id
        )[:10]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(neighbors, 1)
        ]
    vectors_df = create_quantized_vectors_df(spark, rows)
    result_df = top_k(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 10, tile_rows, fan_in
    )
    assert values(result_df, *RESULT) == expected


def test_excludes_invalid_vectors_and_pads_short_vectors(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [(0, [1.0, 1.0]), (1, [-0.0001]), (2, []), (3, [1.0, 1.0, 9.0]), (3, [0.0])]
    vectors_df = create_quantized_vectors_df(
        spark, [*rows, (None, [1.0]), *enumerate(invalid_vectors, 4)]
    )
    result_df = top_k(vectors_df.filter("vec_id = 0 OR vec_id > 3"), vectors_df)
    assert values(result_df, *RESULT) == [
        (0, 1, 3, 2 * 2**20),
        (0, 2, 2, 0),
        (0, 3, 1, -1024),
    ]


def test_scores_stay_exact_beyond_double_precision(spark):
    big, tiny = 2.0**20, 2.0**-10
    vectors_df = create_quantized_vectors_df(
        spark, [(0, [big, tiny]), (1, [big, 0.0]), (2, [big, tiny]), (3, [1e30])]
    )
    assert values(top_k(vectors_df.filter("vec_id = 0"), vectors_df), *RESULT) == [
        *[(0, 1, 3, 2**63 - 1), (0, 2, 2, 2**60 + 1), (0, 3, 1, 2**60)]
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_df = create_quantized_vectors_df(spark, [(0, [1.0])])
    empty_df = create_quantized_vectors_df(spark, [])
    for queries_df, corpus_df in [
        (single_df, single_df),
        (single_df, empty_df),
        (empty_df, single_df),
        (empty_df, empty_df),
    ]:
        assert top_k(queries_df, corpus_df).collect() == []

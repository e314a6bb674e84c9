import random
from itertools import combinations

import pytest

from shelfgauge.llm import jaccard
from shelfgauge.llm.components import connected_components
from shelfgauge.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm.support import (
    ascii_lower,
    create_documents_df,
    create_df,
    make_unique_words,
    split_words,
    with_extra_columns,
)
from tests.support.compare import values

FOUR_WORD_SIMILARITY = SimilarityConfig(shingle_words=4, percent=85)


def get_shingles(text, width):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_similar_pairs(texts, similarity):
    shingles = [get_shingles(text, similarity.shingle_words) for text in texts]
    return {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(range(len(texts)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= similarity.percent * len(shingles[a] | shingles[b])
    }


def label_connected_components(node_count, edges):
    labels = list(range(node_count))
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_near_duplicates(seed):
    """Generate clusters of texts by randomly editing earlier members. All texts share a footer."""
    rng, texts = random.Random(seed), []
    for cluster_id, size in enumerate([90, 30, 8, 3, 2, 1]):
        members = [make_unique_words(f"f{cluster_id}w", rng.randint(30, 90)).split()]
        while len(members) < size:
            words = list(rng.choice(members))
            for _ in range(rng.randint(0, 2)):
                pos = rng.randrange(len(words))
                inserted = rng.choices("xyz", k=rng.randint(0, 2))
                words[pos : pos + rng.randint(0, 2)] = inserted
            members.append(words)
        texts += [
            " ".join(words) + " " + make_unique_words("footer", 25) for words in members
        ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "either_join"),
    [(FOUR_WORD_SIMILARITY, "broadcast"), (SimilarityConfig(), "shuffled")],
    indirect=["either_join"],
)
def test_groups_match_brute_force(spark, similarity, either_join):
    texts = generate_near_duplicates(similarity.percent)
    labels = label_connected_components(
        len(texts), brute_force_similar_pairs(texts, similarity)
    )
    shingle_counts = [
        len(get_shingles(text, similarity.shingle_words)) for text in texts
    ]
    groups = find_similar_groups(create_documents_df(spark, texts), similarity)
    assert values(groups, *groups.columns) == list(
        zip(range(len(texts)), shingle_counts, labels)
    )


def test_pairs_and_membership_match_brute_force(spark):
    texts = generate_near_duplicates(3)
    pairs, members = find_similar_pairs(
        create_documents_df(spark, texts), FOUR_WORD_SIMILARITY
    )
    representative_by_id = dict(members.collect())
    expected = {
        (*sorted((representative_by_id[a], representative_by_id[b])), overlap)
        for (a, b), overlap in brute_force_similar_pairs(
            texts, FOUR_WORD_SIMILARITY
        ).items()
        if get_shingles(texts[a], 4) != get_shingles(texts[b], 4)
    }
    assert values(pairs, "doc_id", "other_id", "overlap") == sorted(expected)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = make_unique_words("long", 150_000)
    rows = [
        *[(1, None), (2, ""), (3, " \t\n"), (None, "no id")],
        *[(4, "Two Words"), (5, "two\n\twords "), (6, "words two"), (7, "É"), (8, "é")],
        # 17 of 20 shared shingles is exactly the 85% threshold; 16 of 19 is below it.
        *[(10, make_unique_words("a", 23)), (11, make_unique_words("a", 20))],
        *[(12, make_unique_words("b", 22)), (13, make_unique_words("b", 19))],
        *[(14, "x " * 50), (15, "x x x x"), (15, "x x x x"), (15, "a lesser text")],
        *[(16, long_text), (-17, long_text + " end")],
        (
            18,
            make_unique_words("long", 100_000)
            + " "
            + make_unique_words("tail", 50_000),
        ),
    ]
    docs = with_extra_columns(
        create_documents_df(spark, rows), "n_shingles", "component_id", "count", "row"
    )
    assert values(
        find_similar_groups(docs, FOUR_WORD_SIMILARITY),
        "doc_id",
        "n_shingles",
        "component_id",
    ) == [
        *[(-17, 149_998, -17), (1, 0, 1), (2, 0, 2), (3, 0, 3)],
        *[(4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 7), (8, 1, 8)],
        *[
            (10, 20, 10),
            (11, 17, 10),
            (12, 19, 12),
            (13, 16, 13),
            (14, 1, 14),
            (15, 1, 14),
        ],
        *[(16, 149_997, -17), (18, 149_997, 18)],
    ]


def test_large_near_duplicate_group_generates_few_candidate_pairs(spark, monkeypatch):
    words = make_unique_words("w", 120).split()
    variants = (
        [*words[: n % 120], f"edit{n}", *words[n % 120 + 1 :]] for n in range(1_200)
    )
    candidate_counts = []
    original_candidates = jaccard._candidates

    def candidates_spy(*args):
        candidate_counts.append(original_candidates(*args).count())
        return original_candidates(*args)

    monkeypatch.setattr(jaccard, "_candidates", candidates_spy)
    docs = with_extra_columns(
        create_documents_df(spark, list(map(" ".join, variants))), "component_id"
    )
    assert values(drop_near_duplicates(docs), "doc_id", "component_id") == [
        (0, "extra")
    ]
    assert sum(candidate_counts) < 10 * 1_200


def test_empty_input_yields_no_groups(spark):
    assert find_similar_groups(create_documents_df(spark, [])).collect() == []


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((499, leaf) for leaf in range(200, 400)),
        (450, 450),
    ]
    labels = dict(
        connected_components(create_df(spark, "a long, b long", edges)).collect()
    )
    assert [
        labels.get(node, node) for node in range(500)
    ] == label_connected_components(500, edges)

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfgauge.llm.arrays import hash_pairs
from shelfgauge.llm.recompression import window_anchors
from shelfgauge.llm.substrings import remove_duplicate_substrings
from shelfgauge.llm.words import Words
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    make_unique_words,
    split_words,
    with_extra_columns,
)

symbol_lists = st.lists(st.integers(0, 3), max_size=60)


def brute_force_deduplicate(texts, window):
    seen, deduplicated = set(), []
    for words in map(split_words, texts):
        ngrams = [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]
        duplicate_positions = {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(window)
        }
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in duplicate_positions]
        )
        seen.update(ngrams)
    return deduplicated


@settings(max_examples=300, deadline=None)
@given(symbol_lists.filter(len), symbol_lists, symbol_lists, symbol_lists)
def test_identical_windows_share_anchor_regardless_of_context(
    window, prefix, gap, suffix
):
    word_hashes = hash_pairs(
        np.array(prefix + window + gap + window + suffix, np.uint64), 0
    )
    starts = np.array([len(prefix), len(prefix + window + gap)])
    first_anchor, second_anchor = window_anchors(word_hashes, starts, len(window))
    assert first_anchor == second_anchor


def test_anchor_count_is_small_fraction_of_word_count():
    word_hashes = hash_pairs(np.arange(20_000, dtype=np.uint64), 0)
    assert len(set(window_anchors(word_hashes, np.arange(19_951), 50))) < 20_000 / 8


@given(st.lists(st.none() | st.text("ab\0é \t\n\x1c\xa0", max_size=40), min_size=1))
def test_hashes_match_iff_words_match(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    word_hash_pairs = set(zip(expected, words.hashes(), strict=True))
    assert len(word_hash_pairs) == len(set(expected)) == len(set(words.hashes()))


@pytest.mark.parametrize(
    ("window", "either_join"),
    [(50, "broadcast"), (7, "shuffled")],
    indirect=["either_join"],
)
def test_deduplication_matches_brute_force(spark, window, either_join):
    rng = random.Random(window)
    sources = [
        make_unique_words("w", 400).split(),
        rng.choices("ab", k=400),
        ["x"] * 200 + ["y"] * 200,
        list("abc" * 134),
    ]

    def sample_excerpt():
        start = rng.randrange(400)
        return " ".join(rng.choice(sources)[start : start + rng.randint(1, 2 * window)])

    texts = [
        " ".join(sample_excerpt() for _ in range(rng.randint(1, 5))) for _ in range(150)
    ]
    result = collect_by_id(
        remove_duplicate_substrings(create_documents_df(spark, texts), window)
    )
    for doc_id, expected_words in enumerate(brute_force_deduplicate(texts, window)):
        assert split_words(result[doc_id].text) == expected_words
        assert result[doc_id].n_words - result[doc_id].n_removed == len(expected_words)


def test_handles_edge_case_rows_and_window_boundary(spark):
    passage = make_unique_words("p", 50)
    long_text = make_unique_words("long", 200_000)
    rows = [
        *[(1, None), (2, ""), (None, passage)],
        (3, f"{passage} {passage}"),
        (4, f" Start\t\n{passage.replace(' ', chr(10))}\n\nend. "),
        (5, make_unique_words("p", 49) + " other"),
        (6, passage.upper()),
        *[(7, passage), (7, passage), (7, "a lesser text")],
        *[(8, long_text), (9, f"own {long_text} {passage}")],
    ]
    extra_columns = (
        "removed_spans",
        "n_words",
        "n_removed",
        "anchor",
        "start",
        "count",
    )
    result = collect_by_id(
        remove_duplicate_substrings(
            with_extra_columns(create_documents_df(spark, rows), *extra_columns)
        )
    )
    assert {
        doc_id: (row.text, row.n_words, row.removed_spans)
        for doc_id, row in result.items()
    } == {
        1: (None, 0, []),
        2: ("", 0, []),
        3: (f"{passage} {passage}", 100, []),
        4: (" Start\t\nend. ", 52, [(1, 51)]),
        5: (make_unique_words("p", 49) + " other", 50, []),
        6: (passage.upper(), 50, []),
        7: ("", 50, [(0, 50)]),
        8: (long_text, 200_000, []),
        9: ("own ", 200_051, [(1, 200_051)]),
    }
    assert {row.anchor for row in result.values()} == {"extra"}


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []

import pytest

from shelfgauge.llm.decontamination import (
    remove_contaminated_words,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    create_documents_df,
    create_df,
    make_unique_words,
    with_extra_columns,
)
from tests.support.compare import values

QUESTION = "How many moons does the planet Zork have, and which is largest?"
BENCHMARK_ITEMS = [
    *[(10, QUESTION), (9, QUESTION), (9, QUESTION), (3, "Élan vital")],
    *[(4, None), (5, "?!"), (None, "secret42")],
]
ROWS = [
    (1, "Quiz: HOW many\nmoons -- does the planet zork have and which? Next."),
    (2, "how many moons does the planet Zork have, and"),
    (3, "Élan vital, élan vital, Élan_vital"),
    *[
        (4, None),
        (5, ""),
        (None, "a secret42"),
        (6, "secret42"),
        (6, "secret42"),
        (6, "secret421"),
    ],
]


@pytest.fixture
def benchmark(spark):
    return create_df(spark, "item_id long, text string", BENCHMARK_ITEMS)


@pytest.fixture
def docs(spark):
    extra_columns = (
        "words",
        "gram",
        "row_key",
        "hit_words",
        "item_ids",
        "n_hit",
        "item_id",
    )
    return with_extra_columns(create_documents_df(spark, ROWS), *extra_columns)


def test_reports_contamination_per_row(docs, benchmark, either_join):
    result = find_contamination(docs, with_extra_columns(benchmark, "words", "doc_id"))
    assert values(
        result, "doc_id", "n_words", "hit_words", "item_ids", "contaminated"
    ) == [
        (1, 12, list(range(1, 11)), [9, 10], True),
        (2, 9, [], [], False),
        (3, 6, [0, 1, 4, 5], [3], True),
        *[(4, 0, [], [], False), (5, 0, [], [], False)],
        *[(6, 1, [], [], False), (6, 1, [0], [], True), (6, 1, [0], [], True)],
        (None, 2, [1], [], True),
    ]
    assert set(values(result, "row_key")) == {"extra"}


def test_overlapping_ngrams_at_end_of_long_text_count_each_word_once(spark, benchmark):
    docs = create_documents_df(spark, [f"{make_unique_words('w', 300_000)} {QUESTION}"])
    assert values(find_contamination(docs, benchmark), "n_words", "n_hit") == [
        (300_012, 12)
    ]
    assert values(remove_contaminated_words(docs, benchmark), "text") == [
        make_unique_words("w", 300_000) + " "
    ]


def test_remove_contaminated_words_preserves_remaining_text(docs, benchmark):
    cleaned = remove_contaminated_words(docs.filter("doc_id < 6"), benchmark)
    assert values(cleaned, "doc_id", "text") == [
        *[(1, "Quiz: Next."), ROWS[1], (3, "élan vital, "), (4, None), (5, "")]
    ]


def test_drop_contaminated_keeps_clean_rows_unchanged(docs, benchmark):
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert values(clean_docs, "doc_id", "text") == [
        ROWS[1],
        (4, None),
        (5, ""),
        (6, "secret421"),
    ]


def test_handles_empty_documents_or_benchmark(docs, benchmark):
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(ROWS)

import zlib

import pytest

import corpus_pipeline
from shelfgauge.llm import queries
from tests.llm.support import (
    collect_by_id,
    create_df,
    generate_prose,
    with_extra_columns,
)
from tests.support.compare import values
from tests.support.plans import get_physical_plan

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_prose(-1001, 66)
LEAK = generate_prose(-1002, 22)
ORIGINAL = generate_prose(-1003, 330)
INJECTED_DOCUMENTS = {
    100: ORIGINAL,
    101: ORIGINAL,
    102: ORIGINAL + " Added.",
    103: f"{generate_prose(103, 110)} {PASSAGE}",
    104: f"{generate_prose(104, 110)} {PASSAGE}",
    105: PASSAGE,
    106: f"{generate_prose(106, 110)} {LEAK}",
    107: generate_prose(107, 100_000),
}


def make_training_text(doc_id):
    # Every fourth text is deliberately corrupted.
    text = generate_prose(doc_id, 150)
    return text if doc_id % 4 else text.upper().replace(" ", "!! ")


def write_tables(spark, folder, flip_held_out=False):
    def get_label(doc_id):
        should_flip = flip_held_out and zlib.crc32(b"%d" % doc_id) % 5 == 0
        return int((doc_id % 4 > 0) != should_flip)

    texts = {
        doc_id: make_training_text(doc_id) for doc_id in range(60)
    } | INJECTED_DOCUMENTS
    tables = {
        "documents": create_df(
            spark, SCHEMA, [(k, t, "en", "web", len(t)) for k, t in texts.items()]
        ),
        "labels": create_df(
            spark, "doc_id long, quality int", [(n, get_label(n)) for n in range(60)]
        ),
        "benchmark": create_df(spark, "item_id long, text string", [(1, LEAK)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("corpus"))


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, folder):
    result = collect_by_id(corpus_pipeline.run(spark, folder))
    expected = {
        doc_id: make_training_text(doc_id) for doc_id in range(60) if doc_id % 4
    }
    expected |= {doc_id: INJECTED_DOCUMENTS[doc_id] for doc_id in (100, 103, 107)} | {
        104: generate_prose(104, 110) + " "
    }
    assert {doc_id: row.text for doc_id, row in result.items()} == expected
    assert all(
        row.round_trip and row.n_chars == len(row.text) for row in result.values()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    clean_text = generate_prose(500, 150)
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (None, generate_prose(501, 150)),
    ]
    docs = create_df(spark, SCHEMA, [(*row, None, None, None) for row in rows])
    docs = with_extra_columns(
        docs, "score", "component_id", "n_removed", "row_key", "token_ids"
    )
    result = stage(spark, docs, folder)
    assert get_physical_plan(result).count(") ArrowEvalPython") <= 1
    assert result.dtypes[:5] == docs.dtypes[:5]
    assert (len(result.columns) == 5) == (name != "tokenization")
    output_ids = values(result, "doc_id")
    is_keyed_by_id = name in ("near_duplicates", "repeated_passages")
    assert [doc_id for doc_id in output_ids if doc_id not in (1, 2)] == (
        [3] if is_keyed_by_id else [3, 3, None]
    )
    assert name == "quality" or {1, 2} <= set(output_ids)
    assert stage(spark, docs.limit(0), folder).collect() == []


def test_held_out_labels_do_not_leak_into_training(spark, folder, tmp_path):
    flipped_folder = write_tables(spark, tmp_path, flip_held_out=True)
    scores = [
        collect_by_id(queries.quality_scores(spark, path))
        for path in (folder, flipped_folder)
    ]
    assert scores[0] == scores[1]

import zlib

import numpy as np
import pytest

from shelfgauge.llm import quality, queries
from shelfgauge.llm.attention import AttentionNetwork
from shelfgauge.llm.passages import N_FEATURES
from shelfgauge.llm.quality import QualityClassifier
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    create_df,
    generate_prose,
    with_extra_columns,
)
from tests.support.compare import values
from tests.support.plans import get_physical_plan

# Synthetic, deliberately corrupted text.
SPAM = " ".join(["BUY!!", "NOW$$$"] * 32)


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id long, quality int", rows)


def text_of(number):
    """Generate a document of eight passages, one of which is spam if ``number`` is odd."""
    passages = [generate_prose(8 * number + i, 64) for i in range(8)]
    if number % 2:
        passages[number % 8] = SPAM
    return " ".join(passages)


@pytest.fixture(scope="module")
def classifier(spark):
    docs_df = create_documents_df(
        spark, [*map(text_of, range(120)), (None, "no id"), (0, text_of(0))]
    )
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(120)]
    labels += [(None, 0), (1, None), (2, 1), (999, 0)]
    docs_df = with_extra_columns(docs_df, "quality", "lot")
    return QualityClassifier.fit(docs_df, create_labels_df(spark, labels))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = AttentionNetwork.untrained(5, prior=0.4)
    network.weights["output"] += rng.normal(size=network.weights["output"].shape)
    instances = rng.normal(size=(9, 5))
    sizes = np.array([4, 1, 4])
    labels = np.array([1, 0, 0])

    def compute_loss():
        scores = network.forward(instances, sizes).score
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in network.gradients(instances, sizes, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        network.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-14
        )


def test_attention_identifies_spam_passage_in_unseen_documents(spark, classifier):
    unseen_rows = [(doc_id, text_of(doc_id)) for doc_id in range(200, 240)]
    for doc_id, row in collect_by_id(
        classifier.score(create_documents_df(spark, unseen_rows))
    ).items():
        assert (row.score < 0.3) == bool(doc_id % 2)
        assert sum(row.attention) == pytest.approx(1)
        assert doc_id % 2 == 0 or np.argmax(row.attention) == doc_id % 8


def test_scores_every_row_without_truncation(spark, classifier):
    long_text = generate_prose(1, 64 * 3_000)
    rows = [
        (None, None),
        (1, ""),
        (2, SPAM),
        (2, SPAM),
        (3, long_text),
        (4, f"{long_text} {SPAM}"),
    ]
    docs_df = with_extra_columns(
        create_documents_df(spark, rows), "score", "attention", "lang"
    )
    scored_df = classifier.score(docs_df)
    assert "Exchange" not in get_physical_plan(scored_df)
    null, empty, spam, duplicate_spam, clean, contaminated = scored_df.collect()
    assert 0 <= null.score == empty.score <= 1
    assert spam.score == duplicate_spam.score < 0.3
    assert (
        contaminated.score < clean.score and np.argmax(contaminated.attention) == 3_000
    )
    assert values(
        classifier.keep_good(docs_df.filter("doc_id IN (2, 3)"), 0.3), "score"
    ) == ["extra"]


def test_handles_empty_labels_and_documents(spark):
    docs_df = create_documents_df(spark, ["some text"])
    empty_df = create_documents_df(spark, [])
    assert values(
        QualityClassifier.fit(docs_df, create_labels_df(spark, [])).score(docs_df),
        "score",
    ) == [0.5]
    assert (
        QualityClassifier.fit(empty_df, create_labels_df(spark, [(0, 1)]))
        .score(empty_df)
        .collect()
        == []
    )


def test_training_sample_respects_size_limits(spark):
    docs_df = create_documents_df(
        spark, [generate_prose(0, 64 * 100), *map(text_of, range(59))]
    )
    labels_df = create_labels_df(spark, [(doc_id, 1) for doc_id in range(60)])
    assert len(quality._sample_training_data(docs_df, labels_df, 64, 10, 1_000)) == 10
    sample = quality._sample_training_data(docs_df, labels_df, 64, 1_000, 50)
    assert [len(row.bag) // (2 * N_FEATURES) for row in sample] == [8] * 6


def test_predicts_held_out_labels_on_sample_data(spark, data_dir):
    dataset_path = str(data_dir / "sf0.1")
    scores = collect_by_id(queries.quality_scores(spark, dataset_path))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )
    labels = queries.read_table(spark, dataset_path, "labels").collect()
    is_correct = [
        scores[r.doc_id].predicted == r.quality
        for r in labels
        if scores[r.doc_id].held_out
    ]
    assert np.mean(is_correct) >= 0.98

import pytest

from shelfgauge.llm import queries
from shelfgauge.llm.licenses import LicenseScanner
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_prose,
    with_extra_columns,
)
from tests.support.compare import values
from tests.support.plans import get_physical_plan

# Synthetic notices that do not appear in the model's training data.
UNSEEN_NOTICES = {
    "This library is provided under the MIT license, see the file COPYING.": ["MIT"],
    "Our code is made available under the Apache License, Version 2.0 since May.": [
        "Apache"
    ],
    "Distributed under the GNU Lesser General Public License.": ["LGPL"],
    "You may copy it under the terms of the\nGNU General Public\nLicense, version 2.": [
        "GPL"
    ],
    "Photos are shared under CC BY-SA 4.0.": ["CC-BY-SA"],
    "Content is licensed CC BY-NC-ND 4.0": ["CC-BY-NC"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
    "© 2031 Example Press. ALL RIGHTS RESERVED.": ["proprietary"],
    "Licensed under the Frobnitz Community License.": ["unknown"],
    "Released under the Wombat License, version 7.": ["unknown"],
    "She lost her driving license in the park.": [],
    "Er ging mit dem Hund spazieren.": [],
    "The general told the public that the work was done.": [],
}
# Synthetic paragraphs with multiple licenses, or with names that could falsely match a second one.
MULTI_LICENSE_NOTICES = {
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
    "SPDX-License-Identifier: GPL-2.0 AND BSD-3-Clause": ["BSD", "GPL"],
    "Licensed under the MIT License or the GNU General Public License, version 2.": [
        "GPL",
        "MIT",
    ],
    "Code is released under the MIT License, and texts under CC BY-SA 4.0.": [
        "CC-BY-SA",
        "MIT",
    ],
    "Maps are licensed under CC BY 4.0 and photos under CC BY-NC 4.0.": [
        "CC-BY",
        "CC-BY-NC",
    ],
    "Licensed under the GNU Affero General Public License, version 3.": ["AGPL"],
    "Licensed under the Eclipse Public License, version 2.0.": ["unknown"],
    "Written at MIT and licensed under the Apache License, Version 2.0.": ["Apache"],
}
SAMPLE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "proprietary",
}


@pytest.fixture(scope="module")
def scanner(spark):
    return LicenseScanner.fit(
        create_documents_df(
            spark, [None, *(generate_prose(seed, 40) for seed in range(100))]
        )
    )


def test_classifies_unseen_notices_by_license_family(spark, scanner):
    results = collect_by_id(
        scanner.scan(create_documents_df(spark, list(UNSEEN_NOTICES)))
    )
    assert {
        text: results[doc_id].families for doc_id, text in enumerate(UNSEEN_NOTICES)
    } == UNSEEN_NOTICES


def test_detects_all_license_families_in_paragraph(spark, scanner):
    results = collect_by_id(
        scanner.scan(create_documents_df(spark, list(MULTI_LICENSE_NOTICES)))
    )
    assert {
        text: results[doc_id].families
        for doc_id, text in enumerate(MULTI_LICENSE_NOTICES)
    } == MULTI_LICENSE_NOTICES
    assert all(
        0 < sum(statement.probability for statement in row.statements) <= 1
        for row in results.values()
    )


def test_prediction_without_template_match_is_unknown(spark, scanner):
    docs = create_documents_df(
        spark, ["Permission is hereby granted, free of charge, to any person."]
    )
    (statement,) = scanner.statements(docs).collect()
    assert (statement.predicted, statement.family) == ("MIT", "unknown")
    assert 0 < statement.similarity < 0.8 and 0 < statement.probability <= 1


def test_handles_edge_case_rows(spark, scanner):
    notice = "Released under the MIT License."
    long_text = (
        f"{generate_prose(1, 200_000)}\n{notice}\n{notice}\nAll rights reserved."
    )
    rows = [
        (1, None),
        (2, ""),
        (None, notice),
        (3, notice),
        (3, notice),
        (4, long_text),
    ]
    docs = with_extra_columns(
        create_documents_df(spark, rows), "paragraph", "gram", "families", "words"
    )
    scanned = scanner.scan(docs)
    assert "Python" not in get_physical_plan(scanned)
    results = collect_by_id(scanned)
    assert {
        doc_id: [statement[:2] for statement in row.statements]
        for doc_id, row in results.items()
    } == {
        1: [],
        2: [],
        3: [(0, "MIT")],
        4: [(1, "MIT"), (2, "MIT"), (3, "proprietary")],
    }


def test_fit_on_empty_corpus_yields_usable_model(spark):
    empty_docs = create_documents_df(spark, [])
    scanner = LicenseScanner.fit(empty_docs)
    assert scanner.scan(empty_docs).collect() == []
    statements = scanner.statements(create_documents_df(spark, list(SAMPLE_NOTICES)))
    assert values(statements, "family") == sorted(SAMPLE_NOTICES.values())


def test_detects_all_sample_notices_with_few_false_positives(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    results = collect_by_id(queries.document_licenses(spark, folder))
    true_positives = false_positives = 0
    for doc in queries.read_table(spark, folder, "documents").collect():
        expected = {
            SAMPLE_NOTICES[line]
            for line in doc.text.split("\n")
            if line in SAMPLE_NOTICES
        }
        assert expected <= set(results[doc.doc_id].families)
        true_positives += len(expected)
        false_positives += len(set(results[doc.doc_id].families) - expected)
    assert false_positives < 0.03 * true_positives

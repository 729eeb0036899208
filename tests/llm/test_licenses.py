"""The license notices in this module are synthetic test data and do not license anything."""

import numpy as np
import pytest

from hailyard.llm.jobs import license_findings
from hailyard.llm.license_notices import generate_labelled_paragraphs
from hailyard.llm.licenses import (
    CLASSES,
    fit_license_model,
    sample_background,
    scan_licenses,
)
from tests.llm.samples import (
    make_documents,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

# Examples that do not appear in the training templates.
HELD_OUT_EXAMPLES = {
    "This project uses the MIT licence.": ["mit"],
    "Photo: CC BY-SA 3.0": ["cc-by-sa"],
    "Content is available under CC BY 4.0 unless otherwise noted.": ["cc-by"],
    "Licensed under CC BY-NC-ND 4.0.": ["cc-by-nc"],
    "// SPDX-License-Identifier: GPL-2.0-only": ["gpl"],
    "Shipped under the terms of the GNU Lesser\nGeneral Public License as published, either version 3.": [
        "lgpl"
    ],
    "(c) Acme. All rights reserved. Licensed under the Apache License, Version 2.0.": [
        "all-rights-reserved",
        "apache",
    ],
    "Licensed under the Quokka Public License 2.0.": ["unknown"],
    "I went to MIT with an Apache friend.": [],
    "Mit dem Hund geht er mit.": [],
    "The rights of all workers matter; tables are reserved.": [],
}


@pytest.fixture(scope="module")
def model():
    return fit_license_model([make_text(40, seed) for seed in range(50)])


def test_classifies_held_out_examples_by_license_family(spark, model):
    findings = (
        scan_licenses(make_documents(spark, HELD_OUT_EXAMPLES), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        dict(zip(HELD_OUT_EXAMPLES, (row.families for row in findings)))
        == HELD_OUT_EXAMPLES
    )
    assert [row.terms for row in findings[5:9]] == [
        "copyleft",
        "proprietary",
        "unknown",
        None,
    ]


def test_probabilities_are_accurate_and_calibrated_on_unseen_paragraphs(model):
    paragraphs, families = zip(
        *generate_labelled_paragraphs(2000, [make_text(80, 99)], seed=1)
    )
    labels = np.array(
        [[name in true_families for name in CLASSES] for true_families in families]
    )
    probabilities = model.probabilities(paragraphs)
    assert ((probabilities >= 0.5) == labels).all(axis=1).mean() >= 0.95
    assert probabilities.mean(axis=0) == pytest.approx(labels.mean(axis=0), abs=0.01)


def test_prediction_without_matching_template_is_unknown(spark, model):
    df = make_documents(spark, ["Released under the MIT License."])
    assert scan_licenses(df, model, min_similarity=1.1).first().families == ["unknown"]


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark, model):
    notice = "Released under the MIT License."
    long_text = f"🙂 {make_text(100_000)}.\r\n{notice}\n"
    texts = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, notice),
        (4, notice),
        (None, "\n\n"),
    ]
    df = with_conflicting_columns(
        make_documents(spark, texts), "notices", "families", "line"
    )
    findings = collect_sorted_tuples(scan_licenses(df, model))
    assert [row[:2] for row in findings] == [
        (1, []),
        (2, []),
        (3, ["mit"]),
        (4, ["mit"]),
        (4, ["mit"]),
        (None, []),
    ]
    assert [long_text[span.start : span.end] for span in findings[2][3]] == [notice]
    assert sample_background(df) == scan_licenses(df.limit(0), model).collect() == []


def test_sample_findings_match_license_phrases_in_text(spark, data_dir):
    family_by_phrase = {
        "All rights reserved": "all-rights-reserved",
        "Apache License": "apache",
        "CC BY-NC": "cc-by-nc",
    }
    family_by_phrase |= {"GNU General": "gpl", "MIT License": "mit"}
    expected = {
        row["doc_id"]: [
            family
            for phrase, family in family_by_phrase.items()
            if phrase in row["text"]
        ]
        for row in read_sample_rows(data_dir, "documents")
    }
    assert {
        row.doc_id: row.families for row in license_findings(spark, data_dir).collect()
    } == expected

"""Tests for licence detection. The notices are synthetic test data and do not license anything."""

import random

import numpy as np
import pytest

from skyledger.llm import licences
from skyledger.llm.licence_templates import FAMILIES
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

LICENCE_NOTICES = {
    "Everything here is offered under the MIT licence, see the file.": "MIT",
    "Licensed under the Apache License, Version 2.0 (the 'License');": "Apache",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "you can redistribute it and/or modify\nit under the terms of the GNU Lesser General\n"
    "Public License as published by the Foundation.": "LGPL",
    "// SPDX-License-Identifier: AGPL-3.0-only": "AGPL",
    "Use of this source code is governed by a BSD-style license.": "BSD",
    "Photo shared under CC BY 2.0.": "CC-BY",
    "LICENSED!! UNDER!! CC!! BY-NC!! 4.0.": "CC-BY-NC",
    "Text is available under the Creative Commons Attribution-ShareAlike License.": "CC-BY-SA",
    "See https://creativecommons.org/licenses/by-nc-nd/4.0/": "CC-BY-NC-ND",
    "© 1999 Some Company. All Rights Reserved.": "proprietary",
}
INCIDENTAL_MENTIONS = [
    "Researchers at MIT wrote a module for Apache.",
    "A license is needed to fish here, and the general public may apply.",
    "Licensed under the Imaginary Community License 7.",
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(n, generate_text(rng, rng.randrange(1, 60))) for n in range(300)]
    rows += [(n, notice) for n, notice in enumerate(LICENCE_NOTICES)]
    return licences.fit_licences(
        with_conflicting_columns(make_documents_df(spark, rows + EDGE_CASE_ROWS))
    )


def run_licence_scan(spark, model, texts, **scan_options):
    return licences.scan_licences(
        make_documents_df(spark, list(enumerate(texts))), model, **scan_options
    )


@pytest.mark.parametrize(
    "layout", ["{1}", "{0}.\n{1}\n{0}.", "{0}. {1} {0}.", "{0}\r\n\r\n{1}"]
)
def test_detects_standalone_and_embedded_notices(spark, model, layout):
    filler_text = generate_text(random.Random(2), 60).capitalize()
    result_df = run_licence_scan(
        spark,
        model,
        [
            layout.format(filler_text, text)
            for text in [*LICENCE_NOTICES, *INCIDENTAL_MENTIONS]
        ],
    )
    expected = [(family, [family]) for family in LICENCE_NOTICES.values()] + [
        ("unknown", [])
    ] * 3
    assert [
        row[1:]
        for row in collect_sorted_tuples(result_df, "doc_id", "licence", "licences")
    ] == expected


def test_scans_all_paragraphs_and_prefers_licence_grant_over_proprietary_notice(
    spark, model
):
    text = (
        f"All rights reserved.\n{LONG_TEXT.upper()}.\nReleased under the ISC License."
    )
    (row,) = run_licence_scan(spark, model, [text]).collect()
    assert (row.licence, row.licences) == ("ISC", ["ISC", "proprietary"])
    assert [notice.paragraph for notice in row.notices] == [0, 2]


def test_prediction_without_template_match_is_reported_but_not_assigned(spark, model):
    (row,) = run_licence_scan(
        spark, model, ["I once read the Mozilla Public License."]
    ).collect()
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("MPL", False)
    ]
    assert row.licence == "unknown" and row.probability < 0.5


def test_probabilities_are_calibrated_on_held_out_examples(model):
    rng = random.Random(9)
    background = [generate_text(rng, 30).encode() for _ in range(300)]
    labels, _, paragraphs = zip(*licences._generate_examples(FAMILIES, background, rng))
    probabilities = model.probabilities(paragraphs)
    accuracy = np.mean(probabilities.argmax(axis=1) == labels)
    assert accuracy > 0.98
    assert probabilities.max(axis=1).mean() == pytest.approx(accuracy, abs=0.03)
    assert probabilities[:, 0].mean() == pytest.approx(
        np.mean(np.equal(labels, 0)), abs=0.01
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    result_df = licences.scan_licences(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)), model
    )
    assert collect_sorted_tuples(result_df, "licence", "notices") == [
        ("unknown", [])
    ] * len(EDGE_CASE_ROWS)
    assert collect_sorted_tuples(
        run_licence_scan(spark, model, [None]), "probability"
    ) == [(1.0,)]
    assert run_licence_scan(spark, model, []).collect() == []

"""Tests for licence detection on synthetic documents, using notices held out from training."""

import random

import numpy as np
import pytest

from lapledger.llm.licences import calibrate, scan_licences, train_licence_model
from tests.compare import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_long_text,
    generate_prose,
    with_conflicting_columns,
)

HELD_OUT_NOTICES = {
    "This project is released under the MIT license, see the file LICENSE.": ["MIT"],
    "Copyright 2031 Nobody. All rights reserved. Licensed under the Apache License 2.0!": [
        "Apache"
    ],
    "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General\n"
    "Public License as published by the Free Software Foundation.": ["GPL"],
    "The library is distributed under the terms of the GNU Lesser General Public License, version 2.1.": [
        "LGPL"
    ],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
    "Our photos are licensed under CC BY-SA 4.0.\n\nThe code is released under the ISC license.": [
        "CC-BY-SA",
        "ISC",
    ],
    "Everything here is licensed under CC BY 4.0 unless noted.": ["CC-BY"],
    "EVERYTHING HERE IS LICENSED UNDER CC BY-NC 4.0.": ["CC-BY-NC"],
    "© 2031 Nobody Ltd. All Rights Reserved.": ["Proprietary"],
    "The prisoner was released under the supervision of the court.": [],
    "A fishing license is available to the general public.": [],
    "Licensed under the Frobnitz Community License.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        generate_prose(rng, 200, "the of is a to ba de ki")
        + "\nReleased under the MIT License."
        for _ in range(40)
    ]
    return train_licence_model(documents(spark, [*texts, *EDGE_CASE_TEXTS]))


def test_classifies_held_out_notices_and_rejects_hard_negatives(spark, model):
    assert (
        dict(
            rows(
                scan_licences(documents(spark, list(HELD_OUT_NOTICES)), model),
                "text",
                "licences",
            )
        )
        == HELD_OUT_NOTICES
    )


def test_reports_all_notices_in_paragraph(spark, model):
    tag = "SPDX-License-Identifier:"
    expected = {
        f"{tag} MIT\n{tag} Apache-2.0": ["Apache", "MIT"],
        f"{tag} ISC\n{tag} MPL-2.0\n{tag} LGPL-3.0-or-later": ["ISC", "LGPL", "MPL"],
        "Released under the MIT License. Licensed under CC BY-NC 4.0.": [
            "CC-BY-NC",
            "MIT",
        ],
        "Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0.": ["CC-BY", "CC-BY-SA"],
        "Released under the MIT License. Licensed under the Expat License.": ["MIT"],
    }
    assert (
        dict(
            rows(
                scan_licences(documents(spark, list(expected)), model),
                "text",
                "licences",
            )
        )
        == expected
    )


def test_finds_notice_span_at_end_of_long_text(spark, model):
    notice = "Released under the MIT License."
    texts = [f"é {make_long_text()}.\n {notice}\n", *EDGE_CASE_TEXTS]
    scanned_df = scan_licences(
        with_conflicting_columns(documents(spark, texts), "licences", "findings"), model
    )
    (_, _, (finding,)), *edge_case_rows = rows(
        scanned_df, "doc_id", "licences", "findings"
    )
    assert texts[0].encode()[finding["start"] : finding["end"]] == notice.encode()
    assert (
        finding["confirmed"]
        and finding["similarity"] == 1
        and finding["probability"] > 0.9
    )
    assert [row[1:] for row in edge_case_rows] == [([], [])] * len(EDGE_CASE_TEXTS)


def test_supports_custom_notices_and_empty_corpus(spark):
    model = train_licence_model(
        documents(spark, []),
        wordings=[("House", "Shared on the house terms of kindness.")],
    )
    assert scan_licences(documents(spark, []), model).isEmpty()
    scanned_df = scan_licences(
        documents(spark, ["Shared on the house terms of kindness.", "A house."]), model
    )
    assert rows(scanned_df, "doc_id", "licences") == [(0, ["House"]), (1, [])]


def test_calibration_corrects_overconfidence_and_bias_against_unknown_class():
    rng = np.random.default_rng(1)
    logits = 2 * rng.normal(size=(4000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert calibrate(labels, 2 * (logits - [1, 0, 0])) == pytest.approx((0.5, 1))

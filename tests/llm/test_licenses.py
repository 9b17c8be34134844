"""Test that the classifier detects license notices not seen in training, without false positives on ordinary prose."""

import random
import re
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from propensity.llm import jobs
from propensity.llm.license_texts import build_labelled_notices
from propensity.llm.licenses import LicenseModel
from tests.llm.corpora import Doc, frame, generate_text, count_rows_by

# These notices and their copyright holders are fictional test data.
LICENSE_NOTICES = {
    "The toolkit is released under the MIT licence, see the file COPYING.": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
    'of this software and associated documentation files (the "Software"), to deal\n'
    "in the Software without restriction, including the rights to use and copy it.": "MIT",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Copyright 2031 Example Corp. Licensed under the Apache License 2.0": "Apache",
    "THIS WORK IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 2 OR LATER.": "GPL",
    "Our library is distributed under the terms of the GNU Lesser General Public License, version 3.": "LGPL",
    "The server is licensed under the GNU Affero General Public License v3.": "AGPL",
    "Photos by the author are licensed under CC BY-NC-SA 4.0": "CC-BY-NC",
    "Text is available under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "(c) 2031 Example Press. All Rights Reserved": "proprietary",
}
NON_LICENSE_TEXTS = [
    "She was released from hospital, and her driving license was returned.",
    "He studied at MIT and works on public software.",
    "The general gave permission to copy the terms.",
    "Licensed under the Example Community License, edition 7.",
]


@pytest.fixture(scope="module")
def model(spark, odd_corpus):
    return LicenseModel.train(odd_corpus.frame(spark))


def test_classifies_unseen_notices_and_ignores_hard_negatives(spark, model):
    assert not {*LICENSE_NOTICES, *NON_LICENSE_TEXTS} & {
        text for _, text in build_labelled_notices()
    }
    texts = [
        f"{generate_text(text)}.\n{text}\n\n{generate_text(0)}"
        for text in (*LICENSE_NOTICES, *NON_LICENSE_TEXTS)
    ]
    rows = model.scan(frame(spark, texts)).orderBy("doc_id").collect()
    assert [row.license for row in rows] == [
        *LICENSE_NOTICES.values(),
        *["unknown"] * len(NON_LICENSE_TEXTS),
    ]
    assert all(0.3 < row.probability <= 1 for row in rows[: len(LICENSE_NOTICES)])


def test_lists_each_notice_with_its_paragraph_number(spark, model):
    (row,) = model.scan(
        frame(spark, ["Title.\nLicense: MPL-2.0\nSome text.\nAll rights reserved."])
    ).collect()
    assert row.families == ["MPL", "proprietary"]
    assert [(n.paragraph_no, n.family, n.similarity) for n in row.notices] == [
        (1, "MPL", 1),
        (3, "proprietary", 1),
    ]
    assert all(notice.p_unknown < 0.1 for notice in row.notices)


def test_keyword_prefilter_does_not_change_predictions(spark, model):
    vocabulary = sorted(
        {
            word
            for (ngram,) in model.weights.select("gram").collect()
            for word in ngram.split()
        }
    )
    rng = random.Random(0)
    non_keywords = sorted(set(vocabulary) - set(model.cues))
    texts = [
        " ".join(rng.choices(words, k=rng.randint(1, 40)))
        for words in (vocabulary, non_keywords)
        for _ in range(300)
    ]
    with_prefilter, without_prefilter = (
        count_rows_by(variant.classify_paragraphs(frame(spark, texts)), "key", "family")
        for variant in (model, model._replace(cues=vocabulary))
    )
    assert with_prefilter == without_prefilter != {}


def test_each_edge_case_row_gets_unknown_license(spark, model, odd_corpus):
    actual = count_rows_by(
        model.scan(odd_corpus.frame(spark)), "doc_id", "license", "probability"
    )
    assert actual == Counter((doc.doc_id, "unknown", None) for doc in odd_corpus.docs)


def test_detects_exactly_the_notices_in_sample_corpus(spark, sample_corpus):
    family_by_phrase = {
        "the MIT": "MIT",
        "Apache": "Apache",
        "GNU": "GPL",
        "BY-NC": "CC-BY-NC",
        "rights reserved": "proprietary",
    }
    expected = {
        doc.doc_id: sorted(
            family_by_phrase[phrase]
            for phrase in family_by_phrase
            if phrase in doc.text
        )
        for doc in sample_corpus.docs
    }
    assert (
        dict(
            jobs.license_findings(spark, sample_corpus.source)
            .select("doc_id", "families")
            .collect()
        )
        == expected
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert jobs.license_findings(spark, empty_corpus.source).collect() == []


def test_ignores_negations_and_mentions_but_detects_short_and_dual_notices(
    spark, model
):
    # Fictional test data, like the notices above.
    cases = {
        "This project is not licensed under the MIT License.": [],
        "Our tool is not available under the Apache License.": [],
        "Unlike the GNU GPL, this agreement is short.": [],
        "MIT licensed.": ["MIT"],
        "Dual licensed under the MIT License and the GNU General Public License, version 3.": [
            "GPL",
            "MIT",
        ],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
    }
    rows = model.scan(frame(spark, cases)).orderBy("doc_id").collect()
    assert {text: row.families for text, row in zip(cases, rows)} == cases


def test_full_license_texts_are_not_confused_with_licenses_they_mention(spark, model):
    families = {"Artistic": "unknown", "CC0": "public-domain"} | {
        name: name for name in model.families
    }
    files = [
        file
        for file in Path("/usr/share/common-licenses").glob("*")
        if file.name.split("-")[0] in families
    ]
    if not files:
        pytest.skip("this system keeps no standard licence texts")
    rows = (
        model.scan(frame(spark, [file.read_text() for file in files]))
        .orderBy("doc_id")
        .collect()
    )
    expected = {file.name: families[file.name.split("-")[0]] for file in files}
    assert {file.name: row.license for file, row in zip(files, rows)} == expected


def test_reports_first_notice_and_handles_long_duplicate_rows(spark, model):
    mpl_notice = "\n\nLicense: MPL-2.0\n\n"
    epl_notice = "\n\nLicense: EPL-2.0\n\n"
    docs = [
        Doc(1, mpl_notice + epl_notice),
        Doc(2, epl_notice + mpl_notice),
        *[Doc(None, generate_text("long", 200_000) + mpl_notice)] * 2,
    ]
    actual = count_rows_by(model.scan(frame(spark, docs)), "doc_id", "license")
    assert actual == {(1, "MPL"): 1, (2, "EPL"): 1, (None, "MPL"): 2}


def test_predictions_match_numpy_reference(spark, model):
    weights, (slope, offset) = (
        dict(model.weights.select("gram", "weights").collect()),
        model.calibration,
    )
    texts = [text.replace("\n", " ") for text in (*LICENSE_NOTICES, *NON_LICENSE_TEXTS)]
    expected = {}
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[a-z0-9]+", text.lower().replace("licence", "license"))
        ngrams = {*words, *map(" ".join, pairwise(words))} & weights.keys()
        *odds, unknown_odds = np.exp(
            np.sum([model.intercepts, *map(weights.get, ngrams)], axis=0)
        )
        if (
            p_notice := 1 / (1 + (unknown_odds / sum(odds)) ** slope / np.exp(offset))
        ) > 0.5:
            expected[doc_id, model.families[np.argmax(odds)]] = (
                p_notice * max(odds) / sum(odds)
            )
    rows = model.classify_paragraphs(frame(spark, texts)).collect()
    assert {
        (row.key.doc_id, row.family): row.probability for row in rows
    } == pytest.approx(expected)

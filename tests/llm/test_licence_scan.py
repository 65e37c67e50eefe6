import random
import textwrap
from itertools import permutations

import pytest

from cardwarden.llm.licence_notices import NOTICES, UNKNOWN
from cardwarden.llm.licence_scan import scan_licences, train_licence_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_df,
    create_docs_df,
    generate_text,
)

# Synthetic notices and hard negatives, all worded differently from the templates.
HELD_OUT = {
    "This library is released under the MIT license; see the file COPYING.": "MIT",
    "# Our code is LICENSED UNDER THE APACHE LICENSE (version 2.0)": "Apache",
    "The tool is distributed under the terms of the GNU General Public License, version 2.": "GPL",
    "Parts are licensed under the GNU Lesser General Public License v2.1.": "LGPL",
    "The server is released under the GNU Affero General Public License v3.": "AGPL",
    "Photos by the author, licensed under CC BY-SA 4.0": "CC-BY-SA",
    "Figures are licensed under CC BY-NC 4.0, with thanks.": "CC-BY-NC",
    "The data set is licensed under CC BY 4.0 as of today.": "CC-BY",
    "// SPDX-License-Identifier: BSD-3-Clause */": "BSD",
    "© 2019 Example Press. All Rights Reserved": "all-rights-reserved",
    "Her fishing license expired under the new law.": UNKNOWN,
    "The general public was released from all duties.": UNKNOWN,
    "Licensed under the Example Corporation Evaluation Agreement.": UNKNOWN,
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(19)
    texts = [
        f"{generate_text(rng, 3)}\n{generate_text(rng, 9)}\nAll rights reserved."
        for _ in range(80)
    ]
    return train_licence_model(create_docs_df(spark, [*texts, *EDGE_CASE_TEXTS]))


def test_classifies_held_out_notices_by_licence_family(spark, model):
    rng = random.Random(20)
    texts = [
        f"{generate_text(rng, 2)}\n\n{notice}\n{generate_text(rng, 2)}"
        for notice in HELD_OUT
    ]
    actual = collect_sorted_by_id(scan_licences(create_docs_df(spark, texts), model))
    assert [row.license for row in actual] == list(HELD_OUT.values())
    assert {finding.paragraph for row in actual for finding in row.findings} == {2}
    assert all(0.5 < row.probability <= 1 for row in actual if row.licenses)


def test_plain_and_edge_case_texts_have_no_findings(spark, model):
    rng = random.Random(21)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 5, "south") for _ in range(100))]
    actual = scan_licences(create_docs_df(spark, texts), model).collect()
    assert [row[1:] for row in actual] == [(UNKNOWN, None, [], [])] * len(texts)


def test_detects_all_notices_in_long_text(spark, model):
    filler = "\n".join(generate_text(random.Random(seed), 5) for seed in range(3000))
    text = f"All rights reserved.\n{filler} Released under the MIT License."
    [row] = scan_licences(create_docs_df(spark, [text]), model).collect()
    assert row.licenses == ["MIT", "all-rights-reserved"]
    assert [(finding.paragraph, finding.coverage) for finding in row.findings] == [
        (0, 1.0),
        (3000, 1.0),
    ]


def test_line_wrapped_notices_match_only_expected_family(spark, model):
    rng = random.Random(24)
    notices = {
        text: family for family, templates in NOTICES.items() for text in templates
    } | HELD_OUT
    cases = [
        (
            f"{generate_text(rng, 2)}\n{separator.join(textwrap.wrap(notice, width))}\n{generate_text(rng)}",
            family,
        )
        for notice, family in notices.items()
        for width, separator in [(30, "\n"), (72, "\n * "), (80, "\r\n")]
    ]
    actual = collect_sorted_by_id(
        scan_licences(create_docs_df(spark, [text for text, _ in cases]), model)
    )
    for (text, family), row in zip(cases, actual, strict=True):
        assert row.licenses == ([] if family == UNKNOWN else [family]), text


def test_detects_multiple_notices_on_one_line(spark, model):
    notices = {text: family for text, family in HELD_OUT.items() if family != UNKNOWN}
    notices |= {NOTICES[family][0]: family for family in ("MIT", "BSD", "GPL", "LGPL")}
    pairs = list(permutations(notices, 2))
    actual = collect_sorted_by_id(
        scan_licences(create_docs_df(spark, map(" ".join, pairs)), model)
    )
    for pair, row in zip(pairs, actual, strict=True):
        assert row.licenses == sorted({notices[text] for text in pair}), pair


def test_finding_without_template_match_has_unknown_licence(spark, model):
    [row] = scan_licences(
        create_docs_df(spark, ["I like the MIT License a lot."]), model, 1
    ).collect()
    assert [finding.family for finding in row.findings] == [
        "MIT"
    ] and row.license == UNKNOWN


def test_handles_custom_templates_edge_case_rows_and_empty_input(spark):
    custom_template = ("in-house", "For internal use only, do not distribute.")
    custom_model = train_licence_model(create_docs_df(spark, []), [custom_template])
    docs_df = create_df(
        spark,
        [(None, custom_template[1], "old")] * 2,
        "doc_id bigint, text string, license string",
    )
    actual = scan_licences(docs_df, custom_model, keep=docs_df.columns).collect()
    assert [(row.doc_id, row.license) for row in actual] == [(None, "in-house")] * 2
    assert scan_licences(create_docs_df(spark, []), custom_model).collect() == []

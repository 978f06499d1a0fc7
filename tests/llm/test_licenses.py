"""Tests for detecting licence notices at any offset and distinguishing similar licences."""

import random
import re

import pyarrow as pa
import pytest

from depotline.llm.license_notices import NAMES, NOTICES
from depotline.llm.licenses import LicenseIndex, compute_band_count, scan_licenses
from depotline.llm.queries import declared_licenses
from tests.llm.support import (
    create_documents_df,
    create_df,
    create_edge_case_documents_df,
    prose,
    read_rows,
)


@pytest.fixture(scope="module")
def index():
    return LicenseIndex()


def detect_licenses(index: LicenseIndex, texts: list[str]) -> list[set[str]]:
    return [
        {match[0] for match in matches} for matches in index.scan(pa.array(texts))[0]
    ]


def test_detects_each_notice_at_every_offset_without_false_positives(index):
    for name, templates in [*NOTICES.items(), *NAMES.items()]:
        texts = [
            f"{prose(1, offset)}\n# {template.upper()}\n{prose(2, offset % 3 * 20)}"
            for template in templates
            for offset in range(18)
        ]
        assert detect_licenses(index, texts) == [{name}] * len(texts)


def test_corrupted_notices_match_only_when_containment_meets_threshold():
    # Scan copies of a synthetic licence in which every n-th word is replaced.
    words = [f"term{n}" for n in range(62)]
    index = LicenseIndex({"Made-Up": [" ".join(words)]})
    for step in range(4, 40):
        corrupted = ["other" if n % step == 3 else word for n, word in enumerate(words)]
        containment = (
            len({*zip(corrupted, corrupted[1:])} & {*zip(words, words[1:])}) / 61
        )
        [[matches]] = index.scan(
            pa.array([f"{prose(step)} {' '.join(corrupted)} {prose(0)}"])
        )
        assert [match[1] for match in matches] == (
            [containment] if containment >= 0.85 else []
        )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("// SPDX-License-Identifier: MIT", {"MIT": "tag"}),
        ("# SPDX-License-Identifier: Apache-2.0", {"Apache-2.0": "tag"}),
        ("/* SPDX-License-Identifier: GPL-2.0-only */", {"GPL-2.0": "tag"}),
        ("Photo: CC BY-SA 2.0", {"CC-BY-SA-2.0": "name"}),
        (NOTICES["GPL-2.0"][1].replace("version 2", "version 7"), {}),
        (NOTICES["GPL-2.0"][1].replace("GNU", "GNU Library"), {"LGPL-2.0": "notice"}),
        (
            f"{NOTICES['MPL-2.0'][0]} Unlike version 1.1, it may be combined with the GNU General "
            "Public License, Version 2.0, or the GNU Affero General Public License, Version 3.0.",
            {"MPL-2.0": "notice", "GPL-2.0": "name", "AGPL-3.0": "name"},
        ),
    ],
)
def test_distinguishes_spdx_tags_similar_licenses_and_name_mentions(
    index, text, expected
):
    [[matches]] = index.scan(pa.array([text]))
    assert {match[0]: match[-1] for match in matches} == expected


def test_lsh_banding_matches_brute_force_window_scan():
    def extract_shingles(text: str) -> list[tuple]:
        words = re.findall(r"\w+", text.lower())
        return list(zip(words, words[1:]))

    def compute_containment(notice: str, text: str) -> float:
        notice_shingles = set(extract_shingles(notice))
        text_shingles = extract_shingles(text)
        windows = (
            text_shingles[start : start + 2 * len(notice_shingles)]
            for start in range(len(text_shingles))
        )
        return max(
            len(notice_shingles.intersection(window)) for window in windows
        ) / len(notice_shingles)

    def drop_random_words(notice: str) -> str:
        return " ".join(word for word in notice.split() if rng.random() > 0.06)

    # Each text contains two synthetic licences of different lengths, with random words dropped.
    rng = random.Random(1)
    notices = {
        f"L{n}": " ".join(f"l{n}w{word}" for word in range(n)) for n in range(3, 70, 6)
    }
    texts = [
        prose(n, 40).join(
            f" {drop_random_words(notice)} "
            for notice in rng.sample(list(notices.values()), 2)
        )
        for n in range(150)
    ]
    index = LicenseIndex({name: [notice] for name, notice in notices.items()}, names={})
    for text, matches in zip(texts, *index.scan(pa.array(texts))):
        scores = {
            name: compute_containment(notice, text) for name, notice in notices.items()
        }
        assert dict(m[:2] for m in matches) == {
            n: s for n, s in scores.items() if s >= 0.85
        }


def test_does_not_match_scattered_words_or_across_rows(index):
    texts = [
        f"all rights {prose(1)} rights reserved",
        "that is all",
        "rights reserved",
        "the MIT",
    ]
    assert detect_licenses(index, texts) == [set()] * 4


def test_span_offsets_are_in_code_points(spark, index):
    text = (
        f"🙂 İß {prose(1, 50_000)} “Apache License,\nVersion 2.0” © All rights reserved. "
        * 2
    )
    rows = scan_licenses(create_documents_df(spark, [text]), index).collect()
    assert {row.license: text[row.start : row.end] for row in rows} == {
        "Apache-2.0": "Apache License,\nVersion 2.0",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    assert len(rows) == 2 and all(row.end <= len(text) / 2 for row in rows)


def test_handles_edge_case_rows(spark, index):
    edge_case_df = create_edge_case_documents_df(spark, "license", "matches", "key")
    assert (
        scan_licenses(edge_case_df, index).collect()
        == scan_licenses(edge_case_df.limit(0), index).collect()
        == []
    )
    rows = [(doc_id, "the MIT license") for doc_id in (1, 1, None)]
    notices_df = create_df(spark, "doc_id long, text string", rows)
    assert [row.doc_id for row in scan_licenses(notices_df, index).collect()] == [
        1,
        1,
        None,
    ]


def test_rejects_settings_without_recall_guarantee():
    assert compute_band_count(1.0, 0.01) == 17
    with pytest.raises(ValueError, match="containment"):
        LicenseIndex(containment=0.5)
    with pytest.raises(ValueError, match="fewer than"):
        LicenseIndex({"Short": ["word"]})


def test_matches_substring_search_on_sample_data(spark, sample):
    phrases = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License",
        "GPL-3.0": "General Public License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    expected = [
        (row["doc_id"], name)
        for row in read_rows(sample, "documents")
        for name, phrase in phrases.items()
        if phrase in row["text"]
    ]
    assert sorted(
        row[:2] for row in declared_licenses(spark, sample).collect()
    ) == sorted(expected)

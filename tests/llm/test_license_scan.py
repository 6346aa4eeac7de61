"""Tests for license scanning: the winnowing guarantee, banded vs. full alignment and detection in synthetic text."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmart.llm.license_scan import extend_alignment, scan_licenses, winnow
from cellmart.llm.license_templates import TEMPLATES, Template
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_values

LICENSE_TEXTS = {
    (template.license, template.form): re.sub(r"[\[\]]", "", template.text).strip()
    for template in TEMPLATES
}


def get_license_matches(spark, texts):
    rows = collect_by_id(scan_licenses(table(spark, enumerate(texts))).drop("text"))
    return [rows[doc_id]["license_matches"] for doc_id in range(len(texts))]


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=30), st.integers(1, 6))
def test_winnowing_selects_rightmost_minimum_per_window(hashes, window_size):
    windows = (
        range(start, min(start + window_size, len(hashes)))
        for start in range(max(len(hashes) - window_size + 1, 1))
    )
    expected = {
        min(reversed(positions), key=hashes.__getitem__) for positions in windows
    }
    assert winnow(np.array(hashes), window_size).tolist() == sorted(expected)


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 2), max_size=12)] * 2)
def test_wide_band_finds_optimal_alignment(template, text):
    scores = -np.add.outer(np.arange(len(template) + 1), np.arange(len(text) + 1))
    for row, template_token in enumerate(template):
        for column, text_token in enumerate(text):
            diagonal_score = scores[row, column] + (
                2 if template_token == text_token else -1
            )
            scores[row + 1, column + 1] = max(
                diagonal_score, scores[row, column + 1] - 1, scores[row + 1, column] - 1
            )
    assert (
        extend_alignment(template, text)[0]
        == scores.max()
        >= extend_alignment(template, text, band=1)[0]
    )


def test_every_template_matches_itself_with_exact_offsets(spark):
    template_texts = [
        re.sub(r"[\[\]]", "", template.text).strip("\n./") for template in TEMPLATES
    ]
    matches = get_license_matches(
        spark,
        [f"Été \U0001f600 © “{text.swapcase()}” naïve" for text in template_texts],
    )
    assert matches == [
        [
            {
                "start": 9,
                "end": 9 + len(text),
                "license": template.license,
                "form": template.form,
                "coverage": 1.0,
            }
        ]
        for template, text in zip(TEMPLATES, template_texts, strict=True)
    ]


def test_reports_coverage_for_edited_license_and_ignores_near_misses(spark):
    words = re.findall(r"\w+", LICENSE_TEXTS["MIT", "text"])
    edited = " * ".join(
        [
            *words[:30],
            *["added"] * 9,
            *words[30:60],
            *words[70:100],
            "changed",
            *words[101:],
        ]
    )
    near_misses = [
        " ".join(words[:60]),
        " ".join(random.Random(0).sample(words, len(words))),
        "Released under the Beerware License.",
        "This work is licensed under the GNU General Public License, version 1.",
        "All rights, and then some, reserved",
    ]
    (match,), *near_miss_matches = get_license_matches(spark, [edited, *near_misses])
    assert (match["license"], match["start"], match["end"]) == ("MIT", 0, len(edited))
    assert match["coverage"] == (len(words) - 11) / len(words)
    assert near_miss_matches == [[]] * len(near_misses)


def test_returns_all_matches_in_order_for_long_text(spark):
    filler = " ".join(random_words(random.Random(0), 700_000))
    text = " ".join(
        [
            *["All rights reserved."] * 2,
            filler,
            LICENSE_TEXTS["BSD-3-Clause", "text"],
            LICENSE_TEXTS["ISC", "text"],
        ]
    )
    (matches,) = get_license_matches(spark, [text])
    assert [match["license"] for match in matches] == [
        *["LicenseRef-all-rights-reserved"] * 2,
        "BSD-3-Clause",
        "ISC",
    ]
    assert matches[-1]["end"] == len(text) - 1


def test_handles_edge_case_rows_and_templates(spark):
    texts = [*EDGE_CASE_TEXTS, *["All rights", "reserved"] * 9]
    result_df = scan_licenses(
        with_conflicting_columns(table(spark, [(None, text) for text in texts]))
    )
    assert collect_sorted_values(result_df, "license_matches") == [[]] * len(texts)
    assert scan_licenses(table(spark, [])).count() == 0
    assert collect_sorted_values(
        scan_licenses(table(spark, [(1, "All rights reserved")]), templates=[]),
        "license_matches",
    ) == [[]]
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(result_df, templates=[Template("MIT", "notice", "MIT License")])

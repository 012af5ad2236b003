"""Tests for license signatures on synthetic notices, and for the keyword prefilter against running every rule."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest

from tests.llm.corpus import (
    documents,
    ascii_lower,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tillhouse.llm.license_rules import SIGNATURES, Evidence, Signature
from tillhouse.llm.licenses import LicenseScanner, scan_licenses, normalise_text
from tillhouse.llm.queries import license_findings

NOTICES = {
    "Released under the MIT License.": {"mit"},
    "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
    "licensed under the GNU General Public License, version 3.": {"gpl-3.0"},
    "GNU General Public License as published by\n * the Free Software Foundation; either version 2": {
        "gpl-2.0"
    },
    "the GNU Lesser General Public License": {"lgpl"},
    "LGPLv2.1 or GPLv3": {"lgpl-2.1", "gpl-3.0"},
    "version 3 of the GNU Affero General Public License": {"agpl-3.0"},
    "Licensed under CC BY-NC 4.0.": {"cc-by-nc-4.0"},
    "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported": {
        "cc-by-nc-sa-3.0"
    },
    "https://creativecommons.org/licenses/by-sa/4.0/": {"cc-by-sa-4.0"},
    "// SPDX-License-Identifier: MIT-0": {"mit-0"},
    "# SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
    "the 2-clause BSD license": {"bsd-2-clause"},
    "Permission is hereby granted, free of charge,\n# to any person obtaining a copy of": {
        "mit"
    },
    "subject to the terms of the Mozilla Public License, v. 2.0.": {"mpl-2.0"},
    "Copyright © 2031 Nobody. Tous droits réservés.": {
        "copyright",
        "all-rights-reserved",
    },
    "Please submit license plates; send a cc by mail to the Apache helicopter club.": set(),
}
PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


def get_unsuppressed_labels(scanner, text):
    return [
        match.label
        for match in scanner.scan(normalise_text(text.encode()))
        if not match.suppressed
    ]


def brute_force(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    ngrams = (
        (start, tuple(words[start : start + length]))
        for start in range(len(words))
        for length in (2, 3)
    )
    label_by_offset = {
        start: PHRASES[ngram] for start, ngram in ngrams if ngram in PHRASES
    }
    labels = ",".join(sorted(set(label_by_offset.values())))
    return (
        doc_id,
        len(words),
        len(label_by_offset),
        min(label_by_offset, default=None),
        max(label_by_offset, default=None),
        labels,
    )


@pytest.mark.parametrize(("notice", "labels"), NOTICES.items())
def test_keeps_only_most_specific_match(notice, labels):
    assert (
        set(
            get_unsuppressed_labels(
                LicenseScanner(),
                f"{generate_text(1, 20)} {notice} {generate_text(2, 20)}",
            )
        )
        == labels
    )


def test_keyword_prefilter_preserves_all_matches():
    prefiltered_scanner = LicenseScanner()
    full_scanner = LicenseScanner(
        [replace(signature, keyword=" ") for signature in SIGNATURES]
    )
    pattern_examples = (
        re.sub(r"\(\?:[^()|]*\)\?| \?|\[(.)[^]]*\]", r"\1", signature.pattern)
        for signature in SIGNATURES
    )
    matched_rules = set()
    for normalised_text in (
        normalise_text(text.encode()) for text in [*NOTICES, *pattern_examples]
    ):
        assert prefiltered_scanner.scan(normalised_text) == full_scanner.scan(
            normalised_text
        )
        matched_rules.update(
            match.rule for match in prefiltered_scanner.scan(normalised_text)
        )
    assert len(matched_rules) > 250


def test_resolves_overlaps_by_containment_then_priority_then_order():
    rules = [
        Signature("inner", "b", "b", Evidence.TAG),
        Signature("weak", "a", "a b c", Evidence.HINT),
        Signature("strong", "d", "c d", Evidence.NAME),
        Signature("later_twin", "d", "c d", Evidence.NAME),
    ]
    assert get_unsuppressed_labels(LicenseScanner(rules), "b; a b c; a b c d") == [
        "inner",
        "weak",
        "strong",
    ]


def test_report_matches_brute_force_on_edge_cases(spark, tmp_path):
    long_text = f"MIT_license {generate_text(1, 300_000)} {'Apache--License ' * 5000}"
    rows = with_edge_case_rows(
        [*NOTICES, "mit license mit license", "émit license", "mit licenses", long_text]
    )
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = license_findings(spark, str(tmp_path)).collect()
    assert_same_rows([row[:6] for row in actual], [brute_force(*row) for row in rows])
    for row in actual:
        assert {*row.base_labels.split(",")} - {""} <= {*row.labels.split(",")}
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_detections_include_word_offsets(spark):
    row = scan_licenses(
        documents(spark, [(1, "Use the Lesser General Public License.")])
    ).first()
    spans = [
        (match.label, match.start, match.end, match.suppressed)
        for match in row.detections
    ]
    assert (row.licenses, spans) == (
        ["lgpl"],
        [("lgpl", 2, 6, False), ("gpl", 3, 6, True)],
    )

"""Tests for license scanning against a reference implementation and hand-computed examples."""

import random
import re

import pytest

from marketgrain.llm import queries
from marketgrain.llm.license_notices import NOTICES, LicenseTemplate
from marketgrain.llm.licenses import scan_licenses
from tests.compare import assert_rows_equal, sample_dir
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def reference_search(doc_id, text):
    words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
    matches = [
        (offset, label)
        for phrase, label in LICENSE_PHRASES.items()
        for offset in range(len(words))
        if words[offset : offset + len(phrase.split())] == phrase.split()
    ]
    offsets = [offset for offset, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(offsets, default=None),
        max(offsets, default=None),
        labels,
    )


def detect_license_labels(spark, *texts, **options):
    rows = (
        scan_licenses(corpus(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [{finding.label for finding in row.licenses} for row in rows]


def test_mentions_match_reference_search(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "cc",
        "CC",
        "by",
        "all rights",
        "reserved",
        "General Public",
        "license",
        "LİCENSE",
        "é",
        "\u00a0",
        "4",
    ]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", "-", "\n_", ""]) for _ in range(30)
        )
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc",
        "by cc",
        "word " * 300_000 + "All rights reserved.",
        "cc by " * 5_000,
    ]
    for folder in (
        sample_dir("sf0.01"),
        corpora.write_corpus(tmp_path, enumerate(texts)),
    ):
        rows = queries.license_findings(spark, folder).collect()
        assert_rows_equal(
            [row[:6] for row in rows],
            [reference_search(*row) for row in corpora.read_texts(folder).items()],
        )
        for row in rows:
            assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
            assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_detects_every_notice_embedded_in_text(spark):
    detected_labels = detect_license_labels(
        spark,
        *[f"Some words.\n * {notice.text.upper()}\nMore words." for notice in NOTICES],
    )
    assert all(
        notice.label in labels for notice, labels in zip(NOTICES, detected_labels)
    )


def test_tolerates_small_edits_but_requires_key_phrases(spark):
    assert detect_license_labels(
        spark,
        "Licensed to you under the Apache License, in its Version 2.0",
        "Licensed under the Apache License, Version 1.1",
        "Licensed under the Apache License " + "and more " * 9 + "Version 2.0",
        "licensed under the GNU General Public License, version 3",
        "released under the license MIT",
    ) == [{"apache-2.0"}, set(), set(), {"gpl-3.0"}, set()]


def test_rare_words_are_weighted_higher_than_common_words(spark):
    templates = [LicenseTemplate("own", "common [key] rare")]
    texts = ["key rare", "common key", *["common"] * 40]
    assert detect_license_labels(spark, *texts, templates=templates, min_score=0.7)[
        :2
    ] == [{"own"}, set()]


def test_findings_use_word_offsets_and_break_ties_by_template_order(spark):
    templates = [
        LicenseTemplate("b", "[one two]"),
        LicenseTemplate("a", "[one] two three"),
    ]
    rows = scan_licenses(
        corpus(spark, [(None, "zero, one two three")] * 2), templates
    ).collect()
    assert [list(map(tuple, row.licenses)) for row in rows] == [
        [(1, 0, 3, "b", 1.0), (1, 1, 4, "a", 1.0)]
    ] * 2


def test_handles_empty_input_clashing_columns_and_invalid_templates(spark):
    assert scan_licenses(corpus(spark)).collect() == []
    corpora.assert_keeps_clashing_columns(
        scan_licenses(corpora.with_clashing_columns(corpus(spark, [(1, "cc by")])))
    )
    with pytest.raises(ValueError, match="no key phrase"):
        scan_licenses(corpus(spark), [LicenseTemplate("own", "no brackets")])


def test_scan_avoids_shuffles_and_python_udfs_and_tokenizes_once(spark):
    findings = queries.license_findings(spark, sample_dir("sf0.001"))
    corpora.assert_no_python_udfs(findings)
    plan = corpora.get_physical_plan(findings)
    assert (
        "Exchange" not in plan and "from_json" not in plan and plan.count("split(") == 1
    )

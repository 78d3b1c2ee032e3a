"""Test license detection against a brute-force reference that runs every regex on every text."""

import random
import re

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from laketrail.llm import queries
from laketrail.llm.licenses import LicenseRule, load_rules, scan_licenses
from tests.comparing import records
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    document_rows,
    read_rows,
    write_table,
)

RULES = load_rules()
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_detections(text: str) -> list[tuple[int, int, int, bool]]:
    """Return (start, end, priority, suppressed) for every match, without keyword prefiltering."""
    normalized = " ".join(plain_words(text)) + " "
    matches = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            priority,
        )
        for priority, rule in enumerate(RULES)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern}) ", normalized, re.ASCII)
    )

    def contains(a, b):
        return a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or a[2] < b[2])

    def overlaps_with_higher_priority(a, b):
        return a[0] < b[1] and b[0] < a[1] and a[2] < b[2]

    outermost = [b for b in matches if not any(contains(a, b) for a in matches)]
    return [
        (
            *b,
            b not in outermost
            or any(overlaps_with_higher_priority(a, b) for a in outermost),
        )
        for b in matches
    ]


def collect_scan_results(docs_df, rules=None) -> list[dict]:
    return sorted(
        records(scan_licenses(docs_df, rules)), key=lambda row: row["doc_id"] or 0
    )


@pytest.fixture(scope="module")
def examples() -> list[tuple[LicenseRule, str]]:
    """Generate a few matching texts for each rule."""
    rule_examples = []
    for rule in RULES:

        @settings(
            max_examples=4,
            database=None,
            deadline=None,
            derandomize=True,
            phases=[Phase.generate],
            suppress_health_check=list(HealthCheck),
        )
        @given(
            st.just(rule),
            st.from_regex(rule.pattern.replace(r"\S+", "x"), fullmatch=True),
        )
        def collect_example(rule, text):
            rule_examples.append((rule, text))

        collect_example()
    return rule_examples


def test_rule_matches_contain_required_keywords(examples):
    assert len({rule.pattern for rule, _ in examples}) == len(RULES) > 300
    for rule, text in examples:
        assert text.split(" ") == plain_words(text) and set(rule.keywords) <= set(
            text.split()
        )


def test_prefiltered_scan_matches_brute_force(documents, examples):
    rng = random.Random(1)
    texts = [text for _, text in rng.sample(examples, len(examples))]
    texts = [", ".join(texts[i : i + 4]).title() for i in range(0, len(texts), 4)]
    for text, row in zip(texts, collect_scan_results(documents(texts)), strict=True):
        actual = [
            (d["start"], d["end"], d["priority"], d["suppressed"])
            for d in row["detections"]
        ]
        assert actual == reference_detections(text)


def test_selects_most_specific_license(documents):
    cases = {
        "// SPDX-License-Identifier: GPL-2.0-or-later": (["gpl-2.0-or-later"], 1.0),
        "the GNU Lesser General\n * Public License, v2.1": (["lgpl-2.1"], 0.8),
        "Licensed under the Apache License, Version 2.0.": (["apache-2.0"], 0.8),
        "https://creativecommons.org/licenses/by-nc-sa/4.0/": (
            ["cc-by-nc-sa-4.0"],
            0.9,
        ),
        "CC BY-NC 4.0. All rights reserved.": (
            ["all-rights-reserved", "cc-by-nc-4.0"],
            0.8,
        ),
        "MIT License": (["mit"], 0.6),
        "Ich fahre mit dem Zug; permit license plates; the general public": ([], 0.0),
    }
    actual = [
        (row["labels"], row["score"]) for row in collect_scan_results(documents(cases))
    ]
    assert actual == list(cases.values())


def test_containment_takes_precedence_over_priority(documents):
    patterns = ["c", "b c", "c d", "a b", "e f", "e f"]
    rules = [
        LicenseRule(f"r{i}", "name", (pattern[0],), pattern)
        for i, pattern in enumerate(patterns)
    ]
    rows = collect_scan_results(
        documents(["a b c d", "c d", "c e f", "a b b c"]), rules
    )
    assert [row["labels"] for row in rows] == [
        ["r1"],
        ["r2"],
        ["r0", "r4"],
        ["r1", "r3"],
    ]


def test_detects_base_phrases_in_sample_and_edge_case_texts(spark, sample, tmp_path):
    texts = [row["text"] for row in read_rows(sample, "documents")] + EDGE_CASE_TEXTS
    texts += [
        "MIT_license;mit\nLICENSE",
        "MİT license, mit licenseé, mit license mit license",
    ]
    texts += [
        "GNU Lesser General Public License",
        "é MIT license, Apache License 2.0 " * 10_000,
    ]
    write_table(tmp_path / "documents.parquet", document_rows(texts), DOCUMENTS_SCHEMA)
    report_df = queries.query_license_labels(spark, str(tmp_path))
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    rows = sorted(records(report_df), key=lambda row: row["doc_id"])
    for words, row in zip(map(plain_words, texts), rows, strict=True):
        labels_by_position = {
            start: PHRASES[phrase]
            for start in range(len(words))
            for length in (2, 3)
            if (phrase := " ".join(words[start : start + length])) in PHRASES
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(labels_by_position))
        assert row["first_word"] == min(labels_by_position, default=None)
        assert row["last_word"] == max(labels_by_position, default=None)
        assert row["base_labels"] == ",".join(sorted(set(labels_by_position.values())))
        assert set(labels_by_position.values()) <= set(row["labels"].split(","))
        assert (0 < row["score"] <= 1) if row["labels"] else row["score"] == 0


def test_handles_nulls_duplicates_and_empty_input(documents):
    rows = collect_scan_results(documents([(None, None), (1, "WTFPL"), (1, "WTFPL")]))
    assert [(row["doc_id"], row["labels"]) for row in rows] == [
        (None, []),
        *[(1, ["wtfpl"])] * 2,
    ]
    assert collect_scan_results(documents([])) == []

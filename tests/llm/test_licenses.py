"""Tests for license rules, keyword prefilters and overlap resolution."""

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stowline.llm.license_rules import RULES, Priority, Rule
from stowline.llm.licenses import scan_licenses
from stowline.llm.queries import document_licenses
from tests.compare import rows
from tests.harness import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower_ascii,
    with_clashing_columns,
    write_documents,
)

# Synthetic notices mapped to their expected licenses.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "under the GNU General Public License, version 3.": ["gpl-3"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License version 3": ["agpl-3"],
    "Photo: CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Not licensed under the GPL; see the ISC license. Alle Rechte vorbehalten.": [
        "all-rights-reserved",
        "isc",
    ],
    "Er kam mit dem Zug, took artistic license and had to submit license plates.": [],
}


def detect_by_brute_force(text: str | None, rules: list[Rule]) -> list[tuple]:
    """Apply every rule to the text and resolve overlaps by comparing all pairs of detections."""
    normalized = " ".join(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    )
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_idx,
            rule.priority,
        )
        for rule_idx, rule in enumerate(rules)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized)
    ]

    def suppresses(left: tuple, right: tuple) -> bool:
        if left[3] != right[3]:
            return left[3] > right[3] and left[0] <= right[1] and right[0] <= left[1]
        if left[:2] == right[:2]:
            return left[2] < right[2]
        return left[0] <= right[0] and right[1] <= left[1]

    return sorted(
        (*det[:3], any(suppresses(other, det) for other in detections))
        for det in detections
    )


def assert_equals_brute_force(
    spark, texts: list[str | None], rules: list[Rule]
) -> None:
    scanned = collect_by_id(scan_licenses(documents(spark, texts), rules))
    for doc_id, text in enumerate(texts):
        actual = [
            (det["first_word"], det["last_word"], det["rule"], det["suppressed"])
            for det in scanned[doc_id]["detections"]
        ]
        assert actual == detect_by_brute_force(text, rules), text


def get_rule_phrases(rule: Rule) -> set[str]:
    phrases = set()

    @settings(
        max_examples=8,
        derandomize=True,
        deadline=None,
        suppress_health_check=[*HealthCheck],
    )
    @given(st.from_regex(rule.pattern.replace("[^ ]+", "word"), fullmatch=True))
    def draw(phrase: str) -> None:
        phrases.add(phrase)

    draw()
    return phrases


@pytest.fixture(scope="module")
def phrases() -> dict[Rule, set[str]]:
    return {rule: get_rule_phrases(rule) for rule in RULES}


def test_every_rule_match_contains_its_keyword(phrases):
    assert len(phrases) == len(RULES) > 200
    for rule, examples in phrases.items():
        assert all(rule.keyword in example.split() for example in examples), rule


def test_full_rule_set_matches_brute_force(spark, phrases):
    rng = random.Random(1)
    all_phrases = sorted(set().union(*phrases.values()))
    mixed_texts = [", ".join(rng.sample(all_phrases, 5)).title() for _ in range(100)]
    assert_equals_brute_force(
        spark, [*EDGE_CASE_TEXTS, *all_phrases, *mixed_texts], list(RULES)
    )


def test_overlap_resolution_and_tie_breaking_match_brute_force(spark):
    rng = random.Random(2)
    patterns = [
        "a",
        "a b",
        "b c",
        "a b c",
        "b (?:[^ ]+ )?a",
        "c c",
        "a b",
        "c a b",
        "b",
    ]
    rules = [
        Rule(pattern, rng.choice(list(Priority)[:3]), pattern[0], pattern)
        for pattern in patterns * 2
    ]
    texts = [" ".join(rng.choices("abcd", k=length)) for length in range(60)]
    assert_equals_brute_force(spark, texts, rules)


def test_variants_and_negations_suppress_nested_matches(spark):
    scanned = collect_by_id(scan_licenses(documents(spark, list(NOTICES))))
    assert [scanned[doc_id]["licenses"] for doc_id in range(len(NOTICES))] == list(
        NOTICES.values()
    )
    assert [scanned[doc_id]["score"] for doc_id in (4, 0, 6, 8)] == [0.4, 0.6, 1.0, 0.0]


def test_counts_all_base_phrase_matches_including_suppressed(spark, tmp_path):
    texts = [
        None,
        "CC BY-NC-SA, or\nUNDER the_MIT (license)",
        "écc by nc, thunder the mit license, apache license version 20",
        "filler " * 200_000 + "cc by nc " * 5000,
    ]
    assert rows(document_licenses(spark, write_documents(tmp_path, texts))) == [
        (0, 0, 0, None, None, "", "", 0.0),
        (1, 9, 2, 0, 5, "cc-by-nc,mit", "cc-by-nc,cc-by-nc-sa,mit", 0.6),
        (2, 11, 0, None, None, "", "apache,mit", 0.4),
        (3, 215_000, 5000, 200_000, 214_997, "cc-by-nc", "cc-by-nc", 0.4),
    ]


def test_rows_with_null_or_duplicate_ids_are_scanned_independently(spark):
    data = [(1, "cc by sa"), (1, "cc by sa"), (1, "cc by"), (None, "cc by nd")]
    docs = with_clashing_columns(create_df(spark, data, "doc_id long, text string"))
    assert rows(scan_licenses(docs).select("doc_id", "licenses")) == [
        (1, ["cc-by"]),
        (1, ["cc-by-sa"]),
        (1, ["cc-by-sa"]),
        (None, ["cc-by-nd"]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(scan_licenses(documents(spark, []))) == []

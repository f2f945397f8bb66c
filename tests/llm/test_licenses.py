import random
import re
from collections import Counter

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from ordermill.llm.licenses import (
    KEY_PHRASES,
    extract_keyword,
    rule_book,
    scan_licenses,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    generate_text,
)

LICENSE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "GNU Lesser General Public Licence v2.1 or (at your option) any later version": [
        "lgpl-2.1-or-later"
    ],
    "the GNU Affero General Public License": ["agpl"],
    " * GNU General Public License as published by\n * the Free Software Foundation; either version 2": [
        "gpl-2.0"
    ],
    "SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0-or-later"],
    "Dual: the MIT License and the Apache License, Version 2.0.": ["mit", "apache-2.0"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Creative Commons Namensnennung - Weitergabe unter gleichen Bedingungen": [
        "cc-by-sa"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "Tous droits réservés.": ["proprietary"],
    "It is not licensed under the GNU General Public License v2.": [],
    "Send a cc by email. Er kam mit dem Zug. Submit licenses soon.": [],
}


def test_overlapping_matches_resolve_to_the_most_specific_license(spark):
    rows = [
        (n, f"{generate_text(n, 30)}\n{notice}\n{generate_text(-n, 9)}")
        for n, notice in enumerate(LICENSE_NOTICES)
    ]
    results = collect_by_doc_id(scan_licenses(documents(spark, rows)))
    assert {
        notice: [detection.label for detection in results[n].detections]
        for n, notice in enumerate(LICENSE_NOTICES)
    } == LICENSE_NOTICES
    assert tuple(results[0].detections[0]) == ("gpl-3.0", 36, 42, 0.8)
    assert (results[0].labels, results[0].score, results[9].score) == (
        ["gpl", "gpl-3.0"],
        0.8,
        1.0,
    )
    assert (results[11].labels, results[11].score) == (["gpl"], 0.0)


def test_word_counts_and_key_phrase_mentions_match_brute_force(spark):
    rng = random.Random(4)
    fragments = [
        "CC",
        "by",
        "MIT",
        "license",
        "Apache",
        "GNU general-public",
        "mİt",
        "é",
        " ",
        " ",
        "_",
        "\n",
        " ",
        "",
    ]
    rows = [
        (n, rng.choice(" -").join(rng.choices(fragments, k=60))) for n in range(200)
    ] + EDGE_CASE_ROWS
    expected = Counter()
    for doc_id, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        phrases = [(phrase.split(), label) for phrase, label in KEY_PHRASES.items()]
        positions = range(len(words))
        mentions = [
            (label, pos)
            for pos in positions
            for tokens, label in phrases
            if words[pos : pos + len(tokens)] == tokens
        ]
        expected[doc_id, len(words), tuple(mentions)] += 1
    results = scan_licenses(documents(spark, rows, clashing=True)).collect()
    assert (
        Counter(
            (row.doc_id, row.n_words, tuple(map(tuple, row.mentions)))
            for row in results
        )
        == expected
    )


def test_keyword_prefilter_never_skips_a_matching_rule():
    assert len(rule_book().rules) > 250
    for rule in rule_book().rules:
        pattern = rule.pattern.pattern.replace("(?= )", " ").replace(r"\S", "[a-z]")

        @given(st.from_regex(pattern, fullmatch=True), st.just(rule))
        @settings(max_examples=5, deadline=None, database=None, phases=[Phase.generate])
        def assert_rule_is_candidate(normalized_text, expected_rule):
            assert expected_rule in rule_book().candidates(normalized_text)

        assert_rule_is_candidate()


def test_extract_keyword_excludes_optional_parts():
    assert (
        extract_keyword("(gnu )?public licenses? (v|version )[12]") == "public license"
    )
    with pytest.raises(ValueError):
        extract_keyword("this|that")


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []

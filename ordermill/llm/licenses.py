"""Detect license statements with prioritized regex rules.

A single Aho-Corasick keyword pass prefilters the rules to the few that could match a text. Their matches are resolved
by priority, then longest first, and any match that overlaps an already processed one is suppressed. For example, "GNU
Lesser General Public License v3" is detected only as the LGPL, although it contains the name of the GPL.
"""

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_union, coalesce, lit, sort_array

from ordermill.llm.corpus import text_or_empty
from ordermill.llm.license_rules import RULE_TIERS, RuleTier
from ordermill.llm.tasks import make_batched_udf

# Every occurrence of these phrases is reported, regardless of rule matches or suppression.
KEY_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower()
)
_FINDINGS_SCHEMA = """struct<
    n_words: long,
    mentions: array<struct<label: string, word: long>>,
    detections: array<struct<label: string, word: long, end_word: long, confidence: double>>
>"""


class Rule(NamedTuple):
    priority: int
    confidence: float
    label: str | None
    pattern: re.Pattern


class RuleIndex:
    """Compiled rules indexed by keyword. Expects words joined by single spaces, with a leading and trailing space."""

    def __init__(self, tiers: Sequence[RuleTier]):
        self.rules: list[Rule] = []
        rule_ids_by_keyword = defaultdict(list)
        for priority, tier in enumerate(tiers):
            for label, pattern in tier.rules:
                pattern = pattern.replace("license", "licen[sc]e")
                rule_ids_by_keyword[extract_keyword(f" {pattern} ")].append(
                    len(self.rules)
                )
                self.rules.append(
                    Rule(
                        priority, tier.confidence, label, re.compile(f" {pattern}(?= )")
                    )
                )
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._keywords.add_word(keyword, tuple(rule_ids))
        self._keywords.make_automaton()

    def candidates(self, normalized_text: str) -> list[Rule]:
        """Return the rules whose keyword occurs in the text, in definition order."""
        id_groups = {rule_ids for _, rule_ids in self._keywords.iter(normalized_text)}
        return [
            self.rules[rule_id]
            for rule_id in sorted(
                rule_id for rule_ids in id_groups for rule_id in rule_ids
            )
        ]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return one row of license findings per document, in a single scan with no shuffle.

    A word is a run of ASCII letters, digits and non-ASCII characters. `n_words` is the word count, and positions are
    zero-based word indices. `mentions` lists every occurrence of the `KEY_PHRASES` and `detections` lists the
    unsuppressed rule matches, both in text order. `labels` holds the sorted distinct labels from both, and `score` is
    the highest detection confidence, or 0 if there are no detections.

    Null or empty text has no words and no labels. Duplicate rows and null ids are scanned normally, and extra columns
    are ignored.
    """
    findings = docs.select(
        "doc_id",
        make_batched_udf(_scan_text, _FINDINGS_SCHEMA)(text_or_empty()).alias("found"),
    )
    return findings.select("doc_id", "found.*").withColumns(
        {
            "labels": sort_array(array_union("mentions.label", "detections.label")),
            "score": coalesce(array_max("detections.confidence"), lit(0.0)),
        }
    )


def extract_keyword(pattern: str) -> str:
    """Return the longest literal substring that every match of `pattern` must contain."""
    masked, num_replaced = re.sub(r"\[[^]]*]|\\.", "#", pattern), 1
    while num_replaced:
        masked, num_replaced = re.subn(r"\([^()]*\)", "#", masked)
    if "|" in masked:
        raise ValueError(f"Alternatives must stand in parentheses: {pattern}")
    return max(re.split(r".(?:[?*+]|\{[\d,]+})+|[#.]", masked), key=len)


def resolve_matches(
    normalized_text: str, rules: Iterable[Rule]
) -> list[tuple[int, int, Rule]]:
    """Return the character span and rule of each unsuppressed, labeled match, in text order."""
    matches = [
        (*match.span(), rule)
        for rule in rules
        for match in rule.pattern.finditer(normalized_text)
    ]
    covered = bytearray(len(normalized_text) if matches else 0)
    accepted = []
    for start, end, rule in sorted(
        matches, key=lambda match: (match[2].priority, match[0] - match[1])
    ):
        if covered.find(1, start, end) < 0:
            accepted.append((start, end, rule))
        # Mark suppressed matches too, so they still suppress the shorter names they contain.
        covered[start:end] = b"\1" * (end - start)
    return sorted(match for match in accepted if match[2].label)


@cache
def rule_book() -> RuleIndex:
    """Return the default rule index, compiled once per Python worker."""
    return RuleIndex(RULE_TIERS)


def _scan_text(text: str) -> tuple[int, list, list]:
    words = text.encode().translate(_NORMALIZATION_TABLE).split()
    normalized_text = b" ".join([b"", *words, b""]).decode()
    mentions = [
        (match.start(), label)
        for phrase, label in KEY_PHRASES.items()
        if phrase in normalized_text
        for match in re.finditer(f" {phrase}(?= )", normalized_text)
    ]
    detections = resolve_matches(
        normalized_text, rule_book().candidates(normalized_text)
    )
    ends = (
        list(accumulate(len(word) + 1 for word in normalized_text[1:].split(" ")))
        if mentions or detections
        else []
    )
    return (
        len(words),
        [(label, bisect(ends, start)) for start, label in sorted(mentions)],
        [
            (rule.label, bisect(ends, start), bisect(ends, end), rule.confidence)
            for start, end, rule in detections
        ],
    )

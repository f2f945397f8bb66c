import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import bwt
from ordermill.llm.repeats import RepeatSearchConfig, remove_repeats
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text

SHARD_STRATEGY = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=30).map(bytes),
    min_size=1,
    max_size=5,
)


def remove_repeats_brute_force(rows, width):
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[start : start + width]
        for data in encoded_texts
        for start in range(len(data) - width + 1)
    )
    results = Counter()
    for (doc_id, _), data in zip(rows, encoded_texts, strict=True):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if window_counts[data[start : start + width]] > 1:
                removal_mask[start : start + width] = b"\1" * width
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results[
            doc_id,
            len(data),
            tuple(match.span() for match in re.finditer(b"\1+", removal_mask)),
            retained_bytes,
        ] += 1
    return results


def remove_repeats_spark(docs_df, config):
    rows = remove_repeats(docs_df, config).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


@given(SHARD_STRATEGY)
@settings(deadline=None)
def test_bwt_returns_bytes_preceding_sorted_suffixes(strings):
    suffixes = sorted(
        (string[start:], n, start)
        for n, string in enumerate(strings)
        for start in range(len(string) + 1)
    )
    shard = bwt.transform(strings)
    assert shard.preceding == bytes(
        strings[n][start - 1] if start else 0 for _, n, start in suffixes
    )
    assert [suffixes[row][1:] for row in shard.heads] == [
        (n, 0) for n in range(len(strings))
    ]


@given(st.lists(SHARD_STRATEGY, min_size=1, max_size=4), st.integers(1, 13))
@settings(deadline=None)
def test_bwt_merge_sorts_suffixes_and_finds_common_prefixes(shards, depth):
    strings = [string for shard in shards for string in shard]
    prefixes = [
        (string[start : start + depth], n)
        for n, string in enumerate(strings)
        for start in range(len(string) + 1)
    ]
    sort_keys = [
        (prefix, n if len(prefix) < depth else len(strings)) for prefix, n in prefixes
    ]
    merged = bwt.merge([bwt.transform(shard) for shard in shards], depth)
    assert merged.lengths.tolist() == [len(string) for string in strings]
    assert merged.interval.tolist() == list(map(sorted(sort_keys).index, sort_keys))
    assert (merged.common == depth).tolist() == [
        sort_keys.count(key) > 1 for key in sort_keys
    ]


def test_duplicates_shared_passages_and_periodic_text_match_brute_force(spark):
    passage = generate_text("passage", 70)
    ascii_text = generate_text("exact", 200).encode("ascii", "ignore").decode()
    rows = [
        (n, f"{generate_text(n, n)} {passage} {generate_text(-n, 40)}")
        for n in range(1, 30)
    ]
    rows += [
        (30, "a" * 200),
        (31, "b" * 201),
        (32, "é😀x" * 400),
        (33, generate_text(33, 50) * 2),
        (34, generate_text("long", 300)),
    ]
    rows += [(35, f"<{ascii_text[:200]}>"), (36, f"[{ascii_text[:200]}]")]
    rows += [(37, f"<{ascii_text[300:499]}>"), (38, f"[{ascii_text[300:499]}]")]
    rows += [
        (39, ascii_text[600:750]),
        (40, ascii_text[750:900]),
        (41, ascii_text[600:900]),
    ]
    rows += [
        (42, EDGE_CASE_ROWS[-1][1].encode()[262_000:262_500].decode(errors="ignore")),
        *EDGE_CASE_ROWS,
    ]
    assert remove_repeats_spark(
        documents(spark, rows, clashing=True), RepeatSearchConfig()
    ) == remove_repeats_brute_force(rows, 200)


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(22),
        RepeatSearchConfig(
            22, group_bytes=2000, shards_per_group=3, max_anchor_segments=2
        ),
    ],
)
def test_skewed_anchors_match_brute_force(spark, search):
    rng = random.Random(3)
    rows = [
        (n, "".join(rng.choices("ab", [3, 1], k=rng.randint(0, 150))))
        for n in range(80)
    ]
    assert remove_repeats_spark(
        documents(spark, rows), search
    ) == remove_repeats_brute_force(rows, 22)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_removes_nothing_when_input_is_empty_or_shorter_than_window(spark, rows):
    assert remove_repeats_spark(
        documents(spark, rows), RepeatSearchConfig()
    ) == remove_repeats_brute_force(rows, 200)

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    expr,
    flatten,
    lit,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from ordermill.llm import simhash
from ordermill.llm.decontamination import MatchConfig, decontaminate, find_leaks
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    get_executed_plan,
    generate_text,
)

BENCHMARK_ITEMS = [
    (count, generate_text(f"item {count}", count))
    for count in (5, 7, 10, 11, 14, 15, 26, 40, 59, 130)
]
BENCHMARK_ITEMS += [
    (200, "one two three " * 9),
    (201, "Too few words"),
    (202, None),
    (40, BENCHMARK_ITEMS[7][1]),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def count_shingles(words):
    return Counter(zip(*[words[i:] for i in range(5)], strict=False))


def compute_passage_similarities(item_shingles, words):
    """Yield the Jaccard similarity of each passage with up to twice the item's shingles; longer ones score below 0.5."""
    shingles = list(zip(*[words[i:] for i in range(5)], strict=False))
    item_size = item_shingles.total()
    for start in range(len(shingles)):
        passage_shingles, overlap = Counter(), 0
        for passage_size, shingle in enumerate(
            shingles[start : start + 2 * item_size], 1
        ):
            passage_shingles[shingle] += 1
            overlap += passage_shingles[shingle] <= item_shingles[shingle]
            yield overlap / (item_size + passage_size - overlap)


def find_leaks_brute_force(text, items=BENCHMARK_ITEMS):
    """Return each item's maximum similarity over passages of any length, for items that meet the threshold."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    similarities = {}
    for item_id, item in items:
        item_words = re.findall(r"[^\W_]+", (item or "").lower())
        item_shingles = count_shingles(item_words)
        if item_shingles & count_shingles(words):
            similarities[item_id] = max(
                compute_passage_similarities(item_shingles, words)
            )
        elif item_words and f" {' '.join(item_words)} " in f" {' '.join(words)} ":
            similarities[item_id] = 1.0
    return tuple(
        (item_id, similarity)
        for item_id, similarity in sorted(similarities.items())
        if similarity >= 0.8
    )


def find_leaks_spark(spark, texts, items, config=MatchConfig()):
    rows = find_leaks(
        documents(spark, list(enumerate(texts))), benchmark(spark, items), config
    ).collect()
    return {row.doc_id: tuple(leak[:2] for leak in row.leaks) for row in rows}


def assert_single_edits_match_brute_force(spark, lengths, removed, added):
    items, texts, expected = (
        [(count, generate_text(f"edited {count}", count)) for count in lengths],
        [],
        [],
    )
    for item in items:
        words = item[1].split()
        for pos in range(len(words)):
            # The edited copies are synthetic test data.
            edited_text = " ".join(
                ["before"] * 5
                + words[:pos]
                + added
                + words[pos + removed :]
                + ["after"] * 5
            )
            texts += ["padding " * offset + edited_text for offset in range(16)]
            expected += [find_leaks_brute_force(edited_text, [item])] * 16
    actual = find_leaks_spark(spark, texts, items)
    num_missed = sum(
        bool(leaks) and not actual[doc_id] for doc_id, leaks in enumerate(expected)
    )
    assert not num_missed, f"{num_missed} of {sum(map(bool, expected))} leaks missed"
    assert [
        doc_id for doc_id, leaks in enumerate(expected) if actual[doc_id] != leaks
    ] == []


@pytest.fixture(scope="module")
def corpus():
    texts = [
        f"{generate_text(n, n)} {item} {generate_text(-n, n % 3 * 9)}"
        for _, item in BENCHMARK_ITEMS
        for n in (0, 1, 2, 3, 29, 62)
    ]
    long_item = BENCHMARK_ITEMS[9][1].split()
    texts += [
        BENCHMARK_ITEMS[6][1].upper().replace(" ", " -\n"),
        f"{BENCHMARK_ITEMS[3][1]} {generate_text('between', 100)} {BENCHMARK_ITEMS[8][1]}",
        " ".join([*long_item[:50], "changed", *long_item[51:], "and", "more"]),
        " ".join(["some", "words", *long_item[:120], "inserted", *long_item[120:]]),
        " ".join(long_item[6:]),
        " ".join(long_item[:60]) + " " + generate_text("half", 100),
        " ".join(random.Random(1).sample(long_item, len(long_item))),
        "one two three " * 4 + generate_text("few repeats", 30),
    ]
    return [*enumerate(texts), (None, texts[20]), (3, texts[3]), *EDGE_CASE_ROWS]


def test_window_fingerprints_equal_bitwise_majority_of_word_hashes(spark):
    rng = random.Random(7)
    hashes = [rng.randrange(-(2**63), 2**63) for _ in range(30)] + [-1] * 100
    words_df = spark.range(1).select(lit(hashes).cast("array<long>").alias("words"))
    windows_df = simhash.with_window_fingerprints(
        words_df, "words", simhash.STRIDES
    ).select(
        "width",
        "start",
        "fingerprint",
        simhash.fingerprint(F.slice("words", col("start") + 1, "width")),
    )
    expected = Counter()
    for width, stride in simhash.STRIDES.items():
        for start in range(0, len(hashes) - width + 1, stride):
            bit_counts = [
                sum(word_hash >> bit & 1 for word_hash in hashes[start : start + width])
                for bit in range(63)
            ]
            majority = sum(
                1 << bit for bit, count in enumerate(bit_counts) if 2 * count > width
            )
            expected[width, start, majority, majority] += 1
    assert collect_multiset(windows_df) == expected


@pytest.mark.parametrize(
    "widths", [[1], [3, 6], [12], [8, 12], [1, 2, 3, 4, 6, 8, 12], [6, 16, 24]]
)
def test_window_fingerprints_use_custom_features_for_all_text_lengths(spark, widths):
    rng = random.Random(3)
    texts = [
        [rng.randrange(-(2**63), 2**63) for _ in range(count)] for count in range(35)
    ] + [None, [-1] * 24] * 2
    words_df = spark.createDataFrame([(words,) for words in texts], "words array<long>")
    windows_df = simhash.with_window_fingerprints(
        words_df, "words", widths, lambda word, pos: word.bitwiseXOR(pos)
    )
    expected = Counter()
    for words in filter(None, texts):
        features = [word ^ pos for pos, word in enumerate(words)]
        for width in widths:
            for start in range(0, len(words) - width + 1, simhash.STRIDES[width]):
                bit_counts = [
                    sum(
                        feature >> bit & 1
                        for feature in features[start : start + width]
                    )
                    for bit in range(63)
                ]
                expected[
                    width,
                    start,
                    sum(
                        1 << bit
                        for bit, count in enumerate(bit_counts)
                        if 2 * count > width
                    ),
                ] += 1
    assert collect_multiset(windows_df, "width", "start", "fingerprint") == expected


def test_narrow_window_codegen_stays_under_jit_method_size_limit(spark, capsys):
    words_df = spark.createDataFrame([([1, 2, 3],)], "words array<long>")
    windows_df = simhash.with_window_fingerprints(
        words_df, "words", [1, 2, 3, 4, 6, 8, 12]
    )
    assert "lambdafunction" not in get_executed_plan(windows_df)
    windows_df.explain("codegen")
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert (
        0
        < max(
            map(int, re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out))
        )
        < 8000
    )


@pytest.mark.parametrize("radius", [3, 7, 8])
def test_fingerprints_within_hamming_radius_share_a_block_key(spark, radius):
    original = flipped = shiftrightunsigned(xxhash64("id"), 1)
    for i in range(radius):
        flipped = flipped.bitwiseXOR(
            expr(f"shiftleft(1L, CAST(pmod(xxhash64(id, {i}), 63) AS INT))")
        )
    probe_keys = flatten(
        transform(
            simhash.block_keys(original, lit(8)),
            lambda key: simhash.multi_probe_keys(key, radius),
        )
    )
    assert (
        spark.range(5000)
        .filter(~arrays_overlap(probe_keys, simhash.block_keys(flipped, lit(8))))
        .isEmpty()
    )


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(page_words=30, max_broadcast_rows=2000)]
)
def test_leaks_match_brute_force_regardless_of_partitioning(spark, corpus, matching):
    rows = find_leaks(
        documents(spark, corpus, clashing=True), benchmark(spark), matching
    ).collect()
    actual = Counter(
        (row.doc_id, tuple(leak[:2] for leak in row.leaks)) for row in rows
    )
    assert actual == Counter(
        (doc_id, find_leaks_brute_force(text)) for doc_id, text in corpus
    )
    assert all(row.contaminated == bool(row.leaks) for row in rows)
    assert [row.leaks[0].first_word for row in rows if row.doc_id == 59] == [62]


def test_detects_leaks_with_one_substitution_at_any_position_or_alignment(spark):
    assert_single_edits_match_brute_force(
        spark, range(49, 60), removed=1, added=["changed"]
    )


@pytest.mark.parametrize(("removed", "added"), [(0, ["inserted"]), (1, [])])
def test_single_insertion_or_deletion_is_scored_at_edited_length(spark, removed, added):
    assert_single_edits_match_brute_force(spark, [*range(44, 50), 59], removed, added)


def test_leaks_with_multiple_edits_match_brute_force(spark):
    rng, texts, expected = random.Random(5), [], []
    items = [
        (count, generate_text(f"reworked {count}", count))
        for count in (9, 15, 20, 28, 36, 47, 52, 64, 95, 140)
    ]
    items.append(
        (
            1,
            " ".join(
                [generate_text("refrain", 9), generate_text("verse", 12)] * 2
                + [generate_text("refrain", 9)]
            ),
        )
    )
    for item in items * 40:
        # Synthetic edits: delete, replace, insert or duplicate words, or swap the head and tail.
        words = item[1].split()
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(words))
            span = rng.randint(1, 4)
            head, tail = words[:pos], words[pos:]
            edited_tails = [
                tail[span:],
                ["changed", *tail[1:]],
                ["added"] * span + tail,
                head[-span:] + tail,
            ]
            words = rng.choice(
                [tail + head, *[head + edited_tail for edited_tail in edited_tails]]
            )
        texts.append(
            " ".join(
                ["padding"] * rng.randrange(200)
                + words
                + ["padding"] * rng.randrange(9)
            )
        )
        expected.append(find_leaks_brute_force(" ".join(words), [item]))
    assert find_leaks_spark(spark, texts, items, MatchConfig(page_words=30)) == dict(
        enumerate(expected)
    )


def test_detects_embedded_items_in_scripts_without_spaces(spark):
    # The questions and the edited copy are synthetic test data.
    questions = [
        "小明有五个苹果，他吃掉了两个，请问他还剩下几个苹果？",
        "駅前の店でいちばん売れている飲み物はコーヒー",
        "แมวสามตัวมีขารวมกันกี่ขา",
    ]
    texts = [f"题目1{question}2答案" for question in questions] + [
        questions[0][:-2] + "梨",
        "小明有五本书，他读完了两本。",
    ]
    actual = find_leaks_spark(spark, texts, list(enumerate(questions)))
    assert actual == {
        0: ((0, 1.0),),
        1: ((1, 1.0),),
        2: ((2, 1.0),),
        3: ((0, 18 / 19),),
        4: (),
    }


def test_items_shorter_than_a_shingle_require_exact_match(spark):
    items = [
        (1, "Pi"),
        (2, "blue moon"),
        (3, "Why is it?"),
        (4, "name the tallest tree"),
        (5, "?!"),
        (6, None),
    ]
    cases = [
        (item_id, item, offset) for item_id, item in items[:4] for offset in range(6)
    ]
    texts = [
        "padding " * offset + item.upper() + " after" * (offset % 2)
        for _, item, offset in cases
    ]
    texts += ["pie", "moon blue", "name the tallest old tree", "?!", None]
    docs_df = documents(spark, list(enumerate(texts)))
    config = MatchConfig(page_words=4, max_broadcast_rows=3)
    actual = {
        row.doc_id: row.leaks
        for row in find_leaks(docs_df, benchmark(spark, items), config).collect()
    }
    assert actual == dict(
        enumerate([[(item_id, 1.0, offset)] for item_id, _, offset in cases] + [[]] * 5)
    )


def test_decontaminate_keeps_only_clean_rows(spark, corpus):
    docs_df = documents(spark, corpus, clashing=True)
    clean_df = decontaminate(docs_df, benchmark(spark))
    assert clean_df.columns == docs_df.columns
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        row for row in corpus if not find_leaks_brute_force(row[1])
    )


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    assert find_leaks(documents(spark, []), benchmark(spark)).collect() == []
    assert decontaminate(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)

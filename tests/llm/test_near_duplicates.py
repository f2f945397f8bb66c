import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from ordermill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from ordermill.llm.probminhash import (
    probability_jaccard,
    compute_shingles,
    compute_signatures,
)
from ordermill.llm.rare_shingles import rare_shingle_buckets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    id_order,
    generate_text,
    generate_words,
)


def edited(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def compute_reference_similarity(text_a, text_b, width):
    x, y = (
        Counter(zip(*[text.split()[offset:] for offset in range(width)], strict=False))
        for text in (text_a, text_b)
    )
    return sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in x | y) for i in x & y)


def find_clusters_brute_force(rows):
    shingles = [compute_shingles(text or "", 5) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (
            labels[i] != labels[j]
            and probability_jaccard(shingles[i], shingles[j]) >= 0.8 - 1e-9
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    cluster_members = [
        [
            row[0]
            for row, row_label in zip(rows, labels, strict=True)
            if row_label == label
        ]
        for label in labels
    ]
    return Counter(
        (row[0], min(ids, key=id_order), len(ids))
        for row, ids in zip(rows, cluster_members, strict=True)
    )


@pytest.fixture(scope="module")
def corpus():
    """Build variants of one text, near-duplicates of its outliers, an edit chain, exact duplicates and unrelated texts."""
    rng = random.Random(5)
    variants = [
        edited(generate_words("crowd", 150), rng.randint(1, 6), rng) for _ in range(70)
    ]
    edit_chain = [generate_words("chain", 200)]
    for _ in range(12):
        edit_chain.append(edited(edit_chain[-1], 3, rng))
    texts = [
        " ".join(words)
        for words in variants
        + [edited(words, 1, rng) for words in variants[:25]]
        + edit_chain
    ]
    texts += (
        [generate_text("copy", 30)] * 20
        + [generate_text(n, 80) for n in range(20)]
        + ["Two words", "two  WORDS", "two swords"]
    )
    rng.shuffle(texts)
    return list(enumerate(texts)) + EDGE_CASE_ROWS


def test_probability_jaccard_matches_reference_implementation():
    rng = random.Random(2)
    for _ in range(100):
        text_a, text_b = (
            " ".join(rng.choices("abcd", [8, 4, 2, 1], k=rng.randint(2, 60)))
            for _ in range(2)
        )
        actual = probability_jaccard(
            compute_shingles(text_a, 2), compute_shingles(text_b, 2)
        )
        assert actual == pytest.approx(compute_reference_similarity(text_a, text_b, 2))


@pytest.mark.parametrize(
    "pair",
    [
        ("a a a a a a b c", "a b b b b c d"),
        ("a", "a b b b"),
        (generate_text(1, 900), generate_text(2, 300)),
    ],
)
def test_signature_collision_rate_approximates_probability_jaccard(pair):
    shingles = [compute_shingles(text, 1) for text in pair]
    signature_a, signature_b = compute_signatures(shingles, 8192)
    assert np.mean(signature_a == signature_b) == pytest.approx(
        probability_jaccard(*shingles), abs=0.02
    )


def test_signature_is_independent_of_other_texts_in_batch():
    shingles = [
        compute_shingles(generate_text(n, count), 5)
        for n, count in enumerate((1, 7, 300, 5000))
    ]
    assert (
        compute_signatures(shingles, 192)
        == np.vstack(
            [compute_signatures([doc_shingles], 192) for doc_shingles in shingles]
        )
    ).all()


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(tile_bytes=30_000, paired_blocks=100),
        SimilarityConfig(tile_bytes=30_000, paired_blocks=1),
    ],
    ids=["one tile", "paired blocks", "rare shingles"],
)
def test_clusters_match_brute_force_regardless_of_partitioning(
    spark, corpus, similarity
):
    clusters_df = cluster_near_duplicates(
        documents(spark, corpus, clashing=True), similarity
    )
    assert collect_multiset(clusters_df) == find_clusters_brute_force(corpus)


def get_buckets_by_node(spark, texts, roots, width):
    nodes_df = spark.createDataFrame(
        zip(range(len(texts)), roots, texts, strict=True),
        "node long, root long, text string",
    )
    buckets = defaultdict(set)
    for node, bucket in rare_shingle_buckets(nodes_df, width, 0.8 - 1e-9).collect():
        buckets[node].add(bucket)
    return buckets


def test_similar_texts_in_different_clusters_share_a_rare_shingle_bucket(spark):
    rng = random.Random(7)
    texts = [
        " ".join(
            rng.choices("abcdefgh", [30, 20, 9, 5, 3, 2, 1, 1], k=rng.randint(0, 25))
        )
        for _ in range(200)
    ]
    roots = [rng.randrange(60) for _ in texts]
    buckets = get_buckets_by_node(spark, texts, roots, 1)
    shingles = [compute_shingles(text, 1) for text in texts]
    similar_pairs = [
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if roots[i] != roots[j] and probability_jaccard(shingles[i], shingles[j]) >= 0.8
    ]
    assert len(similar_pairs) > 500 and all(
        buckets[i] & buckets[j] for i, j in similar_pairs
    )


@pytest.mark.parametrize("own_words", [35, 150])
def test_texts_sharing_only_a_template_are_not_bucketed(spark, own_words):
    texts = [
        f"{generate_text('template', 200)} {generate_text(n, own_words)}"
        for n in range(100)
    ]
    texts.append(texts[0] + " more")
    assert get_buckets_by_node(spark, texts, range(len(texts)), 5).keys() == {0, 100}


def test_clusters_match_brute_force_without_rare_shingles(spark):
    rng = random.Random(3)
    passages = [f"{generate_text(n, 30)} and so it goes" for n in range(14)]
    rows = [
        (n, " ".join(passages[i] for i in sorted(rng.sample(range(14), 10))))
        for n in range(70)
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(tile_bytes=15_000, paired_blocks=0)
    )
    assert collect_multiset(clusters_df) == find_clusters_brute_force(rows)


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    words = generate_words("near", 200)
    rows = [
        *EDGE_CASE_ROWS,
        (5, " ".join(words)),
        (4, " ".join(words[:-2])),
        (6, " ".join(words[:-2])),
    ]
    docs_df = documents(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        [(900,), (None,), (903,), (904,), (904,), (905,), (-906,), (4,)]
    )


def test_empty_input_has_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []

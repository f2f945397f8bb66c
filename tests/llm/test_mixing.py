from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from ordermill.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    measure,
    plan_mix,
    resample,
    schedule_blocks,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_text,
    split_words,
)

# In code point order, the source weights are 5, 2, 1, 5 and 2. "B" and "é" are too small to fill their shares.
ROWS = [
    *[(n, generate_text(n, 20), "B") for n in range(5)],
    *[(n, generate_text(n, 70), "a") for n in range(100, 200)],
    *[(n, generate_text(n, 50), "b") for n in range(200, 220)],
    *[(n, generate_text(n, 45), "é") for n in range(300, 320)],
    *[(n, generate_text(n, 100), None) for n in range(400, 410)],
]
TARGETS = {"B": 300, "é": 2700, "a": 2800, "b": 1400, None: 2800}


def build_mix_plan(docs_df, weight_cycle=(5, 2, 1), recipe=MixConfig(block_tokens=64)):
    doc_sizes_df = measure(docs_df)
    return plan_mix(
        doc_sizes_df, assign_cyclic_weights(doc_sizes_df, weight_cycle), recipe
    )


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix_plan(documents(spark, ROWS))


def test_each_source_meets_its_token_target(mix):
    usage = mix.usage().collect()
    assert {row.source: row.target for row in usage} == pytest.approx(TARGETS)
    assert {
        source: sum(row.taken for row in usage if row.source == source)
        for source in TARGETS
    } == TARGETS
    assert len(usage) == len(ROWS) and all(row.taken <= 3 * row.size for row in usage)


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    usage = (
        build_mix_plan(documents(spark, ROWS), recipe=MixConfig(budget=1.2))
        .usage()
        .collect()
    )
    assert {row.source: row.target for row in usage} == pytest.approx(
        TARGETS | {None: 3000, "a": 4000, "b": 2000}
    )


def test_pieces_fill_contiguous_slots_with_fixed_size_blocks(mix):
    pieces_by_slot = defaultdict(list)
    for piece in mix.pieces.orderBy("slot", "position").collect():
        assert piece.position == sum(
            previous.tokens for previous in pieces_by_slot[piece.slot]
        )
        pieces_by_slot[piece.slot].append(piece)
    assert list(pieces_by_slot) == list(range(len(pieces_by_slot)))
    for source, target in TARGETS.items():
        source_slots = [
            slot
            for slot, pieces in pieces_by_slot.items()
            if {piece.source for piece in pieces} == {source}
        ]
        assert [
            sum(piece.tokens for piece in pieces_by_slot[slot]) for slot in source_slots
        ] == [64] * (target // 64) + [target % 64]
        assert (
            max(
                abs(rank - slot * len(source_slots) / len(pieces_by_slot))
                for rank, slot in enumerate(source_slots)
            )
            < 3
        )


def test_block_schedule_follows_van_der_corput_sequence(spark):
    block_counts = {"a": 700, "b": 1, "c": 0, "d": 333}
    block_sources = [
        source for source, count in block_counts.items() for _ in range(count)
    ]
    bit_reversed_indices = [int(f"{n:011b}"[::-1], 2) for n in range(2**11)]
    expected, scheduled_counts = Counter(), Counter()
    for slot, source in enumerate(
        block_sources[i] for i in bit_reversed_indices if i < len(block_sources)
    ):
        expected[source, scheduled_counts[source], slot] += 1
        scheduled_counts[source] += 1
    quotas = [((source,), count * 10) for source, count in block_counts.items()]
    quotas_df = spark.createDataFrame(quotas, "pool struct<source: string>, quota long")
    assert (
        collect_multiset(schedule_blocks(quotas_df, 10), "pool.source", "block", "slot")
        == expected
    )


def test_sampling_is_deterministic_and_depends_on_seed(spark, mix):
    assert collect_multiset(
        build_mix_plan(documents(spark, ROWS[::-1], partitions=7)).pieces
    ) == collect_multiset(mix.pieces)
    reseeded_mix = build_mix_plan(
        documents(spark, ROWS), recipe=MixConfig(block_tokens=64, seed=1)
    )
    assert collect_multiset(
        reseeded_mix.usage(), "doc_id", "taken"
    ) != collect_multiset(mix.usage(), "doc_id", "taken")


def test_resample_keeps_whole_documents_and_approximates_targets(spark, mix):
    row_counts = collect_multiset(resample(documents(spark, ROWS), mix))
    assert row_counts.keys() <= set(ROWS) and max(row_counts.values()) == 3
    for source, target in TARGETS.items():
        assert (
            abs(
                sum(
                    len(split_words(row[1]))
                    for row in row_counts.elements()
                    if row[2] == source
                )
                - target
            )
            <= 50
        )


def test_quota_cutoff_can_split_a_group_of_duplicate_rows(spark):
    row_a = (1, generate_text("many", 10), "a")
    row_b = (2, generate_text("few", 10), "b")
    docs_df = documents(spark, [row_a] * 400 + [row_b] * 300)
    assert collect_multiset(resample(docs_df, build_mix_plan(docs_df))) == Counter(
        {row_a: 500, row_b: 200}
    )


def test_single_source_of_edge_case_rows_is_sampled_exactly_once(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS, clashing=True)
    mix = build_mix_plan(docs_df)
    assert collect_multiset(mix.usage(), "doc_id", "taken") == Counter(
        (doc_id, len(split_words(text))) for doc_id, text in EDGE_CASE_ROWS
    )
    resampled_df = resample(docs_df, mix)
    assert resampled_df.columns == docs_df.columns
    assert collect_multiset(resampled_df, "doc_id", "text") == Counter(
        row for row in EDGE_CASE_ROWS if split_words(row[1])
    )


def test_source_without_weight_is_not_sampled(spark):
    weights_df = spark.range(1).select(lit("b").alias("source"), lit(1).alias("weight"))
    source_tokens_df = (
        plan_mix(measure(documents(spark, ROWS)), weights_df)
        .usage()
        .groupBy("source")
        .sum("taken")
    )
    assert dict(collect_multiset(source_tokens_df).keys()) == {
        "B": 0,
        "a": 0,
        "b": 3000,
        "é": 0,
        None: 0,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, "", None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = build_mix_plan(documents(spark, rows))
    assert collect_multiset(mix.usage(), "doc_id", "target", "taken") == Counter(
        (row[0], 0.0, 0) for row in rows
    )

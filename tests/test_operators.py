"""Tests that compare the group-wise operators with plain Python on both the default and skew-handling paths."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, count_if, desc, least, lit, spark_partition_id

from ordermill.operators.claims import resolve_unique_conflicts
from ordermill.operators.components import connected_components
from ordermill.operators.grades import with_quantile_scores
from ordermill.operators.running import (
    SMALL_GROUP_SETTING,
    with_row_number,
    with_running_metrics,
)
from ordermill.operators.slices import salted_join
from ordermill.sources.tables import create_literal_df
from tests.support import settings, collect_tuples, collect_sorted_values

COALESCE_DISABLED_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("small_group_rows", ["0", "1000000"])
def test_running_metrics(spark, small_group_rows):
    rng = Random(1)
    keys = ["hot"] * 10 + [None] * 8 + list("abcdefgh")
    rows = [
        (rng.choice(keys), n, rng.randint(-5, 5), n if rng.random() < 0.01 else None)
        for n in range(900)
    ]
    expected = []
    for _, members in groupby(
        sorted(rows, key=lambda row: (str(row[0]), -row[1])), key=lambda row: row[0]
    ):
        group = list(members)
        for index, row in enumerate(group):
            previous_marks = [mark for *_, mark in group[:index] if mark is not None]
            sums = [
                sum(value for _, _, value, _ in frame)
                for frame in (group[: index + 1], group)
            ]
            expected.append(
                (*row, index + 1, *sums, previous_marks[-1] if previous_marks else None)
            )

    with settings(
        spark, {SMALL_GROUP_SETTING: small_group_rows, **COALESCE_DISABLED_CONF}
    ):
        result_df = with_running_metrics(
            create_literal_df(spark, rows, "key string, id int, value int, mark int"),
            keys=["key"],
            order=[desc("id")],
            number="place",
            sums={"so_far": col("value")},
            totals={"whole": col("value")},
            previous={"last_mark": col("mark")},
        )
        assert collect_tuples(result_df.orderBy("id")) == sorted(
            expected, key=lambda row: row[1]
        )


def test_skewed_group_is_distributed_across_tasks(spark):
    df = spark.range(200_000).withColumn("key", least("id", lit(100)))
    with settings(spark, COALESCE_DISABLED_CONF):
        result_df = with_running_metrics(
            df, ["key"], ["id"], number="place"
        ).withColumn("task", spark_partition_id())
        rows_per_task = collect_sorted_values(
            result_df.groupBy("task").agg(count_if(col("place") > 0).alias("rows")),
            "rows",
        )
    assert max(rows_per_task) < 80_000


def test_global_row_number(spark):
    with settings(spark, COALESCE_DISABLED_CONF):
        row_numbers = dict(
            collect_tuples(with_row_number(spark.range(500), [desc("id")], "place"))
        )
    assert row_numbers == {n: 500 - n for n in range(500)}


def test_tied_values_get_same_quantile_score(spark):
    values = [1, 1, 1, 1, 1, 2, 3, 3, 4, 5]
    scored_df = with_quantile_scores(
        create_literal_df(spark, [(v,) for v in values], "v int"),
        {"grade": col("v")},
        5,
    )
    assert dict(collect_tuples(scored_df)) == {1: 1, 2: 3, 3: 4, 4: 5, 5: 5}


def test_salted_join_matches_plain_join_and_distributes_skewed_key(spark):
    sizes = {"large": 3000, "small": 3}
    rows = [(key, size, n) for key, size in sizes.items() for n in range(size)]
    left_df = create_literal_df(spark, rows, "key string, size int, a int")
    right_df = left_df.filter(col("a") < 5).withColumnRenamed("a", "b")
    joined_df = salted_join(left_df, right_df, "key", "size")
    assert sorted(collect_tuples(joined_df, "key", "a", "b")) == sorted(
        collect_tuples(left_df.join(right_df, "key"), "key", "a", "b")
    )
    assert (
        joined_df.filter("key = 'large'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 3
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_on_chain_star_and_random_edges(spark, seed):
    rng = Random(seed)
    chain = rng.sample(range(300), 300) if seed == 1 else list(range(300))
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(599, n) for n in range(300, 599)],
        (2000, 2000),
    ]
    edges += [(rng.randrange(600, 1000), rng.randrange(600, 1000)) for _ in range(220)]
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    roots_df = connected_components(create_literal_df(spark, edges, "a int, b int"))
    assert sorted(collect_tuples(roots_df)) == sorted(
        (node, root) for node, root in labels.items() if node != root
    )


def test_long_conflict_chain_accepts_alternating_rows(spark):
    chain_df = spark.range(500_000).selectExpr(
        "id AS seq", "id div 2 AS a", "(id + 1) div 2 AS b"
    )
    assert sorted(
        resolve_unique_conflicts(chain_df, ["a", "b"]).toArrow()["seq"].to_pylist()
    ) == list(range(0, 500_000, 2))


@pytest.mark.parametrize("lead", [1, 5])
def test_hot_key_with_rejected_first_row_avoids_single_task_fallback(
    spark, monkeypatch, lead
):
    def fail_on_fallback(df, columns):
        pytest.fail(f"{df.count()} rows were left to a single task")

    monkeypatch.setattr(
        "ordermill.operators.claims._settled_in_order", fail_on_fallback
    )
    # The last row in a chain of `lead` rows conflicts on `a` with the first row of the hot key in `b`, rejecting it.
    candidates_df = spark.range(30_000).selectExpr(
        "id AS seq",
        f"IF(id <= {lead}, id div 2, id) AS a",
        f"IF(id < {lead}, (id + 1) div 2, -1) AS b",
    )
    assert sorted(
        row.seq for row in resolve_unique_conflicts(candidates_df, ["a", "b"]).collect()
    ) == list(range(0, lead + 2, 2))


def test_row_rejected_on_one_unique_key_does_not_reserve_the_other(spark):
    rng = Random(3)
    rows = [(seq, rng.randrange(40), rng.randrange(40)) for seq in range(120)]
    accepted = []
    for seq, a, b in rows:
        if all(a != other_a and b != other_b for _, other_a, other_b in accepted):
            accepted.append((seq, a, b))
    result_df = resolve_unique_conflicts(
        create_literal_df(spark, rows, "seq long, a int, b int"), ["a", "b"]
    )
    assert sorted(collect_tuples(result_df, "seq", "a", "b")) == accepted

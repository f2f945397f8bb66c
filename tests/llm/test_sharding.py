from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from ordermill.llm.offsets import range_partition, assign_offsets
from ordermill.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    id_order,
    generate_text,
)

ROWS = [(doc_id, generate_text(doc_id, 5 + doc_id * 37 % 300)) for doc_id in range(300)]


def size_of(row):
    return len((row.text or "").encode()) + 16


@pytest.mark.parametrize("rows", [ROWS, ROWS + EDGE_CASE_ROWS, ROWS[:3]])
def test_shards_are_contiguous_and_size_balanced_with_consecutive_slots(spark, rows):
    sharded_rows = sorted(
        assign_shards(documents(spark, rows), 7).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert [row.doc_id for row in sharded_rows] == sorted(
        (doc_id for doc_id, _ in rows), key=id_order
    )
    total_bytes = sum(map(size_of, sharded_rows))
    offset = 0
    next_slot_by_shard = defaultdict(int)
    for row in sharded_rows:
        assert row.shard == (2 * offset + size_of(row)) * 7 // (2 * total_bytes)
        assert row.slot == next_slot_by_shard[row.shard]
        offset += size_of(row)
        next_slot_by_shard[row.shard] += 1


def test_shard_assignment_is_independent_of_input_partitioning(spark):
    first_df, second_df = (
        assign_shards(documents(spark, ROWS + EDGE_CASE_ROWS, partitions=n), 5)
        for n in (1, 11)
    )
    assert collect_multiset(first_df) == collect_multiset(second_df)


def test_preserves_extra_columns_and_overwrites_only_shard_and_slot(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS, clashing=True)
    sharded_df = assign_shards(docs_df, 2)
    assert sharded_df.columns == docs_df.columns
    row = sharded_df.first()
    assert {name for name in CONFLICTING_COLUMN_NAMES if row[name] != "extra"} == {
        "shard",
        "slot",
    }


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []


def test_range_partition_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(8000, numPartitions=16).select(
        lit(7).alias("doc_id"), lit(2).alias("size")
    )
    partitioned_df = range_partition(skewed_df, col("doc_id"))
    assert max(collect_multiset(partitioned_df, spark_partition_id()).values()) <= 2000
    assert collect_multiset(
        assign_offsets(partitioned_df, "size").rows, "rank", "offset"
    ) == Counter((n, 2 * n) for n in range(8000))


def test_written_shards_contain_all_documents(spark, tmp_path):
    write_shards(documents(spark, ROWS), str(tmp_path / "shards"), 4)
    assert sorted(
        shard_dir.name for shard_dir in (tmp_path / "shards").glob("shard=*")
    ) == [f"shard={n}" for n in range(4)]
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "text"
    ) == Counter(ROWS)

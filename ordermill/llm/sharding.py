"""Split a corpus into contiguous shards of nearly equal byte size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct

from ordermill.llm.corpus import int_divide, row_hash, text_or_empty
from ordermill.llm.offsets import range_partition, assign_offsets

# Bytes stored per record in addition to its text: the id and the length.
RECORD_OVERHEAD = 16


def record_size() -> Column:
    """Return a document's size in a shard, in bytes."""
    return octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD


def assign_shards(
    docs: DataFrame, num_shards: int, size: Column | None = None
) -> DataFrame:
    """Add a zero-based `shard` to each row, and a consecutive zero-based `slot` within that shard.

    Documents are ordered by `doc_id` and their cumulative size is split into equal ranges. Each document is assigned to
    the shard that contains its midpoint, so no shard deviates from the target size by more than the largest document.
    A shard can be empty only if a document exceeds the target size. `size` must be positive and defaults to
    `record_size`.

    Null ids sort last. Ties on id are broken by a row hash, and duplicate rows each get their own slot. A null or empty
    text counts only the record overhead. Existing `shard` and `slot` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    size = record_size() if size is None else size
    packed = docs.select(
        struct("*").alias("doc"), size.alias("size"), row_hash(docs).alias("tie")
    )
    offsets = assign_offsets(
        range_partition(packed, col("doc.doc_id"), col("tie")).drop("tie"), "size"
    )
    twice_midpoint = (2 * col("offset") + col("size")).cast("decimal(20,0)")
    sharded = offsets.rows.withColumn(
        "shard",
        int_divide(twice_midpoint * num_shards, 2 * max(offsets.size, 1)).cast("int"),
    )
    # Small enough to broadcast: one row per shard.
    first_ranks = broadcast(sharded.groupBy("shard").agg(F.min("rank").alias("first")))
    assigned_doc = (
        col("doc")
        .withField("shard", col("shard"))
        .withField("slot", col("rank") - col("first"))
    )
    return (
        sharded.join(first_ranks, "shard")
        .select(assigned_doc.alias("doc"))
        .select("doc.*")
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write `docs` to a new directory as Parquet, partitioned by `shard`, with each file sorted by `slot`."""
    assign_shards(docs, num_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)

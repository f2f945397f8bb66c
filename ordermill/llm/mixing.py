"""Mix sources according to target weights, interleaving them evenly across the training stream.

1. Assign each source a target token count based on its weight, capped by the maximum number of epochs.
2. Shuffle and concatenate its documents, repeat them up to the target, and split them into fixed-size token blocks.
3. Divide the unit interval among the sources in proportion to their block counts. The n-th van der Corput point selects
   the source for the n-th slot, so any contiguous range of slots matches each source's share to within a few blocks.
4. Join each source's k-th slot to its k-th block.

No source is sorted or ranked in a single task: offsets are prefix sums, and slot ranks are computed in closed form.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    getbit,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from ordermill.llm.corpus import int_divide, row_hash, total, text_or_empty, split_words
from ordermill.llm.offsets import range_partition, assign_offsets
from ordermill.operators.keyed import join_aggregate, filter_by_batch_keys
from ordermill.session import get_shuffle_partitions
from ordermill.sources.scratch import materialize, materialize_and_measure


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. `budget` is the mix size as a fraction of the corpus; `max_epochs` caps the uses per document."""

    budget: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The documents and token layout of a planned mix.

    `documents` has one row per input row: a unique `number`, `doc_id`, `row_hash`, `source`, `size`, and its source's
    `source_size` and `target`. `pieces` defines the training stream: each row places `tokens` tokens of document
    `number` (with its `doc_id` and `source`), starting from `first_token`, at `position` in the block for `slot`.
    Slots are numbered consecutively from 0.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return `documents` with a `taken` column counting the tokens used from each, including repeats."""
        tokens_used = self.pieces.groupBy("number").agg(F.sum("tokens").alias("taken"))
        return self.documents.join(tokens_used, "number", "left").fillna(0, ["taken"])


def measure(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize the document metadata needed for planning. `size` is the token count (default: word count)."""
    size = (
        F.size(split_words(text_or_empty())) if size is None else coalesce(size, lit(0))
    )
    doc_stats = docs.select(
        "doc_id",
        row_hash(docs).alias("row_hash"),
        "source",
        size.cast("long").alias("size"),
    )
    return materialize(doc_stats)


def assign_cyclic_weights(doc_stats: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order with the null source last."""
    sources = doc_stats.select("source", lit(1).alias("one")).distinct()
    ranked = assign_offsets(range_partition(sources, col("source")), "one").rows
    return ranked.select(
        "source", lit(list(map(float, cycle)))[col("rank") % len(cycle)].alias("weight")
    )


def plan_mix(
    doc_stats: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a deterministic mix from the output of `measure` and `weights`, a table of `source` and `weight`.

    Each source is capped at `max_epochs` times its size. Any excess is redistributed by weight among the other sources
    until none exceeds its cap. Each source contributes its target, rounded to a whole token, and only its last block
    can be partial.

    Null is treated as a regular source. Sources without a positive weight and documents without tokens contribute
    nothing. Duplicate rows and rows that share an id count as separate documents.
    """
    # Wrap the source in a struct to make the join key null-safe.
    documents = doc_stats.withColumn("pool", struct("source"))
    pools = _compute_targets(documents, weights, config)
    shuffled = range_partition(
        documents, col("source"), xxhash64(lit(config.seed), "row_hash"), col("doc_id")
    )
    doc_offsets = assign_offsets(shuffled, "size").rows.withColumnRenamed(
        "rank", "number"
    )
    start_offsets = doc_offsets.groupBy("pool").agg(F.min("offset").alias("origin"))
    doc_layout = join_aggregate(
        doc_offsets, materialize(pools.join(start_offsets, "pool")), "pool", "inner"
    )
    # Force a sort-merge join: the schedule is exploded from one row per source, so the planner would underestimate its
    # size and broadcast it.
    slots = schedule_blocks(pools, config.block_tokens).hint("merge")
    pieces = _split_by_block(doc_layout, config.block_tokens).join(
        slots, ["pool", "block"]
    )
    return MixPlan(
        doc_layout.select(
            "number", "doc_id", "row_hash", "source", "size", "source_size", "target"
        ),
        pieces.select(
            "slot", "position", "source", "number", "doc_id", "first_token", "tokens"
        ),
    )


def resample(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of `docs`, untruncated and with all columns, as many times as `plan` uses it.

    `docs` must be the documents that were measured for `plan`. The final, partial use of a document in each source
    counts if it covers at least half of the document. Each row is exploded independently, so even a very large group
    of duplicates is distributed across tasks.
    """
    row_key = struct("doc_id", "row_hash").alias("row")
    num_copies = int_divide(2 * col("taken") + col("size"), 2 * col("size")).alias(
        "times"
    )
    copy_counts = materialize(
        plan.usage().filter(col("size") > 0).select(row_key, num_copies)
    )
    # This has one row per document, so force a sort-merge join to prevent a broadcast.
    min_counts = (
        copy_counts.groupBy("row").agg(F.min("times").alias("least")).hint("merge")
    )
    rows = docs.select(
        struct("*").alias("doc"),
        struct("doc_id", row_hash(docs).alias("row_hash")).alias("row"),
    )
    base_rows = join_aggregate(
        rows, min_counts.filter(col("least") > 0), "row", "inner"
    ).select("doc", "least")
    # If a source's cutoff falls within a group of duplicates, some of them need one extra copy. This affects at most
    # one distinct row per source.
    surplus = materialize(
        join_aggregate(copy_counts, min_counts, "row", "inner").filter(
            col("times") > col("least")
        )
    )
    surplus_docs = filter_by_batch_keys(rows, surplus, "row").dropDuplicates(["row"])
    extra_rows = join_aggregate(surplus, surplus_docs, "row", "inner").select(
        "doc", col("times") - col("least")
    )
    sampled = base_rows.union(extra_rows).toDF("doc", "times")
    return sampled.select("doc", explode(sequence(lit(1), "times"))).select("doc.*")


def schedule_blocks(pools: DataFrame, block_tokens: int) -> DataFrame:
    """Assign a `slot` to each zero-based `block` of each `pool`, given the pool's token `quota`.

    The first 2 ** bits van der Corput points are the multiples of 2 ** -bits in bit-reversed order. Each source gets a
    contiguous range of cells, one per block, and points beyond the last cell are skipped.
    """
    block_counts = pools.select(
        "pool",
        int_divide(col("quota") + block_tokens - 1, block_tokens).alias("blocks"),
    )
    cell_ranges = assign_offsets(
        range_partition(block_counts.filter(col("blocks") > 0), col("pool")), "blocks"
    )
    low = col("offset")
    high = col("offset") + col("blocks")
    bits = cell_ranges.size.bit_length()
    # Explode cells in two stages of equal fan-out so that even the largest source is distributed across all tasks.
    chunk_size = isqrt(cell_ranges.size) + 1
    chunks = cell_ranges.rows.withColumn(
        "stretch", explode(sequence(low, high - 1, lit(chunk_size)))
    )
    chunks = chunks.repartition(get_shuffle_partitions(pools.sparkSession), "stretch")
    last_cell = least(col("stretch") + chunk_size, high) - 1
    cells = chunks.withColumn("cell", explode(sequence("stretch", last_cell)))

    def count_earlier_points(upper_bound: Column) -> Column:
        # For each set bit of the cell, the cells with the same lower bits and that bit cleared come earlier in the
        # sequence. Count those below the bound.
        counts_per_bit = [
            getbit("cell", lit(bit))
            * shiftright(
                upper_bound - col("cell") % (1 << bit) + (2 << bit) - 1, bit + 1
            )
            for bit in range(bits)
        ]
        return total(array(lit(0), *counts_per_bit))

    rank = count_earlier_points(high) - count_earlier_points(low)
    return cells.select(
        "pool",
        rank.alias("block"),
        count_earlier_points(lit(cell_ranges.size)).alias("slot"),
    )


def _compute_targets(
    documents: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute `source_size`, `target` and `quota` for each `pool`.

    Uses water-filling: the allocation per unit of weight increases as sources reach their cap, until no additional
    source is capped.
    """
    pool_weights = weights.groupBy(struct("source").alias("pool")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    pools = (
        documents.groupBy("pool")
        .agg(F.sum("size").alias("source_size"))
        .join(pool_weights, "pool", "left")
    )
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * config.max_epochs
    pools, totals = materialize_and_measure(
        pools, size=F.sum("source_size"), weight=F.sum(weight)
    )
    budget = (totals["size"] or 0) * config.budget
    tokens_per_weight = 0.0
    capped_tokens = 0
    uncapped_weight = totals["weight"]
    while uncapped_weight:
        tokens_per_weight = max(
            tokens_per_weight, (budget - capped_tokens) / uncapped_weight
        )
        prev_capped_tokens = capped_tokens
        is_capped = weight * tokens_per_weight > cap
        capped_tokens, uncapped_weight = pools.agg(
            F.sum(when(is_capped, cap).otherwise(0)), F.sum(when(~is_capped, weight))
        ).first()
        if capped_tokens == prev_capped_tokens:
            break
    target = least(weight * tokens_per_weight, cap.cast("double"))
    return pools.select(
        "pool",
        "source_size",
        target.alias("target"),
        F.round(target).cast("long").alias("quota"),
    )


def _split_by_block(doc_layout: DataFrame, block_tokens: int) -> DataFrame:
    """Split documents at block boundaries, returning one row per document, epoch and overlapping `block`."""
    offset = col("offset") - col("origin")
    quota = col("quota")
    doc_start = col("begin")
    doc_epochs = doc_layout.filter((col("size") > 0) & (offset < quota))
    doc_epochs = doc_epochs.withColumn(
        "begin", explode(sequence(offset, quota - 1, "source_size"))
    )
    doc_end = least(doc_start + col("size"), quota)
    block_ids = sequence(
        int_divide(doc_start, block_tokens), int_divide(doc_end - 1, block_tokens)
    )
    blocks = doc_epochs.withColumn("block", explode(block_ids))
    block_start = col("block") * block_tokens
    start = greatest(doc_start, block_start)
    return blocks.withColumns(
        {
            "position": start - block_start,
            "first_token": start - doc_start,
            "tokens": least(doc_end, block_start + block_tokens) - start,
        }
    )

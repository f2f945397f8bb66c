"""Near-duplicate clustering with ProbMinHash signatures, LSH banding, exact verification and connected components.

Exact duplicates are removed first. Texts with the same band key share a bucket. Each bucket is assigned to its most
central text, the leader, so near duplicates that collide in many bands form a single neighbourhood and are verified
once. Verification runs on tiles of bounded size and emits only edges that merge two clusters, never all pairs:

1. Each neighbourhood is split into blocks, and each block is verified together with the leader. This fully resolves
   single-block neighbourhoods and connects most of a skewed (multi-block) one.
2. If the texts still outside the leader's cluster fill only a few blocks, those are verified against all other blocks.
3. If they fill many blocks, that would take quadratic time. The neighbourhood is instead re-bucketed by
   `rare_shingles`, which excludes texts that only share a passage or template, and the steps above are repeated.

Any two texts that share a band are thus compared, already connected or provably dissimilar, regardless of bucket size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from ordermill.llm.corpus import row_hash, text_digest, text_or_empty
from ordermill.llm.probminhash import (
    Shingles,
    compute_band_keys,
    probability_jaccard,
    compute_shingles,
    compute_signatures,
)
from ordermill.llm.rare_shingles import rare_shingle_buckets
from ordermill.llm.tasks import prepare_workers
from ordermill.operators.components import connected_components
from ordermill.operators.keyed import join_aggregate
from ordermill.session import releasing_shuffles, get_shuffle_partitions
from ordermill.sources.scratch import materialize, materialize_and_measure

# Compute signatures in small batches so that the arrival-time arrays stay in the CPU cache.
_SIGNATURE_BATCH_SIZE = 48
# Fixed cost added to each text's byte length when sizing tiles. This also bounds the number of texts per tile.
_TEXT_OVERHEAD = 4096
_LINKS_PER_TASK = 250_000
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH parameters and tuning options for near-duplicate detection.

    With the defaults, the LSH false-negative rate is 1 in 16,000 for a pair exactly at the threshold and 1 in four
    million for a pair at 0.85. The last two settings only affect how the work is partitioned. `tile_bytes` is the block
    size; a task holds two blocks at a time. Up to `paired_blocks` blocks are verified against an entire skewed
    neighbourhood, which shuffles its texts that many times; beyond that, shuffling its shingles is cheaper.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 6
    tile_bytes: int = 2 << 20
    paired_blocks: int = 8


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's `doc_id`, `class_id` (lowest id in its cluster) and `class_size` (rows in the cluster).

    Two texts share an edge if the probability Jaccard similarity of their lower-cased, count-weighted word shingles is
    at least the threshold. A cluster is a connected component of the resulting graph.

    Identical texts and duplicate rows always share a cluster. A text shorter than one shingle matches only texts with
    the same words, and all texts without words, including nulls, form one cluster. `class_id` is null only if every id
    in the cluster is null. Extra columns are ignored.
    """
    assignments = _assign_clusters(docs, config)
    clusters = assignments.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("class_size")
    )
    return join_aggregate(assignments, clusters, "root", "inner").select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per `cluster_near_duplicates` cluster, choosing the lowest id and preserving all columns."""
    sort_key = struct(col("doc_id").isNull(), "doc_id", "digest")
    representatives = (
        _assign_clusters(docs, config)
        .groupBy("root")
        .agg(F.min(sort_key)["digest"].alias("digest"))
    )
    digest = text_digest(text_or_empty()).alias("digest")
    keyed_docs = docs.select(
        struct("*").alias("doc"), digest, row_hash(docs).alias("tie")
    )
    # Spark applies this window limit within each task before the shuffle, so exact duplicates do not cause skew.
    row_num = row_number().over(
        Window.partitionBy("digest").orderBy(col("doc.doc_id").asc_nulls_last(), "tie")
    )
    distinct_docs = keyed_docs.withColumn("copy", row_num).filter(col("copy") == 1)
    return distinct_docs.join(representatives, "digest").select("doc.*")


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id`, text `digest` and cluster id (`root`)."""
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(
        "doc_id",
        text_digest(text_or_empty()).alias("digest"),
        text_or_empty().alias("text"),
    )
    feature_cols = {
        "cost": octet_length("text").cast("long") + _TEXT_OVERHEAD,
        "buckets": _lsh_buckets(config),
    }
    with releasing_shuffles(spark):
        features = materialize(texts.withColumns(feature_cols).drop("text"))
        # From here on, each distinct text is identified by a compact surrogate key, `node`.
        nodes = (
            features.drop("doc_id")
            .dropDuplicates(["digest"])
            .withColumn("node", monotonically_increasing_id())
        )
        nodes = materialize(nodes)
        node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
        neighbourhoods, max_blocks = _build_neighbourhoods(node_buckets, nodes, config)
        # Duplicates are dropped map-side before the only shuffle of the texts, and the join reuses that partitioning.
        distinct_texts = texts.drop("doc_id").dropDuplicates(["digest"])
        candidates = materialize(
            distinct_texts.join(
                neighbourhoods.select("digest", "node").dropDuplicates(["digest"]),
                "digest",
            )
        )
        tile_assignments = _assign_leader_tiles(
            neighbourhoods.withColumn("root", col("node"))
        )
        roots = _find_components(
            _verify_candidates(tile_assignments, candidates, config)
        )
        if max_blocks > 1:
            roots = _resolve_skewed_neighbourhoods(
                neighbourhoods, roots, candidates, config
            )
    return features.select("doc_id", "digest").join(
        _with_roots(nodes.select("digest", "node"), roots), "digest"
    )


def _resolve_skewed_neighbourhoods(
    neighbourhoods: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return `roots` updated with the edges between different blocks of skewed neighbourhoods."""

    def merge_clusters(
        current_roots: DataFrame, tile_assignments: DataFrame
    ) -> DataFrame:
        return _find_components(
            current_roots.union(_verify_candidates(tile_assignments, texts, config))
        )

    skewed, metrics = materialize_and_measure(
        _split_skewed_neighbourhoods(neighbourhoods, roots, config),
        outer=F.max("outer"),
    )
    exceeds_block_limit = col("outer") > config.paired_blocks
    roots = merge_clusters(
        roots, _assign_block_pair_tiles(skewed.filter(~exceeds_block_limit))
    )
    if (metrics["outer"] or 0) <= config.paired_blocks:
        return roots
    unresolved_nodes = materialize(
        skewed.filter(exceeds_block_limit).select("node", "digest", "cost").distinct()
    )
    unresolved_texts = _with_roots(unresolved_nodes.select("node"), roots).join(
        texts, "node"
    )
    node_buckets = rare_shingle_buckets(
        unresolved_texts, config.shingle_words, config.threshold - _EPSILON
    )
    neighbourhoods, max_blocks = _build_neighbourhoods(
        materialize(node_buckets), unresolved_nodes, config
    )
    roots = merge_clusters(
        roots, _assign_leader_tiles(_with_roots(neighbourhoods, roots))
    )
    return (
        merge_clusters(
            roots,
            _assign_block_pair_tiles(
                _split_skewed_neighbourhoods(neighbourhoods, roots, config)
            ),
        )
        if max_blocks > 1
        else roots
    )


def _lsh_buckets(config: SimilarityConfig) -> Column:
    @arrow_udf("array<long>")
    def compute_buckets(texts: pa.Array) -> pa.Array:
        keys = []
        for batch in batched(texts.to_pylist(), _SIGNATURE_BATCH_SIZE):
            shingles = [compute_shingles(text, config.shingle_words) for text in batch]
            keys.extend(
                compute_band_keys(
                    compute_signatures(shingles, config.bands * config.band_registers),
                    config.bands,
                )
            )
        return pa.array(keys, pa.list_(pa.int64()))

    return compute_buckets("text")


def _build_neighbourhoods(
    node_buckets: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Return the nodes in each `leader`'s neighbourhood, including the leader, with the number of `blocks` they fill.

    `node_buckets` has one row per `node` and `bucket`. Also returns the maximum block count across neighbourhoods.
    """
    bucket_sizes = (
        node_buckets.groupBy("bucket")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    # Each window partition holds only the buckets of a single text.
    centrality = F.sum("size").over(Window.partitionBy("node"))
    shared_buckets = materialize(
        join_aggregate(node_buckets, bucket_sizes, "bucket", "inner").withColumn(
            "centrality", centrality
        )
    )
    leaders = shared_buckets.groupBy("bucket").agg(
        F.max(struct("centrality", "node"))["node"].alias("leader")
    )
    node_leaders = (
        join_aggregate(shared_buckets, leaders, "bucket")
        .groupBy("node")
        .agg(collect_set("leader").alias("leaders"))
    )
    neighbourhoods = node_leaders.join(nodes, "node").select(
        explode("leaders").alias("leader"), "node", "digest", "cost"
    )
    block_counts = neighbourhoods.groupBy("leader").agg(
        _block_count(col("cost"), config).alias("blocks")
    )
    neighbourhoods, metrics = materialize_and_measure(
        join_aggregate(neighbourhoods, block_counts, "leader", "inner"),
        most=F.max("blocks"),
    )
    return neighbourhoods, metrics["most"] or 0


def _block_count(cost: Column, config: SimilarityConfig) -> Column:
    return least(ceil(F.sum(cost) / config.tile_bytes), count(cost))


def _assign_leader_tiles(neighbourhoods: DataFrame) -> DataFrame:
    """Hash each node to one tile of its neighbourhood, and replicate the leader to all of them."""
    own_block = array(pmod(xxhash64("digest"), "blocks"))
    all_blocks = sequence(lit(0), col("blocks") - 1)
    assignments = neighbourhoods.withColumn(
        "block",
        explode(when(col("node") == col("leader"), all_blocks).otherwise(own_block)),
    )
    return assignments.select(xxhash64("leader", "block").alias("tile"), "node", "root")


def _split_skewed_neighbourhoods(
    neighbourhoods: DataFrame, roots: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the nodes of skewed neighbourhoods that span several clusters, flagging those `outside` the leader's.

    `outer` is the block count of the nodes outside the leader's cluster, and `inner` is that of the nodes inside it.
    """
    skewed = _with_roots(neighbourhoods.filter(col("blocks") > 1), roots)
    skewed = skewed.join(roots.toDF("leader", "leader_root"), "leader", "left")
    skewed = materialize(
        skewed.withColumn("outside", col("root") != coalesce("leader_root", "leader"))
    )
    block_counts = skewed.groupBy("leader").agg(
        _block_count(when(col("outside"), col("cost")), config).alias("outer"),
        _block_count(when(~col("outside"), col("cost")), config).alias("inner"),
    )
    return join_aggregate(
        skewed, block_counts.filter(col("outer") > 0), "leader", "inner"
    )


def _assign_block_pair_tiles(skewed: DataFrame) -> DataFrame:
    """Assign a tile to each block pair from `_split_skewed_neighbourhoods`, unless both are in the leader's cluster."""
    is_outside = col("outside")
    outer_blocks = col("outer")
    inner_blocks = col("inner")
    digest_hash = xxhash64("digest")
    assignments = skewed.select(
        "leader",
        "node",
        "root",
        when(is_outside, pmod(digest_hash, outer_blocks))
        .otherwise(outer_blocks + pmod(digest_hash, inner_blocks))
        .alias("block"),
        explode(
            sequence(
                lit(0),
                when(is_outside, outer_blocks + inner_blocks).otherwise(outer_blocks)
                - 1,
            )
        ).alias("partner"),
    )
    tile = xxhash64("leader", least("block", "partner"), greatest("block", "partner"))
    return assignments.select(tile.alias("tile"), "node", "root")


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _find_components(edges: DataFrame) -> DataFrame:
    """Run `connected_components` after contracting edges locally within each task, which saves most iterations."""

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(*batch.to_pydict().values(), strict=True)
        )
        for chunk in batched(pairs, _LINKS_PER_TASK):
            nodes, endpoints = np.unique(chunk, return_inverse=True)
            roots = np.arange(len(nodes))
            while np.ptp(endpoint_roots := roots[endpoints], axis=1).any():
                np.minimum.at(
                    roots, endpoint_roots.max(axis=1), endpoint_roots.min(axis=1)
                )
                while (roots != roots[roots]).any():
                    roots = roots[roots]
            yield pa.record_batch({"node": nodes, "root": nodes[roots]})

    edges, metrics = materialize_and_measure(edges, links=count("*"))
    coalesced_edges = edges.coalesce(1 + metrics["links"] // _LINKS_PER_TASK)
    return connected_components(
        coalesced_edges.mapInArrow(contract_edges, "node long, root long")
    )


def _verify_candidates(
    tile_assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough edges between `root`s to connect all similar texts within each tile."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for _, tile_rows in groupby(rows, itemgetter(0)):
            _, roots, tile_texts = zip(*tile_rows, strict=True)
            shingles = [
                compute_shingles(text, config.shingle_words) for text in tile_texts
            ]
            if edges := list(find_spanning_edges(shingles, roots, config.threshold)):
                yield pa.RecordBatch.from_pylist(
                    [{"first": src, "second": dst} for src, dst in edges]
                )

    assigned_texts = tile_assignments.join(texts, "node").select("tile", "root", "text")
    tiles = assigned_texts.repartition(
        get_shuffle_partitions(tile_assignments.sparkSession), "tile"
    ).sortWithinPartitions("tile", "root")
    return tiles.mapInArrow(verify_tiles, "first long, second long")


def find_spanning_edges(
    shingle_sets: Sequence[Shingles], roots: Sequence[int], threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield pairs of roots whose texts are similar, skipping roots that earlier pairs already connect.

    If the shingles shared by two texts have total weight a in one and b in the other, the similarity is at most
    1 / (1/a + 1/b - 1). Each text is checked against all later texts using this upper bound, and the exact similarity
    is computed only for the few candidates that pass.
    """
    threshold -= _EPSILON
    root_to_label = {root: label for label, root in enumerate(roots)}
    labels = np.array([root_to_label[root] for root in roots])
    text_indices = np.repeat(
        np.arange(len(shingle_sets)),
        [len(shingles.hashes) for shingles in shingle_sets],
    )
    weights = np.concatenate([shingles.weights for shingles in shingle_sets])
    hashes = np.concatenate([shingles.hashes for shingles in shingle_sets])
    _, shingle_ids, doc_freqs = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    # Prune shingles unique to one text, and texts whose remaining weight is too low to match any other.
    keep_mask = doc_freqs[shingle_ids] > 1
    keep_mask &= (np.bincount(text_indices, weights * keep_mask) >= threshold)[
        text_indices
    ]
    text_indices = text_indices[keep_mask]
    weights = weights[keep_mask]
    shingle_ids = shingle_ids[keep_mask]
    offsets = np.searchsorted(text_indices, np.arange(len(shingle_sets) + 1))
    weight_lookup = np.zeros(len(doc_freqs))
    for i in np.unique(text_indices)[:-1]:
        current = slice(offsets[i], offsets[i + 1])
        later = slice(offsets[i + 1], None)
        weight_lookup[shingle_ids[current]] = weights[current]
        matched_weights = weight_lookup[shingle_ids[later]]
        weight_lookup[shingle_ids[current]] = 0
        a = np.bincount(text_indices[later], matched_weights)
        b = np.bincount(text_indices[later], weights[later] * (matched_weights > 0))
        is_candidate = (
            (a > 0)
            & (a * b >= threshold * (a + b - a * b))
            & (labels[: len(a)] != labels[i])
        )
        for j in np.flatnonzero(is_candidate):
            if (
                labels[j] != labels[i]
                and probability_jaccard(shingle_sets[i], shingle_sets[j]) >= threshold
            ):
                labels[labels == labels[j]] = labels[i]
                yield roots[i], roots[j]

"""Breaking up a crowd of texts by their rare shingles, without parting any two that are similar.

Texts that have a long passage in common land in the same bands however much else they hold. Put all their shingles in
one order, the commonest first, and call a text's weight up to and including a shingle its reach there. Whatever two
texts share lies within their reaches at the last shingle that they share. If those reaches are a and b, the similarity
is at most 1 / (1/a + 1/b - 1), so a text need only look for partners at the shingles where that can be enough. A
passage that many hold comes first and is passed long before.

This is the filter of Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008), with
the bound of the probability Jaccard similarity in place of theirs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from ordermill.llm.probminhash import compute_shingles
from ordermill.llm.tasks import prepare_workers
from ordermill.operators.keyed import join_aggregate
from ordermill.sources.scratch import materialize


def rare_shingle_buckets(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return (`node`, `bucket`) rows such that similar texts from different clusters share a bucket.

    `texts` has one row per `node`, with a non-null `text` and its current cluster id (`root`). A text that cannot meet
    the threshold with any text from another cluster may be omitted.
    """
    prepare_workers(texts.sparkSession)
    explode_shingles = partial(_explode_shingles, width=shingle_words)
    shingles = texts.select("node", "root", "text").mapInArrow(
        explode_shingles, "node long, root long, bucket long, weight double"
    )
    # Each window partition holds only the shingles of a single text.
    cumulative_window = (
        Window.partitionBy("node")
        .orderBy(desc("holders"), "bucket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_weight = F.sum("weight").over(cumulative_window).alias("reach")
    candidates = _filter_multi_cluster_buckets(shingles).select(
        "node", "root", "bucket", cumulative_weight
    )
    candidates = materialize(candidates.filter(col("reach") >= threshold))
    max_weights = candidates.groupBy("bucket").agg(F.max("reach").alias("best"))
    upper_bound = 1 / (1 / col("reach") + 1 / col("best") - 1)
    return _filter_multi_cluster_buckets(
        _join_buckets(candidates, max_weights).filter(upper_bound >= threshold)
    ).select("node", "bucket")


def _filter_multi_cluster_buckets(df: DataFrame) -> DataFrame:
    """Keep rows whose bucket spans more than one cluster, adding the bucket's row count as `holders`."""
    is_multi_cluster = (F.min("root") != F.max("root")).alias("mixed")
    bucket_stats = df.groupBy("bucket").agg(
        count("*").alias("holders"), is_multi_cluster
    )
    return _join_buckets(df, bucket_stats.filter("mixed").drop("mixed"))


def _join_buckets(df: DataFrame, bucket_stats: DataFrame) -> DataFrame:
    # Force a sort-merge join: the planner estimates the shingles' size from the compressed texts and would broadcast.
    return join_aggregate(df, bucket_stats.hint("merge"), "bucket", "inner")


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if shingles := [
            compute_shingles(text, width) for text in batch["text"].to_pylist()
        ]:
            hashes, weights = zip(*shingles, strict=True)
            exploded = batch.drop_columns("text").take(
                np.repeat(np.arange(len(hashes)), list(map(len, hashes)))
            )
            exploded = exploded.append_column(
                "bucket", pa.array(np.concatenate(hashes).view(np.int64))
            )
            yield exploded.append_column("weight", pa.array(np.concatenate(weights)))

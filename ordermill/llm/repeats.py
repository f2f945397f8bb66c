"""Remove repeated substrings from a corpus by merging per-shard Burrows-Wheeler transforms (BWTs).

A window is a substring of `min_bytes` bytes. Merging the BWTs of a whole corpus is too much for one task, so windows
are partitioned by content: a window's anchor is its minimizer (the minimum hash of its short substrings), so equal
windows have equal anchors. Consecutive windows that share an anchor form a segment. Then:

1. Segments with a unique anchor cannot repeat, so their bytes are never shuffled.
2. Identical segments are deduplicated and shuffled once, with an occurrence count.
3. Anchors are hash-partitioned into groups of bounded size, and each group's segments into shards. A BWT is built per
   shard, and the BWTs of each group are merged to find the duplicate windows.
4. Segments of a skewed anchor (too many for one group) are searched recursively as separate texts, with longer anchors.
   The recursion ends when an anchor is as long as a window and therefore has only one segment.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from ordermill.llm import bwt
from ordermill.llm.corpus import bind_once, text_or_empty
from ordermill.llm.hashing import GOLDEN_GAMMA, reduce_windows, mix64, window_hashes
from ordermill.llm.tasks import make_batched_udf, prepare_workers
from ordermill.operators.keyed import join_aggregate
from ordermill.session import releasing_shuffles, get_shuffle_partitions
from ordermill.sources.scratch import materialize, materialize_and_measure

# Texts and segments are each identified by a composite key of two 64-bit hashes.
_TEXT_KEY = ["key", "subkey"]
_SEGMENT_KEY = ["anchor", "digest"]
_SHARD_SCHEMA = "group long, preceding binary, heads array<long>, anchor array<long>, digest array<long>, copies array<long>"
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA)
_WINDOW_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum repeat length and partitioning settings. Only `min_bytes` affects the result."""

    min_bytes: int = 200
    group_bytes: int = 256 << 10
    shards_per_group: int = 4
    max_anchor_segments: int = 2000


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return one row per document, removing every substring of `min_bytes` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same document and may overlap, and all of them are
    removed, including the first. A match never crosses documents. The output columns are `doc_id`, `n_bytes`, `spans`
    (the maximal removed ranges, as `start` and exclusive `end`) and `kept` (the remaining bytes, concatenated). A span
    boundary may split a multi-byte character; use `make_valid_utf8(kept)` to get valid text.

    Nothing is removed from null texts or texts shorter than `min_bytes`. Duplicate rows match each other, so all their
    windows are removed. Ids may be null or non-unique, and other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("data"))
    texts = texts.withColumns({"key": xxhash64("doc_id"), "subkey": xxhash64("data")})
    with releasing_shuffles(spark):
        repeats = _find_repeated_spans(
            texts.withColumn("copies", lit(1).cast("long")),
            config,
            config.min_bytes * 4 // 5,
        )
    # The collected lists are bounded: a text has no more distinct spans than bytes.
    spans = repeats.groupBy(*_TEXT_KEY).agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    remove_spans_udf = make_batched_udf(
        _remove_spans,
        "struct<spans: array<struct<start: long, end: long>>, kept: binary>",
    )
    cleaned = join_aggregate(texts, spans, _TEXT_KEY).withColumn(
        "cut", remove_spans_udf("data", "starts", "ends")
    )
    return cleaned.select(
        "doc_id", octet_length("data").cast("long").alias("n_bytes"), "cut.*"
    )


def _find_repeated_spans(
    texts: DataFrame, config: RepeatSearchConfig, slack: int
) -> DataFrame:
    """Return the byte ranges of repeated windows per text key. An anchor is `slack` bytes shorter than a window."""
    occurrences = materialize(
        _find_shared_anchor_segments(texts, config.min_bytes, slack)
    )
    segments, metrics = materialize_and_measure(
        _deduplicate_segments(occurrences, texts, config, slack),
        size=F.sum(octet_length("data")),
        crowded=bool_or("crowded"),
    )
    num_groups = ceil((metrics["size"] or 1) / config.group_bytes)
    spans = _merge_in_groups(segments.filter(~col("crowded")), num_groups, config)
    if metrics["crowded"]:
        skewed = segments.filter("crowded").withColumnsRenamed(
            dict(zip(_SEGMENT_KEY, _TEXT_KEY, strict=True))
        )
        spans = spans.union(_find_repeated_spans(skewed, config, slack // 16))
    relative_spans = materialize(spans.toDF(*_SEGMENT_KEY, "from", "to"))
    start = col("start")
    return occurrences.join(relative_spans, _SEGMENT_KEY).select(
        *_TEXT_KEY,
        (start + col("from")).alias("start"),
        (start + col("to")).alias("end"),
    )


def _find_shared_anchor_segments(
    texts: DataFrame, window: int, slack: int
) -> DataFrame:
    """Return the text key, `start`, `size` and `copies` of every segment whose anchor occurs more than once."""
    segment_fn = partial(_segment_batches, window=window, slack=slack)
    schema = "key long, subkey long, copies long, start int, size int, anchor long, digest long"
    occurrences = materialize(
        texts.select(*_TEXT_KEY, "copies", "data").mapInArrow(segment_fn, schema)
    )
    shared_anchors = (
        occurrences.groupBy("anchor")
        .agg(F.sum("copies").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    occurrences = join_aggregate(occurrences, shared_anchors, "anchor", "left_semi")
    return occurrences.groupBy(*_SEGMENT_KEY, *_TEXT_KEY, "start", "size").agg(
        F.sum("copies").alias("copies")
    )


def _deduplicate_segments(
    occurrences: DataFrame, texts: DataFrame, config: RepeatSearchConfig, slack: int
) -> DataFrame:
    """Return distinct segments with total `copies`, `data` from one occurrence, and a `crowded` flag for anchor skew."""

    def extract_segments(data: Column) -> Column:
        return transform(
            "requests",
            lambda req: req.withField("data", data.substr(req.start + 1, req.size)),
        )

    representative = F.min(struct(*_TEXT_KEY, "start", "size")).alias("place")
    distinct = materialize(
        occurrences.groupBy(*_SEGMENT_KEY).agg(
            F.sum("copies").alias("copies"), representative
        )
    )
    skewed_anchors = (
        distinct.groupBy("anchor")
        .count()
        .filter((col("count") > config.max_anchor_segments) & lit(slack > 0))
    )
    flagged = join_aggregate(distinct, skewed_anchors, "anchor").withColumn(
        "crowded", col("count").isNotNull()
    )
    request = struct(*_SEGMENT_KEY, "copies", "crowded", "place.start", "place.size")
    requests = flagged.groupBy("place.key", "place.subkey").agg(
        collect_list(request).alias("requests")
    )
    source_texts = (
        texts.select(*_TEXT_KEY, "data")
        .dropDuplicates(_TEXT_KEY)
        .join(requests, _TEXT_KEY)
    )
    return source_texts.select(inline(bind_once(col("data"), extract_segments))).drop(
        "start", "size"
    )


def _merge_in_groups(
    segments: DataFrame, num_groups: int, config: RepeatSearchConfig
) -> DataFrame:
    """Return the byte ranges of repeated windows per segment key."""

    def find_repeats(group: pa.Table) -> pa.Table:
        return _find_group_repeats(group, config.min_bytes)

    # An explicit partition count stops AQE from coalescing these partitions, which are small but compute-heavy.
    num_partitions = get_shuffle_partitions(segments.sparkSession)
    bucketed = segments.withColumn("group", pmod(xxhash64("anchor"), lit(num_groups)))
    bucketed = bucketed.withColumn(
        "shard", pmod("digest", lit(config.shards_per_group))
    )
    by_shard = bucketed.repartition(num_partitions, "group", "shard").groupBy(
        "group", "shard"
    )
    by_group = (
        by_shard.applyInArrow(_build_shard_bwt, _SHARD_SCHEMA)
        .repartition(num_partitions, "group")
        .groupBy("group")
    )
    return by_group.applyInArrow(
        find_repeats, "anchor long, digest long, start long, end long"
    )


def _build_shard_bwt(segments: pa.Table) -> pa.Table:
    """Return the BWT of a shard's segments as one row. Oversized shards are recursively split in half."""
    strings = segments["data"].to_pylist()
    if sum(map(len, strings)) + len(strings) > bwt.MAX_SHARD_ROWS and (
        half := len(strings) // 2
    ):
        return pa.concat_tables(
            map(_build_shard_bwt, (segments[:half], segments[half:]))
        )
    preceding, heads = bwt.transform(strings)
    metadata = {name: [segments[name].to_numpy()] for name in (*_SEGMENT_KEY, "copies")}
    return pa.table(
        {
            "group": segments["group"][:1],
            "preceding": [preceding],
            "heads": [heads],
            **metadata,
        }
    )


def _find_group_repeats(shards: pa.Table, window: int) -> pa.Table:
    transforms = zip(
        shards["preceding"].to_pylist(), shards["heads"].to_numpy(), strict=True
    )
    merged = bwt.merge(
        [bwt.BurrowsWheelerTransform(*fields) for fields in transforms], window
    )
    anchors, digests, copies = (
        np.concatenate(shards[name].to_numpy()) for name in (*_SEGMENT_KEY, "copies")
    )
    segment_ids = np.repeat(np.arange(len(copies)), merged.lengths + 1)
    ends = np.cumsum(merged.lengths + 1) - 1
    is_full_window = ends[segment_ids] - np.arange(len(segment_ids)) >= window
    is_repeated = is_full_window & (
        (merged.common == window) | (copies > 1)[segment_ids]
    )
    # No window starts at a segment's end marker, so a run of repeated windows never crosses segments.
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    run_segments = segment_ids[run_starts]
    segment_starts = (ends - merged.lengths)[run_segments]
    spans = {
        "start": run_starts - segment_starts,
        "end": run_ends - segment_starts + window - 1,
    }
    return pa.table(
        {"anchor": anchors[run_segments], "digest": digests[run_segments], **spans}
    )


def _segment_batches(
    batches: Iterator[pa.RecordBatch], window: int, slack: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, parts = [], []
        for row_index, data in enumerate(batch["data"].to_pylist()):
            for offset in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
                row_indices.append(row_index)
                parts.append(
                    _compute_segments(
                        data[offset : offset + _WINDOW_BATCH_SIZE + window - 1],
                        offset,
                        window,
                        slack,
                    )
                )
        if parts:
            rows = batch.drop_columns("data").take(
                np.repeat(row_indices, [len(part[0]) for part in parts])
            )
            columns = [
                pa.array(np.concatenate(column)) for column in zip(*parts, strict=True)
            ]
            yield pa.record_batch(
                [*rows.columns, *columns],
                [*rows.column_names, "start", "size", *_SEGMENT_KEY],
            )


def _compute_segments(
    data: bytes, offset: int, window: int, slack: int
) -> tuple[np.ndarray, ...]:
    """Return the starts, sizes, anchors and digests of a text's segments.

    A segment contains the windows that share the same leftmost occurrence of their anchor. That occurrence is at a
    different offset in each of them, so they are all distinct, and a duplicate window always lies in two segments.
    """
    ngram_hashes = window_hashes(
        _BYTE_HASHES[np.frombuffer(data, np.uint8)], window - slack
    )
    # Pack the position into the low bits so that the sliding minimum also gives the argmin.
    position_mask = np.uint64((1 << (_WINDOW_BATCH_SIZE + slack).bit_length()) - 1)
    minimizers = reduce_windows(
        ngram_hashes & ~position_mask | np.arange(len(ngram_hashes), dtype=np.uint64),
        slack + 1,
        np.minimum,
    )
    starts = np.concatenate(
        ([0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
    )
    ends = np.append(starts[1:], len(minimizers)) + window - 1
    digests = [
        xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    anchors = ngram_hashes[minimizers[starts] & position_mask].view(np.int64)
    return (
        np.int32(starts + offset),
        np.int32(ends - starts),
        anchors,
        np.uint64(digests).view(np.int64),
    )


def _remove_spans(
    data: bytes, starts: list[int] | None, ends: list[int] | None
) -> tuple[list, bytes]:
    """Merge adjacent or overlapping spans and remove them. Sorting starts and ends separately preserves the union."""
    if not starts:
        return [], data
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts, ends = (
        starts[np.append(0, gaps + 1)].tolist(),
        ends[np.append(gaps, -1)].tolist(),
    )
    remaining = [
        data[start:end]
        for start, end in zip([0, *ends], [*starts, len(data)], strict=True)
    ]
    return list(zip(starts, ends, strict=True)), b"".join(remaining)

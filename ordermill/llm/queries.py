"""Predefined corpus jobs. Each takes `(spark, data_dir)` and processes the full `documents` table in that directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from ordermill.llm.corpus import read_corpus, text_or_empty
from ordermill.llm.decontamination import find_leaks
from ordermill.llm.licenses import scan_licenses
from ordermill.llm.mixing import assign_cyclic_weights, measure, plan_mix
from ordermill.llm.near_duplicates import cluster_near_duplicates
from ordermill.llm.quality import assess_quality
from ordermill.llm.repeats import remove_repeats
from ordermill.llm.secrets import (
    PATTERNS,
    build_redaction_edits,
    scan_secrets,
    find_secret_spans,
)
from ordermill.llm.sharding import assign_shards, record_size
from ordermill.llm.token_counts import count_tokens, edit_texts
from ordermill.llm.token_files import read_tokens, write_tokens
from ordermill.sources.scratch import new_output_path

NUM_SHARDS = 40
END_OF_DOCUMENT_ID = 2
SOURCE_WEIGHT_CYCLE = (5, 2, 1)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(read_corpus(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and whether it passes the filter."""
    return assess_quality(read_corpus(spark, data_dir)).drop("clean_text")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, along with counts and a digest of the pattern-matched ones."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_spans = F.filter("spans", lambda span: span.kind.isin(*PATTERNS))
    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(pattern_spans)).cast("long").alias("n_confirmed"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot across 40 shards balanced by bytes.

    `grown_shard` is always null because changing the shard count moves every shard boundary.
    """
    records = read_corpus(spark, data_dir).select(
        "doc_id",
        record_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
    )
    return assign_shards(records, NUM_SHARDS, col("size")).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as encoded token ids, then read back each document's offset, length and checksum."""
    output_dir = new_output_path(spark, "tokens")
    write_tokens(read_corpus(spark, data_dir), output_dir, END_OF_DOCUMENT_ID)
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license key-phrase matches, license labels and confidence score."""
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        array_join(sort_array(array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bytes each document has in duplicated 200-byte substrings, and a digest of the remaining text."""
    return remove_repeats(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized data mix, with source weights cycling 5, 2, 1."""
    doc_sizes = measure(read_corpus(spark, data_dir))
    mix = plan_mix(doc_sizes, assign_cyclic_weights(doc_sizes, SOURCE_WEIGHT_CYCLE))
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching items from the `benchmark` table and maximum similarity."""
    return find_leaks(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def redacted_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token counts before and after secret redaction, and the characters re-tokenized."""
    token_counts = count_tokens(read_corpus(spark, data_dir).select("doc_id", "text"))
    token_counts = token_counts.withColumns(
        {
            "n_original": col("n_tokens"),
            "edits": build_redaction_edits(find_secret_spans(text_or_empty())),
        }
    )
    return edit_texts(token_counts, col("edits")).select(
        "doc_id",
        col("n_original").alias("n_tokens"),
        size("edits").cast("long").alias("n_edits"),
        col("n_tokens").alias("n_tokens_edited"),
        "n_reencoded_chars",
    )

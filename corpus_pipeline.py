"""Training data pipeline: clean, deduplicate, decontaminate, mix and shard raw documents.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the full output of the
previous stage. All stages except the last preserve the schema of `documents`.

Every stage accepts empty input, nulls in any column, texts of any length and extra columns with any name, which are
passed through. Null text is treated as empty, and null ids and sources sort last. Duplicate rows and rows that share an
id are separate documents: the same rules apply to each, except that deduplication keeps only one row per text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ordermill.llm.corpus import read_corpus
from ordermill.llm.decontamination import decontaminate
from ordermill.llm.mixing import assign_cyclic_weights, measure, plan_mix, resample
from ordermill.llm.near_duplicates import drop_near_duplicates
from ordermill.llm.quality import filter_by_quality
from ordermill.llm.queries import NUM_SHARDS, SOURCE_WEIGHT_CYCLE
from ordermill.llm.sharding import assign_shards
from ordermill.session import releasing_shuffles
from ordermill.sources.scratch import new_scratch_path, scratch_scope


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null, empty and low-quality documents, and remove low-quality lines from the rest."""
    cleaned_df = filter_by_quality(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights.

    A document appears up to three times and keeps its id. Documents with no words do not affect the mix and are dropped.
    """
    measured_df = measure(docs)
    return resample(
        docs,
        plan_mix(measured_df, assign_cyclic_weights(measured_df, SOURCE_WEIGHT_CYCLE)),
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a `shard` and a `slot` within that shard."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_rules", clean),
    ("near_dedup", deduplicate),
    ("decontamination", remove_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in the shared scratch directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        path = new_scratch_path(spark)
        with scratch_scope(spark), releasing_shuffles(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

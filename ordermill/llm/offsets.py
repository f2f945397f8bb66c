"""Global prefix sums, computed from partition-local prefix sums and per-partition totals."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id
from pyspark.sql.types import StructType

from ordermill.llm.tasks import prepare_workers
from ordermill.session import releasing_shuffles, get_shuffle_partitions
from ordermill.sources.scratch import materialize

BatchConversion = tuple[Callable[[pa.RecordBatch], pa.RecordBatch], StructType]


@dataclass(frozen=True)
class OffsetLayout:
    """Ordered rows, each with a zero-based `rank` and an `offset` (the total size of all preceding rows)."""

    rows: DataFrame
    count: int
    size: int


def range_partition(df: DataFrame, *sort_cols: Column) -> DataFrame:
    """Range-partition and sort `df`, nulls last. Ties are split by source partition id to avoid skew."""
    sort_keys = [*[col.asc_nulls_last() for col in sort_cols], F.col("_origin")]
    with_origin = df.withColumn("_origin", spark_partition_id())
    partitioned = with_origin.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *sort_keys
    )
    return partitioned.sortWithinPartitions(*sort_keys).drop("_origin")


def assign_offsets(
    sorted_df: DataFrame, size_col: str, conversion: BatchConversion | None = None
) -> OffsetLayout:
    """Add `rank` and `offset` to the output of `range_partition`, or a projection of it. `size_col` must be non-null.

    `conversion` is an Arrow batch transform and its output schema, which must include `size_col`. It is applied first,
    in the same Python worker. Rows are materialized with their partition id, so the totals remain correct if an
    executor is lost. Only one row per partition is collected to the driver.
    """
    spark = sorted_df.sparkSession
    prepare_workers(spark)
    convert_batch, base_schema = conversion or (lambda batch: batch, sorted_df.schema)

    def add_local_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rank = offset = 0
        for batch in map(convert_batch, batches):
            sizes = batch[size_col].to_numpy().astype(np.int64)
            batch = batch.append_column(
                "_part", pa.repeat(TaskContext.get().partitionId(), len(sizes))
            )
            batch = batch.append_column("rank", pa.array(rank + np.arange(len(sizes))))
            yield batch.append_column(
                "offset", pa.array(offset + _exclusive_cumsum(sizes))
            )
            rank = rank + len(sizes)
            offset = offset + int(sizes.sum())

    schema = (
        StructType(list(base_schema))
        .add("_part", "long")
        .add("rank", "long")
        .add("offset", "long")
    )
    with releasing_shuffles(spark):
        local_offsets = materialize(sorted_df.mapInArrow(add_local_offsets, schema))
    totals = local_offsets.groupBy("_part").agg(
        F.count("*").alias("rows"), F.sum(size_col).alias("size")
    )
    totals = totals.toArrow().sort_by("_part")
    counts = totals["rows"].to_numpy()
    sizes = totals["size"].to_numpy()
    partition_offsets = pa.table(
        {
            "_part": totals["_part"],
            "_rank": _exclusive_cumsum(counts),
            "_offset": _exclusive_cumsum(sizes),
        }
    )
    global_offsets = local_offsets.join(
        broadcast(spark.createDataFrame(partition_offsets)), "_part"
    ).withColumns(
        {
            "rank": F.col("rank") + F.col("_rank"),
            "offset": F.col("offset") + F.col("_offset"),
        }
    )
    return OffsetLayout(
        global_offsets.drop("_part", "_rank", "_offset"),
        int(counts.sum()),
        int(sizes.sum()),
    )


def _exclusive_cumsum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values) - values

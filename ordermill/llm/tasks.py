"""Helpers for running this package's Python code in Spark tasks with bounded memory and disk usage."""

from collections.abc import Callable
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import ordermill

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, and limit Arrow batches to 4 MB unless a limit is already set."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", "ordermill-workers.zip"
    )
    if not archive_path.exists():
        archive_path.parent.mkdir(parents=True, exist_ok=True)
        package_dir = Path(ordermill.__file__).parent
        with ZipFile(archive_path, "w", strict_timestamps=False) as zip_file:
            for source_path in package_dir.rglob("*.py"):
                zip_file.write(source_path, source_path.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(archive_path))


def make_batched_udf(func: Callable, result_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to each row of a batch. `func` returns structs as tuples."""
    prepare_workers(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *[column.to_pylist() for column in columns])), arrow_type
        )

    return arrow_udf(apply, spark_type)

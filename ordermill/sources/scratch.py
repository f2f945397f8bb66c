"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ordermill.session import is_local
from ordermill.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Each row group is read by one task, so small row groups let downstream stages read even one large file in parallel.
ROWS_PER_ROW_GROUP = 250_000

_application_dirs: dict[str, str] = {}
_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Falls back to local disk only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    # This path is under the application's temporary directory, which Spark deletes on shutdown.
    spark.sparkContext.setCheckpointDir(f"{SparkFiles.getRootDirectory()}/shared")
    return spark.sparkContext.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for jobs whose caller specifies no output path."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to Parquet in the shared directory and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. Unlike `checkpoint()`, it also allows
    column pruning downstream and gives the optimizer accurate size statistics, so joins broadcast
    the data exactly when it is small. The data is written to a path from `new_scratch_path` and
    read with `spark`, which defaults to the session of `rows`.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.option("parquet.block.row.count.limit", ROWS_PER_ROW_GROUP).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute `aggregates` in the same pass, returning the DataFrame and the metrics."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return materialized, observation.get


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the enclosing `scratch_scope` exits, or else on application exit."""
    shared_dir = get_shared_dir(spark)
    if shared_dir not in _application_dirs:
        _application_dirs[shared_dir] = Folder(spark, shared_dir).child_until_exit()
    return f"{_scope_dir.get() or _application_dirs[shared_dir]}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit, so long-running jobs do not fill the disk."""
    with Folder(spark, get_shared_dir(spark)).temporary_child() as temp_dir:
        token = _scope_dir.set(temp_dir)
        try:
            yield
        finally:
            _scope_dir.reset(token)

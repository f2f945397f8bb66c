"""Salted many-to-many joins that spread large groups across tasks.

Adaptive execution detects skew from a join's input size. It misses groups whose output is far larger than
their input, so these joins salt the join key to split every group into buckets of bounded size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from ordermill.session import get_shuffle_partitions

ROWS_PER_SALT = 256


def salted_join(
    left: DataFrame, right: DataFrame, key: str, size_column: str
) -> DataFrame:
    """Inner join on `key`, where `size_column` on both sides bounds the number of left rows with that key.

    The left rows of a key are hashed into salt buckets of about ROWS_PER_SALT rows, and its right rows are
    replicated to each bucket. A key with fewer left rows has one bucket and is joined as usual.
    """
    num_salts = ceil(col(size_column) / ROWS_PER_SALT)
    salted = left.withColumn("_slice", pmod(xxhash64(*left.columns), num_salts))
    replicated = right.withColumn(
        "_slice", explode(sequence(lit(0), num_salts - 1))
    ).drop(size_column)
    # An explicit partition count keeps Spark from coalescing partitions whose input looks small.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    join_keys = [key, "_slice"]
    return (
        salted.repartition(num_partitions, *join_keys)
        .join(replicated.repartition(num_partitions, *join_keys), join_keys)
        .drop("_slice")
    )

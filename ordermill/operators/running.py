"""Running sums, row numbers and previous values within groups of any size.

A window sends a whole group to one task, which becomes a straggler when one customer or queue holds a large
share of the data. `with_running_metrics` first checks the groups for skew. Ordinary groups use a plain window.
Skewed groups are range-partitioned into sorted slices of even size; each slice is scanned independently and then
adjusted by a one-row summary of the preceding slices. Both paths give the same result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ordermill.session import get_shuffle_partitions
from ordermill.sources.scratch import materialize

# Groups of up to this many rows do not count as skewed, however large a share of the data they are.
SMALL_GROUP_SETTING = "spark.ordermill.smallGroupRows"
SMALL_GROUP_ROWS = 50_000

_BUCKETS_PER_PARTITION = 4

Measures = Mapping[str, Column]


def with_running_metrics(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    number: str | None = None,
    sums: Measures | None = None,
    totals: Measures | None = None,
    previous: Measures | None = None,
) -> DataFrame:
    """Add row numbers, running sums, totals and previous values within each group.

    Args:
        rows: read more than once, so worth materializing if they come from an expensive join.
        keys: the grouping columns; empty for a single group of all rows.
        order: the sort order within a group, which must have no ties.
        number: output column name for the 1-based row number within the group.
        sums: by output name, non-null values to sum from the group's first row through the current row.
        totals: by output name, non-null values to sum over the whole group.
        previous: by output name, values to take from the nearest preceding row where they are not
            null. Wrap a value in a struct to take it from the immediately preceding row, even if null.
    """
    sums = {**({number: lit(1)} if number else {}), **(sums or {})}
    totals, previous = totals or {}, previous or {}
    scan = _PrefixScan(
        list(keys), list(order), list(sums), list(totals), list(previous)
    )
    rows = rows.withColumns({**sums, **totals, **previous})
    if not keys:
        return scan.in_slices(rows)
    is_skewed = _build_skewed_group_condition(rows, keys)
    if is_skewed is None:
        return scan.in_one_piece(rows)
    return scan.in_one_piece(rows.filter(~is_skewed)).unionByName(
        scan.in_slices(rows.filter(is_skewed))
    )


def with_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number all rows from 1 in `order`, without moving them to a single partition."""
    return with_running_metrics(rows, [], order, number=name)


def _build_skewed_group_condition(
    rows: DataFrame, keys: Sequence[str]
) -> Column | None:
    """Return a condition matching every group above the skew threshold, or None if there is no skew.

    Rows are counted per hash bucket rather than per group, so that the count shuffles and returns only
    a few numbers per partition. Small groups that share a skewed bucket are sliced too, which is harmless.
    """
    spark = rows.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    bucket = pmod(xxhash64(*keys), lit(_BUCKETS_PER_PARTITION * num_partitions))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    small_group_rows = int(spark.conf.get(SMALL_GROUP_SETTING, str(SMALL_GROUP_ROWS)))
    skew_threshold = max(small_group_rows, sum(bucket_sizes.values()) / num_partitions)
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    return bucket.isin(skewed_buckets) if skewed_buckets else None


@dataclass(frozen=True)
class _PrefixScan:
    """Replaces the input values in the `sums`, `totals` and `previous` columns with their window results."""

    keys: list[str]
    order: list[Column | str]
    sums: list[str]
    totals: list[str]
    previous: list[str]

    def in_one_piece(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            self._over(Window.partitionBy(*self.keys).orderBy(*self.order), last_row=0)
        )

    def in_slices(self, rows: DataFrame) -> DataFrame:
        # Range bounds come from random sampling, so materialize the slices before reading them twice.
        sliced = materialize(
            rows.repartitionByRange(*self.keys, *self.order)
            .sortWithinPartitions(*self.keys, *self.order)
            .withColumns(
                {
                    "_range": spark_partition_id(),
                    "_place": monotonically_increasing_id(),
                }
            )
        ).withColumn("_slice", struct("_range", *self.keys))
        slice_window = Window.partitionBy("_range", *self.keys).orderBy("_place")
        offsets = col("_carried")
        adjusted_columns = {
            **{name: coalesce(col(name) + offsets[name], name) for name in self.sums},
            **{name: offsets[name] for name in self.totals},
            **{name: coalesce(name, offsets[name]) for name in self.previous},
        }
        return (
            sliced.repartitionById(get_shuffle_partitions(rows.sparkSession), "_range")
            .withColumns(self._over(slice_window, last_row=0))
            .join(materialize(self._carried_into_slices(sliced)), "_slice")
            .withColumns(adjusted_columns)
            .select(rows.columns)
        )

    def _carried_into_slices(self, sliced: DataFrame) -> DataFrame:
        """Compute each slice's offsets, group totals and previous values. A group has at most one slice per partition."""
        summaries = sliced.groupBy("_slice", *self.keys).agg(
            *[F.sum(name).alias(name) for name in [*self.sums, *self.totals]],
            *[
                max_by(n, when(col(n).isNotNull(), col("_place"))).alias(n)
                for n in self.previous
            ],
        )
        offsets = self._over(
            Window.partitionBy(*self.keys).orderBy("_slice"), last_row=-1
        )
        return summaries.withColumns(offsets).select(
            "_slice", struct(*offsets).alias("_carried")
        )

    def _over(self, window: WindowSpec, last_row: int) -> dict[str, Column]:
        """Build the expressions over `window`, with running sums ending at offset `last_row` from the current row."""
        running_frame = window.rowsBetween(Window.unboundedPreceding, last_row)
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            **{name: F.sum(name).over(running_frame) for name in self.sums},
            **{name: F.sum(name).over(full_frame) for name in self.totals},
            **{
                name: last(name, ignorenulls=True).over(preceding_frame)
                for name in self.previous
            },
        }

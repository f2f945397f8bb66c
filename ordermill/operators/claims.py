"""Key constraint checks for a batch of new rows, equivalent to inserting them one by one in `seq` order.

Only the key columns are included in the joins, and only the errors are joined back to the rows.
"""

from collections.abc import Iterator, Sequence
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode

from ordermill.functions.logic import any_of, first_matching_label
from ordermill.operators.components import connected_components
from ordermill.operators.constraints import unique_constraint_name
from ordermill.operators.keyed import (
    flag_matches,
    join_aggregate,
    filter_by_batch_keys,
    union_by_name,
)
from ordermill.schema import Field, Table
from ordermill.shop import Shop
from ordermill.sources.scratch import materialize, materialize_and_measure

# A pass is slow if it leaves more than this fraction of its rows unresolved. It may still unblock a hot key.
_SLOW_PASS_RATIO = 0.75
_MAX_SLOW_PASSES = 3


def with_key_errors(
    shop: Shop,
    table: Table,
    rows: DataFrame,
    unique: Sequence[str],
    links: Sequence[Field],
) -> DataFrame:
    """Set a null `fault` to 'primary_key', 'unique' or 'foreign_key' where the row violates that constraint.

    Args:
        rows: the new rows with `seq` and `fault`. They are read several times, so materialize them.
        unique: the columns whose value must not exist in the table or in an accepted row with a lower `seq`.
        links: the foreign key fields whose parent must exist in `shop`.
    """
    if not unique and not links:
        return rows
    candidates = _lookup_existing_keys(shop, table, rows, unique, links)
    if not unique or len(unique) == 1 and not links:
        # No other constraint can reject the first occurrence of a value, so the lookup is needed only once.
        return _with_conflict_errors(
            table, rows, candidates, rows.filter(col("fault").isNull()), unique
        )
    candidates = materialize(candidates)
    eligible = candidates.filter(
        ~col("_orphaned") & ~any_of(col(_stored(column)) for column in unique)
    )
    reserved_keys = (
        resolve_unique_conflicts(eligible, unique) if len(unique) > 1 else eligible
    )
    return _with_conflict_errors(table, rows, candidates, reserved_keys, unique)


def with_strict_key_errors(shop: Shop, table: Table, rows: DataFrame) -> DataFrame:
    """Like `with_key_errors` for all the table's key constraints, but rejected rows also reserve their values."""
    candidates = _lookup_existing_keys(
        shop, table, rows, table.unique_columns, table.links
    )
    return _with_conflict_errors(table, rows, candidates, rows, table.unique_columns)


def _lookup_existing_keys(
    shop: Shop,
    table: Table,
    rows: DataFrame,
    unique: Sequence[str],
    links: Sequence[Field],
) -> DataFrame:
    """Return the keys of the valid rows, flagging whether each already exists and whether the row is `_orphaned`."""
    lookup_tables = {
        **dict.fromkeys(unique, table),
        **{link.name: link.parent for link in links},
    }
    flagged = keys = rows.filter(col("fault").isNull()).select("seq", *lookup_tables)
    for column, lookup_table in lookup_tables.items():
        flagged = flag_matches(
            flagged,
            filter_by_batch_keys(shop[lookup_table], keys, column),
            column,
            _stored(column),
        )
    is_orphaned = any_of(
        col(link.name).isNotNull() & ~col(_stored(link.name)) for link in links
    )
    return flagged.withColumn("_orphaned", is_orphaned)


def _with_conflict_errors(
    table: Table,
    rows: DataFrame,
    candidates: DataFrame,
    reserved_keys: DataFrame,
    unique: Sequence[str],
) -> DataFrame:
    """Set `fault` on `rows` for `candidates` that are orphaned or duplicate a stored or previously reserved key."""
    conflicts = {}
    for column in unique:
        first_seq = f"_first_{column}"
        candidates = join_aggregate(
            candidates,
            reserved_keys.groupBy(column).agg(F.min("seq").alias(first_seq)),
            column,
        )
        conflicts[unique_constraint_name(table, column)] = col(_stored(column)) | (
            col(first_seq) < col("seq")
        )
    error = first_matching_label({**conflicts, "foreign_key": col("_orphaned")})
    errors = materialize(candidates.select("seq", error.alias("_key_fault")).dropna())
    validated = rows.join(errors, "seq", "left").withColumn(
        "fault", coalesce("fault", "_key_fault")
    )
    return validated.select(rows.columns)


def resolve_unique_conflicts(
    candidates: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows that are accepted when inserted in `seq` order with a unique constraint on each of `columns`.

    A row rejected on one column leaves its other values available to later rows, so deduplicating each column
    independently is not enough. Each pass accepts the rows that are first in every column and drops those that
    conflict with them. Passes repeat while they make enough progress, and resolve a hot key without moving its rows
    to one task. The remaining rows form chains of conflicts. They are grouped into connected components of rows
    that share values, and each component is streamed and resolved in order.
    """
    unresolved = candidates.select("seq", *columns)
    accepted_dfs = []
    previous_count, slow_passes = inf, 0
    while slow_passes < _MAX_SLOW_PASSES:
        accepted, remaining = _accept_first_occurrences(unresolved, columns)
        accepted_dfs.append(accepted)
        unresolved, metrics = materialize_and_measure(remaining, rows=count("*"))
        if not metrics["rows"]:
            return union_by_name(accepted_dfs)
        slow_passes += metrics["rows"] > _SLOW_PASS_RATIO * previous_count
        previous_count = metrics["rows"]
    return union_by_name(
        [*accepted_dfs, materialize(_settled_in_order(unresolved, columns))]
    )


def _accept_first_occurrences(
    candidates: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that are first in every column, and the rows that share no value with those."""
    first_seqs = union_by_name(
        candidates.groupBy(c).agg(F.min("seq").alias("seq")).drop(c) for c in columns
    )
    first_in_all = (
        first_seqs.groupBy("seq").count().filter(col("count") == len(columns))
    )
    accepted = materialize(candidates.join(first_in_all, "seq", "left_semi"))
    for column in columns:
        candidates = candidates.join(accepted, column, "left_anti")
    return accepted, candidates


def _settled_in_order(candidates: DataFrame, columns: Sequence[str]) -> DataFrame:
    def drop_conflicting_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        used_keys = set()
        for batch in batches:
            keep_mask = []
            for row in batch.to_pylist():
                row_keys = {(column, row[column]) for column in columns}
                keep_mask.append(used_keys.isdisjoint(row_keys))
                if keep_mask[-1]:
                    used_keys |= row_keys
                # Evict each value after its last occurrence, so even a very long chain needs little memory.
                used_keys -= {
                    (column, value)
                    for column, value in row_keys
                    if row[f"_last_{column}"] == row["seq"]
                }
            yield batch.filter(keep_mask)

    for column in columns:
        seq_bounds = F.min("seq").alias(f"_first_{column}"), F.max("seq").alias(
            f"_last_{column}"
        )
        candidates = join_aggregate(
            candidates, candidates.groupBy(column).agg(*seq_bounds), column
        )
    candidates = materialize(candidates)
    conflict_edges = candidates.select(
        "seq", explode(array(*[f"_first_{column}" for column in columns]))
    )
    labelled = candidates.join(
        connected_components(conflict_edges).toDF("seq", "_root"), "seq", "left"
    )
    component = coalesce("_root", "seq")
    sorted_rows = labelled.repartition(component).sortWithinPartitions(component, "seq")
    return sorted_rows.mapInArrow(drop_conflicting_rows, sorted_rows.schema).select(
        "seq", *columns
    )


def _stored(column: str) -> str:
    return f"_stored_{column}"

"""Batch INSERT, upsert, UPDATE and DELETE that enforce all declared constraints.

Each operator takes a shop state and returns a `WriteResult`, which changes nothing by itself: pass its
`changes` to `Shop.after` for the next state, or to `Version.commit` to publish them. A batch behaves as if
its rows were applied one by one in `seq` order; the order is arbitrary where `seq` is tied or missing.
Every row is applied, so drop redelivered requests first with `deduplicate_requests`. Columns that are not in
the table's schema are passed through to the rejected rows and otherwise ignored.

A batch is numbered and materialized before validation. Set `prepared` to skip that step for a batch that is
already materialized and has unique `seq` values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from ordermill.functions.times import timestamp_literal
from ordermill.operators.claims import with_key_errors
from ordermill.operators.conform import conform_columns
from ordermill.operators.constraints import require_no_violations
from ordermill.operators.keyed import (
    get_latest_per_key,
    filter_by_batch_keys,
    union_by_name,
)
from ordermill.schema import Field, Table, get_child_tables
from ordermill.shop import Change, Shop
from ordermill.sources.scratch import materialize

_ORIGINAL_COLUMNS = ["_given.*"]


@dataclass(frozen=True)
class WriteResult:
    """The result of a batch write: its `changes` by table name, its `returned` rows and its `rejected` rows.

    Rejected rows have a `reason` and change nothing, while the rest of the batch still applies.
    """

    changes: dict[str, Change]
    returned: DataFrame
    rejected: DataFrame

    def or_raise(self) -> WriteResult:
        """Raise ConstraintViolationError if any row was rejected, making the write atomic like a SQL statement."""
        require_no_violations(self.rejected, "The write has rejected rows")
        return self


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows whose `fault` is null, without that column."""
    return validated.filter(col("fault").isNull()).drop("fault")


def rejected(validated: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `columns` of the rows that failed validation, with their `fault` as `reason`."""
    return validated.filter(col("fault").isNotNull()).select(
        *columns, col("fault").alias("reason")
    )


def insert(
    shop: Shop, table: Table, rows: DataFrame, now: datetime | None = None
) -> WriteResult:
    """Insert rows, filling omitted columns with their defaults.

    Returns the rows as written together with any extra input columns, so that child rows can
    be derived from a parent's generated id.
    """
    unique = [column for column in table.unique_columns if column in rows.columns]
    validated = _validate_batch(shop, table, rows, table.fields, unique, now=now)
    extra_columns = [
        col("_given")[column].alias(column)
        for column in rows.columns
        if column not in table.columns
    ]
    inserted = filter_accepted(validated).select(*table.columns, *extra_columns)
    return WriteResult(
        {table.name: Change(added=inserted.select(table.columns))},
        inserted,
        rejected(validated, _ORIGINAL_COLUMNS),
    )


def upsert(
    shop: Shop,
    table: Table,
    rows: DataFrame,
    on: str,
    overwrite: Sequence[str],
    now: datetime | None = None,
    prepared: bool = False,
) -> WriteResult:
    """Insert rows, or on a conflict in the unique column `on`, update the `overwrite` columns, even to null.

    Returns each affected row once, as written, with its `action`: 'inserted' or 'updated'.
    """
    if on not in table.unique_columns:
        raise ValueError(f"{on} is not unique in {table.name}")
    _require_no_unique_columns(
        table, [*overwrite, *(column for column in rows.columns if column != on)]
    )
    validated = _validate_batch(
        shop, table, rows, table.fields, now=now, prepared=prepared
    )
    insert_only_columns = struct(
        [column for column in table.columns if column not in (on, *overwrite)]
    )
    incoming = (
        filter_accepted(validated)
        .groupBy(on)
        .agg(
            min_by(insert_only_columns, "seq").alias("_first"),
            max_by(struct(*overwrite), "seq").alias("_last"),
        )
    )
    existing = filter_by_batch_keys(shop[table], validated, on).select(
        on, insert_only_columns.alias("_stored")
    )
    action = when(col("_stored").isNull(), "inserted").otherwise("updated")
    upserted = materialize(
        incoming.join(existing, on, "left")
        .withColumn("_kept", coalesce("_stored", "_first"))
        .select(on, "_kept.*", "_last.*", action.alias("action"))
        .select(*table.columns, "action")
    )
    updated_keys = upserted.filter(col("action") == "updated").select(table.key)
    change = Change(added=upserted.drop("action"), removed=updated_keys)
    return WriteResult(
        {table.name: change}, upserted, rejected(validated, _ORIGINAL_COLUMNS)
    )


def update(
    shop: Shop,
    table: Table,
    rows: DataFrame,
    columns: Sequence[str],
    prepared: bool = False,
) -> WriteResult:
    """Update `columns` of the existing rows whose key occurs in `rows`. Unknown keys are ignored.

    Returns each updated row once, as written, with its old values in the struct `previous`.
    """
    _require_no_unique_columns(table, columns)
    validated = _validate_batch(
        shop, table, rows, table.pick(*columns), prepared=prepared
    )
    incoming = filter_accepted(validated).select(
        table.key, "seq", struct(*columns).alias("_new")
    )
    updated = materialize(
        shop[table]
        .join(get_latest_per_key(incoming, table.key, "seq"), table.key)
        .withColumns(
            {"previous": struct(*columns), **{c: col("_new")[c] for c in columns}}
        )
        .select(*table.columns, "previous")
    )
    return _build_update_result(table, updated, validated)


def update_where(
    shop: Shop, table: Table, condition: Column, values: Mapping[str, Column]
) -> WriteResult:
    """Set columns to expressions over the old row where `condition` is true. Returns the same output as `update`."""
    _require_no_unique_columns(table, list(values))
    rows = (
        shop[table]
        .filter(condition)
        .withColumns({"previous": struct(*values), **values})
    )
    validated = _validate_batch(shop, table, rows, table.pick(*values))
    return _build_update_result(
        table, filter_accepted(validated).select(rows.columns), validated
    )


def _build_update_result(
    table: Table, updated: DataFrame, validated: DataFrame
) -> WriteResult:
    change = Change(added=updated.drop("previous"), removed=updated.select(table.key))
    return WriteResult(
        {table.name: change}, updated, rejected(validated, _ORIGINAL_COLUMNS)
    )


def delete(
    shop: Shop, table: Table, targets: DataFrame, usage: Sequence[Column] = ()
) -> WriteResult:
    """Delete and return the rows that match the single column of `targets`. Unmatched targets are ignored.

    Child rows with a cascading foreign key are deleted too. A row referenced by a restricting foreign key is
    kept and rejected as 'restricted'; `usage` lists aggregates over the referencing rows to report with it.
    """
    (column,) = targets.columns
    return _delete(
        shop, table, filter_by_batch_keys(shop[table], targets, column), usage
    )


def delete_where(shop: Shop, table: Table, condition: Column) -> WriteResult:
    """Like `delete`, for the rows where `condition` is true."""
    return _delete(shop, table, shop[table].filter(condition), ())


def _delete(
    shop: Shop, table: Table, matches: DataFrame, usage: Sequence[Column]
) -> WriteResult:
    matches = materialize(matches.select(table.columns))
    restricting_children = [
        shop[child] for child, fk in get_child_tables(table) if not fk.cascade
    ]
    if restricting_children:
        dependents = filter_by_batch_keys(
            union_by_name(restricting_children), matches, table.key
        )
        referenced_keys = dependents.groupBy(table.key).agg(
            lit("restricted").alias("fault"), *usage
        )
        validated = materialize(matches.join(referenced_keys, table.key, "left"))
    else:
        validated = matches.withColumn("fault", lit(None).cast("string"))
    deleted = filter_accepted(validated).select(table.columns)
    affected_tables = [
        table,
        *(child for child, fk in get_child_tables(table) if fk.cascade),
    ]
    changes = {
        t.name: Change(removed=deleted.select(table.key)) for t in affected_tables
    }
    return WriteResult(
        changes, deleted, rejected(validated, validated.drop("fault").columns)
    )


def _validate_batch(
    shop: Shop,
    table: Table,
    rows: DataFrame,
    fields: Sequence[Field],
    unique: Sequence[str] = (),
    now: datetime | None = None,
    prepared: bool = False,
) -> DataFrame:
    """Return the batch with a unique `seq`, typed `fields`, each row's `fault` and its original values in `_given`."""
    original_values = struct(*rows.columns)
    if prepared:
        batch = rows.withColumn("_given", original_values)
    else:
        unique_seq = col("_number")
        if "seq" in rows.columns:
            unique_seq += coalesce("seq", lit(0)).cast("decimal(19,0)") * Decimal(2**63)
        batch = materialize(rows.withColumn("_number", monotonically_increasing_id()))
        batch = batch.withColumns({"_given": original_values, "seq": unique_seq}).drop(
            "_number"
        )
    typed = conform_columns(batch, fields, timestamp_literal(now))
    return with_key_errors(
        shop, table, typed, unique, [field for field in fields if field.parent]
    )


def _require_no_unique_columns(table: Table, columns: Sequence[str]) -> None:
    disallowed_columns = sorted(set(columns) & set(table.unique_columns))
    if disallowed_columns:
        raise ValueError(
            f"Only an insert may set the unique columns {disallowed_columns} of {table.name}"
        )

"""A table's declared constraints as row-level conditions, and audits of whole tables against them.

Every audit returns one row per violation: `table_name`, `rule`, `column_name` and the `row_key` of the
offending row. That is the primary key, unless the caller names another column for rows that have none yet.
"""

from collections.abc import Collection, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from ordermill.functions.logic import any_of, first_matching_label
from ordermill.operators.keyed import flag_matches, join_aggregate, union_by_name
from ordermill.schema import TABLES, Field, Table
from ordermill.shop import Shop
from ordermill.sources.scratch import materialize_and_measure
from ordermill.sources.tables import create_empty_df


class ConstraintViolationError(ValueError):
    """Raised when rows violate a constraint and the operation allows no violations."""


def is_missing(field: Field) -> Column:
    """Return whether the field is required and null."""
    return col(field.name).isNull() if field.required else lit(False)


def is_out_of_range(field: Field) -> Column:
    """Return whether the field is below its minimum. As in a SQL CHECK constraint, null is not a violation."""
    return lit(False) if field.minimum is None else col(field.name) < field.minimum


def value_constraint_error(fields: Iterable[Field]) -> Column:
    """Return 'not_null' or 'check' if any of these fields violates that constraint, otherwise null."""
    fields = list(fields)
    return first_matching_label(
        {
            "not_null": any_of(map(is_missing, fields)),
            "check": any_of(map(is_out_of_range, fields)),
        }
    )


def unique_constraint_name(table: Table, column: str) -> str:
    """Return the name of the constraint that keeps `column` unique."""
    return "primary_key" if column == table.key else "unique"


def iter_constraints() -> Iterator[tuple[str, str, str]]:
    """Yield the table name, constraint name and column name of every declared constraint."""
    for table in TABLES:
        for field in table.fields:
            constraints = {
                "not_null": field.required,
                "check": field.minimum is not None,
                unique_constraint_name(table, field.name): field.unique,
                "foreign_key": field.parent is not None,
            }
            yield from (
                (table.name, rule, field.name)
                for rule, is_declared in constraints.items()
                if is_declared
            )


def find_value_violations(
    rows: DataFrame, table: Table, row_key: str | None = None
) -> DataFrame:
    """Find nulls in required columns and out-of-range values, checking only the table columns present in `rows`."""
    violations = [
        when(
            is_violated(field),
            struct(_violation_columns(table, rule, field.name, row_key)),
        )
        for rule, is_violated in (("not_null", is_missing), ("check", is_out_of_range))
        for field in table.fields
        if field.name in rows.columns
    ]
    return rows.select(inline(array_compact(array(violations))))


def find_unique_violations(
    rows: DataFrame, table: Table, column: str, row_key: str | None = None
) -> DataFrame:
    """Find all rows with a duplicate non-null value in a unique column."""
    duplicates = rows.groupBy(column).count().filter(col("count") > 1)
    violation = _violation_columns(
        table, unique_constraint_name(table, column), column, row_key
    )
    return join_aggregate(rows, duplicates, column, "left_semi").select(violation)


def find_foreign_key_violations(
    rows: DataFrame,
    table: Table,
    foreign_key: Field,
    shop: Shop,
    row_key: str | None = None,
) -> DataFrame:
    """Find rows that reference a parent that does not exist in `shop`."""
    orphans = rows.dropna(subset=[foreign_key.name]).join(
        shop[foreign_key.parent], foreign_key.name, "left_anti"
    )
    return orphans.select(
        _violation_columns(table, "foreign_key", foreign_key.name, row_key)
    )


def find_orphans(
    shop: Shop, parents: Collection[Table] = TABLES, among: Shop | None = None
) -> DataFrame:
    """Find rows whose parent is missing from one of the shop's `parents` tables, checking only `among` if given."""
    foreign_keys = [
        (table, fk) for table in TABLES for fk in table.links if fk.parent in parents
    ]
    return union_by_name(
        find_foreign_key_violations((among or shop)[table], table, fk, shop)
        for table, fk in foreign_keys
    )


def audit(shop: Shop) -> DataFrame:
    """Return every constraint violation in the five tables.

    The call eagerly scans each table once for its keys and values, once for its foreign keys, and again only if it may
    contain a violation. The individual checks then read only the invalid rows and the keys of their parent tables.
    """
    invalid_rows = _find_invalid_rows(shop)
    value_violations = [
        find_value_violations(invalid_rows[table], table) for table in TABLES
    ]
    unique_violations = [
        find_unique_violations(invalid_rows[t], t, column)
        for t in TABLES
        for column in t.unique_columns
    ]
    return union_by_name(
        [*value_violations, *unique_violations, find_orphans(shop, among=invalid_rows)]
    )


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ConstraintViolationError with `message` and a few example rows, unless `violations` is empty."""
    examples = [row.asDict() for row in violations.take(3)]
    if examples:
        raise ConstraintViolationError(f"{message}, for example {examples}")


def require_parents(shop: Shop, parents: Collection[Table] = TABLES) -> None:
    """Raise ConstraintViolationError if `find_orphans` returns any rows."""
    require_no_violations(find_orphans(shop, parents), "Rows lack their parent")


def _find_invalid_rows(shop: Shop) -> Shop:
    """Return the rows that violate any constraint.

    One aggregation checks unique and foreign keys together: every value in either must have exactly one owner,
    that is, one row that has it in the unique column.
    """
    values = union_by_name(
        _extract_constraint_values(shop[table], table) for table in TABLES
    )
    owner_counts = values.groupBy("subject", "value").agg(
        count_if("is_owner").alias("owners")
    )
    violations = owner_counts.filter(col("owners") != 1).select(
        "subject", (col("owners") > 1).alias("is_repeated"), "value"
    )
    violations, metrics = materialize_and_measure(
        violations, kinds=collect_set(struct("subject", "is_repeated"))
    )

    def get_invalid_rows(table: Table) -> DataFrame:
        rows, flags = shop[table], []
        violated_fields = [
            field
            for field in table.fields
            if (field.name, field.unique) in metrics["kinds"]
        ]
        if not violated_fields and (table.name, False) not in metrics["kinds"]:
            return create_empty_df(rows.sparkSession, table.schema)
        for field in violated_fields:
            field_violations = violations.filter(
                (col("subject") == field.name) & (col("is_repeated") == field.unique)
            )
            flags.append(f"_faulty_{field.name}")
            rows = flag_matches(
                rows,
                field_violations.withColumnRenamed("value", field.name),
                field.name,
                flags[-1],
            )
        is_invalid = any_of(
            [value_constraint_error(table.fields).isNotNull(), *map(col, flags)]
        )
        invalid_rows, counts = materialize_and_measure(
            rows.filter(is_invalid).select(_get_constrained_columns(table)),
            rows=count("*"),
        )
        return (
            invalid_rows
            if counts["rows"]
            else create_empty_df(rows.sparkSession, table.schema)
        )

    return Shop(get_invalid_rows)


def _extract_constraint_values(rows: DataFrame, table: Table) -> DataFrame:
    """Unpivot non-null unique and foreign key values into `subject` (the column name) and `value`.

    `is_owner` is true for values of unique columns. A row's `value_constraint_error` is included too, as a value
    without an owner whose subject is the table name.
    """
    rows = rows.withColumn(table.name, value_constraint_error(table.fields))
    # Scan foreign keys separately, or the tasks that count the unique keys would have to hold them as well.
    column_groups = [
        [*table.unique_columns, table.name],
        [fk.name for fk in table.links],
    ]
    values = union_by_name(
        rows.unpivot([], columns, "subject", "value")
        for columns in column_groups
        if columns
    )
    return values.filter(col("value").isNotNull()).withColumn(
        "is_owner", col("subject").isin(table.unique_columns)
    )


def _get_constrained_columns(table: Table) -> list[str]:
    return sorted(
        {column for name, _, column in iter_constraints() if name == table.name}
    )


def _violation_columns(
    table: Table, rule: str, column: str, row_key: str | None
) -> list[Column]:
    return [
        lit(table.name).alias("table_name"),
        lit(rule).alias("rule"),
        lit(column).alias("column_name"),
        col(row_key or table.key).alias("row_key"),
    ]

"""Dry-run data quality checks for raw insert requests.

An insert reports only the first error in each row. Each check here evaluates one rule independently and lists
every violation, which is what is needed to repair a feed. Requests for unknown tables are skipped.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from ordermill.functions.money import TOTAL_TYPE
from ordermill.operators.conform import (
    FREE_FORM_KINDS,
    get_raw_value,
    get_typed_value,
    is_omitted,
    get_value_or_default,
    parse_json_body,
)
from ordermill.operators.keyed import (
    join_aggregate,
    deduplicate_requests,
    filter_by_batch_keys,
    union_by_name,
)
from ordermill.schema import TABLES, TABLES_BY_NAME, Field, GeneratedDefault, Table
from ordermill.shop import Shop
from ordermill.sources.scratch import materialize


def get_applied_defaults(requests: DataFrame) -> DataFrame:
    """Return, per well-formed request, the defaulted column names and the final values of defaultable columns."""

    def list_defaulted_columns(table: Table) -> Column:
        fields = [field for field in table.fields if field.default is not None]
        return concat_ws(
            ",", *[when(is_omitted(field), field.name) for field in fields]
        )

    def resolve_value(predicate: Callable[[Field], bool]) -> Column:
        now = col("requested_at")
        return coalesce(
            *[
                when(_is_for_table(t), get_value_or_default(field, now))
                for t, field in _fields(predicate)
            ]
        )

    return _get_well_formed_requests(requests).select(
        "seq",
        "table_name",
        coalesce(
            *[
                when(_is_for_table(table), list_defaulted_columns(table))
                for table in TABLES
            ]
        ).alias("defaulted"),
        resolve_value(lambda field: field.default is GeneratedDefault.ID).alias(
            "row_id"
        ),
        resolve_value(lambda field: field.default is GeneratedDefault.NOW).alias(
            "row_time"
        ),
        resolve_value(lambda field: field.name == "status").alias("status"),
        resolve_value(lambda field: field.name == "is_customizable").alias(
            "is_customizable"
        ),
        resolve_value(lambda field: field.name == "specs").alias("specs"),
    )


def find_type_mismatches(requests: DataFrame) -> DataFrame:
    """Find values that cannot be cast to their column's `expected` type. A malformed body counts as one mismatch."""
    findings = [
        _build_finding(
            _is_for_table(table)
            & get_raw_value(field.name).isNotNull()
            & get_typed_value(field).isNull(),
            field.name,
            expected=lit(field.kind.value),
        )
        for table, field in _fields(lambda field: field.kind not in FREE_FORM_KINDS)
    ]
    malformed_finding = _build_finding(
        col("fields").isNull(), "body", expected=lit("object")
    )
    return _explode_findings(_parse_requests(requests), [malformed_finding, *findings])


def find_missing_values(requests: DataFrame) -> DataFrame:
    """Find required columns that would be null, with the `cause`: 'explicit_null', or 'omitted' with no default."""

    def build_null_finding(table: Table, field: Field) -> Column:
        uses_default = is_omitted(field) & lit(field.default is not None)
        cause = when(is_omitted(field), "omitted").otherwise("explicit_null")
        return _build_finding(
            _is_for_table(table) & get_raw_value(field.name).isNull() & ~uses_default,
            field.name,
            cause=cause,
        )

    return _explode_findings(
        _get_well_formed_requests(requests),
        [build_null_finding(*pair) for pair in _fields(lambda field: field.required)],
    )


def find_out_of_range_values(requests: DataFrame) -> DataFrame:
    """Find prices, quantities and amounts below their minimum, with the `value` after rounding to cents."""
    findings = [
        _build_finding(
            _is_for_table(table) & (get_typed_value(field) < field.minimum),
            field.name,
            value=get_typed_value(field).cast(TOTAL_TYPE),
        )
        for table, field in _fields(lambda field: field.minimum is not None)
    ]
    return _explode_findings(_get_well_formed_requests(requests), findings)


def find_duplicate_keys(shop: Shop, requests: DataFrame) -> DataFrame:
    """Find ids and emails that occur more than once across the stored rows and all well-formed requests."""
    stored_keys = [
        shop[table]
        .unpivot([], table.unique_columns, "column_name", "value")
        .withColumn("table_name", lit(name))
        for name, table in TABLES_BY_NAME.items()
    ]
    return (
        union_by_name(
            [_explode_field_values(requests, lambda field: field.unique), *stored_keys]
        )
        .groupBy("table_name", "column_name", "value")
        .agg(
            count_if(col("seq").isNull()).alias("stored_rows"),
            count("seq").alias("incoming_rows"),
            F.min("seq").alias("first_seq"),
        )
        .filter(col("stored_rows") + col("incoming_rows") > 1)
    )


def find_foreign_key_violations(shop: Shop, requests: DataFrame) -> DataFrame:
    """Find foreign keys whose `parent_id` matches neither a stored row nor the id of any well-formed request."""
    key_values = materialize(
        _explode_field_values(
            requests, lambda field: field.unique or field.parent is not None
        )
    )

    def find_orphans(parent: Table) -> DataFrame:
        ids = key_values.filter(col("column_name") == parent.key).withColumnRenamed(
            "value", "parent_id"
        )
        foreign_keys = ids.filter(~_is_for_table(parent))
        incoming_ids = ids.filter(_is_for_table(parent)).select("parent_id")
        stored_ids = filter_by_batch_keys(
            shop[parent].select(col(parent.key).alias("parent_id")),
            foreign_keys,
            "parent_id",
        )
        parent_ids = stored_ids.unionByName(incoming_ids).distinct()
        return join_aggregate(
            foreign_keys, parent_ids, "parent_id", "left_anti"
        ).select(foreign_keys.columns)

    parents = dict.fromkeys(
        foreign_key.parent for table in TABLES for foreign_key in table.links
    )
    return union_by_name(map(find_orphans, parents))


def _parse_requests(requests: DataFrame) -> DataFrame:
    return parse_json_body(
        deduplicate_requests(requests.filter(col("table_name").isin(*TABLES_BY_NAME)))
    )


def _get_well_formed_requests(requests: DataFrame) -> DataFrame:
    return _parse_requests(requests).filter(col("fields").isNotNull())


def _explode_field_values(
    requests: DataFrame, predicate: Callable[[Field], bool]
) -> DataFrame:
    """Return one row per non-null `value` that a request supplies for a field matching `predicate`."""
    findings = [
        _build_finding(
            _is_for_table(table) & get_raw_value(field.name).isNotNull(),
            field.name,
            value=get_raw_value(field.name),
        )
        for table, field in _fields(predicate)
    ]
    return _explode_findings(_get_well_formed_requests(requests), findings)


def _fields(predicate: Callable[[Field], bool]) -> list[tuple[Table, Field]]:
    return [
        (table, field) for table in TABLES for field in table.fields if predicate(field)
    ]


def _is_for_table(table: Table) -> Column:
    return col("table_name") == table.name


def _build_finding(condition: Column, column_name: str, **details: Column) -> Column:
    detail_columns = [detail.alias(name) for name, detail in details.items()]
    return when(
        condition, struct(lit(column_name).alias("column_name"), *detail_columns)
    )


def _explode_findings(records: DataFrame, findings: list[Column]) -> DataFrame:
    """Explode each record's non-null findings into rows, so that all tables are checked in a single pass."""
    return records.select("seq", "table_name", inline(array_compact(array(findings))))

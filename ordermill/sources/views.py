"""Run ad hoc SQL queries against the five shop tables."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordermill.functions.times import timestamp_literal
from ordermill.schema import TABLES, Table
from ordermill.shop import Shop


class NotAQueryError(ValueError):
    """Raised when a statement is not a query and could modify tables or settings."""


def run_sql(
    spark: SparkSession,
    shop: Shop,
    statement: str,
    values: Mapping[str, object] | Sequence[object] = (),
    tables: Iterable[Table] = TABLES,
) -> DataFrame:
    """Run a Spark SQL query with `tables` registered as temp views under their names, such as `shop_orders`.

    `values` binds named parameters (`:name`) if it is a mapping, and positional parameters (`?`) otherwise.
    Values are bound as literals after parsing, which prevents SQL injection.

    Raises NotAQueryError if the statement is not a query. The views reference the stored files directly,
    so writing through them would bypass all validation and modify a published version.
    """
    _require_query(spark, statement)
    for table in tables:
        shop[table].createOrReplaceTempView(table.name)
    if isinstance(values, Mapping):
        return spark.sql(
            statement, args={name: _to_literal(value) for name, value in values.items()}
        )
    return spark.sql(statement, args=[_to_literal(value) for value in values])


def _require_query(spark: SparkSession, statement: str) -> None:
    """Validate the statement against Spark's query-only grammar without executing it."""
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(
            statement.rstrip("; \t\r\n")
        )
    except ParseException as error:
        raise NotAQueryError(f"Only queries can be run here. {error}") from None


def _to_literal(value: object) -> Column:
    return timestamp_literal(value) if isinstance(value, datetime) else lit(value)

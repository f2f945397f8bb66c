"""Lossless CSV dumps of the five tables, in the dialect used by SQL COPY commands.

Embedded quotes are doubled, a null is an empty field, and an empty string is a pair of quotes.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from ordermill.functions.money import total
from ordermill.operators.keyed import union_by_name
from ordermill.schema import TABLES, FieldType, Table
from ordermill.session import configure, run_concurrently
from ordermill.shop import Shop
from ordermill.sources.store import TIMESTAMP_FORMAT

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    # An explicit separator stops the reader from normalizing embedded carriage returns to line feeds.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TIMESTAMP_FORMAT,
}

# Multiline CSV files are not splittable (one task per file), so they must stay small.
ROWS_PER_FILE = 1_000_000


class DumpMismatchError(RuntimeError):
    """Raised when a restored table differs from its source."""


def dump(spark: SparkSession, shop: Shop, path: str) -> Shop:
    """Write each table to a new CSV directory, verify the round trip, and return the restored tables."""

    def write_table(table: Table) -> None:
        shop[table].write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
            f"{path}/{table.name}"
        )

    run_concurrently(spark, write_table, TABLES)
    restored = restore(spark, path)
    require_matching_control_totals(shop, restored)
    return restored


def restore(spark: SparkSession, path: str) -> Shop:
    """Read the tables from a dump. Reads fail on a header mismatch or a value that does not match the schema."""
    # The reader substitutes `nullValue` for unquoted empty fields. Use a random sentinel, because the default
    # (the empty string) would also turn quoted empty strings into nulls.
    options = {
        **CSV_OPTIONS,
        "nullValue": uuid4().hex,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    configure(spark)
    return Shop(
        lambda table: spark.read.schema(table.schema)
        .options(**options)
        .csv(f"{path}/{table.name}")
    )


def require_matching_control_totals(source: Shop, target: Shop) -> None:
    """Raise DumpMismatchError unless every table matches on row count, money total and a checksum of all values."""
    mismatches = (
        compute_control_totals(source)
        .exceptAll(compute_control_totals(target))
        .collect()
    )
    if mismatches:
        raise DumpMismatchError(
            f"Restored tables differ: {sorted(row.table_name for row in mismatches)}"
        )


def compute_control_totals(shop: Shop) -> DataFrame:
    """Return one row per table with its `row_count`, `money_total` and an order-independent `checksum`."""

    def compute_table_totals(table: Table) -> DataFrame:
        row_amount = sum(
            (
                col(field.name)
                for field in table.fields
                if field.kind is FieldType.MONEY
            ),
            lit(0),
        )
        row_hash = xxhash64(
            *table.columns, *[col(column).isNull() for column in table.columns]
        )
        return shop[table].select(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            total(row_amount).alias("money_total"),
            F.sum(row_hash.cast("decimal(28,0)")).alias("checksum"),
        )

    return union_by_name(map(compute_table_totals, TABLES))

"""Corpus reader and column expressions for document processing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    coalesce,
    col,
    lit,
    replace,
    sequence,
    sha2,
    split,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from ordermill.session import configure

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NON_SPACE_WHITESPACE = "\t\n\x0b\x0c\r"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table of documents from the data directory."""
    return configure(spark).read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Replacing and splitting is faster than matching `WORD_PATTERN`."""
    for char in _NON_SPACE_WHITESPACE:
        text = replace(text, lit(char), lit(" "))
    return array_remove(split(text, " "), "")


def text_digest(text: Column) -> Column:
    """Return a 128-bit digest of the text, for use as a join or grouping key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns to distinguish rows that share an ID."""
    columns = [
        col("`" + name.replace("`", "``") + "`").cast("string") for name in df.columns
    ]
    return xxhash64(*columns, *[column.isNull() for column in columns])


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark re-evaluates an expression inside a lambda for every element, and may inline a projected column there.
    """
    return transform(array(value), lambda x: func(x))[0]


def index_range(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def total(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Apply `func` to each array element and return the sum as a long."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + func(x))


def int_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division."""
    return call_function("div", dividend, lit(divisor))

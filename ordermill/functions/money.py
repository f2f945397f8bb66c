"""Exact money arithmetic. Amounts are always decimals and are never converted to floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

# Data type of every monetary total that a job returns.
TOTAL_TYPE = "decimal(38,2)"


def line_total() -> Column:
    """Compute an order line's total from the price at the time of sale, not the current list price."""
    return col("quantity") * col("unit_price")


def total(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum of `amount`, or 0 if there are no rows."""
    return amount_or_zero(F.sum(amount))


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to `TOTAL_TYPE`, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def to_cents(amount: Column) -> Column:
    """Convert an amount to whole cents, with enough precision to multiply two such values."""
    return (amount * 100).cast("decimal(38,0)")

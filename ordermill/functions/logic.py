"""Helpers for conditional column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with SQL OR; false if there are none."""
    return reduce(or_, conditions, lit(False))


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition. Null conditions are treated as false."""
    labels = [when(condition, label) for label, condition in cases.items()]
    return coalesce(*labels, lit(otherwise).cast("string"))


def count_or_zero(count: Column | str) -> Column:
    """Replace a null count with 0, such as for unmatched rows in an outer join."""
    return coalesce(count, lit(0)).cast("bigint")

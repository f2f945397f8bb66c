"""Snapshots of the five shop tables, and the changes applied between snapshots."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

from ordermill.schema import CUSTOMERS, LINES, ORDERS, PAYMENTS, PRODUCTS, Table


@dataclass(frozen=True)
class Change:
    """A change set for one table: delete the rows matching `removed`, then append `added`.

    `removed` contains only the join key columns, with no nulls or duplicates. An update is a delete by
    key followed by an insert of the row with its new values.
    """

    added: DataFrame | None = None
    removed: DataFrame | None = None

    def applied_to(self, df: DataFrame) -> DataFrame:
        """Return `df` with this change applied."""
        if self.removed is not None:
            df = df.join(self.removed, self.removed.columns, "left_anti").select(
                df.columns
            )
        if self.added is not None:
            df = df.unionByName(self.added)
        return df


class Shop:
    """A snapshot of the five tables as DataFrames. Each table is loaded lazily on first access."""

    def __init__(self, load_table: Callable[[Table], DataFrame]):
        self._open_table = cache(load_table)

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open_table(table)

    @property
    def customers(self) -> DataFrame:
        return self[CUSTOMERS]

    @property
    def products(self) -> DataFrame:
        return self[PRODUCTS]

    @property
    def orders(self) -> DataFrame:
        return self[ORDERS]

    @property
    def lines(self) -> DataFrame:
        return self[LINES]

    @property
    def payments(self) -> DataFrame:
        return self[PAYMENTS]

    def after(self, changes: Mapping[str, Change]) -> Shop:
        """Return a new snapshot with `changes`, keyed by table name, applied. Nothing is written."""
        changes = dict(changes)
        return Shop(
            lambda table: changes.get(table.name, Change()).applied_to(self[table])
        )

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> Shop:
        """Return a new snapshot with the given tables replaced."""
        overrides = dict(overrides)
        return Shop(
            lambda table: overrides[table] if table in overrides else self[table]
        )

    def narrowed_to(self, orders: DataFrame) -> Shop:
        """Return a new snapshot with orders, lines and payments filtered to the given orders."""
        child_dfs = {
            t: self[t].join(orders, "order_id", "left_semi").select(t.columns)
            for t in (LINES, PAYMENTS)
        }
        return self.replacing({ORDERS: orders, **child_dfs})

"""Single-record write API. Each call commits one version and returns the written row, or raises `Refused`.

Calls take plain Python values and run the same validation as a single-row batch, so each triggers a few Spark jobs.
For bulk writes, use a feed and a workflow.
"""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from ordermill.operators import writes
from ordermill.operators.constraints import ConstraintViolationError
from ordermill.operators.writes import WriteResult
from ordermill.schema import (
    CUSTOMER_REQUESTS,
    CUSTOMERS,
    ORDER_REQUESTS,
    ORDERS,
    PAYMENT_REQUESTS,
    PAYMENTS,
    PRODUCTS,
    Table,
)
from ordermill.shop import Shop
from ordermill.sources.store import Store, Version
from ordermill.sources.tables import create_requests_df, create_literal_df
from ordermill.workflows.customers import upsert_customers
from ordermill.workflows.orders import place_orders
from ordermill.workflows.payments import record_payments


class Refused(ConstraintViolationError):
    """Raised when a write violates the constraint named by `reason`. Nothing is committed."""

    def __init__(self, reason: str):
        super().__init__(f"The call was refused: {reason}")
        self.reason = reason


class Till:
    """Client for common single-record writes against the latest version of a store."""

    def __init__(self, store: Store):
        self.store = store

    def upsert_customer(self, name: str, email: str, phone: str | None = None) -> Row:
        """Insert a customer, or overwrite the name and phone of the customer whose email matches exactly."""
        request = self._request(CUSTOMER_REQUESTS, name=name, email=email, phone=phone)
        return self._commit(
            CUSTOMERS,
            lambda shop: upsert_customers(
                _filter_shop_by_key(shop, CUSTOMERS, email=email), request
            ),
        )

    def add_product(
        self,
        name: str,
        base_price: Decimal | str,
        material: str,
        is_customizable: bool = True,
    ) -> Row:
        """Add a product to the catalogue."""
        schema = (
            "name string, base_price string, material string, is_customizable boolean"
        )
        product_df = create_literal_df(
            self.store.spark,
            [(name, str(base_price), material, is_customizable)],
            schema,
        )
        return self._commit(
            PRODUCTS, lambda shop: writes.insert(shop, PRODUCTS, product_df)
        )

    def place_order(
        self, email: str, product_name: str, quantity: int, **options: str
    ) -> Row:
        """Place a pending single-line order at list price. `options` accepts custom_text, font, color and specs."""
        line = {
            "product_name": product_name,
            "quantity": quantity,
            "specs": "{}",
            **options,
        }
        request = self._request(ORDER_REQUESTS, email=email, **line).drop("order_id")
        return self._commit(
            ORDERS,
            lambda shop: place_orders(
                _filter_shop_by_key(shop, CUSTOMERS, email=email), request
            ),
        )

    def set_order_status(self, order_id: str, status: str) -> Row | None:
        """Update an order's status. Return None if the order does not exist."""
        condition = col("order_id") == order_id
        updates = {"status": lit(status).cast("string")}
        return self._commit(
            ORDERS, lambda shop: writes.update_where(shop, ORDERS, condition, updates)
        )

    def record_payment(
        self, order_id: str, amount: Decimal | str, method: str | None = None
    ) -> Row:
        """Record a full or partial payment. The payment method defaults to card."""
        request = self._request(
            PAYMENT_REQUESTS, order_id=order_id, amount=str(amount), method=method
        )
        return self._commit(
            PAYMENTS,
            lambda shop: record_payments(
                _filter_shop_by_key(shop, ORDERS, order_id=order_id), request
            ),
        )

    def delete_customer(self, customer_id: str) -> Row | None:
        """Delete a customer who has no orders. Return the deleted row, or None if the customer does not exist."""
        condition = col("customer_id") == customer_id
        return self._commit(
            CUSTOMERS, lambda shop: writes.delete_where(shop, CUSTOMERS, condition)
        )

    def _request(self, feed: Table, **values: object) -> DataFrame:
        return create_requests_df(self.store.spark, feed, values)

    def _commit(
        self, table: Table, write_fn: Callable[[Shop], WriteResult]
    ) -> Row | None:
        row = None

        def commit(version: Version) -> Version:
            nonlocal row
            result = write_fn(version.shop)
            if rejected_row := result.rejected.first():
                raise Refused(rejected_row.reason)
            added_df = result.changes[table.name].added
            row = (
                (result.returned if added_df is None else added_df)
                .select(table.columns)
                .first()
            )
            return version.commit(result.changes) if row else version

        self.store.advance(commit)
        return row


def _filter_shop_by_key(shop: Shop, table: Table, **key: str) -> Shop:
    """Return the shop with `table` filtered to the lookup key. Filtering on a literal enables predicate pushdown."""
    ((column, value),) = key.items()
    return shop.replacing({table: shop[table].filter(col(column) == value)})

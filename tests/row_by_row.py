"""Row-by-row Python reference implementation of the write rules, used to verify the Spark jobs."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from uuid import uuid4

from ordermill.schema import (
    CUSTOMERS,
    LINES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TABLES,
    GeneratedDefault,
    FieldType,
)
from tests.support import read_records

INVALID = object()


class JsonNumber(str):
    """A JSON number that preserves its original text representation."""


def load_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return INVALID


def dump_json(value, format_number=str):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{dump_json(k)}:{dump_json(v, format_number)}"
                for k, v in sorted(value.items())
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(dump_json(item, format_number) for item in value) + "]"
    return (
        format_number(value)
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def canonical(text):
    def normalize_number(number):
        integer_part, _, fraction = f"{Decimal(number):f}".partition(".")
        return (
            f"{integer_part}.{fraction}".rstrip("0").rstrip(".")
            if Decimal(number)
            else "0"
        )

    value = load_json(text)
    return None if value is INVALID else dump_json(value, normalize_number)


def money(text):
    if text is None or not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text, re.ASCII | re.I
    ):
        return None
    if abs(Decimal(text)) >= Decimal("99999999.995"):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def cast_json_value(value, field_type):
    """Cast a non-null JSON value to the given field type, returning None if the cast fails."""
    if field_type is FieldType.JSON:
        return dump_json(value)
    text = str(value) if isinstance(value, str) else dump_json(value)
    if field_type is FieldType.MONEY:
        return money(text)
    if field_type is FieldType.INT:
        return (
            int(text)
            if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
            else None
        )
    if field_type is FieldType.BOOLEAN:
        return {"true": True, "false": False}.get(text)
    if field_type is FieldType.TIMESTAMP:
        format_match = re.fullmatch(
            r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)",
            text,
        )
        try:
            return (
                datetime.fromisoformat(text).astimezone(UTC) if format_match else None
            )
        except ValueError:
            return None
    return text


def decode(body, fields, now):
    """Convert a parsed body to a row with defaults applied and return (row, first validation error or None)."""
    if not isinstance(body, dict):
        return {}, "malformed"
    row = {}
    for field in fields:
        if field.name not in body:
            row[field.name] = {
                GeneratedDefault.ID: str(uuid4()),
                GeneratedDefault.NOW: now,
            }.get(field.default, field.default)
        else:
            row[field.name] = (
                None
                if body[field.name] is None
                else cast_json_value(body[field.name], field.kind)
            )
    if any(body.get(name) is not None and value is None for name, value in row.items()):
        return row, "type"
    if any(field.required and row[field.name] is None for field in fields):
        return row, "not_null"
    if any(
        field.minimum is not None and row[field.name] < field.minimum
        for field in fields
    ):
        return row, "check"
    return row, None


def read_sorted_requests(data_dir, feed, **filters):
    requests_by_seq = {
        request["seq"]: request for request in read_records(data_dir, feed)
    }
    return [
        requests_by_seq[seq]
        for seq in sorted(requests_by_seq)
        if filters.items() <= requests_by_seq[seq].items()
    ]


class InMemoryDatabase:
    """In-memory store for the five tables, with an index on every column."""

    def __init__(self, data_dir=None):
        self.rows = {table.name: [] for table in TABLES}
        self.index = defaultdict(list)
        for table in TABLES if data_dir else ():
            for row in read_records(data_dir, table):
                self.add(table, row)

    def add(self, table, values):
        row = {column: values.get(column) for column in table.columns}
        if row[table.key] is None:
            row[table.key] = str(uuid4())
        self.rows[table.name].append(row)
        for column, value in row.items():
            self.index[table.name, column, value].append(row)
        return row

    def find(self, table, column, value):
        return self.index.get((table.name, column, value), [])

    def key_fault(self, table, row):
        for column in table.unique_columns:
            if self.find(table, column, row[column]):
                return "primary_key" if column == table.key else "unique"
        has_parents = all(
            self.find(foreign_key.parent, foreign_key.name, row[foreign_key.name])
            for foreign_key in table.links
        )
        return None if has_parents else "foreign_key"

    def insert(self, table, request):
        row, error = decode(
            load_json(request["body"]), table.fields, request["requested_at"]
        )
        error = error or self.key_fault(table, row)
        return (None, error) if error else (self.add(table, row), None)

    def line_fault(self, request):
        if not self.find(PRODUCTS, "name", request["product_name"]):
            return "unknown_product"
        if (request["quantity"] or 0) < 1:
            return "bad_quantity"
        return (
            "bad_specs"
            if request["specs"] is not None and load_json(request["specs"]) is INVALID
            else None
        )

    def place_order(self, request):
        """Insert an order and its line and return (merged row, None), or (None, error) if the request is rejected."""
        customers = self.find(CUSTOMERS, "email", request["email"])
        error = self.line_fault(request) if customers else "unknown_customer"
        if error or self.find(ORDERS, "order_id", request["order_id"]):
            return None, error or "duplicate_order"
        product = min(
            self.find(PRODUCTS, "name", request["product_name"]),
            key=lambda row: row["product_id"],
        )
        header = {"order_date": request["requested_at"], "status": "PENDING"}
        order = self.add(ORDERS, {**request, **customers[0], **header})
        return (
            order
            | self.add(
                LINES,
                {**request, **order, **product, "unit_price": product["base_price"]},
            ),
            None,
        )

    def load(self, records, now):
        """Load import records and return a mapping from each loaded seq to its inserted row."""
        bodies_by_seq = {
            r["seq"]: body
            for r in records
            if isinstance(body := load_json(r["body"]), dict)
        }
        loaders = {
            "customer": self.load_customer,
            "product": self.load_product,
            "sale": self.load_sale,
        }
        return {
            seq: row
            for record_type, loader in loaders.items()
            for seq, body in bodies_by_seq.items()
            if body.get("type") == record_type and (row := loader(body, now))
        }

    def load_customer(self, body, now):
        row, error = decode(body, CUSTOMERS.pick("name", "email", "phone"), now)
        if error or self.find(CUSTOMERS, "email", row["email"]):
            return None
        return self.add(CUSTOMERS, {**row, "created_at": now})

    def load_product(self, body, now):
        row, error = decode(
            body,
            PRODUCTS.pick("name", "base_price", "material", "is_customizable"),
            now,
        )
        return None if error else self.add(PRODUCTS, {**row, "created_at": now})

    def load_sale(self, body, now):
        def find_by_text(table, column, value):
            return (
                []
                if value is None
                else self.find(table, column, cast_json_value(value, FieldType.TEXT))
            )

        raw_lines, raw_payments = (
            [] if body.get(key) is None else body[key] for key in ("lines", "payments")
        )
        if not isinstance(raw_lines, list) or not isinstance(raw_payments, list):
            return None
        header = decode(body, ORDERS.pick("order_date", "status", "notes"), now)
        lines = [
            decode(
                raw_line,
                LINES.pick("quantity", "custom_text", "font", "color", "specs"),
                now,
            )
            for raw_line in raw_lines
        ]
        payments = [
            decode(raw_payment, PAYMENTS.pick("amount", "method", "paid_at"), now)
            for raw_payment in raw_payments
        ]
        customers = find_by_text(CUSTOMERS, "email", body.get("email"))
        if any(error for _, error in [header, *lines, *payments]) or not customers:
            return None
        product_matches = [
            find_by_text(PRODUCTS, "name", raw_line.get("product_name"))
            for raw_line in raw_lines
        ]
        if not all(product_matches):
            return None
        order = self.add(ORDERS, {**header[0], **customers[0]})
        for (line, _), products in zip(lines, product_matches, strict=True):
            for product in products:
                self.add(
                    LINES,
                    {**line, **order, **product, "unit_price": product["base_price"]},
                )
        for payment, _ in payments:
            self.add(PAYMENTS, {**payment, **order})
        return order

    def billed(self, order):
        return sum(
            row["quantity"] * row["unit_price"]
            for row in self.find(LINES, "order_id", order["order_id"])
        )

    def paid(self, order):
        return sum(
            row["amount"] for row in self.find(PAYMENTS, "order_id", order["order_id"])
        )

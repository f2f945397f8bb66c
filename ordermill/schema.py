"""Schemas, defaults and constraints for the five shop tables and the request feeds that modify them.

Parquet enforces none of these constraints. The operators read them from this module, so each one is
defined once and applies to every write path.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from enum import Enum, auto

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class FieldType(Enum):
    """Logical column type. The value is the type name shown in reports."""

    TEXT = "text"
    JSON = "json"
    MONEY = "money"
    INT = "int"
    BIGINT = "bigint"
    BOOLEAN = "boolean"
    TIMESTAMP = "timestamp"


SPARK_TYPES = {
    FieldType.TEXT: StringType(),
    FieldType.JSON: StringType(),
    FieldType.MONEY: DecimalType(10, 2),
    FieldType.INT: IntegerType(),
    FieldType.BIGINT: LongType(),
    FieldType.BOOLEAN: BooleanType(),
    FieldType.TIMESTAMP: TimestampType(),
}


class GeneratedDefault(Enum):
    """Default values generated at write time."""

    ID = auto()
    NOW = auto()


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    `default` applies when a write omits the column, never to an explicit null. `minimum` is inclusive.
    A field with a `parent` is a foreign key with the same name as that table's primary key. Deleting the
    parent row also deletes this row if `cascade` is set, and is rejected otherwise.
    """

    name: str
    kind: FieldType = FieldType.TEXT
    required: bool = True
    default: GeneratedDefault | str | bool | None = None
    minimum: Decimal | int | None = None
    unique: bool = False
    parent: Table | None = None
    cascade: bool = False

    @property
    def data_type(self) -> DataType:
        return SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key, and `layout` is the sort order of the data files."""

    name: str
    fields: tuple[Field, ...]
    layout: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def unique_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.unique]

    @property
    def links(self) -> list[Field]:
        """The table's foreign key fields."""
        return [field for field in self.fields if field.parent is not None]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    def pick(self, *names: str) -> list[Field]:
        """Return the fields with the given names. Raises KeyError for an unknown name."""
        fields_by_name = {field.name: field for field in self.fields}
        return [fields_by_name[name] for name in names]


def _primary_key(name: str) -> Field:
    return Field(name, default=GeneratedDefault.ID, unique=True)


def _audit_timestamp(name: str) -> Field:
    return Field(name, FieldType.TIMESTAMP, default=GeneratedDefault.NOW)


def _optional_fields(
    *names: str, kind: FieldType = FieldType.TEXT
) -> tuple[Field, ...]:
    return tuple(Field(name, kind, required=False) for name in names)


# Status and payment method are free text; only these values get special handling.
PENDING = "PENDING"
IN_PRODUCTION = "IN_PRODUCTION"
SHIPPED = "SHIPPED"
CANCELLED = "CANCELLED"
OPEN_STATUSES = (PENDING, IN_PRODUCTION)
DEFAULT_METHOD = "card"

CENT = Decimal("0.01")

CUSTOMERS = Table(
    "shop_customers",
    (
        _primary_key("customer_id"),
        Field("name"),
        Field("email", unique=True),
        Field("phone", required=False),
        _audit_timestamp("created_at"),
    ),
    layout=("email",),
)

PRODUCTS = Table(
    "shop_products",
    (
        _primary_key("product_id"),
        Field("name"),
        Field("base_price", FieldType.MONEY, minimum=0),
        Field("material"),
        Field("is_customizable", FieldType.BOOLEAN, default=True),
        _audit_timestamp("created_at"),
    ),
    layout=("name",),
)

ORDERS = Table(
    "shop_orders",
    (
        _primary_key("order_id"),
        Field("customer_id", parent=CUSTOMERS),
        _audit_timestamp("order_date"),
        Field("status", default=PENDING),
        Field("notes", required=False),
    ),
    layout=("customer_id", "order_date"),
)

LINES = Table(
    "shop_order_items",
    (
        _primary_key("order_item_id"),
        Field("order_id", parent=ORDERS, cascade=True),
        Field("product_id", parent=PRODUCTS),
        Field("quantity", FieldType.INT, minimum=1),
        Field("unit_price", FieldType.MONEY, minimum=0),
        *_optional_fields("custom_text", "font", "color"),
        Field("specs", FieldType.JSON, required=False, default="{}"),
    ),
    layout=("order_id",),
)

PAYMENTS = Table(
    "shop_payments",
    (
        _primary_key("payment_id"),
        Field("order_id", parent=ORDERS, cascade=True),
        Field("amount", FieldType.MONEY, minimum=CENT),
        Field("method"),
        _audit_timestamp("paid_at"),
    ),
    layout=("order_id",),
)

# Foreign keys only reference earlier levels, so the tables within a level can be loaded concurrently.
LOAD_LEVELS = ((CUSTOMERS, PRODUCTS), (ORDERS,), (LINES, PAYMENTS))
TABLES = tuple(table for level in LOAD_LEVELS for table in level)
TABLES_BY_NAME = {table.name: table for table in TABLES}


def get_child_tables(parent: Table) -> list[tuple[Table, Field]]:
    """Return a (child table, foreign key) pair for each reference to `parent`."""
    return [
        (table, fk) for table in TABLES for fk in table.links if fk.parent == parent
    ]


# `seq` numbers a feed's requests in call order. A redelivered request is an exact duplicate row.
_SEQ = Field("seq", FieldType.BIGINT)
_REQUEST_FIELDS = (_SEQ, Field("requested_at", FieldType.TIMESTAMP))

CUSTOMER_REQUESTS = Table(
    "customer_requests", (*_REQUEST_FIELDS, *_optional_fields("name", "email", "phone"))
)
ORDER_REQUESTS = Table(
    "order_requests",
    (
        *_REQUEST_FIELDS,
        *_optional_fields("kind", "order_id", "email", "product_name"),
        *_optional_fields("quantity", kind=FieldType.INT),
        *_optional_fields("custom_text", "font", "color", "specs"),
    ),
)
STATUS_REQUESTS = Table(
    "status_requests", (*_REQUEST_FIELDS, *_optional_fields("order_id", "new_status"))
)
PAYMENT_REQUESTS = Table(
    "payment_requests",
    (
        *_REQUEST_FIELDS,
        *_optional_fields("kind", "order_id", "email", "amount", "method"),
        *_optional_fields("paid_at", kind=FieldType.TIMESTAMP),
    ),
)
DELETE_REQUESTS = Table(
    "delete_requests", (*_REQUEST_FIELDS, *_optional_fields("kind", "target"))
)
INSERT_REQUESTS = Table(
    "insert_requests",
    (
        *_REQUEST_FIELDS,
        Field("statement_id", FieldType.BIGINT),
        *_optional_fields("table_name", "body"),
    ),
)
IMPORT_RECORDS = Table("import_records", (_SEQ, *_optional_fields("body")))

FEEDS = (
    CUSTOMER_REQUESTS,
    ORDER_REQUESTS,
    STATUS_REQUESTS,
    PAYMENT_REQUESTS,
    DELETE_REQUESTS,
    INSERT_REQUESTS,
    IMPORT_RECORDS,
)

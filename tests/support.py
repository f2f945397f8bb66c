"""Helpers for building small test tables and comparing results."""

import re
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from ordermill import Shop
from ordermill.functions.times import utc
from ordermill.schema import CUSTOMERS, FEEDS, LINES, ORDERS, PAYMENTS, PRODUCTS, TABLES
from ordermill.sources.store import Rewrite
from ordermill.sources.tables import create_literal_df, table_path

NOW = utc("2025-10-15 12:00")
UUID_PATTERN = re.compile(
    r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
)


def customer(customer_id, name, email, phone=None, created_at=NOW):
    return dict(
        customer_id=customer_id,
        name=name,
        email=email,
        phone=phone,
        created_at=created_at,
    )


def product(product_id, name, price, material="oak", is_customizable=True):
    values = (product_id, name, Decimal(price), material, is_customizable, NOW)
    return dict(zip(PRODUCTS.columns, values, strict=True))


def order(order_id, customer_id="c1", order_date=NOW, status="PENDING", notes=None):
    return dict(
        order_id=order_id,
        customer_id=customer_id,
        order_date=order_date,
        status=status,
        notes=notes,
    )


def line(line_id, order_id, product_id, quantity, price, **custom_fields):
    values = (line_id, order_id, product_id, quantity, Decimal(price))
    return dict(zip(LINES.columns, values, strict=False), **custom_fields)


def payment(payment_id, order_id, amount, paid_at=NOW, method="card"):
    return dict(
        payment_id=payment_id,
        order_id=order_id,
        amount=Decimal(amount),
        method=method,
        paid_at=paid_at,
    )


# All names and contact details are fictional. o1 is paid, o2 is paid and shipped, o3 is partially paid.
SMALL_SHOP = {
    CUSTOMERS: [
        customer("c1", "Ilsa Brandt", "ilsa@post.example", "555-0101"),
        customer("c2", "Tomo Reyes", "tomo@post.example", "555-0102"),
        customer("c3", "Wren Okafor", "wren@post.example"),
        customer("c4", "Idle Browser", "idle@post.example"),
    ],
    PRODUCTS: [
        product("p1", "Door Plaque", "40.00"),
        product("p2", "Cake Topper", "12.50"),
        product("p3", "Coaster", "4.00"),
        product("p4", "Sundial", "90.00"),
    ],
    ORDERS: [
        order("o1", "c1"),
        order("o2", "c2", NOW - timedelta(days=35), "SHIPPED"),
        order("o3", "c3", status="IN_PRODUCTION"),
    ],
    LINES: [
        line("l1", "o1", "p1", 1, "40.00"),
        line("l2", "o1", "p3", 2, "4.00"),
        line("l3", "o2", "p1", 1, "38.00"),
        line("l4", "o3", "p2", 4, "12.50"),
    ],
    PAYMENTS: [
        payment("y1", "o1", "48.00"),
        payment("y2", "o2", "38.00", NOW - timedelta(days=34)),
        payment("y3", "o3", "20.00", method="cash"),
    ],
}


def create_df(spark, table, records):
    """Create a DataFrame for a table or feed from dicts; omitted columns are null."""
    return create_literal_df(
        spark,
        [[record.get(c) for c in table.columns] for record in records],
        table.schema,
    )


def make_sequenced_requests(requests):
    """Add a 1-based `seq` and a `requested_at` timestamp to each request, unless already set."""
    return [
        {"seq": n, "requested_at": NOW + timedelta(minutes=n), **r}
        for n, r in enumerate(requests, 1)
    ]


def feed(spark, table, *requests):
    return create_df(spark, table, make_sequenced_requests(requests))


def make_small_shop(spark, customers=(), products=(), orders=(), lines=(), payments=()):
    """Build a Shop from SMALL_SHOP plus any additional rows."""
    extra_rows = dict(
        zip(TABLES, (customers, products, orders, lines, payments), strict=True)
    )
    return Shop(
        lambda table: create_df(spark, table, [*SMALL_SHOP[table], *extra_rows[table]])
    )


def populate_store(store, shop):
    return store.latest().commit({table.name: Rewrite(shop[table]) for table in TABLES})


def write_records(path, table, records):
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(table.schema)), path
    )


def read_records(data_dir, table):
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts, with timestamps converted to UTC."""
    return [
        {name: _to_utc(value) for name, value in row.asDict().items()}
        for row in df.collect()
    ]


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [
        tuple(record.values()) for record in collect_dicts(df.select(*columns or ["*"]))
    ]


def collect_sorted_values(df, column):
    return sorted(value for (value,) in collect_tuples(df, column))


def query_duckdb(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in (*TABLES, *FEEDS):
            connection.read_parquet(table_path(data_dir, table)).create_view(table.name)
        result = connection.execute(sql)
        columns = [column[0] for column in result.description]
        return [
            dict(zip(columns, map(_to_utc, row), strict=True))
            for row in result.fetchall()
        ]


def assert_records_equal(actual, expected, ordered=False):
    """Assert that two lists of dicts match, comparing floats approximately and all other values exactly."""

    def sort_key(record):
        values = [
            record[name]
            for name in sorted(record)
            if not isinstance(record[name], float)
        ]
        return [
            (value is None, repr(value) if isinstance(value, list) else value)
            for value in values
        ]

    assert len(actual) == len(expected)
    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    for actual_record, expected_record in zip(actual, expected, strict=True):
        assert actual_record == {
            k: pytest.approx(v, rel=1e-8) if isinstance(v, float) else v
            for k, v in expected_record.items()
        }


def assert_valid_uuids(ids):
    assert len(set(ids)) == len(ids)
    assert all(UUID_PATTERN.fullmatch(value) for value in ids)


def without(records, *columns):
    return [
        {name: value for name, value in record.items() if name not in columns}
        for record in records
    ]


@contextmanager
def settings(spark, overrides):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value

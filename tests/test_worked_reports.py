"""Tests for accounting, history and production reports against hand-calculated results on a small dataset.

All customers are fictional. Ilsa owes 50 on order a, submitted order b twice (the duplicate, c, was cancelled)
and made three payments on b. Tomo made a payment on order d one day before placing it.
"""

from datetime import timedelta

import pytest

from ordermill.functions.times import utc
from ordermill.reports import (
    customers,
    duplicates,
    history,
    receivables,
    revenue,
    workshop,
)
from ordermill.schema import CUSTOMER_REQUESTS, LINES, ORDERS, PAYMENTS, STATUS_REQUESTS
from tests.support import (
    NOW,
    feed,
    create_df,
    line,
    order,
    payment,
    make_small_shop,
    collect_tuples,
)

JULY, AUGUST, SEPTEMBER, OCTOBER = (
    utc(f"2025-{month:02}-01") for month in (7, 8, 9, 10)
)
MID_SEPTEMBER = utc("2025-09-15")


def after(timestamp, minutes):
    return timestamp + timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def shop(spark):
    tables = {
        ORDERS: [
            order("a", "c1", utc("2025-07-16"), "SHIPPED"),
            order("b", "c1", MID_SEPTEMBER),
            order("c", "c1", after(MID_SEPTEMBER, 10), "CANCELLED"),
            order("d", "c2", OCTOBER, "IN_PRODUCTION"),
        ],
        LINES: [
            line("la", "a", "p1", 2, "40.00"),
            line("lb", "b", "p3", 5, "4.00", color=" Red"),
            line("lc", "c", "p3", 5, "3.00"),
            line("ld", "d", "p2", 2, "12.50", color="red"),
            line("le", "d", "p3", 1, "4.00"),
        ],
        PAYMENTS: [
            payment("ya", "a", "30.00", utc("2025-07-20")),
            payment("y1", "b", "10.00", MID_SEPTEMBER),
            payment("y2", "b", "10.00", after(MID_SEPTEMBER, 10), "Card "),
            payment("y3", "b", "10.00", after(MID_SEPTEMBER, 21)),
            payment("yd", "d", "9.00", utc("2025-09-30"), "cash"),
        ],
    }
    return make_small_shop(spark).replacing(
        {table: create_df(spark, table, rows) for table, rows in tables.items()}
    )


def test_receivables_aging(shop):
    assert sorted(collect_tuples(receivables.receivables_aging(shop, NOW))) == [
        ("c1", 1, 0, 0, 0, 50, 50, 91),
        ("c2", 1, 20, 0, 0, 0, 20, 14),
    ]


def test_customer_statement(shop):
    entries = sorted(
        collect_tuples(
            receivables.customer_statement(shop),
            "customer_id",
            "entry_no",
            "entry_id",
            "balance",
        )
    )
    ilsa_entries = [
        ("a", 80),
        ("ya", 50),
        ("b", 70),
        ("y1", 60),
        ("c", 75),
        ("y2", 65),
        ("y3", 55),
    ]
    assert [entry[2:] for entry in entries] == [*ilsa_entries, ("yd", -9), ("d", 20)]


def test_month_end_receivables(shop):
    assert sorted(collect_tuples(receivables.month_end_receivables(shop))) == [
        (JULY, 80, 30, 1, 50),
        (AUGUST, 0, 0, 1, 50),
        (SEPTEMBER, 20, 39, 1, 50),
        (OCTOBER, 29, 0, 2, 70),
    ]


def test_order_settlement(shop):
    unsettled = (None,) * 4
    assert sorted(collect_tuples(receivables.order_settlement(shop))) == [
        ("a", 80, *unsettled),
        ("b", 20, "y2", after(MID_SEPTEMBER, 10), 2, 0),
        ("c", 15, *unsettled),
        ("d", 29, *unsettled),
    ]


def test_customer_cohorts(shop):
    assert sorted(collect_tuples(customers.customer_cohorts(shop))) == [
        (JULY, 0, 1, 1, 1, 80),
        (JULY, 2, 1, 1, 1, 35),
        (OCTOBER, 0, 1, 1, 1, 29),
    ]


def test_duplicate_orders_and_payments(shop):
    duplicate_time = after(MID_SEPTEMBER, 10)
    assert collect_tuples(duplicates.duplicate_orders(shop, within_minutes=10)) == [
        ("c", "c1", duplicate_time, "b", 15)
    ]
    assert collect_tuples(duplicates.duplicate_payments(shop, within_minutes=10)) == [
        ("y2", "b", 10, duplicate_time, "y1")
    ]


def test_revenue_rollup(shop):
    monthly_rows = [("2025-07", "ALL", 1, 1, 30), ("2025-07", "card", 1, 1, 30)]
    monthly_rows += [
        ("2025-09", "ALL", 4, 2, 39),
        ("2025-09", "card", 3, 1, 30),
        ("2025-09", "cash", 1, 1, 9),
    ]
    totals = [("ALL", 5, 3, 69), ("card", 4, 2, 60), ("cash", 1, 1, 9)]
    expected = monthly_rows + [
        (period, *total) for period in ("2025", "all") for total in totals
    ]
    assert sorted(
        collect_tuples(revenue.revenue_rollup(shop, "America/Chicago"))
    ) == sorted(expected)


def test_production_queue(shop):
    assert sorted(collect_tuples(workshop.production_queue(shop))) == [
        ("lb", "b", "oak", "red", 2, 5, 2),
        ("ld", "d", "oak", "red", 1, 2, 0),
        ("le", "d", "oak", "", 1, 1, 0),
    ]


def test_customer_history(spark, shop):
    request = dict(email="ilsa@post.example", name="Ilsa Brandt")
    requests = feed(
        spark,
        CUSTOMER_REQUESTS,
        {**request, "phone": "555-0101"},
        request,
        request,
        {**request, "name": None},
    )
    history_df = history.customer_history(shop, requests).filter(
        "email = 'ilsa@post.example'"
    )
    assert sorted(
        collect_tuples(history_df, "version", "phone", "valid_from", "valid_to")
    ) == [
        (1, "555-0101", NOW, after(NOW, 2)),
        (2, None, after(NOW, 2), None),
    ]


def test_status_transitions(spark, shop):
    statuses = ["PENDING", "SHIPPED", None, "PENDING", "SHIPPED"]
    requests = [
        dict(order_id="b", new_status=status, requested_at=after(NOW, 90 * n))
        for n, status in enumerate(statuses)
    ]
    assert sorted(
        collect_tuples(
            history.status_transitions(shop, feed(spark, STATUS_REQUESTS, *requests))
        )
    ) == [
        ("PENDING", "SHIPPED", 2, 1, 1.5, 1.5),
        ("SHIPPED", "PENDING", 1, 1, 3.0, 3.0),
    ]

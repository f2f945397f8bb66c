"""Tests for the core reports, using a small dataset with hand-computed expected results."""

from datetime import timedelta

import pytest

from ordermill import Shop
from ordermill.functions.times import utc
from ordermill.reports import (
    customers,
    duplicates,
    estimates,
    orders,
    products,
    receivables,
    revenue,
    specs,
    workshop,
)
from ordermill.schema import PAYMENTS
from ordermill.sources.tables import create_empty_df
from tests.support import (
    NOW,
    create_df,
    line,
    order,
    payment,
    product,
    make_small_shop,
    collect_tuples,
)


def test_reports_on_small_shop(spark):
    shop = make_small_shop(spark)
    best_sellers = [("Cake Topper", 4), ("Coaster", 2), ("Door Plaque", 2)]
    assert collect_tuples(revenue.revenue_by_month(shop, as_of=NOW)) == [
        (utc("2025-09-01"), 38),
        (utc("2025-10-01"), 68),
    ]
    assert collect_tuples(products.top_products_in_range(shop, NOW)) == best_sellers
    assert collect_tuples(products.top_products_since(shop, as_of=NOW)) == best_sellers
    assert collect_tuples(orders.open_order_backlog(shop)) == [
        ("o3", "Wren Okafor", 50, 20, 30)
    ]
    assert collect_tuples(orders.open_orders(shop)) == [
        ("o1", "PENDING", "Ilsa Brandt", 48),
        ("o3", "IN_PRODUCTION", "Wren Okafor", 50),
    ]


def test_backlog_sorts_unpaid_order_first_with_null_balance(spark):
    shop = make_small_shop(
        spark, orders=[order("o4")], lines=[line("l5", "o4", "p3", 1, "4.00")]
    )
    columns = ("order_id", "paid_total", "balance_due")
    assert collect_tuples(orders.open_order_backlog(shop), *columns) == [
        ("o4", None, None),
        ("o3", 20, 30),
    ]
    assert collect_tuples(
        orders.open_order_backlog(shop, fill_unpaid=True), *columns
    ) == [("o3", 20, 30), ("o4", 0, 4)]


def test_backlog_avoids_join_fan_out_on_split_payments_and_excludes_overpaid_orders(
    spark,
):
    payments = [
        payment("y1", "o1", "10.00"),
        payment("y2", "o1", "10.00"),
        payment("y3", "o3", "70.00"),
    ]
    shop = make_small_shop(spark).replacing(
        {PAYMENTS: create_df(spark, PAYMENTS, payments)}
    )
    assert collect_tuples(orders.open_order_backlog(shop)) == [
        ("o1", "Ilsa Brandt", 48, 20, 28)
    ]


def test_default_range_ends_at_start_of_last_day_of_month(spark):
    midnight = utc("2025-10-31")
    shop = make_small_shop(
        spark,
        orders=[
            order("o4", order_date=midnight),
            order("o5", order_date=midnight + timedelta(microseconds=1)),
        ],
        lines=[line("l5", "o4", "p3", 10, "4.00"), line("l6", "o5", "p3", 100, "4.00")],
    )
    assert collect_tuples(products.top_products_in_range(shop, NOW))[0] == (
        "Coaster",
        12,
    )
    assert collect_tuples(products.top_products_since(shop, as_of=NOW))[0] == (
        "Coaster",
        112,
    )
    assert collect_tuples(
        products.top_products_in_range(shop, start=midnight, end=utc("2026-01-01"))
    ) == [("Coaster", 110)]


def test_top_products_groups_by_name_and_includes_cancelled_orders(spark):
    shop = make_small_shop(
        spark,
        products=[product("p5", "Coaster", "5.00")],
        orders=[order("o4", status="CANCELLED")],
        lines=[line("l5", "o4", "p5", 5, "5.00")],
    )
    assert collect_tuples(products.top_products_since(shop, as_of=NOW))[0] == (
        "Coaster",
        7,
    )


def test_revenue_window_starts_mid_month_and_has_no_upper_bound(spark):
    window_start = utc("2025-04-15 12:00")
    future_date = utc("2026-01-09")
    before_start = window_start - timedelta(microseconds=1)
    payments = [
        payment("y4", "o2", "1", window_start),
        payment("y5", "o2", "2", before_start),
        payment("y6", "o2", "3", future_date),
    ]
    monthly_revenue = collect_tuples(
        revenue.revenue_by_month(make_small_shop(spark, payments=payments), as_of=NOW)
    )
    assert [(month.month, amount) for month, amount in monthly_revenue] == [
        (4, 1),
        (9, 38),
        (10, 68),
        (1, 3),
    ]


def test_order_summary_sorts_by_id_descending_and_excludes_orders_without_lines(spark):
    shop = make_small_shop(spark, orders=[order("o4")])
    assert collect_tuples(orders.order_summary(shop, limit=2), "order_id") == [
        ("o3",),
        ("o2",),
    ]
    assert collect_tuples(orders.order_summary(shop, limit=None), "order_id") == [
        ("o3",),
        ("o2",),
        ("o1",),
    ]


def test_residual_cents_are_allocated_by_largest_remainder_then_lowest_id(spark):
    prices = {"l5": "0.00", "l6": "1.00", "l7": "1.00", "l8": "1.00"}
    lines = [line(line_id, "o4", "p3", 1, price) for line_id, price in prices.items()]
    shop = make_small_shop(
        spark, orders=[order("o4")], lines=lines, payments=[payment("y4", "o4", "0.05")]
    )
    allocations_df = (
        receivables.allocate_payments(shop)
        .filter("order_id = 'o4'")
        .orderBy("order_item_id")
    )
    assert [
        str(amount) for (amount,) in collect_tuples(allocations_df, "allocated")
    ] == ["0.00", "0.02", "0.02", "0.01"]


@pytest.mark.parametrize(
    "report",
    [
        *[
            customers.customer_totals,
            customers.customer_cohorts,
            customers.customer_rfm,
        ],
        *[duplicates.duplicate_orders, duplicates.duplicate_payments],
        *[
            estimates.active_customers,
            estimates.order_value_quantiles,
            estimates.frequent_wordings,
        ],
        *[
            orders.open_order_backlog,
            orders.order_summary,
            products.top_products_per_month,
        ],
        *[
            receivables.month_end_receivables,
            receivables.customer_statement,
            receivables.allocate_payments,
        ],
        *[
            revenue.daily_revenue_trend,
            revenue.revenue_rollup,
            specs.specs_key_profile,
            workshop.production_queue,
        ],
    ],
)
def test_empty_shop_returns_empty_report(spark, report):
    assert (
        report(Shop(lambda table: create_empty_df(spark, table.schema))).collect() == []
    )


def test_trailing_period_totals_are_zero_for_empty_shop(store):
    totals_df = revenue.trailing_period_totals(
        store.latest().shop, [revenue.TrailingPeriod(7, "days")], NOW
    )
    assert collect_tuples(totals_df) == [("days", 7, NOW - timedelta(days=7), 0, 0, 0)]

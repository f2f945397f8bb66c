"""Preconfigured report queries that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.presets import SNAPSHOT_AT, save_and_reload
from ordermill.reports import (
    customers,
    duplicates,
    estimates,
    health,
    history,
    orders,
    products,
    receivables,
    revenue,
    specs,
    workshop,
)
from ordermill.schema import CUSTOMER_REQUESTS, ORDER_REQUESTS, STATUS_REQUESTS
from ordermill.sources.tables import read_shop, read_table

SHOP_TIME_ZONE = "America/Chicago"
TRAILING_PERIODS = (
    *[revenue.TrailingPeriod(length, "days") for length in (7, 30, 90)],
    *[revenue.TrailingPeriod(length, "months") for length in (1, 6, 8, 12)],
)


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cash received per month over the last six months."""
    return revenue.revenue_by_month(
        read_shop(spark, data_dir), months=6, as_of=SNAPSHOT_AT
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cash received per day, with trailing, month-to-date and prior-year metrics."""
    return revenue.daily_revenue_trend(read_shop(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cash received per payment method and month in the shop's time zone, with subtotals."""
    return revenue.revenue_rollup(read_shop(spark, data_dir), SHOP_TIME_ZONE)


def trailing_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cash, order and unit totals for trailing periods ranging from one week to one year."""
    return revenue.trailing_period_totals(
        read_shop(spark, data_dir), TRAILING_PERIODS, SNAPSHOT_AT
    )


def top_products_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling products across the previous and current month."""
    return products.top_products_in_range(read_shop(spark, data_dir), SNAPSHOT_AT)


def top_products_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling products of the last 90 days."""
    return products.top_products_since(
        read_shop(spark, data_dir), days=90, as_of=SNAPSHOT_AT
    )


def top_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products of each month."""
    return products.top_products_per_month(read_shop(spark, data_dir), places=10)


def price_vs_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices charged with the current list price, per product and year."""
    return products.price_vs_list(read_shop(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open orders that are not fully paid."""
    return orders.open_order_backlog(read_shop(spark, data_dir))


def open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open orders with their customer and total."""
    return orders.open_orders(read_shop(spark, data_dir))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for the five orders with the highest ids."""
    return orders.order_summary(read_shop(spark, data_dir), limit=5)


def order_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's total with its payments."""
    return orders.order_balances(read_shop(spark, data_dir))


def latest_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest order for each customer."""
    return orders.latest_order_per_customer(read_shop(spark, data_dir))


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's outstanding balance by aging bucket."""
    return receivables.receivables_aging(read_shop(spark, data_dir), SNAPSHOT_AT)


def customer_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account statements with running balances."""
    return receivables.customer_statement(read_shop(spark, data_dir))


def month_end_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts booked and collected each month and the balance outstanding at month end."""
    return receivables.month_end_receivables(read_shop(spark, data_dir))


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment that settled each order in full."""
    return receivables.order_settlement(read_shop(spark, data_dir))


def allocate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's payments across its lines."""
    return receivables.allocate_payments(read_shop(spark, data_dir))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cash received per product."""
    return receivables.revenue_by_product(read_shop(spark, data_dir))


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and the billed and paid totals per customer."""
    return customers.customer_totals(read_shop(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention by first-order month cohort."""
    return customers.customer_cohorts(read_shop(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores."""
    return customers.customer_rfm(read_shop(spark, data_dir), SNAPSHOT_AT)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of name and phone per email."""
    requests = read_table(spark, data_dir, CUSTOMER_REQUESTS)
    return save_and_reload(
        history.customer_history(read_shop(spark, data_dir), requests),
        "customer_history",
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order status transition counts and the time between transitions."""
    requests = read_table(spark, data_dir, STATUS_REQUESTS)
    return history.status_transitions(read_shop(spark, data_dir), requests)


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments duplicated within ten minutes."""
    return duplicates.duplicate_payments(read_shop(spark, data_dir), within_minutes=10)


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders duplicated within ten minutes."""
    return duplicates.duplicate_orders(read_shop(spark, data_dir), within_minutes=10)


def audit_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each declared constraint."""
    return health.rule_summary(read_shop(spark, data_dir))


def order_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warnings for valid but anomalous orders, such as cancelled orders with payments."""
    return health.order_warnings(read_shop(spark, data_dir), SNAPSHOT_AT)


def namesake_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate product names, which make product lookup by name ambiguous."""
    return health.namesake_products(read_shop(spark, data_dir))


def production_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open order lines queued by material and color."""
    return workshop.production_queue(read_shop(spark, data_dir))


def build_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a JSON work specification for every open order line."""
    return workshop.work_specs(read_shop(spark, data_dir))


def customization_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines that customize a non-customizable product."""
    return workshop.customization_conflicts(read_shop(spark, data_dir))


def normalize_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and normalize the specs of all order requests."""
    return specs.normalize_specs(read_table(spark, data_dir, ORDER_REQUESTS))


def specs_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types found in the specs."""
    return specs.specs_key_profile(read_shop(spark, data_dir))


def sales_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per event type."""
    return specs.sales_by_event_type(read_shop(spark, data_dir))


def approx_buyers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save HLL sketches of buyers per product and year, then estimate distinct buyers from the saved copy."""
    sketches = estimates.buyer_sketches(read_shop(spark, data_dir))
    return estimates.estimate_buyers_per_product(
        save_and_reload(sketches, "buyer_sketches")
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers over the trailing 30 and 365 days, for every day."""
    return estimates.active_customers(read_shop(spark, data_dir), spans=(30, 365))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month."""
    return estimates.order_value_quantiles(read_shop(spark, data_dir))


def approx_frequent_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return custom texts that appear on at least 0.5% of lines with custom text."""
    return estimates.frequent_wordings(
        read_shop(spark, data_dir), min_share=0.005, tolerance=0.001
    )

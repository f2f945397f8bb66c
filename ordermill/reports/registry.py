"""Report registry keyed by name. `REPORTS` need only a `Shop`; `DATED_REPORTS` also take an `as_of` timestamp."""

from ordermill.reports import (
    customers,
    duplicates,
    estimates,
    health,
    orders,
    products,
    receivables,
    revenue,
    specs,
    workshop,
)

REPORTS = {
    report.__name__: report
    for report in (
        orders.open_orders,
        orders.open_order_backlog,
        orders.order_summary,
        orders.order_balances,
        orders.latest_order_per_customer,
        revenue.daily_revenue_trend,
        revenue.revenue_rollup,
        products.top_products_per_month,
        products.price_vs_list,
        receivables.customer_statement,
        receivables.month_end_receivables,
        receivables.order_settlement,
        receivables.allocate_payments,
        receivables.revenue_by_product,
        customers.customer_totals,
        customers.customer_cohorts,
        duplicates.duplicate_orders,
        duplicates.duplicate_payments,
        health.rule_summary,
        health.namesake_products,
        workshop.production_queue,
        workshop.work_specs,
        workshop.customization_conflicts,
        specs.specs_key_profile,
        specs.sales_by_event_type,
        estimates.active_customers,
        estimates.order_value_quantiles,
        estimates.frequent_wordings,
    )
}

DATED_REPORTS = {
    report.__name__: report
    for report in (
        revenue.revenue_by_month,
        products.top_products_in_range,
        products.top_products_since,
        receivables.receivables_aging,
        customers.customer_rfm,
        health.order_warnings,
    )
}

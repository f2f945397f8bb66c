"""Registry of all workflows, keyed by name."""

from ordermill.workflows import customers, inserts, orders, payments, products

WORKFLOWS = {
    workflow.name: workflow
    for workflow in (
        customers.UPSERT_CUSTOMERS,
        customers.DELETE_CUSTOMERS,
        customers.PURGE_CUSTOMERS,
        products.ADD_PRODUCTS,
        products.DELETE_PRODUCTS,
        products.DELETE_UNUSED_PRODUCTS,
        orders.PLACE_ORDERS,
        orders.ADD_ITEMS_TO_LATEST_ORDER,
        orders.SET_ORDER_STATUS,
        orders.DELETE_ORDERS,
        payments.RECORD_PAYMENTS,
        payments.PAY_LATEST_ORDER,
        inserts.INSERT_ROWS,
        inserts.INSERT_STATEMENTS,
    )
}

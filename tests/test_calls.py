"""Tests for single-record writes that commit and return the affected row. All personal data is synthetic."""

from decimal import Decimal

import pytest

from ordermill import Refused, Till
from ordermill.reports.orders import order_balances
from tests.support import (
    assert_valid_uuids,
    populate_store,
    make_small_shop,
    collect_tuples,
)


@pytest.fixture
def till(spark, store):
    populate_store(store, make_small_shop(spark))
    return Till(store)


def test_order_lifecycle_commits_one_version_per_call(till):
    created_customer = till.upsert_customer("Noor", "noor@post.example", "555-0199")
    customer = till.upsert_customer("Noor Haddad", "noor@post.example")
    product = till.add_product("Trivet", Decimal("19.995"), "slate")
    order = till.place_order("noor@post.example", "Trivet", 3, custom_text="For Noor")
    updated_order = till.set_order_status(order.order_id, "IN_PRODUCTION")
    payments = [till.record_payment(order.order_id, "25", "cash") for _ in range(2)]

    assert customer == (
        created_customer.customer_id,
        "Noor Haddad",
        "noor@post.example",
        None,
        created_customer.created_at,
    )
    assert (order.customer_id, order.status, product.base_price) == (
        customer.customer_id,
        "PENDING",
        20,
    )
    assert_valid_uuids([row[0] for row in (customer, product, order, *payments)])
    version = till.store.latest()
    assert version.number == 8
    assert updated_order in version.shop.orders.collect() and set(payments) <= set(
        version.shop.payments.collect()
    )
    assert (
        order.order_id,
        "IN_PRODUCTION",
        60,
        2,
        50,
        10,
        "part_paid",
    ) in collect_tuples(order_balances(version.shop))
    assert till.delete_customer("c4").email == "idle@post.example"


def test_rejected_or_unmatched_writes_do_not_commit(till):
    calls_by_reason = {
        "not_null": lambda: till.upsert_customer(None, "noor@post.example"),
        "unknown_customer": lambda: till.place_order("ILSA@post.example", "Coaster", 1),
        "bad_quantity": lambda: till.place_order("ilsa@post.example", "Coaster", 0),
        "bad_amount": lambda: till.record_payment("o1", "0.004"),
        "restricted": lambda: till.delete_customer("c1"),
    }
    for reason, call in calls_by_reason.items():
        with pytest.raises(Refused) as exc_info:
            call()
        assert exc_info.value.reason == reason
    assert (
        till.set_order_status("unknown", "SHIPPED")
        is till.delete_customer("unknown")
        is None
    )
    assert till.store.latest().number == 1

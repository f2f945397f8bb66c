"""Tests for the star schema, version diffs and incremental batch loads. All personal data is synthetic."""

from datetime import date
from importlib.resources import files

import pytest

from ordermill import Store, Till
from ordermill.operators import writes
from ordermill.operators.constraints import ConstraintViolationError
from ordermill.plans import differences, mart, publishing, queries
from ordermill.schema import (
    CUSTOMER_REQUESTS,
    CUSTOMERS,
    ORDERS,
    STATUS_REQUESTS,
    TABLES,
)
from ordermill.workflows.arrivals import QUARANTINE_TABLES, apply_incremental_batch
from tests.support import (
    NOW,
    query_duckdb,
    assert_valid_uuids,
    assert_records_equal,
    customer,
    feed,
    populate_store,
    payment,
    collect_dicts,
    make_small_shop,
    collect_tuples,
    collect_sorted_values,
    without,
)


def statement(name):
    return (files("ordermill.plans") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def test_fact_tables_are_complete_with_one_surrogate_key_per_id(spark, data_dir):
    rows = collect_dicts(queries.build_sales_mart(spark, data_dir))
    expected = query_duckdb(data_dir, statement("sales_and_payment_facts"))
    assert_records_equal(without(rows, "customer_key", "product_key"), expected)
    for dimension in ("customer", "product"):
        key_id_pairs = {
            (row[f"{dimension}_key"], row[f"{dimension}_id"]) for row in rows
        }
        assert (
            len(key_id_pairs)
            == len(dict(key_id_pairs))
            == len(set(dict(key_id_pairs).values()))
        )


def test_mart_rebuild_preserves_surrogate_keys_without_reuse(spark, store):
    first_version = mart.build_mart(store, make_small_shop(spark))
    days = collect_sorted_values(first_version.read(mart.DIM_DAY), "day")
    assert (days[0], days[-1], len(days)) == (date(2025, 9, 10), date(2025, 10, 15), 36)
    updated_shop = make_small_shop(
        spark, customers=[customer("c0", "Noor", "noor@post.example")]
    )
    second_version = mart.build_mart(
        store,
        updated_shop.replacing(
            {CUSTOMERS: updated_shop.customers.filter("customer_id != 'c4'")}
        ),
    )
    keys = [
        dict(
            collect_tuples(
                version.read(mart.DIM_CUSTOMER), "customer_id", "customer_key"
            )
        )
        for version in (first_version, second_version)
    ]
    assert keys == [
        {"c1": 1, "c2": 2, "c3": 3, "c4": 4},
        {"c1": 1, "c2": 2, "c3": 3, "c0": 5},
    ]


def test_mart_is_not_published_when_payments_do_not_reconcile(spark, store):
    with pytest.raises(ConstraintViolationError, match=mart.FACT_PAYMENTS):
        mart.build_mart(
            store, make_small_shop(spark, payments=[payment("y4", "gone", "1.00")])
        )
    assert store.latest().number == 0


@pytest.mark.parametrize("way", ["forward", "backward", "across compaction"])
def test_applying_version_diff_syncs_replica(spark, store, tmp_path, way):
    old = populate_store(store, make_small_shop(spark))
    old.commit(
        writes.delete_where(old.shop, ORDERS, old.shop.orders.order_id == "o1").changes
    )
    Till(store).upsert_customer("Ilsa Brandt", "ilsa@post.example")
    Till(store).set_order_status("o2", "SHIPPED")
    new = publishing.compact(store) if way == "across compaction" else store.latest()
    old, new = (new, old) if way == "backward" else (old, new)
    diff_version = differences.write_version_diff(
        old, new, Store(spark, str(tmp_path / "changes"))
    )
    assert collect_sorted_values(
        differences.build_change_log(diff_version), "row_key"
    ) == ["ilsa@post.example", "l1", "l2", "o1", "y1"]
    replica = populate_store(Store(spark, str(tmp_path / "copy")), old.shop).commit(
        differences.diff_to_changes(diff_version)
    )
    for table in TABLES:
        assert_records_equal(
            collect_dicts(replica.shop[table]), collect_dicts(new.shop[table])
        )


def test_incremental_batches_match_sequential_processing(spark, data_dir):
    expected = query_duckdb(data_dir, statement("rows_after_feeds"))
    rows = collect_dicts(queries.apply_feed_in_batches(spark, data_dir))
    existing_ids = {row["customer_id"] for row in expected}
    assert_valid_uuids(
        [row["customer_id"] for row in rows if row["customer_id"] not in existing_ids]
    )
    assert_records_equal(
        [
            row if row["customer_id"] in existing_ids else {**row, "customer_id": None}
            for row in rows
        ],
        expected,
    )


def test_late_batches_preserve_ids_and_replays_are_idempotent(spark, store):
    def make_batch(seq, value, **extra_fields):
        customers = [
            dict(seq=seq, email="noor@post.example", name=value, **extra_fields),
            dict(seq=99, requested_at=NOW),
        ]
        statuses = [
            dict(seq=seq, order_id="o1", new_status=value),
            dict(seq=99, requested_at=NOW),
        ]
        return feed(spark, CUSTOMER_REQUESTS, *customers), feed(
            spark, STATUS_REQUESTS, *statuses
        )

    populate_store(store, make_small_shop(spark))
    first_version = apply_incremental_batch(store, *make_batch(5, "newer"))
    last_version = apply_incremental_batch(
        store, *make_batch(2, "older", requested_at=NOW)
    )
    assert (
        apply_incremental_batch(store, *make_batch(5, "newer")).number
        == last_version.number
        == 3
    )
    (before,), (after,) = (
        collect_dicts(version.shop.customers.filter("name = 'newer'"))
        for version in (first_version, last_version)
    )
    assert after == {**before, "created_at": NOW} != before
    assert (
        dict(collect_tuples(last_version.shop.orders, "order_id", "status"))["o1"]
        == "newer"
    )
    assert [
        collect_tuples(last_version.read(name), "seq", "reason")
        for name in QUARANTINE_TABLES
    ] == [[(99, "not_null")]] * 2

"""Tests for streaming jobs with late, duplicate and out-of-order input, restarting the query for each batch."""

from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ordermill import schema
from ordermill.functions.times import utc
from ordermill.operators.writes import delete
from ordermill.sources.store import Version
from ordermill.streaming import boards, writes
from ordermill.streaming.files import read_file_stream
from ordermill.streaming.reminders import live_reminders
from ordermill.streaming.visits import live_sessions
from ordermill.workflows.arrivals import customers_with_seqs
from tests.support import (
    NOW,
    populate_store,
    line,
    order,
    payment,
    make_small_shop,
    collect_tuples,
    collect_sorted_values,
    write_records,
)


class StreamInputDir:
    """Input directory backing a file stream source for one table."""

    def __init__(self, spark, parent: Path, table):
        self.table = table
        self.folder = parent / table.name
        self.numbers = count()
        self.folder.mkdir()
        self.stream = read_file_stream(spark, str(self.folder), table)

    def deliver(self, *records):
        write_records(
            self.folder / f"{next(self.numbers)}.parquet", self.table, records
        )


def make_request(seq, minutes=0, **values):
    return {"seq": seq, "requested_at": NOW + timedelta(minutes=minutes), **values}


@pytest.mark.parametrize("stop_after_commit", [False, True])
def test_failure_before_or_after_commit_does_not_lose_or_duplicate_rows(
    spark, store, tmp_path, monkeypatch, stop_after_commit
):
    populate_store(store, make_small_shop(spark))
    source = StreamInputDir(spark, tmp_path, schema.PAYMENT_REQUESTS)
    job = writes.payment_stream(source.stream)
    original_commit = Version.commit
    valid_request = make_request(1, kind="order", order_id="o3", amount="7")
    invalid_request = make_request(2, kind="order", amount="7")
    job.catch_up(store)

    def failing_commit(*args):
        if stop_after_commit:
            original_commit(*args)
        raise RuntimeError("stopped")

    source.deliver(valid_request, invalid_request)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Version, "commit", failing_commit)
        job.catch_up(store)
    ids_at_failure = collect_sorted_values(store.latest().shop.payments, "payment_id")

    source.deliver(
        valid_request,
        invalid_request,
        make_request(0, kind="latest", email="tomo@post.example", amount="8"),
    )
    version = job.catch_up(store)
    assert sorted(
        collect_tuples(writes.get_streamed_payments(version), "seq", "order_id")
    ) == [(0, "o2"), (1, "o3")]
    assert collect_sorted_values(version.shop.payments, "amount") == [7, 8, 20, 38, 48]
    assert set(ids_at_failure) <= set(
        collect_sorted_values(version.shop.payments, "payment_id")
    )
    assert collect_tuples(version.read("payment_stream_rejected"), "seq", "reason") == [
        (2, "unknown_order")
    ]


def test_concurrent_streams_write_to_same_store(spark, store, tmp_path):
    populate_store(store, make_small_shop(spark))
    orders = StreamInputDir(spark, tmp_path, schema.ORDER_REQUESTS)
    payments = StreamInputDir(spark, tmp_path, schema.PAYMENT_REQUESTS)
    orders.deliver(
        make_request(
            1, kind="new", email="idle@post.example", product_name="Sundial", quantity=1
        )
    )
    payments.deliver(make_request(1, kind="order", order_id="o3", amount="7"))
    jobs = [writes.order_stream(orders.stream), writes.payment_stream(payments.stream)]
    for query in [job.start(store) for job in jobs]:
        query.awaitTermination()
    shop = store.latest().shop
    assert (shop.orders.count(), shop.lines.count(), shop.payments.count()) == (4, 5, 4)


def test_late_customer_request_updates_only_created_at(spark, store, tmp_path):
    populate_store(store, make_small_shop(spark))
    source = StreamInputDir(spark, tmp_path, schema.CUSTOMER_REQUESTS)
    job = writes.customer_stream(source.stream)
    emails = ["ilsa@post.example", "new@post.example"]
    source.deliver(
        *[
            make_request(8 + n, 80, email=email, name="Newer")
            for n, email in enumerate(emails)
        ]
    )
    ids = collect_sorted_values(job.catch_up(store).shop.customers, "customer_id")
    source.deliver(
        *[
            make_request(n, 10, email=email, name="Older", phone="555-0199")
            for n, email in enumerate(emails)
        ]
    )
    customers = customers_with_seqs(job.catch_up(store))
    assert collect_sorted_values(customers, "customer_id") == ids
    assert sorted(
        collect_tuples(
            customers.dropna(subset=["last_seq"]),
            "last_seq",
            "name",
            "phone",
            "created_at",
        )
    ) == [
        (8, "Newer", None, NOW),
        (9, "Newer", None, NOW + timedelta(minutes=10)),
    ]


def test_late_request_for_deleted_customer_inserts_full_row(spark, store, tmp_path):
    source = StreamInputDir(spark, tmp_path, schema.CUSTOMER_REQUESTS)
    job = writes.customer_stream(source.stream)
    source.deliver(make_request(2, email="new@post.example", name="Newer"))
    version = job.catch_up(store)
    version.commit(
        delete(
            version.shop, schema.CUSTOMERS, version.shop.customers.select("email")
        ).changes
    )
    source.deliver(make_request(1, email="new@post.example", name="Older"))
    assert collect_sorted_values(job.catch_up(store).shop.customers, "name") == [
        "Older"
    ]


def test_status_board_removes_and_restores_orders_by_latest_status(
    spark, store, tmp_path
):
    source = StreamInputDir(spark, tmp_path, schema.STATUS_REQUESTS)
    job = boards.status_board(make_small_shop(spark), source.stream)
    for seq, status, expected in [
        (5, "SHIPPED", ["o3"]),
        (3, "PENDING", ["o3"]),
        (6, "PENDING", ["o1", "o3"]),
    ]:
        source.deliver(
            make_request(seq, order_id="o1", new_status=status),
            make_request(9, order_id="o1"),
        )
        assert (
            collect_sorted_values(job.catch_up(store).read(job.name), "order_id")
            == expected
        )


def test_backlog_handles_payment_before_lines_and_reopens_balance_on_new_line(
    spark, store, tmp_path
):
    lines = StreamInputDir(spark, tmp_path, schema.LINES)
    payments = StreamInputDir(spark, tmp_path, schema.PAYMENTS)
    job = boards.live_backlog(make_small_shop(spark), lines.stream, payments.stream)
    steps = [
        (payments, payment("y1", "o1", "10.00"), []),
        (lines, line("l1", "o1", "p1", 3, "5.00"), [("o1", 15, 10, 5)]),
        (payments, payment("y2", "o1", "5.00"), []),
        (lines, line("l2", "o1", "p1", 1, "2.00"), [("o1", 17, 15, 2)]),
    ]
    for source, record, expected in steps:
        source.deliver(record)
        assert collect_tuples(job.catch_up(store).read(job.name)) == expected


def test_late_request_merges_two_sessions(spark, store, tmp_path):
    source = StreamInputDir(spark, tmp_path, schema.ORDER_REQUESTS)
    job = live_sessions(source.stream)
    source.deliver(
        make_request(1, 0, email="a", quantity=2),
        make_request(3, 60, email="a", quantity=-1),
    )
    assert job.catch_up(store).read(job.name).count() == 2
    source.deliver(
        make_request(2, 30, email="a"), make_request(1, 0, email="a", quantity=2)
    )
    assert collect_tuples(job.catch_up(store).read(job.name)) == [
        ("a", NOW, NOW + timedelta(hours=1), 3, 2)
    ]


def test_reminder_is_cleared_permanently_and_only_by_payment_within_window(
    spark, store, tmp_path
):
    orders = StreamInputDir(spark, tmp_path, schema.ORDERS)
    payments = StreamInputDir(spark, tmp_path, schema.PAYMENTS)
    job = live_reminders(orders.stream, payments.stream)
    epsilon = timedelta(microseconds=1)
    window_start = NOW - timedelta(hours=24)
    window_end = NOW + timedelta(hours=168)

    def pay_and_get_reminders(*payment_events):
        payments.deliver(
            *[
                payment("y", order_id, "1.00", paid_at)
                for order_id, paid_at in payment_events
            ]
        )
        return collect_sorted_values(job.catch_up(store).read(job.name), "order_id")

    assert (
        pay_and_get_reminders(
            ("early", window_start), ("never", window_start - epsilon)
        )
        == []
    )
    orders.deliver(
        order("early"), order("late"), order("never"), order("void", status="CANCELLED")
    )
    assert pay_and_get_reminders() == ["late", "never"]
    assert pay_and_get_reminders(
        ("late", window_end),
        ("never", window_end + epsilon),
        ("never", utc("2020-01-01")),
    ) == ["never"]
    assert pay_and_get_reminders(
        ("early", window_end + epsilon), ("late", window_start - epsilon)
    ) == ["never"]

"""End-to-end tests that run CLI commands in sequence, as an operator would."""

from pathlib import Path

import pytest

from ordermill import Store, schema
from ordermill.cli import main
from ordermill.plans.reporting import get_report_store
from ordermill.reports.registry import DATED_REPORTS, REPORTS
from ordermill.sources.csv_dump import require_matching_control_totals
from ordermill.sources.tables import table_path
from tests.support import (
    NOW,
    populate_store,
    make_sequenced_requests,
    make_small_shop,
    collect_tuples,
    collect_sorted_values,
    write_records,
)


def run(*args, **options):
    flags = [
        token
        for name, value in options.items()
        for token in (f"--{name.replace('_', '-')}", str(value))
    ]
    return main([*args, *flags])


def test_daily_workflow_end_to_end(spark, data_root, store, tmp_path):
    input_dir = data_root / "sf0.001"
    store_root = store.root
    assert run("publish", "--strict", input=input_dir, store=store_root) == 0
    assert (
        run("load", input=input_dir, store=store_root, source="north", as_of=NOW) == 0
    )
    assert (
        run(
            "lifecycle",
            store=store_root,
            feeds=input_dir,
            output=tmp_path / "lifecycle",
            as_of=NOW,
        )
        == 0
    )
    assert run("apply", "pay_latest_order", store=store_root, feeds=input_dir) == 0
    assert (
        run(
            "maintain",
            "--product",
            "Bookend",
            "oak",
            "19.5",
            store=store_root,
            feeds=input_dir,
            as_of=NOW,
        )
        == 0
    )
    assert run("compact", store=store_root) == 0
    assert run("audit", store=store_root) == 0
    assert store.latest().number == 6
    require_matching_control_totals(store.version(5).shop, store.latest().shop)

    assert run("dump", store=store_root, output=tmp_path / "dump") == 0
    assert run("restore", input=tmp_path / "dump", store=tmp_path / "copy") == 0
    require_matching_control_totals(
        store.latest().shop, Store(spark, str(tmp_path / "copy")).latest().shop
    )
    statement = "SELECT material FROM shop_products WHERE name = :n AND base_price = :p AND created_at = :t"
    bind_params = dict(text="n=Bookend", number="p=19.50", time=f"t={NOW}")
    assert (
        run(
            "sql",
            statement,
            store=store_root,
            output=tmp_path / "answer",
            **bind_params,
        )
        == 0
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "answer"))) == [("oak",)]


def test_read_commands_accept_unversioned_data_directory(spark, data_root, tmp_path):
    input_dir = data_root / "sf0.001"
    assert run("report", store=input_dir, output=tmp_path, as_of=NOW) == 0
    assert get_report_store(spark, str(tmp_path), NOW).latest().tables.keys() == {
        "revenue",
        "top_products",
        "backlog",
    }
    for command in ("export", "sample"):
        assert run(command, store=input_dir, output=tmp_path / command) == 0
        assert Store(spark, str(tmp_path / command)).latest().number == 1


@pytest.mark.parametrize(
    "name", [*REPORTS, *DATED_REPORTS, "identity_groups", "bought_together"]
)
def test_analyze_writes_output(spark, data_root, tmp_path, name):
    assert (
        run(
            "analyze",
            name,
            store=data_root / "sf0.001",
            output=tmp_path / name,
            as_of=NOW,
        )
        == 0
    )
    assert not spark.read.parquet(str(tmp_path / name)).isEmpty()


def test_model_uses_as_of_as_training_cutoff(spark, data_root, store):
    assert (
        run(
            "model",
            "forecast_daily_revenue",
            store=data_root / "sf0.001",
            output=store.root,
            as_of=NOW,
        )
        == 0
    )
    assert (
        collect_sorted_values(store.latest().read("predictions"), "day")[0]
        == NOW.date()
    )


def test_stream_processes_available_feed_files(spark, store, tmp_path):
    populate_store(store, make_small_shop(spark))
    feed_dir = Path(table_path(tmp_path, schema.STATUS_REQUESTS))
    feed_dir.mkdir()
    requests = make_sequenced_requests([dict(order_id="o1", new_status="SHIPPED")])
    write_records(feed_dir / "monday.parquet", schema.STATUS_REQUESTS, requests)
    assert run("stream", "status_board", store=store.root, feeds=tmp_path) == 0
    assert collect_sorted_values(store.latest().read("status_board"), "order_id") == [
        "o3"
    ]


def test_invalid_input_exits_with_error_status(spark, data_root, store):
    feeds_dir = data_root / "sf0.001"
    assert run("apply", "place_orders", store=store.root, feeds=feeds_dir) == 1
    populate_store(store, make_small_shop(spark))
    assert (
        run(
            "maintain",
            "--product",
            "Bookend",
            "oak",
            "cheap",
            store=store.root,
            feeds=feeds_dir,
        )
        == 1
    )
    assert store.latest().number == 1
    assert run("maintain", store=store.root, feeds=feeds_dir) == 0
    assert run("sql", "SELECT * FROM no_such_table", store=store.root) == 1
    with pytest.raises(SystemExit):
        run("sql", "SELECT :n", store=store.root, number="n=many")

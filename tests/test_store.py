"""Tests for the versioned store, scratch tables, schema validation, CSV dumps and SQL queries."""

from functools import partial
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql.functions import assert_true, col

from ordermill import Change, Store
from ordermill.cli import main
from ordermill.functions.times import utc
from ordermill.operators.constraints import ConstraintViolationError, require_parents
from ordermill.plans.differences import diff_table
from ordermill.schema import LINES, ORDERS, PAYMENTS, TABLES
from ordermill.session import run_concurrently
from ordermill.sources import csv_dump, scratch
from ordermill.sources.store import ConcurrentWriteError, Rewrite
from ordermill.sources.tables import (
    SchemaMismatchError,
    create_literal_df,
    read_verified_table,
    table_path,
)
from ordermill.sources.views import NotAQueryError, run_sql
from tests.support import (
    assert_records_equal,
    populate_store,
    create_df,
    line,
    order,
    collect_dicts,
    settings,
    make_small_shop,
    collect_tuples,
    collect_sorted_values,
)


def test_every_version_stays_readable(spark, store):
    version = store.latest()
    for number in range(1, 10):
        version = (
            version.publish({})
            if number > 3
            else version.commit({"ids": Change(spark.range(number))})
        )
        assert store.latest().number == number
    assert [store.version(number).read("ids").count() for number in (1, 2, 3, 9)] == [
        1,
        3,
        6,
        6,
    ]


def test_pruning_old_versions_preserves_latest(spark, store, tmp_path):
    store.latest().commit({"ids": Rewrite(spark.range(2))}).publish({})
    (tmp_path / "store" / "_versions" / "00000001.json").unlink()
    assert (store.latest().number, store.latest().read("ids").count()) == (2, 2)


def test_failed_commit_publishes_no_tables(spark, store):
    version = store.latest().commit(
        {"a": Rewrite(spark.range(1)), "b": Rewrite(spark.range(1))}
    )
    failing_df = spark.range(5).filter(assert_true(col("id") < 4, "disk full").isNull())
    with pytest.raises(Exception, match="disk full"):
        version.commit({"a": Rewrite(spark.range(5)), "b": Rewrite(failing_df)})
    assert store.latest().number == 1
    assert [store.latest().read(name).count() for name in "ab"] == [1, 1]


def test_conflicting_commit_raises_concurrent_write_error(spark, store):
    version = store.latest()
    version.commit({"ids": Rewrite(spark.range(1))})
    with pytest.raises(ConcurrentWriteError):
        version.commit({"ids": Rewrite(spark.range(2))})
    assert store.latest().read("ids").count() == 1


def test_write_conflict_is_retried_on_latest_version(spark, store):
    def append_after_concurrent_commit(version):
        if version.number == 0:
            version.commit({"ids": Change(spark.range(1))})
        return version.commit({"ids": Change(spark.range(1, 2))})

    assert collect_sorted_values(
        store.advance(append_after_concurrent_commit).read("ids"), "id"
    ) == [0, 1]


def test_version_that_fails_validation_is_not_published(spark, store):
    with pytest.raises(ConstraintViolationError):
        store.latest().commit(
            {LINES.name: Change(make_small_shop(spark).lines)}, validate=require_parents
        )
    assert store.latest().number == 0


def test_incremental_commit_does_not_read_or_list_existing_files(spark, tmp_path):
    root = tmp_path / "a store at 100%"
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        before = (
            Store(spark, str(root)).latest().commit({"ids": Rewrite(spark.range(1000))})
        )
    contents = {file: file.read_bytes() for file in (root / "ids").rglob("*.parquet")}
    for file in contents:
        file.write_text("Made unreadable for this test.")
    after = before.commit(
        {"ids": Change(added=spark.range(1000, 1001), removed=spark.range(1))}
    )
    for file, content in contents.items():
        file.write_bytes(content)
    assert (
        len(contents) == 1000
        and (root / "_versions" / "00000002.json").stat().st_size < 1000
    )
    assert collect_sorted_values(after.read("ids"), "id") == list(range(1, 1001))


def test_rows_can_be_deleted_by_different_keys_and_reinserted(spark, store):
    def make_df(*values):
        return create_literal_df(spark, values, "id int, kind string")

    steps = [
        (
            Change(
                added=make_df((1, "a"), (2, "a"), (3, "b")),
                removed=make_df((1, "")).select("id"),
            ),
            ["1a", "2a", "3b"],
        ),
        (
            Change(added=make_df((1, "b")), removed=make_df((1, "")).select("id")),
            ["1b", "2a", "3b"],
        ),
        (Change(removed=make_df((0, "b")).select("kind")), ["2a"]),
        (Change(added=make_df((3, "b"), (1, "a"))), ["1a", "2a", "3b"]),
        (Change(removed=make_df((2, "a"), (3, "a"))), ["1a", "3b"]),
    ]
    versions = [store.latest().commit({"rows": change}) for change, _ in steps]
    actual = [
        sorted(f"{row.id}{row.kind}" for row in version.read("rows").collect())
        for version in versions
    ]
    assert actual == [expected for _, expected in steps]


def test_diff_table_returns_only_changed_rows(spark, store):
    before = populate_store(store, make_small_shop(spark))
    added_df = create_df(spark, ORDERS, [order("o1", notes="Gift wrap"), order("o4")])
    removed_df = before.shop.orders.select("order_id").filter(
        "order_id IN ('o1', 'o2')"
    )
    after = before.commit({ORDERS.name: Change(added_df, removed_df)})
    changes = collect_tuples(
        diff_table(before, after, ORDERS), "order_id", "change", "after.notes"
    )
    assert sorted(changes) == [
        ("o1", "update", "Gift wrap"),
        ("o2", "delete", None),
        ("o4", "insert", None),
    ]
    assert diff_table(after, after, ORDERS).inputFiles() == []
    assert (
        collect_sorted_values(diff_table(store.version(0), before, ORDERS), "change")
        == ["insert"] * 3
    )


def local_files(rows):
    return [Path(unquote(urlparse(file).path)) for file in rows.inputFiles()]


def test_scratch_tables_use_shared_dir_and_scope_deletes_only_its_own_files(spark):
    unscoped_files = local_files(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        (scoped_files,) = map(
            local_files, run_concurrently(spark, scratch.materialize, [spark.range(3)])
        )
    assert all(
        file.is_relative_to(spark.conf.get(scratch.CHECKPOINT_SETTING))
        for file in unscoped_files + scoped_files
    )
    assert {file.exists() for file in unscoped_files} == {True}
    assert {file.exists() for file in scoped_files} == {False}


def test_cluster_without_shared_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_dir(spark)


def test_missing_and_mistyped_columns_raise_schema_mismatch(spark, tmp_path):
    payments = (
        make_small_shop(spark)
        .payments.drop("method")
        .withColumn("amount", col("amount").cast("double"))
    )
    payments.write.parquet(table_path(tmp_path, PAYMENTS))
    with pytest.raises(
        SchemaMismatchError, match="amount .* is double; method .* is missing"
    ):
        read_verified_table(spark, str(tmp_path), PAYMENTS)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "NULL",
        "\\N",
        " a ",
        "a\r\nb",
        "\r",
        "\n",
        '"',
        '""',
        '"a"b',
        "\\",
        '\\"',
        "a,b",
        "\t",
    ]
    texts += ["#x", "\ufeffa", "\x00", 'a\x00"b', "é😀", "\u2028", "x" * 100_000]
    lines = [
        line(f"t{n}", "o1", "p1", 1, "0.10", custom_text=text, specs=text)
        for n, text in enumerate(texts)
    ]
    timestamp = utc("2025-03-09 02:30:00.000001")
    orders = [
        order(text, order_date=timestamp, status=text, notes=text) for text in texts[1:]
    ]
    shop = make_small_shop(spark, orders=orders, lines=lines)
    restored = csv_dump.dump(spark, shop, str(tmp_path))
    for table in TABLES:
        assert_records_equal(collect_dicts(restored[table]), collect_dicts(shop[table]))


def test_control_totals_detect_dump_mismatch(spark):
    shop = make_small_shop(spark)
    with pytest.raises(csv_dump.DumpMismatchError, match=LINES.name):
        csv_dump.require_matching_control_totals(
            shop, shop.replacing({LINES: shop.lines.fillna({"font": ""})})
        )


def test_bound_parameters_are_treated_as_literals(spark):
    injection_payload = "x' OR '1'='1"  # Synthetic SQL injection attempt.
    run_query = partial(
        run_sql,
        spark,
        make_small_shop(spark, orders=[order("o4", notes=injection_payload)]),
    )
    assert collect_tuples(
        run_query(
            "SELECT order_id FROM shop_orders WHERE notes = :note",
            {"note": injection_payload},
        )
    ) == [("o4",)]
    statement = "SELECT payment_id FROM shop_payments WHERE amount > ? AND paid_at >= ? ORDER BY 1 LIMIT ?"
    assert collect_tuples(run_query(statement, [10, utc("2025-10-01"), 1])) == [("y1",)]


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO shop_payments SELECT * FROM shop_payments",
        "INSERT OVERWRITE shop_payments VALUES ('y', 'o', -1, 'card', now())",
        "WITH copies AS (SELECT * FROM shop_payments) INSERT INTO shop_payments SELECT * FROM copies",
        "FROM shop_payments INSERT INTO shop_payments SELECT *",
        "SELECT 1; DROP VIEW shop_payments",
        "EXECUTE IMMEDIATE 'INSERT INTO shop_payments SELECT * FROM shop_payments'",
        "BEGIN INSERT INTO shop_payments SELECT * FROM shop_payments; END",
        "CREATE TABLE copied USING parquet AS SELECT * FROM shop_payments",
        "SET spark.sql.ansi.enabled = false",
    ],
)
def test_run_sql_allows_only_read_only_queries(spark, store, tmp_path, statement):
    shop = (
        store.latest()
        .commit({PAYMENTS.name: Rewrite(make_small_shop(spark).payments)})
        .shop
    )
    files = sorted(tmp_path.rglob("*"))
    with pytest.raises(NotAQueryError):
        run_sql(spark, shop, statement)
    assert main(["sql", statement, "--store", store.root]) == 1
    assert sorted(tmp_path.rglob("*")) == files
    assert (
        run_sql(
            spark,
            shop,
            "WITH paid AS (SELECT * FROM shop_payments) SELECT * FROM paid;",
        ).count()
        == 3
    )

"""Tests for the physical plan properties that determine performance at scale."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, sequence, when

from ordermill import Change, read_shop
from ordermill.functions.times import utc
from ordermill.operators.keyed import join_aggregate, filter_by_batch_keys
from ordermill.plans import lookups, publishing
from ordermill.plans.queries import LOOKUP_PRODUCT_NAME, bucketed_order_balances
from ordermill.presets import WALK_IN_EMAIL
from ordermill.reports import queries
from ordermill.schema import LINES, ORDERS, PAYMENTS
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import table_path
from tests.support import settings

BROADCAST_DISABLED_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def final_plan(capsys):
    """Provide a function that executes a DataFrame and returns its final adaptive query execution (AQE) plan."""

    def execute_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return execute_and_explain


@pytest.fixture
def tables(spark, data_root):
    with settings(
        spark, {**BROADCAST_DISABLED_CONF, "spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield str(data_root / "sf0.01")


@pytest.mark.parametrize(
    ("query", "pushed", "bound"),
    [
        (
            queries.revenue_by_month,
            "GreaterThanOrEqual(paid_at,",
            ">= 2025-04-30 12:00:00",
        ),
        (
            queries.top_products_in_range,
            "LessThanOrEqual(order_date,",
            "<= 2025-10-31 00:00:00",
        ),
        (
            queries.top_products_since,
            "GreaterThanOrEqual(order_date,",
            ">= 2025-08-02 12:00:00",
        ),
        (
            queries.trailing_period_totals,
            "GreaterThanOrEqual(paid_at,",
            ">= 2024-10-31 12:00:00",
        ),
        (queries.open_order_backlog, "In(status,", "[IN_PRODUCTION,PENDING]"),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, tables, final_plan, query, pushed, bound
):
    plan = final_plan(query(spark, tables))
    assert pushed in plan and bound in plan
    assert not re.search("notes|custom_text|specs", plan)
    assert not re.search("Broadcast|Cartesian|EvalPython", plan)


def test_bloom_filter_drops_closed_order_lines_before_shuffle(
    spark, tables, final_plan
):
    with settings(
        spark,
        {
            "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"
        },
    ):
        plan = final_plan(queries.open_order_backlog(spark, tables))
    assert re.search(
        r"partial_sum\(.*quantity.*\n(.*Project.*\n)?.*might_contain", plan
    )


def test_order_balances_shuffle_each_table_once(spark, tables, final_plan):
    assert final_plan(queries.order_balances(spark, tables)).count("Exchange") == 3


def test_bucketed_order_balances_avoid_shuffle(spark, tables, final_plan):
    assert "Exchange" not in final_plan(bucketed_order_balances(spark, tables))


def test_skewed_order_causes_no_shuffle_or_bucket_skew(
    spark, tables, tmp_path, final_plan
):
    shop = read_shop(spark, tables)
    replicated_df = shop.lines.withColumn("copy", explode(sequence(lit(1), lit(20))))
    skewed_df = replicated_df.withColumn(
        "order_id", when(col("copy") > 10, "huge").otherwise(col("order_id"))
    ).drop("copy")
    for table, df in {
        LINES: skewed_df,
        ORDERS: shop.orders,
        PAYMENTS: shop.payments,
    }.items():
        df.write.parquet(table_path(tmp_path, table))
    balances_df = bucketed_order_balances(spark, str(tmp_path))
    assert "Exchange" not in final_plan(balances_df)
    row_counts = [pq.read_table(file).num_rows for file in balances_df.inputFiles()]
    assert max(row_counts) < 2 * min(row_counts)


def test_join_aggregate_splits_skewed_partition(spark, final_plan):
    skewed_df = spark.range(0, 300_000, numPartitions=8).withColumn(
        "key", greatest(F.hash("id"), lit(0))
    )
    agg_df = skewed_df.groupBy("key").agg(F.min("id").alias("first"))
    with settings(spark, {**BROADCAST_DISABLED_CONF, **LOW_SKEW_THRESHOLD_CONF}):
        assert "skew=true" in final_plan(
            join_aggregate(skewed_df, agg_df, "key").agg(
                F.sum(col("id") - col("first"))
            )
        )


def test_small_batch_lookup_avoids_table_shuffle(spark, tables, final_plan):
    lines_df = read_shop(spark, tables).lines
    batch_df = materialize(lines_df.select("order_id").limit(10))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        plan = final_plan(filter_by_batch_keys(lines_df, batch_df, "order_id"))
    assert "Exchange" not in plan.split("shop_order_items")[0]


def test_customer_lookup_supports_data_skipping(spark, tables, store, final_plan):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        version = store.adopt(tables)
        shop = version.commit(
            publishing.build_clustered_rewrites(version.shop, [ORDERS])
        ).shop
    ids_per_file = [
        pq.read_table(file)["customer_id"].to_pylist()
        for file in sorted(shop.orders.inputFiles())
    ]
    ids_in_file_order = [
        customer_id for file_ids in ids_per_file for customer_id in file_ids
    ]
    assert len(ids_per_file) == 8 and ids_in_file_order == sorted(ids_in_file_order)
    date_range = utc("2025-01-01"), utc("2025-10-31")
    assert "EqualTo(customer_id," in final_plan(
        lookups.get_customer_orders(shop, WALK_IN_EMAIL, *date_range)
    )
    assert lookups.get_customer_orders(
        shop, "nobody@post.example", *date_range
    ).isEmpty()


def find_candidate_files(df, column, value):
    """Count the input files that a scan cannot skip because the column's min/max range includes the value."""
    values_per_file = [
        pq.read_table(file)[column].to_pylist() for file in df.inputFiles()
    ]
    return sum(min(values) <= value <= max(values) for values in values_per_file)


def test_order_and_product_lookups_support_data_skipping(
    spark, tables, store, final_plan
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        version = store.adopt(tables)
        version.commit(
            publishing.build_clustered_rewrites(version.shop, [LINES, PAYMENTS])
        )
        version = lookups.save_lines_by_product(store)
    lines_df = lookups.get_product_lines(version, LOOKUP_PRODUCT_NAME)
    sample_line = lines_df.first()
    details_df = lookups.get_order_details(
        version.shop, [sample_line.order_id, sample_line.order_id, "unknown"]
    )
    assert re.search(
        r"PushedFilters: \[.*(In|EqualTo)\(product_id,", final_plan(lines_df)
    )
    assert final_plan(details_df).count("PushedFilters: [In(order_id,") == 2
    assert (
        len(lines_df.inputFiles()) == 8
        and find_candidate_files(lines_df, "product_id", sample_line.product_id) <= 2
    )
    assert (
        len(details_df.inputFiles()) == 16
        and find_candidate_files(details_df, "order_id", sample_line.order_id) <= 4
    )
    assert lookups.get_product_lines(version, LOOKUP_PRODUCT_NAME.lower()).isEmpty()
    updated_version = version.commit(
        {LINES.name: Change(removed=lines_df.select(LINES.key))}
    )
    assert lookups.get_product_lines(updated_version, LOOKUP_PRODUCT_NAME).isEmpty()

"""Customer and order change history, reconstructed from the request feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    lit,
    struct,
)

from ordermill.functions import times
from ordermill.operators.keyed import deduplicate_requests, union_by_name
from ordermill.operators.running import with_running_metrics
from ordermill.shop import Shop
from ordermill.sources.scratch import materialize


def customer_history(shop: Shop, customer_requests: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of name and phone per email, with version numbers and validity ranges.

    The stored customer comes first, followed by the valid requests in `seq` order. A request that changes
    neither name nor phone does not create a new version.
    """
    existing = shop.customers.select(
        "email", "name", "phone", col("created_at").alias("valid_from")
    )
    updates = deduplicate_requests(
        customer_requests.dropna(subset=["name", "email"])
    ).select("seq", "email", "name", "phone", col("requested_at").alias("valid_from"))
    tracked_fields = struct("name", "phone")
    records = with_running_metrics(
        union_by_name([existing, updates]),
        ["email"],
        [asc_nulls_first("seq")],
        previous={"before": tracked_fields},
    )
    # In descending order, the previous row is the version that superseded the current one.
    versions = with_running_metrics(
        records.filter(~tracked_fields.eqNullSafe(col("before"))),
        keys=["email"],
        order=[desc_nulls_last("seq")],
        number="age",
        totals={"versions": lit(1)},
        previous={"valid_to": col("valid_from")},
    )
    version = col("versions") - col("age") + 1
    return versions.select(
        "email", version.alias("version"), "name", "phone", "valid_from", "valid_to"
    )


def status_transitions(shop: Shop, status_requests: DataFrame) -> DataFrame:
    """Count the status transitions of stored orders, with the mean and maximum hours since the previous one."""
    requests = materialize(
        deduplicate_requests(status_requests.dropna(subset=["new_status"]))
        .join(shop.orders, "order_id")
        .select(
            "order_id",
            "seq",
            "requested_at",
            "status",
            col("new_status").alias("to_status"),
        )
    )
    transitions = (
        with_running_metrics(
            requests, ["order_id"], ["seq"], previous={"from_status": col("to_status")}
        )
        .withColumn("from_status", coalesce("from_status", "status"))
        .filter(col("from_status") != col("to_status"))
    )
    elapsed_hours = (
        times.micros_between("last_moved_at", "requested_at") / times.MICROS_PER_HOUR
    )
    return (
        with_running_metrics(
            transitions,
            ["order_id"],
            ["seq"],
            previous={"last_moved_at": col("requested_at")},
        )
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("move_count"),
            count_distinct("order_id").alias("order_count"),
            avg(elapsed_hours).alias("mean_hours"),
            F.max(elapsed_hours).alias("max_hours"),
        )
    )

"""Idempotent merges: however requests are ordered or batched, the result matches applying each once in `seq` order.

Alongside the shop's tables, the store tracks the `seq` values applied to each row. Stale and duplicate requests
are no-ops, so late arrivals and replays are safe and no log of processed requests is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when
from pyspark.sql.types import StructType

from ordermill.functions.ids import generate_uuid
from ordermill.operators.constraints import value_constraint_error
from ordermill.operators.keyed import (
    get_latest_per_key,
    deduplicate_requests,
    filter_by_batch_keys,
)
from ordermill.operators.writes import WriteResult, filter_accepted, rejected
from ordermill.schema import CUSTOMERS, ORDERS
from ordermill.session import run_concurrently
from ordermill.shop import Change
from ordermill.sources.scratch import materialize
from ordermill.sources.store import Store, Version

# State table: the highest seq applied per email, plus the lowest for customers created by a request.
CUSTOMER_SEQS = "customer_seqs"
# State table: the highest seq applied per order.
ORDER_SEQS = "order_seqs"
QUARANTINE_TABLES = ("customer_requests_rejected", "status_requests_rejected")


def apply_incremental_batch(
    store: Store, customer_requests: DataFrame, status_requests: DataFrame
) -> Version:
    """Commit one batch of both feeds as a single version. No version is published if nothing changes."""

    def apply_batch(version: Version) -> Version:
        def compute_feed_changes(job: tuple) -> dict[str, Change]:
            merge_fn, requests, quarantine_table = job
            result = merge_fn(version, requests)
            quarantined = version.read_or_empty(
                quarantine_table, result.rejected.schema
            )
            new_rejects = materialize(
                deduplicate_requests(result.rejected).join(
                    quarantined, "seq", "left_anti"
                )
            )
            is_noop = result.returned.isEmpty() and new_rejects.isEmpty()
            return (
                {}
                if is_noop
                else {**result.changes, quarantine_table: Change(added=new_rejects)}
            )

        jobs = zip(
            (merge_customers, merge_statuses),
            (customer_requests, status_requests),
            QUARANTINE_TABLES,
            strict=True,
        )
        customer_changes, status_changes = run_concurrently(
            store.spark, compute_feed_changes, jobs
        )
        return (
            version.commit(customer_changes | status_changes)
            if customer_changes or status_changes
            else version
        )

    return store.advance(apply_batch)


def merge_customers(version: Version, requests: DataFrame) -> WriteResult:
    """Upsert by email. The highest `seq` sets name and phone; the lowest sets a new customer's `created_at`."""
    validated = requests.withColumn(
        "fault", value_constraint_error(CUSTOMERS.pick("name", "email"))
    )
    earliest = F.min(struct("seq", "requested_at"))
    latest = F.max(struct("seq", "name", "phone"))
    updates = (
        filter_accepted(validated)
        .groupBy("email")
        .agg(earliest.alias("first"), latest.alias("last"))
    )
    is_new = col("customer_id").isNull()
    is_earliest = is_new | (col("first.seq") < col("first_seq"))
    is_latest = is_new | col("last_seq").isNull() | (col("last.seq") > col("last_seq"))
    earliest_columns = {"created_at": "first.requested_at", "first_seq": "first.seq"}
    latest_columns = {
        "name": "last.name",
        "phone": "last.phone",
        "last_seq": "last.seq",
    }
    merged = materialize(
        updates.join(
            filter_by_batch_keys(version.shop.customers, requests, "email"),
            "email",
            "left",
        )
        .join(
            filter_by_batch_keys(_read_customer_seqs(version), requests, "email"),
            "email",
            "left",
        )
        .filter(is_earliest | is_latest)
        .select(
            "email",
            coalesce("customer_id", generate_uuid("email")).alias("customer_id"),
            *[
                when(is_earliest, col(src)).otherwise(col(c)).alias(c)
                for c, src in earliest_columns.items()
            ],
            *[
                when(is_latest, col(src)).otherwise(col(c)).alias(c)
                for c, src in latest_columns.items()
            ],
        )
    )
    emails = merged.select("email")
    changes = {
        CUSTOMERS.name: Change(added=merged.select(CUSTOMERS.columns), removed=emails),
        CUSTOMER_SEQS: Change(
            added=merged.select("email", "first_seq", "last_seq"), removed=emails
        ),
    }
    return WriteResult(changes, merged, rejected(validated, requests.columns))


def merge_statuses(version: Version, requests: DataFrame) -> WriteResult:
    """Update each existing order to the status with the highest `seq` seen so far. Unknown orders are ignored."""
    validated = requests.withColumn(
        "fault", when(col("new_status").isNull(), "not_null")
    )
    updates = get_latest_per_key(
        filter_accepted(validated).select("order_id", "seq", "new_status"),
        "order_id",
        "seq",
    )
    merged = materialize(
        version.shop.orders.join(updates, "order_id")
        .join(
            filter_by_batch_keys(_read_order_seqs(version), requests, "order_id"),
            "order_id",
            "left",
        )
        .filter(col("last_seq").isNull() | (col("seq") > col("last_seq")))
        .withColumns({"status": col("new_status"), "last_seq": col("seq")})
        .select(*ORDERS.columns, "last_seq")
    )
    order_ids = merged.select("order_id")
    changes = {
        ORDERS.name: Change(added=merged.select(ORDERS.columns), removed=order_ids),
        ORDER_SEQS: Change(
            added=merged.select("order_id", "last_seq"), removed=order_ids
        ),
    }
    return WriteResult(changes, merged, rejected(validated, requests.columns))


def customers_with_seqs(version: Version) -> DataFrame:
    """Return all customers with the `first_seq` and `last_seq` applied by `merge_customers`."""
    return version.shop.customers.join(_read_customer_seqs(version), "email", "left")


def orders_with_seqs(version: Version) -> DataFrame:
    """Return all orders with the `last_seq` applied by `merge_statuses`."""
    return version.shop.orders.join(_read_order_seqs(version), "order_id", "left")


def _read_customer_seqs(version: Version) -> DataFrame:
    return version.read_or_empty(
        CUSTOMER_SEQS,
        StructType.fromDDL("email string, first_seq bigint, last_seq bigint"),
    )


def _read_order_seqs(version: Version) -> DataFrame:
    return version.read_or_empty(
        ORDER_SEQS, StructType.fromDDL("order_id string, last_seq bigint")
    )

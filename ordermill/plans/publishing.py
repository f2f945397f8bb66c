"""Publish full tables, with auditing, clustering for lookups, or sampling."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from ordermill.operators.constraints import (
    audit,
    require_no_violations,
    require_parents,
)
from ordermill.operators.keyed import union_by_name
from ordermill.schema import CUSTOMERS, TABLES, Table
from ordermill.shop import Shop
from ordermill.sources.scratch import materialize
from ordermill.sources.store import Rewrite, Store, Version
from ordermill.sources.tables import cluster_by_range

VIOLATIONS = "violations"


def publish_shop(store: Store, shop: Shop, strict: bool = False) -> Version:
    """Publish the five shop tables, clustered for lookups, and a `violations` table as one version.

    No rows are dropped or modified. With `strict`, any violation raises and nothing is published.
    """
    violations = audit(shop)
    if strict:
        violations = materialize(violations)
        require_no_violations(violations, "The tables break their rules")
    return store.latest().commit(
        {**build_clustered_rewrites(shop, TABLES), VIOLATIONS: Rewrite(violations)}
    )


def compact(store: Store) -> Version:
    """Rewrite every table into evenly sized files, purging deleted rows and reclustering the shop tables."""

    def rewrite_tables(version: Version) -> Version:
        rewrites = {
            name: Rewrite(
                version.read(name).hint("rebalance"), files.by_month, files.file_format
            )
            for name, files in version.tables.items()
        }
        rewrites |= build_clustered_rewrites(
            version.shop, [table for table in TABLES if table.name in rewrites]
        )
        return version.publish(version.write(rewrites), same_rows=True)

    return store.advance(rewrite_tables)


def build_clustered_rewrites(shop: Shop, tables: Iterable[Table]) -> dict[str, Rewrite]:
    """Return a Rewrite for each table, range-clustered by its layout columns."""
    return {
        table.name: Rewrite(cluster_by_range(shop[table], table)) for table in tables
    }


def profile_columns(shop: Shop) -> DataFrame:
    """Return row, null and exact distinct counts for every column of the five shop tables."""

    def profile_table(table: Table) -> DataFrame:
        column_stats = [
            struct(
                lit(table.name).alias("table_name"),
                lit(column).alias("column_name"),
                count("*").alias("row_count"),
                (count("*") - count(column)).alias("null_count"),
                count_distinct(column).alias("distinct_count"),
            )
            for column in table.columns
        ]
        return (
            shop[table]
            .agg(array(column_stats).alias("columns"))
            .select(inline("columns"))
        )

    return union_by_name(map(profile_table, TABLES))


def publish_sample(store: Store, shop: Shop, fraction: float, seed: int = 0) -> Version:
    """Publish about `fraction` of the customers with all their orders, lines and payments, plus all products.

    Sampling hashes the customer ID, so it is deterministic and independent of row order, and a larger
    fraction yields a superset of a smaller one. Raises RuleViolation if a sampled row is orphaned.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The fraction must lie between 0 and 1")
    is_sampled = (
        shiftrightunsigned(xxhash64(lit(seed), "customer_id"), 11) < fraction * 2**53
    )
    filtered_shop = shop.replacing({CUSTOMERS: shop.customers.filter(is_sampled)})
    sample = filtered_shop.narrowed_to(materialize(shop.orders.filter(is_sampled)))
    return store.latest().commit(
        {table.name: Rewrite(sample[table]) for table in TABLES},
        validate=require_parents,
    )

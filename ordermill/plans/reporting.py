"""Write sets of sorted reports, each to its own directory."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, desc_nulls_first

from ordermill.functions.times import format_path_timestamp
from ordermill.operators.running import with_row_number
from ordermill.reports.orders import open_order_backlog, order_summary
from ordermill.reports.products import top_products_in_range, top_products_since
from ordermill.reports.revenue import revenue_by_month
from ordermill.session import run_concurrently
from ordermill.shop import Shop
from ordermill.sources.store import Rewrite, Store, Version


class Report(NamedTuple):
    """A report's rows and their sort order, which must not produce ties."""

    rows: DataFrame
    order: Sequence[Column | str]


def run_reports(
    spark: SparkSession, shop: Shop, output_dir: str, as_of: datetime
) -> Version:
    """Write the standard `revenue`, `top_products` and `backlog` reports from the same snapshot and `as_of` time."""
    reports = {
        "revenue": Report(revenue_by_month(shop, as_of=as_of), ["month"]),
        "top_products": Report(
            top_products_in_range(shop, as_of), [desc("qty_sold"), "name"]
        ),
        "backlog": Report(
            open_order_backlog(shop), [desc_nulls_first("balance_due"), "order_id"]
        ),
    }
    return write_reports(spark, reports, output_dir, as_of)


def run_sales_reports(
    spark: SparkSession, shop: Shop, output_dir: str, as_of: datetime
) -> Version:
    """Write the `order_summary`, `revenue` and `top_products` reports after a batch of sales."""
    reports = {
        "order_summary": Report(order_summary(shop), [desc("order_id")]),
        "revenue": Report(revenue_by_month(shop, as_of=as_of), ["month"]),
        "top_products": Report(
            top_products_since(shop, as_of=as_of), [desc("qty_sold"), "name"]
        ),
    }
    return write_reports(spark, reports, output_dir, as_of)


def write_reports(
    spark: SparkSession, reports: Mapping[str, Report], output_dir: str, as_of: datetime
) -> Version:
    """Publish the reports as one version in the store from `get_report_store`, replacing any for the same `as_of`.

    Reading a report's files in filename order yields sorted rows. Readers that split the files do not
    preserve that order, so each row also has a `position` column.
    """

    def build_sorted_rewrite(report: Report) -> Rewrite:
        return Rewrite(
            with_row_number(report.rows, report.order, "position").orderBy("position")
        )

    tables = dict(
        zip(
            reports,
            run_concurrently(spark, build_sorted_rewrite, reports.values()),
            strict=True,
        )
    )
    return get_report_store(spark, output_dir, as_of).replace_outputs(tables)


def get_report_store(spark: SparkSession, output_dir: str, as_of: datetime) -> Store:
    """Return the store under `output_dir` that holds the reports for `as_of`."""
    return Store(spark, f"{output_dir}/{format_path_timestamp(as_of)}")

"""Run the shop's jobs from the command line, directly or through spark-submit."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from decimal import Decimal, InvalidOperation
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.times import utc
from ordermill.mining.registry import MINING_JOBS
from ordermill.models.registry import MODELS
from ordermill.operators.constraints import (
    ConstraintViolationError,
    audit,
    require_no_violations,
)
from ordermill.plans import (
    differences,
    documents,
    lifecycle,
    maintenance,
    mart,
    publishing,
    reporting,
)
from ordermill.reports.registry import DATED_REPORTS, REPORTS
from ordermill.schema import DELETE_REQUESTS
from ordermill.session import build_session
from ordermill.shop import Shop
from ordermill.sources import csv_dump
from ordermill.sources.store import ConcurrentWriteError, Store, Version
from ordermill.sources.tables import (
    SchemaMismatchError,
    create_literal_df,
    read_verified_table,
    table_path,
)
from ordermill.sources.views import NotAQueryError, run_sql
from ordermill.streaming.files import read_file_stream
from ordermill.streaming.registry import STREAMS
from ordermill.workflows.imports import build_sales_import_workflow
from ordermill.workflows.registry import WORKFLOWS
from ordermill.workflows.workflow import Workflow

logger = logging.getLogger(__name__)

FOLDER_OPTIONS = {
    "store": "folder of the versioned store; commands that only read also take a plain data folder",
    "input": "folder to read from",
    "feeds": "folder that holds each feed as NAME.parquet",
    "output": "folder to write to",
}


class EmptyStoreError(ValueError):
    """Raised when a command requires an existing store but the directory does not contain one."""


# Errors caused by invalid arguments or data. These are logged without a stack trace.
EXPECTED_ERRORS = (
    AnalysisException,
    ConcurrentWriteError,
    EmptyStoreError,
    NotAQueryError,
    ConstraintViolationError,
    SchemaMismatchError,
    csv_dump.DumpMismatchError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    if "as_of" in args:
        logger.info("The clock is %s", args.as_of.isoformat())
    try:
        version = args.run(build_session(master=args.master), args)
    except EXPECTED_ERRORS as error:
        logger.error("%s", error)
        return 1
    if version is not None:
        logger.info("%s is at version %d", version.store.root, version.number)
    return 0


def _publish(spark: SparkSession, args: Namespace) -> Version:
    """Audit the five Parquet tables in a data directory and publish them as a new store version."""
    shop = Shop(partial(read_verified_table, spark, args.input))
    return publishing.publish_shop(Store(spark, args.store), shop, args.strict)


def _restore(spark: SparkSession, args: Namespace) -> Version:
    """Restore a CSV dump as a new store version, failing on any constraint violation."""
    return publishing.publish_shop(
        Store(spark, args.store), csv_dump.restore(spark, args.input), strict=True
    )


def _load(spark: SparkSession, args: Namespace) -> Version:
    """Load import records from a directory into a new or existing store."""
    return _run_workflow(
        build_sales_import_workflow(args.source, args.as_of),
        Store(spark, args.store),
        args.input,
    )


def _apply(spark: SparkSession, args: Namespace) -> Version:
    """Run one workflow on the unprocessed requests in its feed."""
    return _run_workflow(
        WORKFLOWS[args.workflow], _open_existing_store(spark, args), args.feeds
    )


def _lifecycle(spark: SparkSession, args: Namespace) -> Version:
    """Apply the customer, order, status and payment feeds as one version and report on it."""
    read_feed = partial(read_verified_table, spark, args.feeds)
    return lifecycle.run_lifecycle(
        _open_existing_store(spark, args), read_feed, args.output, args.as_of
    )


def _maintain(spark: SparkSession, args: Namespace) -> Version:
    """Add products, list open orders, start the newest order and delete the requested customers."""
    new_products_df = create_literal_df(
        spark, args.product, "name string, material string, base_price string"
    )
    deletes_df = read_verified_table(spark, args.feeds, DELETE_REQUESTS)
    return maintenance.run_maintenance(
        _open_existing_store(spark, args), new_products_df, deletes_df, args.as_of
    )


def _stream(spark: SparkSession, args: Namespace) -> Version:
    """Run a streaming job on new files in the feed directories."""
    store = _open_existing_store(spark, args)
    job = STREAMS[args.job](
        store.latest().shop,
        lambda t: read_file_stream(spark, table_path(args.feeds, t), t),
    )
    job.start(store, args.every).awaitTermination()
    return store.latest()


def _compact(spark: SparkSession, args: Namespace) -> Version:
    """Rewrite every table in a store to compact small files."""
    return publishing.compact(_open_existing_store(spark, args))


def _analyze(spark: SparkSession, args: Namespace) -> None:
    """Run one report or mining job, and write its result as Parquet or show its first rows."""
    dated_reports = {
        name: partial(report, as_of=args.as_of)
        for name, report in DATED_REPORTS.items()
    }
    _write_or_show(
        {**REPORTS, **dated_reports, **MINING_JOBS}[args.name](_load_shop(spark, args)),
        args.output,
    )


def _model(spark: SparkSession, args: Namespace) -> Version:
    """Train a model on data before the as-of time, and publish its predictions and evaluation metrics."""
    return MODELS[args.name](
        _load_shop(spark, args), args.as_of, Store(spark, args.output)
    )


def _report(spark: SparkSession, args: Namespace) -> Version:
    """Write the monthly revenue, top products and backlog reports."""
    return reporting.run_reports(
        spark, _load_shop(spark, args), args.output, args.as_of
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export every order as a JSON document."""
    documents.export_documents(Store(spark, args.output), _load_shop(spark, args))


def _mart(spark: SparkSession, args: Namespace) -> Version:
    """Build or rebuild the star schema for reporting tools."""
    return mart.build_mart(Store(spark, args.output), _load_shop(spark, args))


def _diff(spark: SparkSession, args: Namespace) -> Version:
    """Write the row-level changes between an earlier store version and the latest one."""
    store = _open_existing_store(spark, args)
    return differences.write_version_diff(
        store.version(args.since), store.latest(), Store(spark, args.output)
    )


def _dump(spark: SparkSession, args: Namespace) -> None:
    """Dump the five tables to a new directory as CSV and verify the dump."""
    csv_dump.dump(spark, _load_shop(spark, args), args.output)


def _sample(spark: SparkSession, args: Namespace) -> Version:
    """Publish a sample of customers and all their related rows to another store."""
    return publishing.publish_sample(
        Store(spark, args.output), _load_shop(spark, args), args.fraction
    )


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Check all constraints and fail on any violation."""
    require_no_violations(
        audit(_load_shop(spark, args)), "The tables break their rules"
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a query over the five tables, and write its result as Parquet or show its first rows."""
    _write_or_show(
        run_sql(spark, _load_shop(spark, args), args.statement, dict(args.values)),
        args.output,
    )


def _run_workflow(workflow: Workflow, store: Store, feeds_dir: str) -> Version:
    version = workflow.run(
        store, read_verified_table(store.spark, feeds_dir, workflow.feed)
    )
    logger.info(
        "In quarantine: %s",
        dict(workflow.quarantine(version).groupBy("reason").count().collect()),
    )
    return version


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _open_existing_store(spark: SparkSession, args: Namespace) -> Store:
    store = Store(spark, args.store)
    if store.latest().number == 0:
        raise EmptyStoreError(
            f"{args.store} holds no store; create one with publish, restore or load"
        )
    return store


def _load_shop(spark: SparkSession, args: Namespace) -> Shop:
    version = Store(spark, args.store).latest()
    return (
        version.shop
        if version.number
        else Shop(partial(read_verified_table, spark, args.store))
    )


def _parse_key_value(
    converter: Callable[[str], object], text: str
) -> tuple[str, object]:
    try:
        name, value = text.split("=", 1)
        return name, converter(value)
    except (ValueError, InvalidOperation) as error:
        raise ArgumentTypeError(f"cannot read {text!r} as NAME=VALUE") from error


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ordermill", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *dir_options: str, with_as_of: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in dir_options:
            subparser.add_argument(
                f"--{option}", required=True, help=FOLDER_OPTIONS[option]
            )
        if with_as_of:
            subparser.add_argument(
                "--as-of",
                type=utc,
                default=datetime.now(UTC),
                help="ISO time; default: now",
            )
        return subparser

    publish = add_command("publish", _publish, "input", "store")
    publish.add_argument(
        "--strict", action="store_true", help="publish nothing if a rule is broken"
    )
    add_command("restore", _restore, "input", "store")
    load = add_command("load", _load, "input", "store", with_as_of=True)
    load.add_argument(
        "--source",
        required=True,
        help="name of the books; each record of a source loads once",
    )
    add_command("apply", _apply, "store", "feeds").add_argument(
        "workflow", choices=WORKFLOWS
    )
    add_command("lifecycle", _lifecycle, "store", "feeds", "output", with_as_of=True)
    maintain = add_command("maintain", _maintain, "store", "feeds", with_as_of=True)
    maintain.add_argument(
        "--product",
        nargs=3,
        metavar=("NAME", "MATERIAL", "PRICE"),
        action="append",
        default=[],
    )
    stream = add_command("stream", _stream, "store", "feeds")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute'; default: catch up and end",
    )
    add_command("compact", _compact, "store")
    analyze = add_command("analyze", _analyze, "store", with_as_of=True)
    analyze.add_argument("name", choices=[*REPORTS, *DATED_REPORTS, *MINING_JOBS])
    analyze.add_argument("--output", help=FOLDER_OPTIONS["output"])
    add_command("model", _model, "store", "output", with_as_of=True).add_argument(
        "name", choices=MODELS
    )
    add_command("report", _report, "store", "output", with_as_of=True)
    add_command("export", _export, "store", "output")
    add_command("mart", _mart, "store", "output")
    add_command("diff", _diff, "store", "output").add_argument(
        "--since", type=int, required=True, help="version number"
    )
    add_command("dump", _dump, "store", "output")
    add_command("sample", _sample, "store", "output").add_argument(
        "--fraction", type=float, default=0.1
    )
    add_command("audit", _audit, "store")
    sql = add_command("sql", _sql, "store")
    sql.add_argument("statement", help="Spark SQL with :name markers")
    sql.add_argument("--output", help=FOLDER_OPTIONS["output"])
    for param_type, converter in (("text", str), ("number", Decimal), ("time", utc)):
        parse_param = partial(_parse_key_value, converter)
        sql.add_argument(
            f"--{param_type}",
            dest="values",
            type=parse_param,
            metavar="NAME=VALUE",
            action="append",
            default=[],
        )
    return parser

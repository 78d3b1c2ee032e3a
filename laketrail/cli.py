"""Derive job-to-table read and write lineage from cloud storage access logs."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from laketrail.functions.log_files import FEEDS, PUBLIC_ENDPOINT_SUFFIX
from laketrail.functions.sql import register_functions
from laketrail.plans import get_reports
from laketrail.session import build_session
from laketrail.sources import folders, scratch
from laketrail.sources.feeds import Feed, account_feeds
from laketrail.sources.inputs import CatalogInputs, FolderInputs, Inputs
from laketrail.sources.warehouse import Warehouse
from laketrail.streaming import growing_files, ingest, jobs, redelivery

_INGEST_MODES = {
    "append": ingest.ingest_and_count,
    "growing": partial(ingest.ingest_and_count, load=growing_files.ingest_growing),
    "merge": redelivery.merge_deliveries,
    "dry-run": ingest.dry_run,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and clean up its scratch tables."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, report in get_reports().items():
            print(f"{name:29} {inspect.getdoc(report).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("laketrail").setLevel(logging.INFO)
    spark = build_session()
    with scratch.scope():
        arguments.run(spark, arguments)


def _run_report(spark: SparkSession, arguments: Namespace) -> None:
    """Run one of the reports shown by ``list``."""
    report = get_reports()[arguments.name]
    _write_or_show(report(spark, _inputs(arguments), **dict(arguments.set)), arguments)


def _run_ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Ingest new feed files into the log tables."""
    _write_or_show(
        _INGEST_MODES[arguments.mode](spark, _build_feeds(spark, arguments)), arguments
    )


def _run_access_times(spark: SparkSession, arguments: Namespace) -> None:
    """Ingest new files, then list when each cluster read or wrote each file."""
    result = jobs.run_access_times_job(
        spark, _build_feeds(spark, arguments), arguments.since
    )
    _write_or_show(result.rows, arguments)


def _run_map(spark: SparkSession, arguments: Namespace) -> None:
    """Ingest new files, validate the lookup tables, and publish the job-to-table mapping."""
    output = _build_warehouse(arguments).table("job_table_map")
    result = jobs.run_mapping_job(
        spark, _build_feeds(spark, arguments), _inputs(arguments), output
    )
    _write_or_show(result.rows, arguments)


def _run_plan(spark: SparkSession, arguments: Namespace) -> None:
    """Ingest new files, then publish the mapping, job waves and per-table upgrade plans."""
    outputs = jobs.PlanTables.of(_build_warehouse(arguments))
    result = jobs.run_planning_job(
        spark, _build_feeds(spark, arguments), _inputs(arguments), outputs
    )
    _write_or_show(result.rows, arguments)


def _run_sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run a SQL query that can call the parsing functions, such as parse_table_path(uri)."""
    register_functions(spark)
    if arguments.folder or arguments.schema:
        for name in ("read_logs", "write_logs"):
            _inputs(arguments).table(spark, name).createOrReplaceTempView(name)
            scratch.register_cleanup(partial(spark.catalog.dropTempView, name))
    _write_or_show(spark.sql(arguments.query), arguments)


def _build_warehouse(arguments: Namespace) -> Warehouse:
    return Warehouse(*arguments.warehouse, arguments.format)


def _inputs(arguments: Namespace) -> Inputs:
    if arguments.folder:
        return FolderInputs(arguments.folder, mapping_table=arguments.mapping)
    if arguments.schema:
        table_names = dict(arguments.table)
        return CatalogInputs(
            arguments.schema, table_names, mapping_table=arguments.mapping
        )
    raise SystemExit("say where the input tables are, with --folder or --schema")


def _build_feeds(spark: SparkSession, arguments: Namespace) -> list[Feed]:
    warehouse = _build_warehouse(arguments)
    explicit_feeds = [
        Feed.into(warehouse, name, folder)
        for name in FEEDS
        for folder in getattr(arguments, f"{name}_feed")
    ]
    if explicit_feeds:
        return explicit_feeds
    accounts = _inputs(arguments).table(spark, "monitored_accounts")
    return account_feeds(accounts, warehouse, arguments.zone)


def _write_or_show(df: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        folders.write(df, arguments.output, [], arguments.format)
    else:
        df.show(truncate=60)


def _parse_key_value(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> ArgumentParser:
    repeatable_opts = {"action": "append", "default": []}
    key_value_opts = {
        **repeatable_opts,
        "type": _parse_key_value,
        "metavar": "NAME=VALUE",
    }

    table_parser = ArgumentParser(add_help=False)
    source_group = table_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--folder", help="a folder that holds each input as <name>.parquet"
    )
    source_group.add_argument("--schema", help="a catalog schema that holds the inputs")
    table_parser.add_argument(
        "--table", **key_value_opts, help="the full name of an input outside --schema"
    )
    table_parser.add_argument(
        "--mapping", help="a published mapping, to use instead of computing it"
    )
    table_parser.add_argument(
        "--output", help="a new folder for the result; else its top is printed"
    )
    table_parser.add_argument(
        "--format", default="parquet", help="the file format of the outputs"
    )

    feed_parser = ArgumentParser(add_help=False, parents=[table_parser])
    feed_parser.add_argument(
        "--warehouse",
        nargs=2,
        required=True,
        metavar=("SCHEMA", "ROOT"),
        help="the schema and the folder for output tables and saved progress",
    )
    for name in FEEDS:
        help_text = (
            f"a folder of {name} logs; without any feed, those of monitored_accounts"
        )
        feed_parser.add_argument(
            f"--{name}-feed", **repeatable_opts, metavar="FOLDER", help=help_text
        )
    feed_parser.add_argument(
        "--zone",
        default=PUBLIC_ENDPOINT_SUFFIX,
        help="how the accounts' host names end",
    )

    parser = ArgumentParser(prog="laketrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Any, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    subparsers.add_parser("list", help="Show the reports.")
    report_parser = add_command("report", _run_report, table_parser)
    report_parser.add_argument("name", choices=get_reports(), metavar="REPORT")
    report_parser.add_argument(
        "--set", **key_value_opts, help="a parameter of the report"
    )
    add_command("ingest", _run_ingest, feed_parser).add_argument(
        "--mode", choices=_INGEST_MODES, default="append"
    )
    add_command("access-times", _run_access_times, feed_parser).add_argument(
        "--since", required=True
    )
    add_command("map", _run_map, feed_parser)
    add_command("plan", _run_plan, feed_parser)
    add_command("sql", _run_sql, table_parser).add_argument(
        "query", help="may name read_logs and write_logs"
    )
    return parser

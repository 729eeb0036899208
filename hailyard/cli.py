"""Run Hailyard's loads, model builds, streams and reports from the command line or from a scheduler."""

import argparse
import inspect
import json
import os
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hailyard.analysis import bases, fares, travel_time, zones
from hailyard.loads import (
    api,
    backfill,
    database,
    issues,
    monthly,
    products,
    tables,
    tracker,
)
from hailyard.plans import build
from hailyard.plans import jobs as models
from hailyard.reports import audits, bikes, codes, trips
from hailyard.services import METERED_SERVICES, SERVICES
from hailyard.session import build_session, scoped_settings
from hailyard.sources.crawler import Api
from hailyard.storage.database import URL_SETTING, Database
from hailyard.storage.warehouse import (
    DEFAULT_SCHEMA,
    FOLDER_SETTING,
    SCHEMA_SETTING,
    Warehouse,
)
from hailyard.streaming import database as database_streams
from hailyard.streaming import ingest, routes, windows
from hailyard.streaming import jobs as streams
from hailyard.streaming.messages import EVENTS, FULL_TRIPS_RAW_TIMES, SHORT_TRIPS
from hailyard.streaming.runs import StreamRun
from hailyard.streaming.topics import FolderTopic, KafkaTopic, Topic

_JOB_MODULES = (
    models,
    trips,
    audits,
    codes,
    bikes,
    tables,
    database,
    products,
    api,
    issues,
    streams,
    fares,
    travel_time,
    zones,
    bases,
)
_STREAM_FORMATS = {
    "events": EVENTS,
    "short_trips": SHORT_TRIPS,
    "full_trips": FULL_TRIPS_RAW_TIMES,
    "minute_hits": EVENTS,
    "route_sessions": SHORT_TRIPS,
}


def get_folder_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the jobs that require only `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and _get_required_parameters(function) == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and preview its result, or write it as Parquet if `--output` is set."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in get_folder_jobs().items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return
    result = args.action(
        SparkSession.getActiveSession() or build_session(args.cores), args
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run one of the listed jobs over a data folder"""
    settings = (
        {FOLDER_SETTING: args.warehouse, SCHEMA_SETTING: args.schema}
        if args.warehouse
        else {}
    )
    with scoped_settings(spark, settings):
        return get_folder_jobs()[args.job](spark, args.data_dir, **dict(args.set))


def _build_models(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """build all staging views, dimensions, facts and marts"""
    parameters = build.ModelParameters(
        tuple(args.revenue_years),
        args.fare_month,
        args.route_month,
        tuple(args.route_zones),
        args.test_run,
    )
    return build.build_models(_get_warehouse(spark, args), args.data_dir, parameters)


def _load_month(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """add the new trips of one monthly file to the warehouse table"""
    load = monthly.load_month if args.operational else monthly.load_warehouse_month
    return load(
        _get_warehouse(spark, args), args.landing, SERVICES[args.service], *args.month
    ).read()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """load a range of months, resuming where an earlier backfill stopped"""
    report = backfill.backfill(
        _get_warehouse(spark, args),
        args.landing,
        SERVICES[args.service],
        args.first,
        args.last,
    )
    return report.orderBy("filename")


def _files_to_revenue(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """load the zone lookup and all new trip files, then rebuild facts and monthly revenue"""
    warehouse = _get_warehouse(spark, args)
    return backfill.files_to_revenue(
        warehouse, args.landing, tables.load_zone_lookup(warehouse, args.zones_csv)
    )


def _to_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """overwrite a database table with the valid rows from trip files"""
    rejects_warehouse = _get_warehouse(spark, args)
    return database.ingest_files(
        SERVICES[args.service],
        args.files,
        args.table,
        _get_database(spark),
        rejects_warehouse,
    )


def _csv_to_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """overwrite a database table from arbitrary CSV files with headers, inferring the schema"""
    return database.ingest_any_csv(args.files, args.table, _get_database(spark))


def _load_parquet(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """overwrite a table from monthly Parquet trip files, regardless of their column types"""
    return tables.load_parquet_months(
        _get_warehouse(spark, args), SERVICES[args.service], args.files, args.table
    )


def _load_products(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """overwrite a table with the products in downloaded JSON files"""
    return products.load_product_files(
        _get_warehouse(spark, args), args.files, args.table
    )


def _sync_tracker(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """merge a live tracker's changed issues and their comments; TRACKER_TOKEN may hold a bearer token"""
    warehouse = _get_warehouse(spark, args)
    keys = tracker.SOURCE_KEYS | dict(args.key)
    tracker.Tracker(
        Api(args.url, os.environ.get("TRACKER_TOKEN")), args.page_size, keys
    ).sync(warehouse, date.today())
    return tracker.read_synced_records(warehouse)


def _watch_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """load each trip file once as it lands"""
    warehouse = _get_warehouse(spark, args)
    run = StreamRun(warehouse.checkpoint_of(f"{args.service}_files"), every=args.every)
    return ingest.watch_trip_files(warehouse, args.landing, SERVICES[args.service], run)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """stream a topic into a warehouse table"""
    topic = _get_topic(spark, args)
    warehouse = _get_warehouse(spark, args)
    run = StreamRun(warehouse.checkpoint_of(args.table), args.start, args.every)
    if args.table == "minute_hits":
        return windows.count_minute_hits(topic, warehouse, run)
    if args.table == "route_sessions":
        return routes.track_route_sessions(topic, warehouse, run)
    return ingest.copy_messages(
        topic, _STREAM_FORMATS[args.table], warehouse, args.table, run
    )


def _stream_to_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """stream a topic into a database table"""
    topic = _get_topic(spark, args)
    target = _get_database(spark)
    run = StreamRun(args.checkpoint, args.start, args.every)
    if args.table == "minute_hits":
        return database_streams.count_minute_hits_in_database(topic, target, run)
    if args.table == "route_sessions":
        return database_streams.track_route_sessions_in_database(topic, target, run)
    return database_streams.copy_messages_to_database(
        topic, _STREAM_FORMATS[args.table], target, args.table, run
    )


def _build_parser() -> argparse.ArgumentParser:
    epilog = f"Commands that use a database take its JDBC address from the Spark setting {URL_SETTING}."
    parser = argparse.ArgumentParser(
        prog="hailyard", description=__doc__, epilog=epilog
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="list the jobs that run over a data folder")
    _add_folder_commands(subparsers)
    _add_load_commands(subparsers)
    _add_stream_commands(subparsers)
    return parser


def _add_command(
    subparsers, name: str, action: Callable, stores: bool = True
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(
        name, help=action.__doc__, description=action.__doc__
    )
    parser.set_defaults(action=action)
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores instead of the submitted master",
    )
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    if stores:
        parser.add_argument("--warehouse", required=True, help="folder of the tables")
        parser.add_argument(
            "--schema", default=DEFAULT_SCHEMA, help="catalog schema of the tables"
        )
    return parser


def _add_folder_commands(subparsers) -> None:
    parser = _add_command(subparsers, "run", _run, stores=False)
    parser.add_argument("job", choices=get_folder_jobs(), metavar="job")
    parser.add_argument("data_dir")
    parser.add_argument(
        "--warehouse",
        help="folder for what the job stores, instead of a scratch folder",
    )
    parser.add_argument(
        "--schema", default=DEFAULT_SCHEMA, help="catalog schema of the tables"
    )
    parser.add_argument(
        "--set",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a date, JSON or text",
    )

    parser = _add_command(subparsers, "build-models", _build_models)
    parser.add_argument("data_dir")
    parser.add_argument(
        "--revenue-years", type=int, nargs="+", default=build.DEFAULTS.revenue_years
    )
    parser.add_argument(
        "--fare-month",
        type=_month,
        default=build.DEFAULTS.fare_month,
        metavar="YYYY-MM",
    )
    parser.add_argument(
        "--route-month",
        type=_month,
        default=build.DEFAULTS.route_month,
        metavar="YYYY-MM",
    )
    parser.add_argument(
        "--route-zones", nargs="+", default=build.DEFAULTS.route_pickup_zones
    )
    parser.add_argument(
        "--test-run", action="store_true", help="cap the staging views, for development"
    )


def _add_load_commands(subparsers) -> None:
    metered_names = [service.name for service in METERED_SERVICES]

    parser = _add_command(subparsers, "load-month", _load_month)
    parser.add_argument("service", choices=metered_names)
    parser.add_argument("month", type=_month, help="YYYY-MM")
    parser.add_argument("landing", help="folder of the monthly files")
    parser.add_argument(
        "--operational", action="store_true", help="load the operational table instead"
    )

    parser = _add_command(subparsers, "backfill", _backfill)
    parser.add_argument("service", choices=metered_names)
    parser.add_argument("first", type=_month, help="YYYY-MM")
    parser.add_argument("last", type=_month, help="YYYY-MM")
    parser.add_argument("landing", help="folder of the monthly files")

    parser = _add_command(subparsers, "files-to-revenue", _files_to_revenue)
    parser.add_argument("landing", help="folder of the monthly files")
    parser.add_argument("zones_csv")

    trip_csv = _add_command(subparsers, "to-database", _to_database)
    trip_parquet = _add_command(subparsers, "load-parquet", _load_parquet)
    generic_csv = _add_command(
        subparsers, "csv-to-database", _csv_to_database, stores=False
    )
    for parser in (trip_csv, trip_parquet):
        parser.add_argument("service", choices=SERVICES)
    for parser in (
        trip_csv,
        trip_parquet,
        generic_csv,
        _add_command(subparsers, "load-products", _load_products),
    ):
        parser.add_argument("table")
        parser.add_argument("files", nargs="+", help="paths or wildcard patterns")

    parser = _add_command(subparsers, "sync-tracker", _sync_tracker)
    parser.add_argument(
        "url",
        help="address under which the tracker serves `issues`, with its final slash",
    )
    parser.add_argument("--page-size", type=int, default=100)
    parser.add_argument(
        "--key",
        type=_parameter,
        action="append",
        default=[],
        metavar="COLUMN=SOURCE_KEY",
    )


def _add_stream_commands(subparsers) -> None:
    watch_parser = _add_command(subparsers, "watch-files", _watch_files)
    watch_parser.add_argument("service", choices=SERVICES)
    watch_parser.add_argument("landing", help="folder of the monthly files")

    warehouse_parser = _add_command(subparsers, "stream", _stream)
    database_parser = _add_command(
        subparsers, "stream-to-database", _stream_to_database, stores=False
    )
    database_parser.add_argument(
        "--checkpoint",
        required=True,
        help="shared folder in which the job keeps its place",
    )
    for parser in (warehouse_parser, database_parser):
        parser.add_argument("table", choices=_STREAM_FORMATS)
        source = parser.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--kafka", metavar="SERVERS", help="bootstrap servers of the broker"
        )
        source.add_argument(
            "--log",
            metavar="PATH",
            help="Parquet message log to read instead of a broker",
        )
        parser.add_argument("--topic", help="name of the topic, if not the usual one")
        parser.add_argument(
            "--start",
            choices=["earliest", "latest"],
            default="earliest",
            help="for the first run",
        )
    for parser in (watch_parser, warehouse_parser, database_parser):
        parser.add_argument(
            "--every",
            help="keep running at an interval like '10 seconds'; else catch up and stop",
        )


def _month(text: str) -> tuple[int, int]:
    parsed = datetime.strptime(text, "%Y-%m")
    return parsed.year, parsed.month


def _parameter(assignment: str) -> tuple[str, object]:
    name, text = assignment.split("=", 1)
    for parse in (json.loads, date.fromisoformat):
        with suppress(ValueError):
            return name, parse(text)
    return name, text


def _get_required_parameters(function: Callable) -> list[str]:
    return [
        name
        for name, param in inspect.signature(function).parameters.items()
        if param.default is param.empty
    ]


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.schema, args.warehouse)


def _get_database(spark: SparkSession) -> Database:
    return Database(spark, spark.conf.get(URL_SETTING))


def _get_topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    name = args.topic or _STREAM_FORMATS[args.table].topic
    return (
        KafkaTopic(spark, args.kafka, name)
        if args.kafka
        else FolderTopic(spark, args.log, name)
    )

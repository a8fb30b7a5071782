"""The command line. Each command is a function here, whose first docstring line is its help."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketframe import ready_made, schemas
from marketframe.dashboard.page import build_page
from marketframe.plans import cleaning, loading
from marketframe.plans.daily import check_store, run_daily
from marketframe.plans.facts import rebuild_facts
from marketframe.session import build_session
from marketframe.settings import BACKFILL_DAYS, FRESHNESS_DAYS, RunSettings
from marketframe.sources import price_sources
from marketframe.sources.baskets import read_instrument_list
from marketframe.sources.clients import csv_client
from marketframe.sources.text_files import read_text_files
from marketframe.sources.vendor_calls import CallPolicy
from marketframe.store import Store, database
from marketframe.streaming import cross_check, monitors, quotes, tables
from marketframe.streaming.runner import read_parquet_stream

# Each stream, with the schemas of the folders that it reads.
STREAMS = {
    "land-feed": (tables.land_feed, [schemas.FEED_BARS]),
    "maintain-facts": (tables.maintain_facts, [schemas.PRICE_BATCHES]),
    "apply-edits": (tables.apply_edits, [schemas.INSTRUMENT_LIST]),
    "set-edits-aside": (tables.set_edits_aside, [schemas.INSTRUMENT_LIST]),
    "quote-board": (quotes.update_board, [schemas.FEED_BARS]),
    "price-alerts": (quotes.raise_price_alerts, [schemas.FEED_BARS]),
    "feed-hours": (monitors.count_feed_hours, [schemas.FEED_BARS]),
    "feed-silences": (monitors.watch_silences, [schemas.FEED_BARS]),
    "cross-check": (
        cross_check.cross_check_sources,
        [schemas.PRICE_BATCHES, schemas.FEED_BARS],
    ),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    given = _build_parser().parse_args(arguments)
    handlers = [logging.StreamHandler()]
    if given.log_file:
        handlers.append(logging.FileHandler(given.log_file, encoding="utf-8"))
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", handlers=handlers
    )
    logging.getLogger("marketframe").setLevel(logging.INFO)
    return given.command(build_session(), given) or 0


def run(spark: SparkSession, given: Namespace) -> int:
    """The scheduled run; exits with 1 if a symbol or a check failed."""
    store = Store(spark, given.store)
    if given.instruments.rstrip("/").endswith(".parquet"):
        entries = _read_parquet(spark, given.instruments, schemas.INSTRUMENT_LIST)
    else:
        entries = read_instrument_list(spark, given.instruments)
    settings = RunSettings(
        given.run_time, given.backfill_days, given.freshness_days, given.incremental
    )
    return run_daily(
        store, entries, _build_price_source(store, given), settings
    ).exit_code


def check(spark: SparkSession, given: Namespace) -> int:
    """Run the quality checks alone; exits with 1 unless all pass."""
    settings = RunSettings(given.run_time, freshness_days=given.freshness_days)
    return int(not check_store(Store(spark, given.store), settings).passed)


def rebuild(spark: SparkSession, given: Namespace) -> None:
    """Publish the fact table anew from the landing table and the dimension."""
    rebuild_facts(Store(spark, given.store))


def land(spark: SparkSession, given: Namespace) -> None:
    """Insert price batches from Parquet into the landing table."""
    batches = _read_parquet(spark, given.path, schemas.PRICE_BATCHES)
    loading.land_batches(Store(spark, given.store), batches, given.run_time)


def import_files(spark: SparkSession, given: Namespace) -> None:
    """Insert a folder of vendor CSV files, each named for its symbol, into the landing table."""
    store = Store(spark, given.store)
    cleaning.import_files(
        store, read_text_files(spark, given.path, "*.csv"), given.run_time
    )
    loading.land_batches(store, store.table("imported_batches").read(), given.run_time)


def repair(spark: SparkSession, given: Namespace) -> None:
    """Fill the holes in the stored histories from a recorded feed."""
    feed = _read_parquet(spark, given.path, schemas.FEED_BARS)
    loading.backfill_gaps(Store(spark, given.store), feed, given.run_time)


def compact(spark: SparkSession, given: Namespace) -> None:
    """Rewrite the landing table into monthly folders, or another table into one."""
    store = Store(spark, given.store)
    (
        store.landing if given.table == "raw_prices" else store.table(given.table)
    ).compact()


def print_unused_folders(spark: SparkSession, given: Namespace) -> None:
    """Print the store's folders that can be deleted while no job is writing."""
    store = Store(spark, given.store)
    for name in store.table_names():
        for folder in store.table(name).unused_folders():
            print(folder)


def export_database(spark: SparkSession, given: Namespace) -> None:
    """Copy the landing table and the dimension to a relational database."""
    database.export_store(Store(spark, given.store), _get_database(spark, given))


def publish(spark: SparkSession, given: Namespace) -> None:
    """Copy the fact table and the dimension to the database that dashboards read."""
    database.publish_facts(Store(spark, given.store), _get_database(spark, given))


def import_database(spark: SparkSession, given: Namespace) -> None:
    """Take the landing table and the dimension from a relational database, and rebuild."""
    store = Store(spark, given.store)
    database.import_store(_get_database(spark, given), store)
    rebuild_facts(store)


def stream(spark: SparkSession, given: Namespace) -> None:
    """Process the Parquet files that have arrived in a folder since the last start."""
    define, input_schemas = STREAMS[given.name]
    if len(given.paths) != len(input_schemas):
        raise SystemExit(f"{given.name} reads {len(input_schemas)} folder(s).")
    inputs = (
        read_parquet_stream(spark, *each)
        for each in zip(given.paths, input_schemas, strict=True)
    )
    job = define(Store(spark, given.store), *inputs)
    if given.every:
        job.keep_running(given.every).awaitTermination()
    else:
        job.catch_up()


def sql(spark: SparkSession, given: Namespace) -> None:
    """Run a SELECT over the store's tables, with :name for each parameter."""
    parameters = {
        **dict(given.text),
        **{name: date.fromisoformat(value) for name, value in given.date},
        **{name: values for name, *values in given.list},
    }
    _write_or_show(Store(spark, given.store).select(given.statement, parameters), given)


def dashboard(spark: SparkSession, given: Namespace) -> None:
    """Print the dashboard's panels for one choice of filters."""
    page = build_page(
        Store(spark, given.store), given.sector, given.pick, given.start, given.end
    )
    for name, panel in page._asdict().items():
        _write_or_show(panel, given, f"/{name}")


def query(spark: SparkSession, given: Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    _write_or_show(ready_made.all_queries()[given.name](spark, given.data), given)


def _build_price_source(store: Store, given: Namespace) -> price_sources.PriceSource:
    if given.feed:
        source = price_sources.feed_source(
            _read_parquet(store.spark, given.feed, schemas.FEED_BARS)
        )
    else:
        policy = CallPolicy(
            given.max_attempts,
            given.backoff,
            given.pause,
            given.connections,
            given.rate_limit,
        )
        archive = store.table("vendor_answers")
        source = price_sources.vendor_source(
            csv_client(given.vendor_url), policy, archive
        )
    if not given.fallback:
        return source
    batches = _read_parquet(store.spark, given.fallback, schemas.PRICE_BATCHES)
    return price_sources.fallback_source(
        main=source, fallback=price_sources.batch_source(batches)
    )


def _get_database(spark: SparkSession, given: Namespace) -> database.Database:
    return database.configured_database(spark, given.url, given.connections)


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _write_or_show(result: DataFrame, given: Namespace, subfolder: str = "") -> None:
    if given.output:
        result.write.parquet(given.output + subfolder)
    else:
        result.show(given.rows, truncate=False)


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    stored, timed, checked, shown, written = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    stored.add_argument("--store", required=True, help="root folder of the store")
    timed.add_argument(
        "--run-time", type=_instant, default=datetime.now(UTC), help="default: now"
    )
    checked.add_argument("--freshness-days", type=int, default=FRESHNESS_DAYS)
    shown.add_argument("--rows", type=int, default=50, help="how many rows to print")
    written.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )

    parser = ArgumentParser(
        prog="marketframe", description="Daily market data on Spark."
    )
    parser.add_argument("--log-file", help="also append the log to this file")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(function: Callable, *options: ArgumentParser) -> ArgumentParser:
        name = function.__name__.replace("_", "-")
        added = commands.add_parser(name, help=function.__doc__, parents=options)
        added.set_defaults(command=function)
        return added

    _add_run_options(command(run, stored, timed, checked))
    command(check, stored, timed, checked)
    command(rebuild, stored)
    command(compact, stored).add_argument("--table", default="raw_prices")
    for function in (land, import_files, repair):
        command(function, stored, timed).add_argument("path")
    for function in (export_database, import_database, publish):
        option = command(function, stored).add_argument
        option(
            "--url",
            default=os.environ.get("DATABASE_URL"),
            help="default: DATABASE_URL",
        )
        option(
            "--connections",
            type=int,
            help="how many JDBC connections work side by side",
        )

    option = command(stream, stored).add_argument
    option("name", choices=STREAMS)
    option(
        "paths",
        nargs="+",
        help="input folder; for cross-check, the batches' and the feed's",
    )
    option(
        "--every", help="keep running, and look for files this often, as in '1 minute'"
    )

    option = command(sql, stored, shown, written).add_argument
    option("statement")
    for flag, count in (("--text", 2), ("--date", 2), ("--list", "+")):
        option(
            flag, nargs=count, action="append", default=[], metavar=("NAME", "VALUE")
        )

    option = command(dashboard, stored, shown, written).add_argument
    option("--sector", action="append", help="may be repeated; default: all")
    option(
        "--pick", action="append", help="'Company (SYMBOL)'; default: the first five"
    )
    option("--start", type=date.fromisoformat)
    option("--end", type=date.fromisoformat)

    option = command(query, shown, written).add_argument
    option(
        "name",
        choices=ready_made.all_queries(),
        metavar="name",
        help="one of: %(choices)s",
    )
    option(
        "--data", required=True, help="folder with <table>.parquet for each input table"
    )
    return parser


def _add_run_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--feed", help="Parquet table of the vendor's recorded deliveries"
    )
    source.add_argument(
        "--vendor-url", help="CSV service, with {symbol}, {start} and {end}"
    )

    option = parser.add_argument
    defaults = CallPolicy()
    option(
        "--instruments", required=True, help="YAML file or folder, or a .parquet table"
    )
    option(
        "--fallback",
        help="Parquet price batches for the symbols that get nothing otherwise",
    )
    option("--backfill-days", type=int, default=BACKFILL_DAYS)
    option(
        "--incremental",
        action="store_true",
        help="merge into the fact table, don't rebuild",
    )
    option("--max-attempts", type=int, default=defaults.max_attempts)
    option(
        "--backoff",
        type=float,
        default=defaults.backoff_seconds,
        help="seconds, per attempt",
    )
    option(
        "--pause",
        type=float,
        default=defaults.pause_seconds,
        help="seconds between symbols",
    )
    option("--connections", type=int, default=defaults.connections)
    option("--rate-limit", type=float, help="calls per second, over all connections")

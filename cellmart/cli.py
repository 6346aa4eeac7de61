"""Run warehouse jobs from a scheduler or the command line.

The exit status is 1 if a quality gate or a job fails, and 2 if an argument or a table is missing.
"""

from __future__ import annotations

import argparse
import functools
import logging
import sys
import time
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import Any
from urllib.parse import unquote

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellmart.jobs import (
    customers,
    dashboards,
    incremental,
    layers,
    layout,
    quality,
    refresh,
    reports,
    star,
    tables,
)
from cellmart.jobs.serving import LATENCY_BY_LOCATION, GoldService
from cellmart.plans import bronze
from cellmart.plans import quality as quality_plans
from cellmart.plans.insights.customers import (
    HORIZON_MONTHS,
    MONTHLY_DISCOUNT_RATE,
    TARGET_PERCENT,
)
from cellmart.session import build_session, scratch_space, run_concurrently
from cellmart.sources import csv_files, feeds
from cellmart.sources.folders import MAX_BATCH_BYTES, Folder
from cellmart.sources.table import MissingVersionError
from cellmart.sources.warehouse import DEFAULT_DATABASE, Warehouse
from cellmart.streaming import (
    INGESTION_TRIGGER_INTERVAL,
    PROCESSING_TRIGGER_INTERVAL,
    TRIGGER_AVAILABLE_NOW,
    accounts,
    alerts,
    hops,
    hourly,
    unified,
    unique,
)
from cellmart.streaming.progress import Progress

log = logging.getLogger("cellmart")

Options = argparse.Namespace
Command = Callable[[Warehouse, Options], None]
Argument = tuple[str, dict[str, Any]]

REPORTS = {report_def.name: report_def for report_def in reports.REPORTS}

TABLES = {
    spec.name: spec
    for spec in (
        *tables.ALL_TABLES,
        *map(layers.quarantine_of, tables.FEED_PIPELINES),
        layers.AUDITED_READINGS,
        quality.QUALITY_LOG,
        layout.RETIRED_FILES,
        tables.HOMES,
        *(table.spec for table in (*star.DIMENSIONS, *star.FACTS)),
        *(dataset.spec for dataset in dashboards.DATASETS),
        *(report_def.spec for report_def in reports.REPORTS),
        unique.UNIQUE_EVENTS,
        hourly.HOURLY_KPIS,
        hourly.COUNTED_EVENTS,
        alerts.PROCESSED_EVENTS,
        alerts.DROP_WINDOWS,
        alerts.DROP_ALERTS,
        unified.UNIFIED_SESSIONS,
    )
}

EVENT_STREAMS = {
    "monitor": hops.start_monitor,
    "unique": unique.start,
    "hourly": hourly.start,
    "alerts": alerts.start,
    "unified": unified.start,
}

_MEDALLION_LAYERS = ("bronze", "silver", "gold")
_COMMANDS: dict[Command, Sequence[Argument]] = {}


def _argument(name: str, **kwargs: Any) -> Argument:
    return name, kwargs


def _command(*arguments: Argument) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = arguments
        return handler

    return register


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _show_rows(df: DataFrame, options: Options) -> None:
    df.show(options.show_rows, truncate=False)


def _target_size_argument(default_bytes: int) -> Argument:
    return _argument(
        "--target-mb",
        type=float,
        default=default_bytes / 2**20,
        help="file size; default %(default)d",
    )


def _target_bytes(options: Options) -> int:
    return int(options.target_mb * 2**20)


_RAW = _argument(
    "--raw",
    required=True,
    help="folder with <feed>.csv or <feed>/ for each of the three feeds",
)
_MULTILINE = _argument(
    "--multiline",
    nargs="+",
    default=(),
    choices=[pipeline.cleaning.feed.name for pipeline in tables.FEED_PIPELINES],
    help="the feeds whose quoted values may contain line breaks; each of their files is read by a single task",
)
_CSV = _argument("--csv", required=True, help="a CSV file or a folder of them")
_AS_OF = _argument(
    "--as-of",
    type=date.fromisoformat,
    help="the day from which to look back; default today",
)
_TABLE = _argument("table", choices=TABLES, metavar="TABLE")
_STREAMING = (
    _argument("--inbox", required=True, help="folder in which the feed's files land"),
    _argument("--every", help="interval between batches, such as '10 seconds'"),
    _argument(
        "--drain",
        action="store_true",
        help="take in what has arrived and stop, instead of running on",
    ),
)
_BATCH = _argument(
    "--batch-mb",
    type=float,
    default=MAX_BATCH_BYTES / 2**20,
    help="input per batch; default %(default)d",
)


@_command(
    _RAW,
    _MULTILINE,
    _argument("--restart", action="store_true", help="do not resume a stopped refresh"),
)
def full_refresh(warehouse: Warehouse, options: Options) -> None:
    """Rebuild all ten tables: ingest, validate, clean, validate, aggregate and optimize."""
    result = refresh.full_refresh(
        warehouse, options.raw, not options.restart, options.multiline
    )
    _show_rows(result.report, options)
    if result.failed_checks:
        raise quality.GateClosedError(result.failed_checks)
    _show_rows(layers.get_headline_kpis(warehouse), options)


@_command(_RAW, _MULTILINE)
def land(warehouse: Warehouse, options: Options) -> None:
    """Overwrite the bronze tables with the three CSV feeds."""
    raw_dir = Folder(warehouse.spark, options.raw)
    batch_id = bronze.new_batch_id()
    land_feed = functools.partial(
        refresh.land_feed,
        warehouse,
        raw_dir,
        batch_id=batch_id,
        multiline=options.multiline,
    )
    run_concurrently(warehouse.spark, land_feed, tables.FEED_PIPELINES)


@_command(_CSV)
def land_damaged(warehouse: Warehouse, options: Options) -> None:
    """Ingest corrupt drive-test files, flagging malformed records."""
    layers.ingest_readings_permissive(warehouse, options.csv)


@_command()
def clean(warehouse: Warehouse, options: Options) -> None:
    """Rebuild the silver tables from bronze."""
    run_concurrently(
        warehouse.spark,
        lambda pipeline: layers.clean(warehouse, pipeline),
        tables.FEED_PIPELINES,
    )


@_command()
def quarantine(warehouse: Warehouse, options: Options) -> None:
    """Quarantine the bronze rows rejected during cleaning, with the rejection reason."""
    run_concurrently(
        warehouse.spark,
        lambda pipeline: layers.quarantine_rejected_rows(warehouse, pipeline),
        tables.FEED_PIPELINES,
    )


@_command()
def aggregate(warehouse: Warehouse, options: Options) -> None:
    """Rebuild the gold tables from silver and print the headline KPIs."""
    run_concurrently(
        warehouse.spark, lambda mart: layers.aggregate(warehouse, mart), tables.MARTS
    )
    _show_rows(layers.get_headline_kpis(warehouse), options)


@_command(
    _argument("--layer", choices=quality.CHECKS_BY_LAYER, default="silver"),
    _argument(
        "--fail-on-critical", action=argparse.BooleanOptionalAction, default=True
    ),
)
def check(warehouse: Warehouse, options: Options) -> None:
    """Run a layer's data quality checks and log the results."""
    _show_rows(
        quality_plans.summarize_quality_gate(
            quality.run_quality_gate(warehouse, options.layer, options.fail_on_critical)
        ),
        options,
    )


@_command()
def quality_trend(warehouse: Warehouse, options: Options) -> None:
    """List the logged quality checks that regressed between consecutive runs, latest first."""
    regressions_df = quality_plans.compute_check_trend(
        warehouse.read(quality.QUALITY_LOG)
    ).filter("worsened")
    _show_rows(
        regressions_df.orderBy(quality_plans.RUN_TIMESTAMP_COLUMN, ascending=False),
        options,
    )


def _read_raw_sessions(warehouse: Warehouse, path: str) -> DataFrame:
    raw_df = csv_files.read_export(warehouse.spark, path, feeds.SESSION_INCREMENTS)
    return bronze.with_lineage(raw_df, bronze.new_batch_id())


@_command(_CSV)
def merge_sessions(warehouse: Warehouse, options: Options) -> None:
    """Merge a batch of sessions into silver and refresh the hourly KPIs for the affected dates."""
    incremental.merge_sessions(warehouse, _read_raw_sessions(warehouse, options.csv))
    incremental.refresh_network_kpis(warehouse)


@_command(_CSV)
def append_scored(warehouse: Warehouse, options: Options) -> None:
    """Add nps_score to the silver schema, append a batch's new sessions and refresh the hourly KPIs."""
    incremental.append_scored_sessions(
        warehouse, _read_raw_sessions(warehouse, options.csv)
    )
    incremental.refresh_network_kpis(warehouse)


@_command(
    _argument("--exports", required=True, help="folder with subscriber_updates.parquet")
)
def merge_customers(warehouse: Warehouse, options: Options) -> None:
    """Merge new and late-arriving account updates into the customer table by batch, and print its history."""
    customers.merge_by_batch(
        warehouse,
        feeds.SUBSCRIBER_UPDATES.read_parquet(warehouse.spark, options.exports),
    )
    _show_rows(customers.history(warehouse), options)


@_command(
    _argument(
        "--exports",
        required=True,
        help="folder with subscriber_snapshots, cell_sites and device_catalog",
    )
)
def load_star(warehouse: Warehouse, options: Options) -> None:
    """Load the star schema from silver and three Parquet exports, validate it and print a summary."""
    _show_rows(
        star.refresh(warehouse, star.StoredSources(warehouse, options.exports)), options
    )


@_command(
    _CSV,
    _argument(
        "--exports", required=True, help="folder with cell_sites and device_catalog"
    ),
)
def merge_star(warehouse: Warehouse, options: Options) -> None:
    """Upsert a batch of sessions into the star schema and report orphaned foreign keys in the session facts."""
    spark = warehouse.spark
    reference_feeds = (feeds.CELL_SITES, feeds.DEVICE_CATALOG)
    sessions_df = _read_raw_sessions(warehouse, options.csv)
    star.upsert_session_facts(
        warehouse,
        sessions_df,
        *(feed.read_parquet(spark, options.exports) for feed in reference_feeds),
    )
    _show_rows(
        star.check_foreign_keys(warehouse, [star.FACT_NETWORK_PERFORMANCE]), options
    )


@_command(
    _argument("--exports", required=True, help="folder with subscriber_homes.parquet")
)
def land_homes(warehouse: Warehouse, options: Options) -> None:
    """Overwrite the service address table, which reports use to join customers to sessions."""
    warehouse.publish(
        tables.HOMES,
        feeds.SUBSCRIBER_HOMES.read_parquet(warehouse.spark, options.exports),
    )


@_command()
def load_unified(warehouse: Warehouse, options: Options) -> None:
    """Load the silver sessions as the batch rows of the unified batch and streaming table."""
    unified.load_batch(warehouse, warehouse.read(tables.SESSIONS.silver))


@_command(_AS_OF)
def refresh_dashboards(warehouse: Warehouse, options: Options) -> None:
    """Publish all dashboard datasets from the gold tables."""
    _show_rows(
        dashboards.refresh(warehouse, options.as_of or datetime.now(UTC).date()),
        options,
    )


@_command(
    _argument(
        "names", nargs="+", choices=REPORTS, metavar="REPORT", help=", ".join(REPORTS)
    ),
    _argument(
        "--percent",
        type=float,
        default=TARGET_PERCENT,
        help="share of active customers to target",
    ),
    _argument(
        "--horizon-months",
        type=int,
        default=HORIZON_MONTHS,
        help="how far to project customer value",
    ),
    _argument("--monthly-discount", type=float, default=MONTHLY_DISCOUNT_RATE),
    _argument(
        "--cutoff",
        type=_moment,
        help="learn drops before this time and score the rest; default a week ago",
    ),
    _argument(
        "--year", type=int, help="the year of the daily latencies; default this one"
    ),
    _AS_OF,
)
def report(warehouse: Warehouse, options: Options) -> None:
    """Compute, publish and print insights, models or star schema reports."""
    now = datetime.now(UTC)
    defaults = {
        "cutoff": now - timedelta(weeks=1),
        "year": now.year,
        "as_of": now.date(),
    }
    params = defaults | {
        name: value for name, value in vars(options).items() if value is not None
    }

    def publish_report(report_def: reports.Report) -> DataFrame:
        return report_def.publish(
            warehouse, **{name: params[name] for name in report_def.settings}
        ).rows()

    for report_df in run_concurrently(
        warehouse.spark,
        publish_report,
        [REPORTS[name] for name in dict.fromkeys(options.names)],
    ):
        _show_rows(report_df, options)


@_command(_argument("ids", nargs="+", metavar="ID"))
def look_up(warehouse: Warehouse, options: Options) -> None:
    """Print the current contract, charges and churn flag for the given customer IDs."""
    _show_rows(
        customers.lookup_customers(
            warehouse.read(tables.CUSTOMERS.silver), options.ids
        ),
        options,
    )


@_command()
def count_rows(warehouse: Warehouse, options: Options) -> None:
    """Print row counts for the ten bronze, silver and gold tables."""
    _show_rows(layers.count_table_rows(warehouse), options)


@_command(_target_size_argument(layout.SERVED_FILE_BYTES))
def optimize(warehouse: Warehouse, options: Options) -> None:
    """Compact and cluster the silver and gold tables without changing their data."""
    run_concurrently(
        warehouse.spark,
        lambda spec: layout.optimize(warehouse, spec, _target_bytes(options)),
        tables.SERVING_TABLES,
    )


@_command(_TABLE, _target_size_argument(layout.COMPACT_FILE_BYTES))
def compact(warehouse: Warehouse, options: Options) -> None:
    """Compact a table's small files."""
    warehouse.register(
        layout.compact(warehouse.table(TABLES[options.table]), _target_bytes(options))
    )


@_command(_target_size_argument(layout.COMPACT_FILE_BYTES))
def compact_silver(warehouse: Warehouse, options: Options) -> None:
    """Compact the silver sessions and readings tables and print each partition's control totals."""
    _show_rows(layout.compact_silver(warehouse, _target_bytes(options)), options)


@_command(_TABLE)
def analyze(warehouse: Warehouse, options: Options) -> None:
    """Compute, store and print a table's column statistics."""
    _show_rows(layout.analyze(warehouse, TABLES[options.table]).rows(), options)


@_command(
    _TABLE,
    _argument(
        "--out", required=True, help="new folder for the list, one path per line"
    ),
)
def list_expired(warehouse: Warehouse, options: Options) -> None:
    """List a table's unused files that are past the 168-hour retention period and can be deleted."""
    layout.find_expired_files(warehouse.table(TABLES[options.table])).select(
        "path"
    ).write.text(options.out)


@_command(_TABLE)
def history(warehouse: Warehouse, options: Options) -> None:
    """Print a table's version history, latest first."""
    _show_rows(
        warehouse.table(TABLES[options.table])
        .history()
        .orderBy("version", ascending=False),
        options,
    )


@_command(
    _TABLE,
    _argument("--version", type=int),
    _argument("--at", type=_moment, help="ISO time, by default UTC"),
)
def show(warehouse: Warehouse, options: Options) -> None:
    """Print the first rows of a table, optionally as of a version or timestamp."""
    table = warehouse.table(TABLES[options.table])
    _show_rows(
        (
            table.snapshot_at(options.at)
            if options.at
            else table.snapshot(options.version)
        ).rows(),
        options,
    )


def _register_tables(warehouse: Warehouse) -> None:
    snapshots = filter(
        None, (warehouse.table(spec).latest() for spec in TABLES.values())
    )
    run_concurrently(warehouse.spark, warehouse.register, snapshots)


@_command(_argument("statement"))
def sql(warehouse: Warehouse, options: Options) -> None:
    """Register the latest version of every existing table and run a SQL statement in the warehouse database."""
    _register_tables(warehouse)
    warehouse.spark.catalog.setCurrentDatabase(warehouse.database)
    _show_rows(warehouse.spark.sql(options.statement), options)


@_command()
def serve(warehouse: Warehouse, options: Options) -> None:
    """Run one SQL query per line of standard input, with the two hot gold tables cached in memory."""
    _register_tables(warehouse)
    with GoldService(warehouse) as service:
        uncached_seconds = service.seconds_for(LATENCY_BY_LOCATION)
        service.keep_in_memory()
        log.info(
            "latency per location: %.3f s cold, %.3f s hot",
            uncached_seconds,
            service.seconds_for(LATENCY_BY_LOCATION),
        )
        for query in filter(str.strip, sys.stdin):
            try:
                _show_rows(service.sql(query), options)
            except PySparkException as exc:
                log.error("%s", exc)


def _read_feed_stream(
    feed: feeds.Feed, warehouse: Warehouse, options: Options
) -> DataFrame:
    return feed.watch_parquet(
        warehouse.spark, options.inbox, int(options.batch_mb * 2**20)
    )


def _resolve_trigger(options: Options, default: str) -> str | None:
    return TRIGGER_AVAILABLE_NOW if options.drain else options.every or default


@_command(*_STREAMING, _BATCH)
def stream_hops(warehouse: Warehouse, options: Options) -> None:
    """Stream network events through bronze to silver and print both queries' progress when they finish."""
    events_df = _read_feed_stream(feeds.NETWORK_EVENTS, warehouse, options)
    with Progress(warehouse) as listener:
        queries = hops.start(
            warehouse,
            events_df,
            _resolve_trigger(options, INGESTION_TRIGGER_INTERVAL),
            _resolve_trigger(options, PROCESSING_TRIGGER_INTERVAL),
        )
        _await_streams(listener.watch(queries))
        _show_rows(listener.report(), options)


@_command(_argument("job", choices=EVENT_STREAMS), *_STREAMING, _BATCH)
def stream_events(warehouse: Warehouse, options: Options) -> None:
    """Run the selected streaming job on network events."""
    events_df = _read_feed_stream(feeds.NETWORK_EVENTS, warehouse, options)
    _await_streams(
        [
            EVENT_STREAMS[options.job](
                warehouse,
                events_df,
                every=_resolve_trigger(options, PROCESSING_TRIGGER_INTERVAL),
            )
        ]
    )


@_command(*_STREAMING, _BATCH)
def stream_preview(warehouse: Warehouse, options: Options) -> None:
    """Print a few rows from each micro-batch of network events."""
    events_df = _read_feed_stream(feeds.NETWORK_EVENTS, warehouse, options)
    _await_streams(
        [
            hops.start_preview(
                events_df, _resolve_trigger(options, INGESTION_TRIGGER_INTERVAL)
            )
        ]
    )


@_command(*_STREAMING)
def stream_csv(warehouse: Warehouse, options: Options) -> None:
    """Append drive-test CSV files to bronze as they arrive."""
    _await_streams(
        [
            hops.start_csv_ingestion(
                warehouse,
                options.inbox,
                _resolve_trigger(options, INGESTION_TRIGGER_INTERVAL),
            )
        ]
    )


@_command(*_STREAMING, _BATCH)
def stream_accounts(warehouse: Warehouse, options: Options) -> None:
    """Merge streaming account updates into the customer table."""
    updates_df = _read_feed_stream(feeds.SUBSCRIBER_UPDATES, warehouse, options)
    _await_streams(
        [
            accounts.start(
                warehouse,
                updates_df,
                _resolve_trigger(options, accounts.MERGE_TRIGGER_INTERVAL),
            )
        ]
    )


def _await_streams(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate, one fails or the user interrupts, then stop them all."""
    try:
        while any(query.isActive for query in queries) and not any(
            query.exception() for query in queries
        ):
            time.sleep(0.5)
    except KeyboardInterrupt:
        log.info("stopping")
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        query.awaitTermination()


def _parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--root", help="the warehouse's folder; by default the location of the database"
    )
    common_parser.add_argument("--database", default=DEFAULT_DATABASE)
    for layer in _MEDALLION_LAYERS:
        common_parser.add_argument(
            f"--{layer}-folder",
            help=f"keep the {layer} tables here instead of in <root>/{layer}",
        )
    common_parser.add_argument(
        "--show-rows", type=int, default=50, help="how many rows of a result to print"
    )

    parser = argparse.ArgumentParser(prog="cellmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for argument, kwargs in arguments:
            subparser.add_argument(argument, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)

    spark = spark or build_session()
    if not options.root and not spark.catalog.databaseExists(options.database):
        log.error(
            "Spark's catalog has no database %s; name the warehouse's folder with --root",
            options.database,
        )
        return 2
    layer_paths = {
        layer: getattr(options, f"{layer}_folder") for layer in _MEDALLION_LAYERS
    }
    root = options.root or unquote(
        spark.catalog.getDatabase(options.database).locationUri
    )
    try:
        with scratch_space(spark):
            options.run(Warehouse(spark, root, options.database, layer_paths), options)
    except quality.GateClosedError as exc:
        log.error("%s", exc)
        return 1
    except MissingVersionError as exc:
        log.error("%s", exc)
        return 2
    return 0

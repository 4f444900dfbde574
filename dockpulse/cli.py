"""Command-line interface. Each subcommand is a function whose parameters define its options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dockpulse import catalog
from dockpulse.functions import clock
from dockpulse.functions.object_keys import CURATED_DATASET
from dockpulse.functions.occupancy import DEFAULT_THRESHOLDS, Thresholds
from dockpulse.plans.alerts import bot, tick
from dockpulse.plans.ingest import curate, zones
from dockpulse.plans.ingest.feeds import read_polls
from dockpulse.plans.kpis import dashboard, report, trend, views
from dockpulse.plans.kpis.queries import station_lookup, station_occupancy
from dockpulse.plans.load import loader, migration
from dockpulse.session import get_session
from dockpulse.sources.landed import (
    normalize_lake_keys,
    read_landed,
    stream_landed,
    write_landed,
)
from dockpulse.sources.parquet import read_parquet, stream_parquet
from dockpulse.sources.store import Store
from dockpulse.sources.tables import Tables
from dockpulse.sources.warehouse import HISTORY, VIOLATIONS, Warehouse
from dockpulse.streaming import current, files, history
from dockpulse.streaming.runner import DRAIN, POLL_INTERVAL

MAX_DISPLAY_ROWS = 50

OPTIONS = {
    "feeds": {
        "help": "landed feed files: a .parquet table, or folders laid out as the keys"
    },
    "curated": {
        "help": "landed curated files: a .parquet table, or folders laid out as the keys"
    },
    "network": {
        "help": "the network of files that lie in YYYY/MM/DD folders without a network's folder above them"
    },
    "curated_name": {
        "help": "what the names of that network's curated files start with, before _STAMP.json"
    },
    "folders": {
        "nargs": "+",
        "help": "the folders of a network's raw and curated files, laid out as YYYY/MM/DD",
    },
    "snapshots": {"help": "a folder to which snapshots are added as Parquet files"},
    "snapshot_feed": {
        "help": "a folder to add the loaded snapshots to, for the snapshot streams to follow"
    },
    "messages": {"help": "chat messages as a Parquet file or folder"},
    "lake": {"help": "the folder of the raw, staging and curated zones"},
    "warehouse": {"help": "the folder of the warehouse"},
    "tables": {"help": "a warehouse, or a folder of NAME.parquet tables"},
    "adopt": {
        "help": "a folder of NAME.parquet tables for a new warehouse to start with"
    },
    "database": {
        "help": "a database in the catalog to publish the tables and KPI views in"
    },
    "to": {"help": "the folder to write to"},
    "store": {"help": "a folder that a job has written to"},
    "table": {"help": "a table in that folder; without one, the tables are listed"},
    "statement": {"help": "Spark SQL over the three tables and six KPI views"},
    "name": {
        "choices": sorted(catalog.QUERIES),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "term": {"help": "part of a station's name"},
    "mode": {
        "choices": ["pending", "latest"],
        "help": "load every file once, or each network's newest file",
    },
    "load_time": {
        "type": datetime.fromisoformat,
        "help": "the UTC time to record for the load, if not now",
    },
    "tick_time": {
        "type": datetime.fromisoformat,
        "help": "the UTC time of the tick, if not the last five-minute mark",
    },
    "low": {"type": float, "help": "nearly empty is below this percentage"},
    "high": {"type": float, "help": "nearly full is above this percentage"},
    "limit": {"type": int, "help": "the number of stations per tick"},
    "hour": {
        "type": int,
        "choices": range(24),
        "metavar": "HOUR",
        "help": "the UTC hour of the report",
    },
    "day": {"type": date.fromisoformat, "help": "the date to report on, if not all"},
    "every": {
        "help": f"the time between batches, or '{DRAIN}' to take what has arrived and stop"
    },
}

COMMANDS: dict[str, Callable[..., None]] = {}


def command(name: str) -> Callable[[Callable], Callable]:
    """Register the decorated function as a subcommand."""
    return lambda func: COMMANDS.setdefault(name, func)


@command("init")
def _init(spark: SparkSession, warehouse, adopt=None, database=None) -> None:
    """Create the warehouse if it does not exist, and optionally publish its SQL views."""
    Warehouse.create(spark, warehouse, adopt)
    if database:
        views.publish_views(spark, warehouse, database)
        _show_or_write(views.compute_control_totals(spark, database))


@command("ingest")
def _ingest(spark: SparkSession, feeds, lake, network=None) -> None:
    """Ingest new polls into the raw, staging and curated zones."""
    lake_store = zones.ingest(
        _normalize_object_keys(read_landed(spark, feeds), network), lake
    )
    _show_or_write(zones.build_poll_report(lake_store).groupBy("outcome").count())


@command("export")
def _export(spark: SparkSession, feeds, curated, network=None) -> None:
    """Write each accepted poll as a curated file."""
    write_landed(
        curate.build_curated_documents(
            read_polls(_normalize_object_keys(read_landed(spark, feeds), network))
        ),
        curated,
    )


@command("load")
def _load(
    spark: SparkSession,
    curated,
    warehouse,
    mode="pending",
    load_time=None,
    network=None,
    curated_name=CURATED_DATASET,
) -> None:
    """Load curated files into the warehouse."""
    load_fn = loader.load_latest if mode == "latest" else loader.load_pending
    _show_load_violations(
        load_fn(
            _normalize_object_keys(read_landed(spark, curated), network, curated_name),
            warehouse,
            load_time,
        )
    )


@command("cycle")
def _cycle(
    spark: SparkSession, feeds, lake, warehouse, load_time=None, network=None
) -> None:
    """Ingest new polls, then load them."""
    _show_load_violations(
        loader.run_cycle(
            _normalize_object_keys(read_landed(spark, feeds), network),
            lake,
            warehouse,
            load_time,
        )
    )
    _show_or_write(
        zones.build_poll_report(Store(spark, lake)).groupBy("outcome").count()
    )


@command("migrate")
def _migrate(
    spark: SparkSession,
    folders,
    network,
    lake,
    warehouse,
    curated_name=CURATED_DATASET,
    to=None,
) -> None:
    """Migrate a network's legacy lake: load its curated files and backfill polls that have no curated file."""
    legacy_files = migration.read_lakes(
        spark, [migration.Lake(network, folders, curated_name)]
    )
    _show_or_write(migration.migrate(*legacy_files, lake, warehouse), to)


@command("alert")
def _alert(
    spark: SparkSession,
    tables,
    to,
    tick_time=None,
    low=DEFAULT_THRESHOLDS.low,
    high=DEFAULT_THRESHOLDS.high,
    limit=tick.ALERT_LIMIT,
) -> None:
    """Evaluate alerts for a single tick."""
    tick_time = tick_time or tick.floor_to_tick(clock.utc_now())
    _show_or_write(
        tick.run_tick(
            station_occupancy(spark, tables),
            to,
            tick_time,
            Thresholds(low, high),
            limit,
        )
    )


@command("bot")
def _bot(spark: SparkSession, messages, tables, to) -> None:
    """Reply to unanswered chat commands."""
    bot.answer_messages(
        read_parquet(spark, messages, "bot_messages"),
        station_occupancy(spark, tables),
        to,
    )


@command("report")
def _report(spark: SparkSession, tables, to, hour=8, day=None) -> None:
    """Write the morning reports."""
    source = Tables(spark, tables)
    report.publish_reports(
        source.dated_status, source.stations, to, hour, day, source.latest_status
    )


@command("dashboard")
def _dashboard(spark: SparkSession, tables, to) -> None:
    """Refresh the dashboard datasets."""
    source = Tables(spark, tables)
    dashboard.refresh_dashboard(
        source.station_status, source.stations, to, source.latest_status
    )


@command("trend")
def _trend(spark: SparkSession, tables, to) -> None:
    """Update the stored hourly trend."""
    warehouse = Warehouse(spark, tables)
    if warehouse.has(HISTORY):
        trend.sync_trend_from_warehouse(warehouse, to)
    else:
        trend.update_stored_trend(Tables(spark, tables).station_status, to)


@command("hourly")
def _hourly(spark: SparkSession, store, tables, to=None) -> None:
    """Show or write hourly occupancy from the stream-hourly aggregates, using current station capacities."""
    _show_or_write(
        history.compute_hourly_occupancy(
            Store(spark, store), Tables(spark, tables).stations
        ),
        to,
    )


@command("find")
def _find(spark: SparkSession, tables, term) -> None:
    """Show stations whose name contains the search term."""
    _show_or_write(station_lookup(spark, tables, term))


@command("query")
def _query(spark: SparkSession, name, tables, to=None) -> None:
    """Run a named query and preview the result or write it as Parquet."""
    _show_or_write(catalog.QUERIES[name](spark, tables), to)


@command("sql")
def _sql(spark: SparkSession, warehouse, statement, to=None) -> None:
    """Run SQL against the warehouse and preview the result or write it as Parquet."""
    views.publish_views(spark, warehouse)
    _show_or_write(spark.sql(statement), to)


@command("show")
def _show_table(spark: SparkSession, store, table=None, to=None) -> None:
    """Preview a job's output table or export it as plain Parquet. List the tables if none is given."""
    table_store = Store(spark, store)
    if table:
        _show_or_write(table_store.read(table), to)
    else:
        print(*table_store.tables, sep="\n")


@command("compact")
def _compact(spark: SparkSession, store) -> None:
    """Compact small files and list obsolete paths. Nothing is deleted."""
    table_store = Store(spark, store)
    table_store.compact()
    print(*table_store.obsolete_paths(), sep="\n")


@command("stream-ingest")
def _stream_ingest(
    spark: SparkSession, feeds, lake, every=POLL_INTERVAL, network=None
) -> None:
    """Ingest polls as they land."""
    files.start_ingest(
        _normalize_object_keys(stream_landed(spark, feeds), network), lake, every
    ).awaitTermination()


@command("stream-load")
def _stream_load(
    spark: SparkSession,
    curated,
    warehouse,
    snapshot_feed=None,
    every=POLL_INTERVAL,
    network=None,
    curated_name=CURATED_DATASET,
) -> None:
    """Load curated files as they land."""
    curated_stream = _normalize_object_keys(
        stream_landed(spark, curated), network, curated_name
    )
    files.start_load(curated_stream, warehouse, every, snapshot_feed).awaitTermination()


@command("stream-cycle")
def _stream_cycle(
    spark: SparkSession,
    feeds,
    lake,
    warehouse,
    snapshot_feed=None,
    every=POLL_INTERVAL,
    network=None,
) -> None:
    """Ingest and load polls as they land."""
    feed_stream = _normalize_object_keys(stream_landed(spark, feeds), network)
    files.start_cycle(
        feed_stream, lake, warehouse, every, snapshot_feed
    ).awaitTermination()


@command("stream-pairing")
def _stream_pairing(
    spark: SparkSession, feeds, to, every=POLL_INTERVAL, network=None
) -> None:
    """Monitor for polls whose second feed file is late or missing."""
    files.start_feed_pairing(
        _normalize_object_keys(stream_landed(spark, feeds), network), to, every
    ).awaitTermination()


@command("stream-bot")
def _stream_bot(spark: SparkSession, messages, tables, to, every=POLL_INTERVAL) -> None:
    """Reply to chat commands as they arrive."""
    files.start_bot(
        stream_parquet(spark, messages, "bot_messages"), tables, to, every
    ).awaitTermination()


@command("stream-state")
def _stream_state(spark: SparkSession, snapshots, to, every=POLL_INTERVAL) -> None:
    """Maintain the latest snapshot for each station."""
    current.start_station_state(
        _read_snapshot_stream(spark, snapshots), to, every
    ).awaitTermination()


@command("stream-summary")
def _stream_summary(
    spark: SparkSession, snapshots, tables, to, every=POLL_INTERVAL
) -> None:
    """Continuously update the global summary KPIs."""
    current.start_global_summary(
        _read_snapshot_stream(spark, snapshots), tables, to, every
    ).awaitTermination()


@command("stream-alerts")
def _stream_alerts(
    spark: SparkSession,
    snapshots,
    tables,
    to,
    every=POLL_INTERVAL,
    low=DEFAULT_THRESHOLDS.low,
    high=DEFAULT_THRESHOLDS.high,
    limit=tick.ALERT_LIMIT,
) -> None:
    """Evaluate alerts after each micro-batch of snapshots."""
    snapshot_stream = _read_snapshot_stream(spark, snapshots)
    current.start_alerts(
        snapshot_stream, tables, to, every, Thresholds(low, high), limit
    ).awaitTermination()


@command("stream-changes")
def _stream_changes(
    spark: SparkSession, snapshots, tables, to, every=POLL_INTERVAL
) -> None:
    """Record when stations become critical or recover."""
    current.start_alert_changes(
        _read_snapshot_stream(spark, snapshots), tables, to, every
    ).awaitTermination()


@command("stream-hourly")
def _stream_hourly(spark: SparkSession, snapshots, to, every=POLL_INTERVAL) -> None:
    """Maintain hourly aggregates for each station."""
    history.start_hourly_occupancy(
        _read_snapshot_stream(spark, snapshots), to, every
    ).awaitTermination()


@command("stream-sessions")
def _stream_sessions(spark: SparkSession, snapshots, to, every=POLL_INTERVAL) -> None:
    """Group each station's snapshots into reporting sessions."""
    history.start_reporting_sessions(
        _read_snapshot_stream(spark, snapshots), to, every
    ).awaitTermination()


def _normalize_object_keys(
    df: DataFrame, network: str | None, curated_name: str = CURATED_DATASET
) -> DataFrame:
    return normalize_lake_keys(df, network, curated_name) if network else df


def _read_snapshot_stream(spark: SparkSession, path: str) -> DataFrame:
    return stream_parquet(spark, path, "station_status")


def _show_or_write(df: DataFrame, to: str | None = None) -> None:
    if to:
        df.write.parquet(to)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=80)


def _show_load_violations(warehouse: Warehouse) -> None:
    print(
        f"The last run is {warehouse.notes['last_run_id']}, the last snapshot {warehouse.notes['last_id']}."
    )
    if warehouse.has(VIOLATIONS):
        _show_or_write(warehouse.read(VIOLATIONS).groupBy("rule").count())


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands. Parameters without defaults become required options."""
    parser = argparse.ArgumentParser(
        prog="dockpulse", description="Spark jobs for docked bike-share networks."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, func in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        for param in list(inspect.signature(func).parameters.values())[1:]:
            kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **kwargs, **OPTIONS[param.name]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    COMMANDS[name](get_session(f"dockpulse {name}"), **options)

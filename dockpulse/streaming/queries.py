"""Run streaming queries over all available data in a folder, then stop. Each writes to a new scratch location."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockpulse.plans.alerts import bot, tick
from dockpulse.plans.ingest import zones
from dockpulse.plans.load.trial import (
    get_post_load_alerts,
    create_scratch_warehouse,
    with_snapshot_counts,
)
from dockpulse.schemas import ATTRIBUTES
from dockpulse.session import scratch_folder
from dockpulse.sources.store import Store
from dockpulse.sources.tables import Tables
from dockpulse.sources.warehouse import Warehouse
from dockpulse.streaming import current, files, history
from dockpulse.streaming.runner import DRAIN


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed files as a stream, and return the curated zone."""
    return zones.curated_rows(
        _run_to_completion(
            spark,
            partial(files.start_ingest, Tables(spark, data_dir).stream("feed_files")),
        )
    )


def stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the curated files as a stream, and return the stations with their snapshot counts."""
    before = create_scratch_warehouse(spark, data_dir)
    files.start_load(
        Tables(spark, data_dir).stream("curated_files"), before.url, DRAIN
    ).awaitTermination()
    after = Warehouse(spark, before.url)
    return with_snapshot_counts(
        after.stations.select("station_id", *ATTRIBUTES), before, after
    ).drop("snapshots_added")


def stream_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and load the feed files as a stream, and return each station's updated occupancy and alert."""
    before = create_scratch_warehouse(spark, data_dir)
    feed_files = Tables(spark, data_dir).stream("feed_files")
    files.start_cycle(
        feed_files, scratch_folder(spark, "zones"), before.url, DRAIN
    ).awaitTermination()
    return get_post_load_alerts(before, Warehouse(spark, before.url))


def stream_feed_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether both feed files arrived on time for each poll."""
    store = _run_to_completion(
        spark,
        partial(files.start_feed_pairing, Tables(spark, data_dir).stream("feed_files")),
    )
    return store.read(files.PAIRINGS).drop("poll_date")


def stream_bot_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the chat commands as a stream, and return the outbox."""
    messages = Tables(spark, data_dir).stream("bot_messages")
    return bot.read_sent_replies(
        _run_to_completion(spark, partial(files.start_bot, messages, data_dir))
    )


def stream_station_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot per station."""
    snapshots = Tables(spark, data_dir).stream("station_status")
    return _run_to_completion(
        spark, partial(current.start_station_state, snapshots)
    ).read(current.STATION_STATE)


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages from the latest alert evaluation."""
    return tick.read_latest_messages(
        _run_to_completion(
            spark, partial(current.start_alerts, *_get_stream_inputs(spark, data_dir))
        )
    )


def stream_global_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global summary KPIs after the last micro-batch."""
    return _run_to_completion(
        spark,
        partial(current.start_global_summary, *_get_stream_inputs(spark, data_dir)),
    ).read(current.SUMMARY)


def stream_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alert state transitions for each station."""
    return _run_to_completion(
        spark,
        partial(current.start_alert_changes, *_get_stream_inputs(spark, data_dir)),
    ).read(current.ALERT_CHANGES)


def stream_hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly occupancy metrics per station."""
    tables = Tables(spark, data_dir)
    store = _run_to_completion(
        spark, partial(history.start_hourly_occupancy, tables.stream("station_status"))
    )
    return history.compute_hourly_occupancy(store, tables.stations)


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's reporting sessions."""
    snapshots = Tables(spark, data_dir).stream("station_status")
    return (
        _run_to_completion(spark, partial(history.start_reporting_sessions, snapshots))
        .read(history.SESSIONS)
        .drop("last_date")
    )


def _get_stream_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    return Tables(spark, data_dir).stream("station_status"), data_dir


def _run_to_completion(
    spark: SparkSession, start: Callable[[str, str], StreamingQuery]
) -> Store:
    root = scratch_folder(spark, "stream")
    start(root, DRAIN).awaitTermination()
    return Store(spark, root)

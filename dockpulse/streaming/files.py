"""Streaming queries over landed files and chat messages. The batch jobs are idempotent, so they are reused as is."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockpulse.functions import clock
from dockpulse.plans.alerts.bot import answer_messages
from dockpulse.plans.ingest import feeds, zones
from dockpulse.plans.kpis.current import station_occupancy
from dockpulse.plans.load import loader
from dockpulse.schemas import POLL
from dockpulse.session import cached
from dockpulse.sources.landed import materialize_batch
from dockpulse.sources.store import Store, Table
from dockpulse.sources.tables import read_current_status_and_stations
from dockpulse.streaming.runner import POLL_INTERVAL, start

PAIRINGS = Table("feed_pairings", ("poll_date",))
ON_TIME_THRESHOLD = 5 * clock.MINUTE


def start_ingest(
    files: DataFrame, zones_root: str, every: str = POLL_INTERVAL
) -> StreamingQuery:
    """Ingest each poll as soon as both of its feed files have landed."""
    return start(
        files,
        zones_root,
        "ingest",
        _make_batch_handler(lambda batch: zones.ingest(batch, zones_root)),
        every,
    )


def start_load(
    files: DataFrame,
    warehouse_root: str,
    every: str = POLL_INTERVAL,
    snapshot_feed: str | None = None,
) -> StreamingQuery:
    """Load each curated file once, as it lands.

    If ``snapshot_feed`` is set, export new snapshots to that folder for downstream streams.
    """

    def process_batch(batch: DataFrame) -> None:
        warehouse = loader.load_pending(batch, warehouse_root)
        if snapshot_feed:
            warehouse.feed_new_snapshots(snapshot_feed)

    return start(
        files, warehouse_root, "load", _make_batch_handler(process_batch), every
    )


def start_cycle(
    files: DataFrame,
    zones_root: str,
    warehouse_root: str,
    every: str = POLL_INTERVAL,
    snapshot_feed: str | None = None,
) -> StreamingQuery:
    """Ingest feed files into the zones and load them into the warehouse as they land; see also ``start_load``."""

    def process_batch(batch: DataFrame) -> None:
        warehouse = loader.run_cycle(batch, zones_root, warehouse_root)
        if snapshot_feed:
            warehouse.feed_new_snapshots(snapshot_feed)

    return start(
        files,
        zones_root,
        "cycle",
        _make_batch_handler(process_batch),
        every,
        other_roots=[warehouse_root],
    )


def start_bot(
    messages: DataFrame, tables_dir: str, outbox_root: str, every: str = POLL_INTERVAL
) -> StreamingQuery:
    """Answer each chat command once, using the tables as of the time its micro-batch is processed."""

    def process_batch(batch: DataFrame, _: int) -> None:
        occupancy = station_occupancy(
            *read_current_status_and_stations(batch.sparkSession, tables_dir)
        )
        answer_messages(batch, occupancy, outbox_root)

    return start(messages, outbox_root, "bot", process_batch, every)


def start_feed_pairing(
    files: DataFrame, root: str, every: str = POLL_INTERVAL
) -> StreamingQuery:
    """Maintain a table of arrival times for each poll's two feed files, flagging late or missing files."""

    def upsert_pairings(batch: DataFrame) -> None:
        arrival_cols = {
            f"{feed}_landed_at": F.when(F.col("feed") == feed, F.col("landed_at"))
            for feed in feeds.FEEDS
        }
        store = Store(batch.sparkSession, root)
        with cached(
            _pair_arrivals(feeds.filter_poll_files(batch).withColumns(arrival_cols))
        ) as polls:
            store.commit(store.merge(PAIRINGS, polls, _pair_arrivals))

    return start(
        files.drop("body"),
        root,
        "feed_pairing",
        _make_batch_handler(upsert_pairings),
        every,
    )


def _make_batch_handler(
    job: Callable[[DataFrame], object],
) -> Callable[[DataFrame, int], None]:
    """Wrap ``job`` in a ``foreachBatch`` handler that skips empty batches except the first, which creates the tables."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        files = materialize_batch(batch)
        if batch_id == 0 or not files.isEmpty():
            job(files)

    return process_batch


def _pair_arrivals(rows: DataFrame) -> DataFrame:
    arrival_cols = [f"{feed}_landed_at" for feed in feeds.FEEDS]
    outcome = (
        F.when(F.col("information_landed_at").isNull(), "no_information")
        .when(F.col("status_landed_at").isNull(), "no_status")
        .when(
            clock.elapsed_micros("poll_ts", F.greatest(*arrival_cols))
            <= ON_TIME_THRESHOLD,
            "on_time",
        )
        .otherwise("late")
    )
    polls = rows.groupBy(*POLL, "poll_date").agg(
        *(F.min(name).alias(name) for name in arrival_cols)
    )
    return polls.withColumn("outcome", outcome)

"""Streaming queries that maintain the current station state and publish summaries and alerts from it.

Jobs that need the stations table reload it from ``tables_dir`` in each micro-batch to pick up new and updated stations.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockpulse.functions import clock
from dockpulse.functions.occupancy import (
    DEFAULT_THRESHOLDS,
    NORMAL,
    Thresholds,
    alert_type,
    occupancy_pct,
)
from dockpulse.operators.series import Series, max_before
from dockpulse.operators.snapshots import latest_snapshots
from dockpulse.plans.alerts import tick
from dockpulse.plans.kpis.current import global_summary, with_occupancy
from dockpulse.schemas import BIKES, COUNTS, FLAGS
from dockpulse.sources.store import Change, Store, Table
from dockpulse.sources.tables import Tables
from dockpulse.streaming.runner import POLL_INTERVAL, start_commit_stream

STATION_STATE = Table("station_state")
SUMMARY = Table("global_summary")
ALERT_CHANGES = Table("alert_changes")
ALERT_STATES = Table("alert_states")

_ARRIVAL_ORDER = ("ingested_at", "id")


def start_station_state(
    snapshots: DataFrame, root: str, every: str = POLL_INTERVAL
) -> StreamingQuery:
    """Maintain a table of the latest snapshot per station. Late snapshots have no effect, and stations never expire."""
    return _start_state_query(
        snapshots, root, "station_state", STATION_STATE.replace, every
    )


def start_global_summary(
    snapshots: DataFrame, tables_dir: str, root: str, every: str = POLL_INTERVAL
) -> StreamingQuery:
    """Publish the global summary KPIs after every micro-batch."""

    def build_change(state: DataFrame) -> Change:
        return SUMMARY.replace(
            global_summary(
                with_occupancy(state, Tables(state.sparkSession, tables_dir).stations)
            )
        )

    return _start_state_query(snapshots, root, "global_summary", build_change, every)


def start_alerts(
    snapshots: DataFrame,
    tables_dir: str,
    outbox_root: str,
    every: str = POLL_INTERVAL,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    limit: int = tick.ALERT_LIMIT,
) -> StreamingQuery:
    """Evaluate alerts after every micro-batch for all stations, not just those that the batch updated."""

    def build_change(state: DataFrame) -> Change:
        top_critical = tick.top_critical(
            with_occupancy(state, Tables(state.sparkSession, tables_dir).stations),
            thresholds,
            limit,
        )
        return tick.build_outbox_change(
            tick.build_alert_messages(top_critical), clock.utc_now()
        )

    return _start_state_query(snapshots, outbox_root, "alerts", build_change, every)


def _start_state_query(
    snapshots: DataFrame,
    root: str,
    name: str,
    build_change: Callable[[DataFrame], Change],
    every: str,
) -> StreamingQuery:
    state = latest_snapshots(snapshots, "id", "snapshot_ts", *COUNTS, *FLAGS)
    return start_commit_stream(
        state,
        root,
        name,
        lambda batch, _: [build_change(batch)],
        every,
        output_mode="complete",
    )


def start_alert_changes(
    snapshots: DataFrame, tables_dir: str, outbox_root: str, every: str = POLL_INTERVAL
) -> StreamingQuery:
    """Append a row to an outbox whenever a station becomes critical, changes alert type or recovers.

    Snapshots must arrive in load order. A snapshot older than its station's latest is skipped.
    """

    def build_changes(batch: DataFrame, outbox: Store) -> list[Change]:
        return _build_alert_changes(
            batch, Tables(batch.sparkSession, tables_dir).stations, outbox
        )

    projected = snapshots.select("station_id", "snapshot_ts", BIKES, *_ARRIVAL_ORDER)
    return start_commit_stream(
        projected,
        outbox_root,
        "alert_changes",
        build_changes,
        every,
        prepare=lambda batch: batch,
    )


def _build_alert_changes(
    batch: DataFrame, stations: DataFrame, outbox: Store
) -> list[Change]:
    """Build the changes that append the batch's alert transitions and update each station's state (``standing``).

    The last accepted snapshot is the running maximum by event time, then arrival order. A station's snapshots
    therefore need no sequential processing, and a skewed station can be split across many tasks.
    """
    alert_state = F.coalesce(alert_type(occupancy_pct()), F.lit(NORMAL))
    state_struct = F.struct("snapshot_ts", *_ARRIVAL_ORDER, alert_state.alias("state"))
    capacities = stations.select("station_id", "capacity")

    latest = batch.groupBy("station_id").agg(
        F.max(F.struct("snapshot_ts", *_ARRIVAL_ORDER, BIKES)).alias("newest")
    )
    with_capacity = latest.select("station_id", "newest.*").join(
        capacities, "station_id"
    )
    batch_states = with_capacity.select("station_id", state_struct.alias("standing"))
    stored_states = (
        outbox.read(ALERT_STATES) if outbox.has(ALERT_STATES) else batch_states.limit(0)
    )

    series = Series.of(batch, ["station_id"], _ARRIVAL_ORDER).join(
        capacities.join(stored_states, "station_id", "left")
    )
    with_running_max = series.look_up(earlier=max_before(state_struct)).rows
    previous = F.greatest("standing", "earlier")
    transitions = with_running_max.where(
        previous.isNull() | (F.col("snapshot_ts") >= previous.snapshot_ts)
    ).select(
        "id",
        "station_id",
        "snapshot_ts",
        occupancy_pct().alias("occupancy_pct"),
        F.coalesce(previous.state, F.lit(NORMAL)).alias("old_state"),
        alert_state.alias("new_state"),
    )
    return [
        ALERT_CHANGES.append(
            transitions.where(F.col("old_state") != F.col("new_state"))
        ),
        ALERT_STATES.replace(
            stored_states.union(batch_states)
            .groupBy("station_id")
            .agg(F.max("standing").alias("standing"))
        ),
    ]

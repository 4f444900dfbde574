"""Event-time aggregates maintained incrementally from the snapshot stream, including arbitrarily late data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockpulse.functions import clock
from dockpulse.functions.occupancy import is_critical, mean_occupancy_pct
from dockpulse.operators.sizing import repartition_by_key_range, task_count_for_rows
from dockpulse.operators.snapshots import build_hourly_histogram, count_snapshots_where
from dockpulse.schemas import BIKES
from dockpulse.sources.store import Change, Store, Table
from dockpulse.streaming.runner import POLL_INTERVAL, start_commit_stream

HOURLY = Table("hourly_bikes", ("snapshot_date",))
SESSIONS = Table("reporting_sessions", ("last_date",))
SESSION_GAP = clock.HOUR


def start_hourly_occupancy(
    snapshots: DataFrame, root: str, every: str = POLL_INTERVAL
) -> StreamingQuery:
    """Maintain a histogram of bike counts per station and hour. Late rows are merged into their event-time hour.

    The stored counts do not depend on capacity, so ``compute_hourly_occupancy`` can apply current capacities to
    every hour.
    """

    def build_histogram(batch: DataFrame) -> DataFrame:
        hour = clock.hour_start("snapshot_ts")
        day = clock.date_of("snapshot_ts")
        return build_hourly_histogram(
            batch, hour.alias("hour_start"), day.alias("snapshot_date")
        )

    def sum_counts(counts: DataFrame) -> DataFrame:
        counts = repartition_by_key_range(counts, "hour_start", "station_id")
        return counts.groupBy(counts.drop("snapshots").columns).agg(
            F.sum("snapshots").alias("snapshots")
        )

    def build_changes(histogram: DataFrame, store: Store) -> list[Change]:
        return [store.merge(HOURLY, histogram, sum_counts)]

    projected = snapshots.select("station_id", "snapshot_ts", BIKES)
    return start_commit_stream(
        projected,
        root,
        "hourly_occupancy",
        build_changes,
        every,
        prepare=build_histogram,
    )


def compute_hourly_occupancy(store: Store, stations: DataFrame) -> DataFrame:
    """Compute hourly occupancy metrics for each station in ``stations``, using the capacities in that table."""
    counts = store.read(HOURLY)
    by_station = counts.repartition(task_count_for_rows(counts), "station_id")
    with_capacity = by_station.join(
        stations.select("station_id", "capacity"), "station_id"
    )
    total_bikes = F.sum(F.col(BIKES) * F.col("snapshots"))
    num_readings = count_snapshots_where(F.col(BIKES).isNotNull())
    hourly_metrics = with_capacity.groupBy("station_id", "hour_start", "capacity").agg(
        F.sum("snapshots").alias("snapshots"),
        F.min(BIKES).alias("min_bikes"),
        F.max(BIKES).alias("max_bikes"),
        mean_occupancy_pct(total_bikes, num_readings).alias("avg_occupancy_pct"),
        count_snapshots_where(is_critical()).alias("critical_snapshots"),
    )
    return hourly_metrics.drop("capacity")


def start_reporting_sessions(
    snapshots: DataFrame, root: str, every: str = POLL_INTERVAL
) -> StreamingQuery:
    """Sessionize each station's snapshots, splitting on gaps of over an hour. A late snapshot can merge two sessions.

    Sessions are partitioned by end date, so partitions too old to be affected by a batch are not rewritten.
    """

    def build_partial_sessions(batch: DataFrame) -> DataFrame:
        # Snapshots in the same tumbling window of length SESSION_GAP always belong to the same session.
        by_period = batch.groupBy(
            "station_id", clock.period_index("snapshot_ts", SESSION_GAP).alias("period")
        )
        time_bounds = F.min("snapshot_ts").alias("first_ts"), F.max(
            "snapshot_ts"
        ).alias("last_ts")
        return by_period.agg(*time_bounds, F.count("*").alias("snapshots")).drop(
            "period"
        )

    def build_changes(partial_sessions: DataFrame, store: Store) -> list[Change]:
        if not store.has(SESSIONS):
            return [SESSIONS.replace(_merge_sessions(partial_sessions))]
        cutoff_date = partial_sessions.agg(
            clock.date_of(clock.add_micros(F.min("first_ts"), -SESSION_GAP))
        ).first()[0]
        affected_dates = [
            date
            for date in store.partitions(SESSIONS)
            if cutoff_date and date >= cutoff_date.isoformat()
        ]
        stored = store.read(SESSIONS, affected_dates).drop("last_date")
        return [
            SESSIONS.replace_partitions(
                _merge_sessions(stored.unionByName(partial_sessions)),
                also=affected_dates,
            )
        ]

    projected = snapshots.select("station_id", "snapshot_ts")
    return start_commit_stream(
        projected,
        root,
        "reporting_sessions",
        build_changes,
        every,
        prepare=build_partial_sessions,
    )


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    station_window = Window.partitionBy("station_id").orderBy("first_ts", "last_ts")
    max_previous_end = F.max("last_ts").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = F.when(
        clock.elapsed_micros(max_previous_end, "first_ts") <= SESSION_GAP, 0
    ).otherwise(1)
    sessions = (
        partial_sessions.withColumn("starts", new_session_flag)
        .withColumn("session", F.sum("starts").over(station_window))
        .groupBy("station_id", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("snapshots").alias("snapshots"),
        )
    )
    return sessions.drop("session").withColumn("last_date", clock.date_of("last_ts"))

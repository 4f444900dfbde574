"""Alert triage, prediction and historical replay."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.functions.occupancy import (
    NEARLY_EMPTY,
    NEARLY_FULL,
    alert_type,
    occupancy_pct,
    to_tenths,
)
from dockpulse.operators.snapshots import max_snapshot_ts, latest_snapshots
from dockpulse.plans.alerts.tick import (
    ALERT_LIMIT,
    TICK_INTERVAL,
    ALERT_SORT_COLUMNS,
    has_name,
)
from dockpulse.plans.kpis.current import critical_stations, with_occupancy
from dockpulse.schemas import BIKES, FLAGS
from dockpulse.session import materialize

TICKS_PER_BLOCK = 72
STALE_AFTER = 2 * clock.HOUR
ACTIONABLE = "actionable"


def triage_stations(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the critical stations with a ``verdict``: ``no_capacity``, ``stale``, ``closed`` or ``actionable``."""
    critical = critical_stations(
        with_occupancy(latest_snapshots(status, BIKES, *FLAGS, "snapshot_ts"), stations)
    )
    with_age = critical.withColumn(
        "age", clock.elapsed_micros("snapshot_ts", max_snapshot_ts(status))
    )
    is_in_service = F.when(
        F.col("alert_type") == NEARLY_EMPTY, F.col("is_renting")
    ).otherwise(F.col("is_returning"))
    verdict = (
        F.when(F.coalesce("capacity", F.lit(0)) <= 0, "no_capacity")
        .when(F.col("age") > STALE_AFTER, "stale")
        .when(~F.col("is_installed") | ~is_in_service, "closed")
        .otherwise(ACTIONABLE)
    )
    return with_age.withColumns(
        {"age_seconds": F.col("age") / clock.SECOND, "verdict": verdict}
    ).drop("age")


def predict_alerts(occupancy: DataFrame, trend: DataFrame) -> DataFrame:
    """Return non-critical stations projected to become critical, based on their average change over the next hour."""

    def avg_occupancy_at(timestamp: Column) -> Column:
        in_time_bucket = (F.col("day_of_week") == clock.day_of_week(timestamp)) & (
            F.col("hour_of_day") == F.hour(timestamp)
        )
        return F.max(F.when(in_time_bucket, F.col("avg_occupancy_pct")))

    is_normal = (
        (F.col("capacity") > 0)
        & F.col("occupancy_pct").isNotNull()
        & alert_type("occupancy_pct").isNull()
    )
    baselines = (
        occupancy.where(is_normal)
        .join(trend, "station_id")
        .groupBy("station_id", "snapshot_ts", "occupancy_pct")
        .agg(
            avg_occupancy_at(F.col("snapshot_ts")).alias("usual_now_pct"),
            avg_occupancy_at(clock.add_micros("snapshot_ts", clock.HOUR)).alias(
                "usual_next_pct"
            ),
        )
    )
    projected_pct = (
        to_tenths("occupancy_pct")
        + to_tenths("usual_next_pct")
        - to_tenths("usual_now_pct")
    ) / 10
    projected = baselines.withColumn("projected_pct", projected_pct)
    return projected.withColumn("alert_type", alert_type("projected_pct")).dropna(
        subset="alert_type"
    )


def replay_alerts(
    status: DataFrame, stations: DataFrame, limit: int = ALERT_LIMIT
) -> DataFrame:
    """Replay the five-minute alert over the full history, counting critical and selected ticks per station."""
    intervals = materialize(_get_critical_intervals(status, stations))

    def count_ticks_in_state(state: str) -> Column:
        return F.sum(
            F.when(
                F.col("alert_type") == state,
                F.col("last_tick") - F.col("first_tick") + 1,
            ).otherwise(0)
        )

    critical_counts = intervals.groupBy("station_id").agg(
        count_ticks_in_state(NEARLY_EMPTY).alias("ticks_quasi_vide"),
        count_ticks_in_state(NEARLY_FULL).alias("ticks_quasi_pleine"),
        F.max("has_name").alias("has_name"),
    )
    selected_counts = (
        _select_alerts_per_tick(intervals, limit)
        .groupBy("station_id")
        .agg(
            F.count("*").alias("ticks_selected"),
            clock.period_start(F.min("tick"), TICK_INTERVAL).alias("first_selected_ts"),
        )
    )
    joined = critical_counts.join(selected_counts, "station_id", "left").fillna(
        0, "ticks_selected"
    )
    return joined.withColumn(
        "alerts_sent", F.col("ticks_selected") * F.col("has_name").cast("int")
    ).drop("has_name")


def _get_critical_intervals(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the tick intervals during which a station's occupancy is critical and constant."""
    # Deduplicate to one row per station and tick, so high-volume stations do not skew the window.
    per_tick = latest_snapshots(
        status,
        BIKES,
        per=(
            clock.ceil_period_index("snapshot_ts", TICK_INTERVAL).alias("first_tick"),
        ),
    )
    station_window = Window.partitionBy("station_id").orderBy("first_tick")
    is_change = ~F.lag(F.struct(BIKES)).over(station_window).eqNullSafe(F.struct(BIKES))
    changes = per_tick.withColumn("is_change", is_change).where("is_change")
    last_tick = F.coalesce(
        F.lead("first_tick").over(station_window) - 1,
        clock.period_index(max_snapshot_ts(status), TICK_INTERVAL),
    )
    intervals = changes.withColumn("last_tick", last_tick).where(
        F.col("first_tick") <= F.col("last_tick")
    )
    critical = critical_stations(
        intervals.join(stations, "station_id").withColumn(
            "occupancy_pct", occupancy_pct()
        )
    )
    return critical.select(
        *ALERT_SORT_COLUMNS,
        "alert_type",
        "first_tick",
        "last_tick",
        has_name().alias("has_name"),
    )


def _select_alerts_per_tick(intervals: DataFrame, limit: int) -> DataFrame:
    """Select the top ``limit`` critical stations at each ``tick``.

    If ``limit`` intervals span a whole block of ticks, no interval ranked below all of them can be selected in that
    block. Only the few intervals ranked at or above this cutoff are therefore exploded into individual ticks.
    """
    blocks = F.sequence(
        *(
            clock.floor_div(F.col(tick), TICKS_PER_BLOCK)
            for tick in ("first_tick", "last_tick")
        )
    )
    block_start = F.col("block") * TICKS_PER_BLOCK
    segments = intervals.withColumn("block", F.explode(blocks)).select(
        "block",
        *ALERT_SORT_COLUMNS,
        F.greatest("first_tick", block_start).alias("first_tick"),
        F.least("last_tick", block_start + TICKS_PER_BLOCK - 1).alias("last_tick"),
    )

    def select_top_n(df: DataFrame, partition_column: str) -> DataFrame:
        ranked = df.withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy(partition_column).orderBy(*ALERT_SORT_COLUMNS)
            ),
        )
        return ranked.where(F.col("rank") <= limit)

    top_full_segments = select_top_n(
        segments.where(F.col("last_tick") - F.col("first_tick") + 1 == TICKS_PER_BLOCK),
        "block",
    )
    cutoffs = top_full_segments.where(F.col("rank") == limit).select(
        "block", F.struct(*ALERT_SORT_COLUMNS).alias("bar")
    )
    # Small enough to broadcast: at most one cutoff per six hours of history.
    candidates = segments.join(F.broadcast(cutoffs), "block", "left")
    candidates = candidates.where(
        F.col("bar").isNull() | (F.struct(*ALERT_SORT_COLUMNS) <= F.col("bar"))
    )
    ticks = candidates.select(
        *ALERT_SORT_COLUMNS,
        F.explode(F.sequence("first_tick", "last_tick")).alias("tick"),
    )
    return select_top_n(ticks, "tick")

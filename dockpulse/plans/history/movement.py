"""Time series analyses of station readings: resampling, rolling averages and inferred bike flows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.functions.occupancy import is_critical, mean_occupancy_pct, occupancy_pct
from dockpulse.operators.series import previous_row, next_non_null
from dockpulse.operators.snapshots import (
    MAX_READING_AGE,
    latest_snapshots,
    get_valid_readings,
    station_readings,
    join_station_capacity,
)
from dockpulse.schemas import BIKES

GRID_STEP = 15 * clock.MINUTE

# Truck visit thresholds: riders do not move this many bikes, or this fraction of a station's capacity, so quickly.
VISIT_MAX_GAP = 10 * clock.MINUTE
VISIT_MIN_BIKES = 5
VISIT_MIN_CAPACITY_DIVISOR = 3


def occupancy_grid(
    status: DataFrame, stations: DataFrame, step: int = GRID_STEP
) -> DataFrame:
    """Forward-fill each station's readings onto a regular grid (15 minutes by default), leaving long gaps unfilled."""
    first_grid_index = clock.ceil_period_index("snapshot_ts", step).alias("first_mark")
    # Only the latest reading per grid point is used, which bounds the row count for high-volume stations.
    latest_readings = latest_snapshots(
        status.where(F.col(BIKES) >= 0), "snapshot_ts", BIKES, per=(first_grid_index,)
    )
    next_reading_index = F.lead("first_mark").over(
        Window.partitionBy("station_id").orderBy("first_mark")
    )
    expiry_index = clock.ceil_period_index(
        clock.add_micros("snapshot_ts", MAX_READING_AGE), step
    )
    intervals = latest_readings.withColumn(
        "last_mark", F.least(next_reading_index, expiry_index) - 1
    ).where("first_mark <= last_mark")
    resampled = join_station_capacity(intervals, stations).withColumn(
        "mark", F.explode(F.sequence("first_mark", "last_mark"))
    )
    return resampled.select(
        "station_id",
        clock.period_start("mark", step).alias("mark_ts"),
        F.col("snapshot_ts").alias("reading_ts"),
        BIKES,
        occupancy_pct().alias("occupancy_pct"),
    )


def rolling_occupancy(
    status: DataFrame, stations: DataFrame, span: int = clock.HOUR
) -> DataFrame:
    """Compute metrics over each reading's trailing ``span``, to distinguish sustained problems from transient ones."""
    rolling_sums = station_readings(status, stations).trailing_sums(
        span,
        window_readings=F.lit(1),
        window_bikes=F.col(BIKES),
        critical_readings=is_critical().cast("int"),
    )
    avg_occupancy = mean_occupancy_pct("window_bikes", "window_readings").alias(
        "avg_occupancy_pct"
    )
    return rolling_sums.select(
        "station_id",
        "snapshot_ts",
        BIKES,
        "window_readings",
        avg_occupancy,
        "critical_readings",
    )


def time_delta_micros() -> Column:
    """Return the microseconds elapsed since the previous reading (the ``before`` column)."""
    return clock.elapsed_micros("before.snapshot_ts", "snapshot_ts")


def bike_delta() -> Column:
    """Return the change in bike count since the previous reading (the ``before`` column)."""
    return F.col(BIKES).cast("bigint") - F.col("before")[BIKES]


def is_large_bike_delta() -> Column:
    """Check whether the absolute ``bike_delta`` is large enough to indicate a truck visit."""
    abs_delta = F.abs(bike_delta())
    return (abs_delta >= VISIT_MIN_BIKES) & (
        abs_delta * VISIT_MIN_CAPACITY_DIVISOR >= F.col("capacity")
    )


def station_flows(status: DataFrame) -> DataFrame:
    """Estimate hourly bike inflow and outflow per station from the changes between consecutive readings."""
    reading_pairs = (
        get_valid_readings(status)
        .look_up(before=previous_row("snapshot_ts", BIKES))
        .rows
    )
    reading_pairs = reading_pairs.where(time_delta_micros() <= MAX_READING_AGE)
    flows = reading_pairs.groupBy(
        "station_id", clock.hour_start("snapshot_ts").alias("hour_start")
    ).agg(
        F.count("*").alias("steps"),
        F.sum(F.greatest(bike_delta(), F.lit(0))).alias("bikes_in"),
        F.sum(F.greatest(-bike_delta(), F.lit(0))).alias("bikes_out"),
    )
    return flows.withColumn("net_flow", F.col("bikes_in") - F.col("bikes_out"))


def truck_visits(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Detect likely rebalancing visits, whether each resolved a critical state, and the next critical timestamp."""
    reading_pairs = station_readings(status, stations).look_up(
        before=previous_row("snapshot_ts", BIKES),
        next_critical_ts=next_non_null(F.when(is_critical(), F.col("snapshot_ts"))),
    )
    bikes_before = F.col("before")[BIKES]
    return reading_pairs.rows.where(
        is_large_bike_delta() & (time_delta_micros() <= VISIT_MAX_GAP)
    ).select(
        "station_id",
        F.col("snapshot_ts").alias("visit_ts"),
        bikes_before.alias("bikes_before"),
        F.col(BIKES).alias("bikes_after"),
        F.when(bike_delta() > 0, "delivery").otherwise("pickup").alias("kind"),
        (is_critical(bikes_before) & ~is_critical()).alias("relieved"),
        "next_critical_ts",
    )

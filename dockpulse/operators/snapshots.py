"""Shared reductions that jobs apply to the snapshot history before joining or sorting it.

No single task receives all rows of a hot station. Most reductions use map-side aggregation first. Those with nearly as
many groups as rows would hold a whole input split in memory that way, so they first repartition by the full grouping
key. The output per station is bounded by the number of time periods or distinct bike counts, so it is safe to use in a
window or to join on ``station_id``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions import ColumnOrName, clock
from dockpulse.operators.series import Series
from dockpulse.operators.sizing import repartition_by_key_range, task_count_for_rows
from dockpulse.schemas import BIKES

# Readings older than this are considered stale.
MAX_READING_AGE = clock.HOUR


def latest_snapshots(
    status: DataFrame, *columns: str, per: tuple[ColumnOrName, ...] = ()
) -> DataFrame:
    """Return the given columns of the latest snapshot for each station and optional ``per`` group.

    Timestamp ties are broken by the highest ``id``. Also supports streaming DataFrames.
    """
    # Columns cannot be pruned from a struct. With two structs, a job that needs only the bike count skips the other counts.
    core = ("snapshot_ts", "id", BIKES)
    rest = ("snapshot_ts", "id", *(name for name in columns if name not in core))
    latest = status.groupBy("station_id", *per).agg(
        F.max(F.struct(*core)).alias("core"), F.max(F.struct(*rest)).alias("rest")
    )
    return latest.select(
        *latest.columns[:-2],
        *(f"{'core' if name in core else 'rest'}.{name}" for name in columns),
    )


def filter_snapshots_between(
    status: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return snapshots from ``start`` (exclusive) to ``end`` (inclusive), also filtering on ``snapshot_date`` where present."""
    ts = F.col("snapshot_ts")
    date = F.col("snapshot_date")
    if "snapshot_date" in status.columns:
        status = status.where(
            date.isNull()
            | date.between(start.date().isoformat(), end.date().isoformat())
        )
    return status.where(
        (ts > clock.timestamp_literal(start)) & (ts <= clock.timestamp_literal(end))
    ).drop("snapshot_date")


def build_bike_histogram(status: DataFrame, *per: ColumnOrName) -> DataFrame:
    """Count ``snapshots`` by station, ``per`` group and bike count."""
    return status.groupBy("station_id", *per, BIKES).agg(
        F.count("*").alias("snapshots")
    )


def build_hourly_histogram(status: DataFrame, *per: ColumnOrName) -> DataFrame:
    """Build the bike histogram at a fine grain such as hourly, where there are nearly as many groups as snapshots."""
    keyed = status.select(*per, "station_id", BIKES)
    return build_bike_histogram(
        repartition_by_key_range(keyed, *keyed.columns), *keyed.columns[: len(per)]
    )


def count_snapshots_where(condition: Column) -> Column:
    """Count the snapshots that meet a condition in the output of ``build_bike_histogram``."""
    return F.coalesce(F.sum(F.when(condition, F.col("snapshots"))), F.lit(0))


def get_valid_readings(status: DataFrame, *columns: str) -> Series:
    """Return each station's valid bike counts in time order, with any additional ``columns``.

    A reading is a snapshot with a non-negative bike count, deduplicated by station and timestamp to keep the highest
    ``id``. Loading a poll twice therefore does not affect results computed from readings.
    """
    valid = status.where(F.col(BIKES) >= 0).select(
        "station_id", "snapshot_ts", "id", BIKES, *columns
    )
    # Count the unfiltered input, which uses Parquet footers without reading any column.
    return Series.of_last_copies(
        valid, ["station_id"], ["snapshot_ts"], version="id", size=status.count()
    )


def station_readings(status: DataFrame, stations: DataFrame, *columns: str) -> Series:
    """Return the valid readings of stations with a positive capacity, adding the ``capacity`` column."""
    return get_valid_readings(status, *columns).join(
        stations.where(F.col("capacity") > 0).select("station_id", "capacity")
    )


def get_last_hourly_readings(status: DataFrame) -> DataFrame:
    """Return the bike count of each station's last reading in each clock ``hour``, indexed from the epoch."""
    valid = status.where(F.col(BIKES) >= 0).withColumn(
        "hour", clock.period_index("snapshot_ts", clock.HOUR)
    )
    return latest_snapshots(
        valid.repartition(task_count_for_rows(status), "station_id", "hour"),
        BIKES,
        per=("hour",),
    )


def join_station_capacity(
    df: DataFrame, stations: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Inner join to stations with a positive capacity, adding ``capacity`` and any additional ``columns``."""
    return df.join(
        stations.where(F.col("capacity") > 0).select(
            "station_id", "capacity", *columns
        ),
        "station_id",
    )


def max_snapshot_ts(status: DataFrame) -> Column:
    """Return the latest snapshot timestamp across all stations as a scalar subquery."""
    return status.agg(F.max("snapshot_ts")).scalar()

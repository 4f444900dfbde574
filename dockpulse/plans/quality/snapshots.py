"""Snapshot quality checks: inconsistent counts, duplicates, reporting gaps and frozen counters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.operators.sizing import repartition_by_key_range
from dockpulse.operators.snapshots import (
    max_snapshot_ts,
    get_valid_readings,
    count_snapshots_where,
)
from dockpulse.schemas import BIKES, COUNTS, DOCKS, EBIKES, FLAGS, MECHANICAL

REPORTING_GAP_THRESHOLD = 2 * clock.HOUR
MIN_FROZEN_DURATION = 6 * clock.HOUR


def snapshot_consistency(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Count the snapshots with missing or inconsistent values per station, including unknown stations."""
    bikes = F.col(BIKES).cast("bigint")
    capacity = F.col("capacity")
    # Pre-aggregate by the inputs of the checks so that high-volume stations do not skew the join.
    snapshot_counts = status.groupBy(
        "station_id",
        BIKES,
        (bikes + F.col(DOCKS)).alias("accounted"),
        F.greatest(*(F.col(name).isNull() for name in COUNTS)).alias("has_null"),
        (F.least(*COUNTS) < 0).alias("has_negative"),
        (bikes - F.col(MECHANICAL) != F.col(EBIKES)).alias("mismatched"),
    ).agg(F.count("*").alias("snapshots"))
    checks = {
        "null_counts": F.col("has_null"),
        "negative_counts": F.col("has_negative"),
        "type_mismatches": F.col("mismatched"),
        "over_capacity": (capacity > 0) & (bikes > capacity),
        "missing_docks": (capacity > 0) & (F.col("accounted") < capacity),
    }
    checks["faulty_snapshots"] = F.greatest(*checks.values())
    return (
        snapshot_counts.join(
            stations.select("station_id", "capacity"), "station_id", "left"
        )
        .groupBy("station_id")
        .agg(
            F.sum("snapshots").alias("snapshots"),
            *(
                count_snapshots_where(failed).alias(name)
                for name, failed in checks.items()
            ),
        )
    )


def deduplicate_history(status: DataFrame) -> DataFrame:
    """Keep the last loaded snapshot per station and timestamp, with its number of ``copies`` and whether they conflict.

    Most snapshots are unique, so map-side aggregation would only widen the rows. They are instead shuffled once,
    unaggregated, into range partitions by time, and can then be written by date without another shuffle.
    """
    latest_first = Window.partitionBy("snapshot_ts", "station_id").orderBy(F.desc("id"))
    full_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    payload = F.struct(*COUNTS, *FLAGS)
    ranked = repartition_by_key_range(status, "snapshot_ts", "station_id").select(
        "station_id",
        "snapshot_ts",
        "id",
        *COUNTS,
        *FLAGS,
        "run_id",
        "ingested_at",
        F.count("*").over(full_window).alias("copies"),
        (F.min(payload).over(full_window) != F.max(payload).over(full_window)).alias(
            "conflicting"
        ),
        F.row_number().over(latest_first).alias("rank"),
    )
    return ranked.where(F.col("rank") == 1).drop("rank")


def reporting_gaps(
    status: DataFrame, gap_threshold: int = REPORTING_GAP_THRESHOLD
) -> DataFrame:
    """Find each station's reporting gaps longer than ``gap_threshold``.

    ``next_seen_ts`` is null if the gap is still open at the latest snapshot across all stations. Such long gaps cannot
    fit inside a time bucket of length ``gap_threshold``, so only each bucket's first and last timestamps are needed.
    """
    buckets = status.groupBy(
        "station_id", clock.period_index("snapshot_ts", gap_threshold)
    ).agg(
        F.min("snapshot_ts").alias("first_ts"),
        F.max("snapshot_ts").alias("last_seen_ts"),
    )
    next_seen = F.lead("first_ts").over(
        Window.partitionBy("station_id").orderBy("first_ts")
    )
    intervals = buckets.select(
        "station_id", "last_seen_ts", next_seen.alias("next_seen_ts")
    )
    gap = clock.elapsed_micros(
        "last_seen_ts", F.coalesce("next_seen_ts", max_snapshot_ts(status))
    )
    return intervals.where(gap > gap_threshold).withColumn(
        "gap_seconds", gap / clock.SECOND
    )


def frozen_counters(
    status: DataFrame, min_duration: int = MIN_FROZEN_DURATION
) -> DataFrame:
    """Find periods in which a station's counts did not change although both bikes and docks were available."""
    is_frozen = (
        (F.col(BIKES) > 0)
        & (F.col(DOCKS) > 0)
        & (clock.elapsed_micros("start_ts", "end_ts") >= min_duration)
    )
    periods = get_valid_readings(status, DOCKS).runs(
        [BIKES, DOCKS], max_gap=REPORTING_GAP_THRESHOLD, keep=is_frozen
    )
    return periods.select(
        "station_id",
        "start_ts",
        "end_ts",
        F.col("length").alias("readings"),
        BIKES,
        DOCKS,
    )

"""Transformations that apply valid deliveries to each warehouse table.

Files are applied in order of poll time, then network. Each step processes any number of files in one batch and
produces the same rows as loading them sequentially in that order.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.functions.occupancy import is_critical
from dockpulse.operators.series import Series, sum_before
from dockpulse.operators.snapshots import build_bike_histogram, count_snapshots_where
from dockpulse.plans.load.curated import records
from dockpulse.schemas import ATTRIBUTES, COUNTS, FLAGS

LOAD_ORDER = ("poll_ts", "network")


def assign_run_ids(deliveries: DataFrame, last_run_id: int, last_id: int) -> DataFrame:
    """Assign each delivery its ``run_id`` and the ``first_id`` of its snapshots, with no gaps in either sequence.

    Only the file metadata is sorted, not the records.
    """
    file_metadata = deliveries.drop("records")
    offsets = Series.of(file_metadata, [], LOAD_ORDER).look_up(
        run_id=sum_before(F.lit(1)), first_id=sum_before("size")
    )
    return offsets.with_columns(
        run_id=F.col("run_id") + last_run_id + 1,
        first_id=F.col("first_id") + last_id + 1,
    ).rows


def compute_station_changes(deliveries: DataFrame, num_partitions: int) -> DataFrame:
    """Return each delivered station's ``incoming`` attributes and poll, and its earliest file's key as ``first_key``.

    Deduplication keeps a station's first record in its latest file. Records are split into ``num_partitions``
    partitions and pre-aggregated per network to avoid skew when a station appears in every network.
    """
    station_records = records(deliveries, "object_key", *LOAD_ORDER).repartition(
        num_partitions, "station_id", "network"
    )
    per_network = station_records.groupBy("station_id", "network").agg(
        F.max_by(
            F.struct(*ATTRIBUTES, *LOAD_ORDER), F.struct("poll_ts", -F.col("pos"))
        ).alias("incoming"),
        F.min(F.struct(*LOAD_ORDER, "object_key")).alias("first_file"),
    )
    return per_network.groupBy("station_id").agg(
        F.max_by("incoming", F.struct("incoming.poll_ts", "network")).alias("incoming"),
        F.min("first_file")["object_key"].alias("first_key"),
    )


def upsert_stations(
    existing_stations: DataFrame, changes: DataFrame, load_time: datetime
) -> DataFrame:
    """Upsert the changes into the stations table. All attributes are overwritten, even by nulls; no row is deleted.

    A late-arriving file does not overwrite values from a newer poll, but still counts as an update.
    """
    incoming = F.col("incoming")
    load_ts = clock.timestamp_literal(load_time)
    is_late = F.struct(*(incoming[name].alias(name) for name in LOAD_ORDER)) < F.struct(
        *LOAD_ORDER
    )
    should_overwrite = incoming.isNotNull() & ~is_late
    merged_columns = {
        name: F.when(should_overwrite, incoming[name]).otherwise(F.col(name))
        for name in (*ATTRIBUTES, *LOAD_ORDER)
    }
    merged_columns["first_seen_at"] = F.coalesce("first_seen_at", load_ts)
    merged_columns["last_updated_at"] = F.when(incoming.isNotNull(), load_ts).otherwise(
        F.col("last_updated_at")
    )
    return (
        existing_stations.join(changes, "station_id", "full")
        .withColumns(merged_columns)
        .select(*existing_stations.columns)
    )


def build_snapshot_rows(
    deliveries: DataFrame, runs: DataFrame, load_time: datetime, num_partitions: int
) -> DataFrame:
    """Build one history row per record, keeping duplicates. Station attributes are dropped before repartitioning."""
    pruned_records = F.transform(
        "records", lambda record: record.dropFields(*ATTRIBUTES)
    )
    repartitioned = deliveries.select(
        "object_key", pruned_records.alias("records")
    ).repartition(num_partitions, "object_key")
    deliveries_with_ids = repartitioned.join(
        runs.select("object_key", "run_id", "first_id"), "object_key"
    )
    return records(deliveries_with_ids, "run_id", "first_id").select(
        (F.col("first_id") + F.col("pos")).alias("id"),
        "station_id",
        "snapshot_ts",
        *COUNTS,
        *FLAGS,
        "run_id",
        clock.timestamp_literal(load_time).alias("ingested_at"),
    )


def build_ledger_rows(
    runs: DataFrame,
    changes: DataFrame,
    existing_stations: DataFrame,
    load_time: datetime,
) -> DataFrame:
    """Build one finished run per delivery. Runs are committed with their data, so none is ever visible as running."""
    new_stations = changes.join(existing_stations, "station_id", "left_anti")
    insert_counts = new_stations.groupBy(F.col("first_key").alias("object_key")).agg(
        F.count("*").alias("stations_inserted")
    )
    load_ts = clock.timestamp_literal(load_time)
    return (
        runs.join(insert_counts, "object_key", "left")
        .fillna(0, "stations_inserted")
        .select(
            "run_id",
            F.col("network").alias("source"),
            load_ts.alias("started_at"),
            load_ts.alias("finished_at"),
            F.lit("success").alias("status"),
            F.col("size").alias("records_received"),
            F.col("size").alias("records_inserted"),
            "object_key",
            "stations_inserted",
            (F.col("distinct_stations") - F.col("stations_inserted")).alias(
                "stations_updated"
            ),
            clock.date_of("poll_ts").alias("poll_date"),
        )
    )


def compute_capacity_change_impact(
    deliveries: DataFrame, status: DataFrame, stations: DataFrame, num_partitions: int
) -> DataFrame:
    """Count critical snapshots under the old and new capacity for stations whose capacity the deliveries would change.

    Snapshots do not store capacity, so a station's entire history is evaluated against its latest capacity.
    """
    changes = compute_station_changes(deliveries, num_partitions)
    new_capacities = changes.select(
        "station_id", F.col("incoming.capacity").alias("new_capacity")
    )
    capacity_changes = stations.select(
        "station_id", F.col("capacity").alias("old_capacity")
    ).join(new_capacities, "station_id")
    capacity_changes = capacity_changes.where(
        ~F.col("old_capacity").eqNullSafe(F.col("new_capacity"))
    )
    return (
        capacity_changes.join(build_bike_histogram(status), "station_id", "left")
        .groupBy("station_id", "old_capacity", "new_capacity")
        .agg(
            count_snapshots_where(F.lit(True)).alias("snapshots"),
            count_snapshots_where(is_critical(capacity="old_capacity")).alias(
                "critical_before"
            ),
            count_snapshots_where(is_critical(capacity="new_capacity")).alias(
                "critical_after"
            ),
        )
    )

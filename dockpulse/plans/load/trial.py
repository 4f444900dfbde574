"""Helpers for dry-running a load against a directory of tables without modifying it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.occupancy import alert_type
from dockpulse.plans.kpis.current import station_occupancy
from dockpulse.schemas import BIKES
from dockpulse.session import scratch_folder
from dockpulse.sources.warehouse import Warehouse


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse initialized from the tables in ``data_dir``."""
    return Warehouse.create(
        spark,
        scratch_folder(spark, "warehouse"),
        adopt_from=data_dir,
        keep_latest=False,
    )


def with_snapshot_counts(
    stations: DataFrame, before: Warehouse, after: Warehouse
) -> DataFrame:
    """Add each station's count of new snapshots between two warehouse states, total count and latest snapshot time."""
    counts = after.station_status.groupBy("station_id").agg(
        F.count_if(F.col("id") > before.notes["last_id"]).alias("snapshots_added"),
        F.count("*").alias("snapshots_total"),
        F.max("snapshot_ts").alias("last_snapshot_ts"),
    )
    return stations.join(counts, "station_id", "left").fillna(
        0, ["snapshots_added", "snapshots_total"]
    )


def get_post_load_alerts(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return each station's occupancy and alert after a load, and the number of snapshots the load added."""
    occupancy = station_occupancy(after.station_status, after.stations)
    occupancy = occupancy.select(
        "station_id",
        "name",
        "commune",
        "capacity",
        "snapshot_ts",
        BIKES,
        "occupancy_pct",
    )
    alerts = occupancy.withColumn("alert_type", alert_type("occupancy_pct"))
    new_snapshots = after.station_status.where(F.col("id") > before.notes["last_id"])
    counts = new_snapshots.groupBy("station_id").agg(
        F.count("*").alias("snapshots_added")
    )
    return alerts.join(counts, "station_id", "left").fillna(0, "snapshots_added")

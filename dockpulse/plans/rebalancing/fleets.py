"""Compare each network's rebalancing workload with its fleet capacity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.occupancy import surplus
from dockpulse.plans.alerts.review import ACTIONABLE, triage_stations


def compute_fleet_workload(
    status: DataFrame, stations: DataFrame, networks: DataFrame, trucks: DataFrame
) -> DataFrame:
    """Compute the pending workload and fleet capacity of each network with actionable critical stations or trucks.

    The bikes to deliver and collect are those needed to bring these stations to half full. A truck is usable if its
    yard has valid coordinates and its capacity, shift length, speed and stop time are positive. ``most_stops`` is an
    upper bound on those trucks' stops per shift that ignores driving time, so no plan can serve a network that is
    ``short_of_trucks``. Network names are case-insensitive; stations and trucks without one are grouped under ''.
    """
    network = F.lower(F.coalesce("network", F.lit(""))).alias("network")
    actionable = (
        triage_stations(status, stations)
        .where(F.col("verdict") == ACTIONABLE)
        .join(networks, "station_id", "left")
    )
    workload = actionable.groupBy(network).agg(
        F.count("*").alias("stations_due"),
        F.sum(F.greatest(-surplus(), F.lit(0))).alias("bikes_to_deliver"),
        F.sum(F.greatest(surplus(), F.lit(0))).alias("bikes_to_collect"),
    )

    is_usable = F.col("yard_lat").between(-90, 90) & F.col("yard_lon").between(
        -180, 180
    )
    for column in ("max_bikes", "shift_minutes", "metres_per_minute", "stop_minutes"):
        is_usable &= F.col(column) > 0
    fleets = trucks.groupBy(network).agg(
        F.count("*").alias("trucks"),
        F.count_if(is_usable).alias("usable_trucks"),
        F.sum(F.when(is_usable, F.expr("shift_minutes div stop_minutes"))).alias(
            "most_stops"
        ),
    )
    joined = workload.join(fleets, "network", "full").fillna(0)
    return joined.withColumn(
        "short_of_trucks", F.col("stations_due") > F.col("most_stops")
    )

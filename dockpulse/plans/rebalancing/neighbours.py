"""Proximity queries for critical stations. Stations without valid coordinates are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions import geo
from dockpulse.functions.occupancy import NEARLY_EMPTY, NEARLY_FULL, surplus
from dockpulse.operators.matching import match_nearest_first
from dockpulse.operators.proximity import cluster_within_radius, find_nearest_neighbours
from dockpulse.operators.skew import salted_join
from dockpulse.plans.kpis.current import critical_stations
from dockpulse.session import materialize

HALF_FULL_PCT = 50


def as_points(stations: DataFrame, *columns: Column | str) -> DataFrame:
    """Materialize the stations with valid coordinates as rows of ``id``, ``place`` and the given columns."""
    return materialize(
        stations.where(geo.has_valid_coordinates()).select(
            F.col("station_id").alias("id"), geo.place(), *columns
        )
    )


def find_nearest_relief_stations(
    occupancy: DataFrame, max_neighbours: int = 3, radius_m: int = 1000
) -> DataFrame:
    """For each critical station, find the nearest stations that can supply or receive bikes.

    Any station on the opposite side of 50% occupancy qualifies. A station with no match gets one row with rank 0.
    """
    points = as_points(occupancy, "occupancy_pct")
    pct = F.col("occupancy_pct")
    relief_type = F.when(pct > HALF_FULL_PCT, NEARLY_EMPTY).when(
        pct < HALF_FULL_PCT, NEARLY_FULL
    )
    critical = critical_stations(points).select(
        "id", "place", F.col("alert_type").alias("kind")
    )
    neighbours = find_nearest_neighbours(
        critical,
        points.withColumn("kind", relief_type).dropna(subset="kind"),
        max_neighbours,
        radius_m,
    )
    with_occupancy = neighbours.join(
        points.select(F.col("id").alias("neighbour_id"), pct), "neighbour_id"
    )
    return salted_join(
        critical, with_occupancy, ["kind", "place"], spread_by="id", how="left"
    ).select(
        F.col("id").alias("station_id"),
        F.coalesce("rank", F.lit(0)).alias("helper_rank"),
        F.col("kind").alias("alert_type"),
        F.col("neighbour_id").alias("helper_id"),
        "distance_m",
        pct.alias("helper_occupancy_pct"),
    )


def critical_clusters(occupancy: DataFrame, radius_m: int = 500) -> DataFrame:
    """Cluster critical stations into connected components, each identified by its minimum station id.

    Two stations are connected if they have the same alert type and are within ``radius_m`` of each other.
    """
    points = as_points(critical_stations(occupancy), F.col("alert_type").alias("kind"))
    clustered = materialize(cluster_within_radius(points, radius_m))
    clusters = clustered.groupBy("group").agg(
        F.min("id").alias("cluster_id"), F.count("*").alias("cluster_stations")
    )
    return salted_join(clustered, clusters, "group", spread_by="id").select(
        F.col("id").alias("station_id"),
        F.col("kind").alias("alert_type"),
        "cluster_id",
        "cluster_stations",
    )


def match_rebalancing_pairs(occupancy: DataFrame, radius_m: int = 2000) -> DataFrame:
    """Match nearly full and nearly empty stations one-to-one within ``radius_m``, nearest pairs first.

    Each pair transfers as many bikes as possible without taking either station past half full.
    """
    critical = critical_stations(occupancy.where(F.col("capacity") > 0))
    points = as_points(
        critical,
        (F.col("alert_type") == NEARLY_FULL).alias("gives"),
        F.abs(surplus()).alias("amount"),
    )
    amounts = points.select("id", "amount")
    return (
        match_nearest_first(points, radius_m)
        .join(amounts.toDF("from_id", "offered"), "from_id")
        .join(amounts.toDF("to_id", "needed"), "to_id")
        .select(
            F.col("from_id").alias("from_station_id"),
            F.col("to_id").alias("to_station_id"),
            "distance_m",
            F.least("offered", "needed").alias("bikes"),
        )
    )

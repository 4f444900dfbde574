"""Rebalancing queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.plans.kpis.queries import station_occupancy
from dockpulse.plans.rebalancing import fleets, moves, neighbours, routes, stock
from dockpulse.sources.tables import (
    Tables,
    read_current_status_and_stations,
    read_status_and_stations,
)


def rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the rebalancing moves within each commune."""
    return moves.plan_rebalancing_moves(station_occupancy(spark, data_dir))


def nearest_relief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to three relief stations near each critical station."""
    return neighbours.find_nearest_relief_stations(station_occupancy(spark, data_dir))


def critical_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring critical stations."""
    return neighbours.critical_clusters(station_occupancy(spark, data_dir))


def rebalancing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair nearly full with nearly empty stations."""
    return neighbours.match_rebalancing_pairs(station_occupancy(spark, data_dir))


def truck_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan truck routes to rebalance the critical stations."""
    return routes.plan_truck_routes(*read_current_status_and_stations(spark, data_dir))


def overnight_stock_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's target start-of-day bike count for weekdays and weekends."""
    return stock.overnight_stock_targets(*read_status_and_stations(spark, data_dir))


def fleet_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each network's pending workload with its usable fleet capacity."""
    tables = Tables(spark, data_dir)
    networks = tables.read("station_networks")
    trucks = tables.read("trucks")
    return fleets.compute_fleet_workload(
        tables.current_status, tables.stations, networks, trucks
    )

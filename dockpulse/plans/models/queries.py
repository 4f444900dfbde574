"""Model queries over the tables in a data directory. Each run writes its output to a new scratch location."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.plans.models import demand, forecast, profiles
from dockpulse.session import scratch_folder
from dockpulse.sources.store import save
from dockpulse.sources.tables import read_status_and_stations


def occupancy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each station's next-hour forecast and return the forecasts for the held-out days."""
    predictions = forecast.forecast_occupancy(
        *read_status_and_stations(spark, data_dir)
    )
    save(
        forecast.coming(predictions, "predicted_pct"),
        scratch_folder(spark, "forecasts"),
        forecast.FORECASTS,
    )
    return forecast.held_out(predictions, "actual_pct", "predicted_pct")


def critical_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the next-hour risk for non-critical stations and return the risks for the held-out days."""
    predictions = forecast.critical_risk(*read_status_and_stations(spark, data_dir))
    save(
        forecast.coming(predictions, "risk"),
        scratch_folder(spark, "forecasts"),
        forecast.RISKS,
    )
    return forecast.held_out(predictions, "became_critical", "risk")


def station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations by weekday profile and write a summary of each cluster."""
    clustered = profiles.cluster_profiles(
        profiles.build_weekday_profiles(*read_status_and_stations(spark, data_dir))
    )
    save(
        profiles.summarize_clusters(clustered),
        scratch_folder(spark, "reports"),
        profiles.CLUSTERS,
    )
    return clustered


def commute_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify stations by their occupancy change over the morning commute."""
    return profiles.compute_commute_swing(*read_status_and_stations(spark, data_dir))


def daily_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's daily cycle."""
    return profiles.fit_daily_cycle(*read_status_and_stations(spark, data_dir))


def unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lost rides and returns for each station."""
    return demand.unmet_demand(*read_status_and_stations(spark, data_dir))

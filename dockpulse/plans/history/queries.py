"""Snapshot history queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.plans.history import criticality, movement, patterns
from dockpulse.sources.tables import Tables, read_status_and_stations


def critical_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the episodes during which a station stayed in one critical state."""
    return criticality.critical_episodes(*read_status_and_stations(spark, data_dir))


def recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duration of critical episodes in each commune."""
    return criticality.recovery_times(*read_status_and_stations(spark, data_dir))


def critical_time_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time that each station spent in a critical state per day."""
    return criticality.critical_time_daily(*read_status_and_stations(spark, data_dir))


def problem_station_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three most frequently critical stations in each commune."""
    return criticality.problem_station_ranking(
        *read_status_and_stations(spark, data_dir)
    )


def station_remedies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each station needs deliveries, pickups or more docks."""
    return criticality.station_remedies(*read_status_and_stations(spark, data_dir))


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in each station's percentage of critical snapshots."""
    return criticality.week_over_week(*read_status_and_stations(spark, data_dir))


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute state transition probabilities by hour of day."""
    return criticality.state_transitions(*read_status_and_stations(spark, data_dir))


def critical_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily, trailing seven-day and cumulative counts of distinct critical stations."""
    return criticality.estimate_distinct_critical_stations(
        *read_status_and_stations(spark, data_dir)
    )


def occupancy_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the occupancy history to 15-minute intervals."""
    return movement.occupancy_grid(*read_status_and_stations(spark, data_dir))


def rolling_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-hour rolling average of occupancy."""
    return movement.rolling_occupancy(*read_status_and_stations(spark, data_dir))


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer hourly departures and arrivals."""
    return movement.station_flows(Tables(spark, data_dir).station_status)


def truck_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rebalancing visits and report when each station was next critical."""
    return movement.truck_visits(*read_status_and_stations(spark, data_dir))


def commune_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commune's occupancy by weekday and hour."""
    return patterns.commune_hourly_trend(*read_status_and_stations(spark, data_dir))


def occupancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commune's occupancy quantiles by hour of day."""
    return patterns.occupancy_quantiles(*read_status_and_stations(spark, data_dir))


def ebike_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commune's daily e-bike share."""
    return patterns.ebike_mix_daily(*read_status_and_stations(spark, data_dir))


def service_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often riders could rent or return a bike."""
    return patterns.service_availability(Tables(spark, data_dir).station_status)


def occupancy_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous readings by z-score."""
    return patterns.occupancy_anomalies(Tables(spark, data_dir).station_status)


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the weekly trend forecast for each station."""
    return patterns.trend_backtest(Tables(spark, data_dir).station_status)

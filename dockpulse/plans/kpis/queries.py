"""KPI jobs over the tables in a directory. Each run writes any output to a new scratch location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.plans.kpis import current, dashboard, report, trend, views
from dockpulse.plans.load.trial import create_scratch_warehouse
from dockpulse.session import scratch_folder
from dockpulse.sources.tables import (
    Tables,
    read_current_status_and_stations,
    read_status_and_stations,
)
from dockpulse.sources.warehouse import save_by_snapshot_date


def station_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest counts and occupancy."""
    return current.station_occupancy(*read_current_status_and_stations(spark, data_dir))


def critical_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations that are currently nearly empty or nearly full."""
    return current.critical_stations(station_occupancy(spark, data_dir))


def bike_type_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's current e-bike percentage."""
    return current.bike_type_ratio(station_occupancy(spark, data_dir))


def global_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the current state of all stations."""
    return current.global_summary(station_occupancy(spark, data_dir))


def commune_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the current state per commune, with a grand total."""
    return current.compute_commune_summary(station_occupancy(spark, data_dir))


def station_lookup(spark: SparkSession, data_dir: str, term: str = "GARE") -> DataFrame:
    """Search stations by name substring. The default term matches those at railway stations."""
    return current.search_stations(station_occupancy(spark, data_dir), term)


def station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station map markers."""
    return current.build_station_map(station_occupancy(spark, data_dir))


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean occupancy by weekday and hour."""
    return trend.hourly_trend(*read_status_and_stations(spark, data_dir))


def critical_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's nearly empty and nearly full snapshots."""
    return trend.critical_duration(*read_status_and_stations(spark, data_dir))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the status history with station attributes and occupancy, partitioned by date."""
    history = trend.status_history(*read_status_and_stations(spark, data_dir))
    return save_by_snapshot_date(
        history, scratch_folder(spark, "export"), "status_history", gathered=True
    )


def hourly_trend_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trend without the last load date, merge that date incrementally, and return the changed rows."""
    status, stations = read_status_and_stations(spark, data_dir)
    root = scratch_folder(spark, "trend")
    cutoff_ts = F.lit(status.agg(clock.date_of(F.max("ingested_at"))).first()[0]).cast(
        "timestamp_ntz"
    )
    store_before = trend.update_stored_trend(
        status.where(F.col("ingested_at") < cutoff_ts), root
    )
    store_after = trend.update_stored_trend(
        status.where(F.col("ingested_at") >= cutoff_ts), root
    )
    old_trend, new_trend = (
        trend.trend_from_counts(store.read(trend.STORED_TREND), stations)
        for store in (store_before, store_after)
    )
    return trend.compute_trend_changes(old_trend, new_trend)


def publish_kpi_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three tables and six KPI views in this session, and return a control total for each view."""
    views.publish_views(spark, create_scratch_warehouse(spark, data_dir).url)
    return views.compute_control_totals(spark)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard datasets and return them joined into one row per station."""
    tables = Tables(spark, data_dir)
    root = scratch_folder(spark, "dashboard")
    store = dashboard.refresh_dashboard(
        tables.station_status, tables.stations, root, tables.latest_status
    )
    return dashboard.build_station_overview(store)


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the 08:00 summary for each day."""
    store = report.publish_reports(
        *read_status_and_stations(spark, data_dir), scratch_folder(spark, "outbox")
    )
    return store.read(report.REPORTS)

"""Build the datasets for the six dashboard cards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.operators.snapshots import build_hourly_histogram
from dockpulse.plans.kpis import current, trend
from dockpulse.schemas import BIKES, COUNTS
from dockpulse.session import cached
from dockpulse.sources.store import Store, Table

SUMMARY = Table("summary")
CRITICAL_STATIONS = Table("critical_stations")
HOURLY_TREND = Table("hourly_trend")
BIKE_TYPES = Table("bike_types")
CRITICAL_COUNTS = Table("critical_counts")
MAP = Table("map")
# Backs the station drill-down rather than a card. Includes stations that are not on the map.
OCCUPANCY = Table("occupancy")


def refresh_dashboard(
    status: DataFrame, stations: DataFrame, root: str, latest: DataFrame | None = None
) -> Store:
    """Replace all datasets in one atomic commit, so every card reflects the same warehouse state.

    All cards share a single aggregation of the history, which is cheaper when the ``latest`` snapshots are provided.
    """
    store = Store(status.sparkSession, root)
    time_columns = clock.day_and_hour_columns("snapshot_ts")
    if latest is None:
        latest_snapshot = F.max(F.struct("snapshot_ts", "id", *COUNTS)).alias("newest")
        histogram = status.groupBy("station_id", *time_columns, BIKES).agg(
            F.count("*").alias("snapshots"), latest_snapshot
        )
        latest = histogram.select("station_id", "newest.*")
    else:
        histogram = build_hourly_histogram(status, *time_columns)
    with cached(histogram), cached(
        current.station_occupancy(latest, stations)
    ) as occupancy:
        store.commit(
            SUMMARY.replace(current.global_summary(occupancy)),
            CRITICAL_STATIONS.replace(current.critical_stations(occupancy)),
            HOURLY_TREND.replace(
                trend.trend_from_counts(
                    trend.trend_counts_from_histogram(histogram), stations
                )
            ),
            BIKE_TYPES.replace(current.bike_type_ratio(occupancy)),
            CRITICAL_COUNTS.replace(
                trend.critical_counts_from_histogram(histogram, stations)
            ),
            MAP.replace(current.build_station_map(occupancy)),
            OCCUPANCY.replace(occupancy),
        )
    return store


def build_station_overview(store: Store) -> DataFrame:
    """Join the datasets into one row per station, with the mean occupancy for its latest snapshot's weekday and hour."""
    current_occupancy = store.read(OCCUPANCY).select(
        "station_id",
        "occupancy_pct",
        *clock.day_and_hour_columns("snapshot_ts"),
        current.is_mappable().alias("on_map")
    )
    joined = (
        current_occupancy.join(store.read(HOURLY_TREND), list(trend.TREND_KEY_COLUMNS))
        .join(store.read(CRITICAL_COUNTS), "station_id")
        .join(store.read(BIKE_TYPES).select("station_id", "ebike_pct"), "station_id")
        .join(
            store.read(CRITICAL_STATIONS).select("station_id", "alert_type"),
            "station_id",
            "left",
        )
    )
    return joined.select(
        "station_id",
        "name",
        "commune",
        "occupancy_pct",
        "alert_type",
        "ebike_pct",
        "snapshots_quasi_vide",
        "snapshots_quasi_pleine",
        "total_snapshots",
        F.col("avg_occupancy_pct").alias("usual_occupancy_pct"),
        "on_map",
    )

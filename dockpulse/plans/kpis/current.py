"""Current-state KPIs, based on each station's latest snapshot regardless of its age or status flags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.occupancy import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    alert_type,
    round_half_up,
    occupancy_pct,
    percent,
    to_tenths,
)
from dockpulse.functions.text import commune_label
from dockpulse.operators.snapshots import latest_snapshots
from dockpulse.schemas import BIKES, COUNTS, DOCKS, EBIKES, MECHANICAL

_TOTALS = {
    "total_bikes": BIKES,
    "total_mechanical": MECHANICAL,
    "total_ebike": EBIKES,
    "total_docks": DOCKS,
}


def station_occupancy(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each known station's latest counts and occupancy. This is the input to the other KPIs in this module."""
    return with_occupancy(latest_snapshots(status, *COUNTS, "snapshot_ts"), stations)


def with_occupancy(snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """Add station attributes and ``occupancy_pct`` to preselected snapshots."""
    attributes = stations.select(
        "station_id", "name", "capacity", "lat", "lon", "commune"
    )
    return attributes.join(snapshots, "station_id").withColumn(
        "occupancy_pct", occupancy_pct()
    )


def critical_stations(
    occupancy: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the stations that are nearly empty or nearly full, with their ``alert_type``."""
    return occupancy.withColumn(
        "alert_type", alert_type("occupancy_pct", thresholds)
    ).dropna(subset="alert_type")


def bike_type_ratio(occupancy: DataFrame) -> DataFrame:
    """Compute e-bikes as a percentage of each station's reported bike total."""
    ebike_pct = percent(EBIKES, BIKES).alias("ebike_pct")
    return occupancy.select(
        "station_id", "name", MECHANICAL, EBIKES, BIKES, ebike_pct, "snapshot_ts"
    )


def summary_aggregates(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> list[Column]:
    """Return the summary aggregate expressions for input with one row per station. Mean occupancy is unweighted."""
    pct = F.col("occupancy_pct")
    return [
        F.count("station_id").alias("total_stations"),
        *(F.sum(column).alias(name) for name, column in _TOTALS.items()),
        F.count_if(pct < thresholds.low).alias("stations_quasi_vides"),
        F.count_if(pct > thresholds.high).alias("stations_quasi_pleines"),
        (round_half_up(F.avg(to_tenths(pct))) / 10).alias("avg_occupancy_pct"),
    ]


def global_summary(
    occupancy: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate all stations into exactly one summary row."""
    return occupancy.agg(*summary_aggregates(thresholds))


def compute_commune_summary(occupancy: DataFrame) -> DataFrame:
    """Compute summary metrics per commune (scope 'commune') and overall (scope 'all') in one pass."""
    scoped = occupancy.withColumn(
        "scope", F.explode(F.array(F.lit("commune"), F.lit("all")))
    )
    scoped = scoped.withColumn(
        "commune", F.when(F.col("scope") == "commune", commune_label()).otherwise("")
    )
    # The placeholder affects no aggregate, but guarantees a grand total row even when there are no stations.
    placeholder = occupancy.sparkSession.range(1).select(
        F.lit("all").alias("scope"), F.lit("").alias("commune")
    )
    return (
        scoped.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("scope", "commune")
        .agg(*summary_aggregates())
    )


def search_stations(occupancy: DataFrame, term: str) -> DataFrame:
    """Return stations whose name contains ``term`` (case-insensitive, accent-sensitive, no wildcards)."""
    matches = occupancy.where(F.contains(F.lower("name"), F.lower(F.lit(term))))
    return matches.select(
        "station_id",
        "name",
        "commune",
        "capacity",
        *COUNTS,
        "snapshot_ts",
        "occupancy_pct"
    )


def is_mappable() -> Column:
    """Check that a station has both coordinates, so it can be shown on the map."""
    return F.col("lat").isNotNull() & F.col("lon").isNotNull()


def build_station_map(occupancy: DataFrame) -> DataFrame:
    """Return a map marker for each station with coordinates."""
    return occupancy.where(is_mappable()).select(
        "station_id", "name", "lat", "lon", "occupancy_pct"
    )

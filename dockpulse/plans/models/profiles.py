"""Daily occupancy profiles of stations."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.functions.occupancy import exact_pct, mean_occupancy_pct, to_tenths
from dockpulse.operators.snapshots import get_valid_readings, join_station_capacity
from dockpulse.schemas import BIKES
from dockpulse.session import materialize
from dockpulse.sources.store import Table

CLUSTERS = Table("profile_clusters")

HOURS = range(24)
# Inclusive UTC hour ranges of the off-peak periods before, between and after the two commutes.
DAYPART_HOURS = {"night_pct": (0, 5), "midday_pct": (10, 15), "evening_pct": (20, 23)}
COMMUTER_SWING_PCT = 20
MIN_HOURS_FOR_CYCLE = 12


def compute_commute_swing(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each station's occupancy change over the weekday commutes and classify it by the morning change."""
    aggregations = []
    for name, (first_hour, last_hour) in DAYPART_HOURS.items():
        bikes = F.when(F.col("hour").between(first_hour, last_hour), F.col(BIKES))
        aggregations.append(
            F.struct(
                F.sum(bikes).alias("bikes"), F.count(bikes).alias("readings")
            ).alias(name)
        )
    totals = join_station_capacity(
        _get_weekday_readings(status).groupBy("station_id").agg(*aggregations), stations
    )
    means = [
        mean_occupancy_pct(f"{name}.bikes", f"{name}.readings").alias(name)
        for name in DAYPART_HOURS
    ]

    morning_swing = (to_tenths("midday_pct") - to_tenths("night_pct")) / 10
    evening_swing = (to_tenths("evening_pct") - to_tenths("midday_pct")) / 10
    role = (
        F.when(morning_swing.isNull(), "unknown")
        .when(morning_swing <= -COMMUTER_SWING_PCT, "empties")
        .when(morning_swing >= COMMUTER_SWING_PCT, "fills")
        .otherwise("steady")
    )
    occupancy = totals.select("station_id", *means).dropna(
        how="all", subset=list(DAYPART_HOURS)
    )
    return occupancy.withColumns(
        {"morning_swing": morning_swing, "evening_swing": evening_swing, "role": role}
    )


def build_weekday_profiles(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Return mean weekday occupancy by hour for each station with readings in all 24 hours."""
    hourly = (
        _get_weekday_readings(status)
        .groupBy("station_id", "hour")
        .agg(F.avg(BIKES).alias("bikes"))
    )
    profiles = hourly.groupBy("station_id").agg(
        F.sort_array(F.collect_list(F.struct("hour", "bikes"))).alias("day")
    )
    complete = join_station_capacity(
        profiles.where(F.size("day") == len(HOURS)), stations
    )
    return complete.select(
        "station_id",
        F.transform("day.bikes", lambda bikes: exact_pct(bikes)).alias("profile"),
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each profile a k-means ``cluster``, such as residential areas, offices or railway stations."""
    points = materialize(profiles).withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    if points.isEmpty():
        return points.select(*profiles.columns, F.lit(0).alias("cluster"))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.05, predictionCol="cluster"
    ).fit(points)
    return model.transform(points).drop("features")


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and mean profile."""
    mean_profile = F.array(*(F.avg(F.col("profile")[hour]) for hour in HOURS))
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("stations"), mean_profile.alias("mean_profile")
    )


def fit_daily_cycle(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Fit a daily sinusoid to each station's occupancy by least squares, returning level, amplitude and R-squared.

    The fit needs only means and covariances, so it takes one aggregation and a 2 x 2 system solved in closed form.
    """
    angle = F.pmod(clock.epoch_micros("snapshot_ts"), F.lit(clock.DAY)) * (
        2 * math.pi / clock.DAY
    )
    points = get_valid_readings(status).rows.withColumns(
        {
            "c": F.cos(angle),
            "s": F.sin(angle),
            "y": F.col(BIKES),
            "hour_bit": F.expr("shiftleft(1, hour(snapshot_ts))"),
        }
    )
    moments = points.groupBy("station_id").agg(
        F.count("*").alias("readings"),
        F.bit_count(F.bit_or("hour_bit")).alias("hours"),
        (F.min("y") < F.max("y")).alias("varies"),
        *(F.avg(name).alias(name) for name in "csy"),
        *(
            F.covar_pop(*pair).alias(pair)
            for pair in ("cc", "ss", "cs", "cy", "sy", "yy")
        ),
    )
    c, s, y, cc, ss, cs, cy, sy, yy = map(
        F.col, ("c", "s", "y", "cc", "ss", "cs", "cy", "sy", "yy")
    )
    determinant = cc * ss - cs * cs
    cos_coef = (cy * ss - sy * cs) / determinant
    sin_coef = (sy * cc - cy * cs) / determinant
    return join_station_capacity(
        moments.where(F.col("varies") & (F.col("hours") >= MIN_HOURS_FOR_CYCLE)),
        stations,
    ).select(
        "station_id",
        "readings",
        exact_pct(y - cos_coef * c - sin_coef * s).alias("level_pct"),
        exact_pct(F.hypot(cos_coef, sin_coef)).alias("amplitude_pct"),
        F.least(
            F.greatest((cos_coef * cy + sin_coef * sy) / yy, F.lit(0)), F.lit(1)
        ).alias("r_squared"),
    )


def _get_weekday_readings(status: DataFrame) -> DataFrame:
    return get_valid_readings(
        status.where(~clock.is_weekend("snapshot_ts"))
    ).rows.withColumn("hour", F.hour("snapshot_ts"))

"""Usage patterns and anomalies by station and commune."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.functions.occupancy import (
    NEARLY_EMPTY,
    NEARLY_FULL,
    exact_pct,
    exact_state,
    percent,
)
from dockpulse.functions.text import commune_label
from dockpulse.operators.quantiles import weighted_quantiles
from dockpulse.operators.series import Series
from dockpulse.operators.sizing import task_count_for_rows
from dockpulse.operators.snapshots import (
    build_hourly_histogram,
    get_last_hourly_readings,
    get_valid_readings,
    count_snapshots_where,
    join_station_capacity,
)
from dockpulse.schemas import BIKES, DOCKS, EBIKES, FLAGS

OCCUPANCY_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
HOURS_PER_WEEK = 7 * 24


def commune_hourly_trend(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute occupancy and the percentage of snapshots in each critical state per commune, weekday and hour."""
    histogram = build_hourly_histogram(
        status.dropna(subset=BIKES), *clock.day_and_hour_columns("snapshot_ts")
    )
    snapshot_count = F.sum("snapshots")

    def weighted_sum(column: str) -> Column:
        return F.sum(F.col(column) * F.col("snapshots"))

    # The join and the per-station aggregation share one shuffle. A row count then gives the distinct station count.
    station_totals = (
        join_station_capacity(
            histogram.repartition(task_count_for_rows(status), "station_id"),
            stations,
            commune_label(),
        )
        .groupBy("station_id", "commune", "day_of_week", "hour_of_day")
        .agg(
            snapshot_count.alias("snapshots"),
            weighted_sum(BIKES).alias("bikes"),
            weighted_sum("capacity").alias("docks"),
            count_snapshots_where(exact_state() == NEARLY_EMPTY).alias("nearly_empty"),
            count_snapshots_where(exact_state() == NEARLY_FULL).alias("nearly_full"),
        )
    )
    return station_totals.groupBy("commune", "day_of_week", "hour_of_day").agg(
        snapshot_count.alias("nb_snapshots"),
        F.count("*").alias("nb_stations"),
        percent(F.sum("bikes"), F.sum("docks")).alias("occupancy_pct"),
        percent(F.sum("nearly_empty"), snapshot_count).alias("quasi_vide_pct"),
        percent(F.sum("nearly_full"), snapshot_count).alias("quasi_pleine_pct"),
    )


def occupancy_quantiles(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the 10th, 50th and 90th occupancy percentiles per commune and hour of day."""
    histogram = build_hourly_histogram(
        status.dropna(subset=BIKES), F.hour("snapshot_ts").alias("hour_of_day")
    )
    occupancy = join_station_capacity(histogram, stations, commune_label()).withColumn(
        "pct", exact_pct()
    )
    return weighted_quantiles(
        occupancy, ["commune", "hour_of_day"], "pct", "snapshots", OCCUPANCY_QUANTILES
    )


def ebike_mix_daily(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each commune's daily e-bike share of available bikes, and how often non-empty stations had no e-bikes."""
    with_bikes = status.where((F.col(BIKES) > 0) & F.col(EBIKES).isNotNull())
    daily_totals = with_bikes.groupBy(
        "station_id", clock.date_of("snapshot_ts").alias("service_date")
    ).agg(
        F.count("*").alias("snapshots"),
        F.sum(BIKES).alias("bikes"),
        F.sum(EBIKES).alias("ebikes"),
        F.count_if(F.col(EBIKES) <= 0).alias("shortages"),
    )
    return (
        daily_totals.join(stations.select("station_id", commune_label()), "station_id")
        .groupBy("commune", "service_date")
        .agg(
            F.sum("snapshots").alias("snapshots"),
            percent(F.sum("ebikes"), F.sum("bikes")).alias("ebike_pct"),
            percent(F.sum("shortages"), F.sum("snapshots")).alias("no_ebike_pct"),
            F.count_if(F.col("shortages") > 0).alias("stations_short"),
        )
    )


def service_availability(status: DataFrame) -> DataFrame:
    """Compute daily rental and return availability per station from bike counts, dock counts and status flags."""
    availability = status.select(
        "station_id",
        "snapshot_ts",
        "id",
        (~F.least(*FLAGS)).alias("closed"),
        (F.col("is_installed") & F.col("is_renting") & (F.col(BIKES) > 0)).alias(
            "can_take"
        ),
        (F.col("is_installed") & F.col("is_returning") & (F.col(DOCKS) > 0)).alias(
            "can_return"
        ),
    )
    deduplicated = Series.of_last_copies(
        availability, ["station_id"], ["snapshot_ts"], version="id"
    ).rows
    return deduplicated.groupBy(
        "station_id", clock.date_of("snapshot_ts").alias("service_date")
    ).agg(
        F.count("*").alias("snapshots"),
        F.count_if("closed").alias("closed_snapshots"),
        percent(F.count_if("can_take"), F.count("*")).alias("can_take_pct"),
        percent(F.count_if("can_return"), F.count("*")).alias("can_return_pct"),
    )


def occupancy_anomalies(status: DataFrame, max_z: int = 3) -> DataFrame:
    """Find readings whose absolute z-score exceeds ``max_z`` for their station, hour and day type (weekday/weekend).

    The comparison uses integer arithmetic, so floating-point error cannot flag a reading exactly at the threshold.
    """
    series = get_valid_readings(status).with_columns(
        weekend=clock.is_weekend("snapshot_ts"), hour=F.hour("snapshot_ts")
    )
    bikes_squared = (F.col(BIKES).cast("bigint") * F.col(BIKES)).cast("decimal(20,0)")
    moments = series.group_sums(
        ["weekend", "hour"], peers=F.lit(1), total=F.col(BIKES), squares=bikes_squared
    )

    n = F.col("peers").cast("decimal(19,0)")
    total = F.col("total").cast("decimal(19,0)")
    scaled_deviation = n * F.col(BIKES) - total
    scaled_variance = n * F.col("squares") - total * total
    return moments.where(
        scaled_deviation * scaled_deviation * (n - 1) > scaled_variance * n * max_z**2
    ).select(
        "station_id",
        "snapshot_ts",
        BIKES,
        "peers",
        (F.col("total") / F.col("peers")).alias("usual_bikes"),
        (
            scaled_deviation.cast("double")
            / F.sqrt(scaled_variance.cast("double") * n / (n - 1))
        ).alias("z_score"),
    )


def trend_backtest(status: DataFrame) -> DataFrame:
    """Compute each station's mean absolute error, in bikes, for two forecasts.

    The trend forecast averages the same hour of previous weeks. The naive forecast repeats the previous hour's count.
    """
    bikes = F.col(BIKES).cast("double")
    station_window = Window.partitionBy("station_id").orderBy("hour")
    naive_forecast = F.when(
        F.lag("hour").over(station_window) == F.col("hour") - 1,
        F.lag(bikes).over(station_window),
    )
    previous_weeks_window = (
        Window.partitionBy("station_id", F.pmod("hour", F.lit(HOURS_PER_WEEK)))
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forecasts = (
        get_last_hourly_readings(status)
        .withColumn("naive", naive_forecast)
        .withColumn("trend", F.avg(bikes).over(previous_weeks_window))
    )
    return (
        forecasts.dropna(subset=["naive", "trend"])
        .groupBy("station_id")
        .agg(
            F.count("*").alias("hours_tested"),
            F.avg(F.abs(F.col("trend") - bikes)).alias("trend_error"),
            F.avg(F.abs(F.col("naive") - bikes)).alias("naive_error"),
        )
    )

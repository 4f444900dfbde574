"""Timing, duration and frequency of critical station states (nearly empty or nearly full).

Only stations with a positive capacity are included, and snapshots are classified by their unrounded occupancy.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.functions.occupancy import (
    NEARLY_EMPTY,
    NEARLY_FULL,
    NORMAL,
    exact_state,
    is_critical,
    mean_occupancy_pct,
    percent,
    to_tenths,
)
from dockpulse.functions.text import commune_label
from dockpulse.operators.quantiles import weighted_quantiles
from dockpulse.operators.series import Series, next_non_null
from dockpulse.operators.snapshots import (
    MAX_READING_AGE,
    build_bike_histogram,
    get_last_hourly_readings,
    count_snapshots_where,
    station_readings,
    join_station_capacity,
)
from dockpulse.schemas import BIKES
from dockpulse.session import materialize

# 2**14 registers give a relative error of about 0.8%.
SKETCH_PRECISION = 14
RECOVERY_QUANTILES = {"median_minutes": 0.5, "p90_minutes": 0.9}
EPISODE_OUTCOMES = ("recovered", "flipped", "unfinished")


def critical_episodes(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Find each contiguous run of readings in one critical state. ``left_ts`` is null if its end was not observed."""
    states = station_readings(status, stations).with_columns(alert_type=exact_state())
    episodes = states.runs(
        ["alert_type"], max_gap=MAX_READING_AGE, keep=F.col("alert_type") != NORMAL
    )
    left_ts = F.when(
        clock.elapsed_micros("end_ts", "next_ts") <= MAX_READING_AGE, F.col("next_ts")
    ).alias("left_ts")
    return episodes.select(
        "station_id",
        "start_ts",
        "end_ts",
        "alert_type",
        F.col("length").alias("readings"),
        left_ts,
    )


def recovery_times(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the median, p90 and maximum duration of critical episodes in minutes, per commune and alert type.

    An episode is ``recovered`` if the next reading is normal, ``flipped`` if it is in the opposite critical state, and
    ``unfinished`` if a data gap or the end of the history follows. Unfinished episodes are measured up to their last
    reading, which is a lower bound. Quantiles cover only recovered episodes, while ``longest_minutes`` covers all three
    outcomes. Where most episodes resolve on their own within minutes, a rebalancing truck would arrive too late.
    """
    episodes = materialize(critical_episodes(status, stations))
    episodes = (
        Series.of(episodes, ["station_id"], ["start_ts"])
        .look_up(next_start=next_non_null("start_ts"))
        .rows
    )
    outcome = (
        F.when(F.col("left_ts").isNull(), "unfinished")
        .when(F.col("left_ts") == F.col("next_start"), "flipped")
        .otherwise("recovered")
    )
    minutes = F.ceil(
        clock.elapsed_micros("start_ts", F.coalesce("left_ts", "end_ts")) / clock.MINUTE
    ).alias("minutes")
    episode_counts = episodes.groupBy(
        "station_id", "alert_type", outcome.alias("ending"), minutes
    ).count()
    with_commune = episode_counts.join(
        stations.select("station_id", commune_label()), "station_id"
    )
    group_keys = ["commune", "alert_type"]
    totals = with_commune.groupBy(group_keys).agg(
        F.sum("count").alias("episodes"),
        *(
            F.sum(F.when(F.col("ending") == label, F.col("count")).otherwise(0)).alias(
                label
            )
            for label in EPISODE_OUTCOMES
        ),
        F.max("minutes").alias("longest_minutes"),
    )
    quantiles = weighted_quantiles(
        with_commune.where("ending = 'recovered'"),
        group_keys,
        "minutes",
        "count",
        RECOVERY_QUANTILES,
    )
    return totals.join(quantiles.drop("count"), group_keys, "left")


def critical_time_daily(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the seconds per day that each station was observed, nearly empty and nearly full.

    Polls are more frequent during rush hours, so snapshot counts overweight those hours. Instead, each reading is
    weighted by the time until the next one, capped at ``MAX_READING_AGE``. Intervals that cross midnight are split.
    """
    readings = (
        station_readings(status, stations)
        .look_up(next_ts=next_non_null("snapshot_ts"))
        .rows.dropna(subset="next_ts")
    )
    duration = F.least(
        clock.elapsed_micros("snapshot_ts", "next_ts"), F.lit(MAX_READING_AGE)
    )
    until_midnight = clock.DAY - F.pmod(
        clock.epoch_micros("snapshot_ts"), F.lit(clock.DAY)
    )
    daily_durations = F.array(
        F.least(duration, until_midnight), duration - until_midnight
    )
    segments = readings.select(
        "*", F.posexplode(daily_durations).alias("days_on", "held")
    ).where(F.col("held") > 0)

    def sum_seconds_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("held")).otherwise(0)) / clock.SECOND

    service_date = F.date_add(clock.date_of("snapshot_ts"), "days_on").alias(
        "service_date"
    )
    return segments.groupBy("station_id", service_date).agg(
        sum_seconds_where(F.lit(True)).alias("observed_seconds"),
        sum_seconds_where(exact_state() == NEARLY_EMPTY).alias("seconds_quasi_vide"),
        sum_seconds_where(exact_state() == NEARLY_FULL).alias("seconds_quasi_pleine"),
    )


def problem_station_ranking(
    status: DataFrame, stations: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` stations in each commune by percentage of critical snapshots."""
    histogram = build_bike_histogram(
        status.dropna(subset=BIKES), clock.date_of("snapshot_ts").alias("day")
    )
    daily_counts = (
        join_station_capacity(histogram, stations, commune_label(), "name")
        .groupBy("station_id", "commune", "name", "day")
        .agg(
            F.sum("snapshots").alias("snapshots"),
            count_snapshots_where(is_critical()).alias("critical"),
        )
    )
    totals = daily_counts.groupBy("station_id", "commune", "name").agg(
        F.sum("snapshots").alias("snapshots"),
        F.sum("critical").alias("critical_snapshots"),
        F.count_if(F.col("critical") > 0).alias("critical_days"),
    )
    problem_stations = totals.where("critical_days > 0").withColumn(
        "critical_pct", percent("critical_snapshots", "snapshots")
    )
    # Spark also applies the rank limit before the shuffle, so a large commune shuffles only a few rows per task.
    sort_columns = (F.desc("critical_pct"), F.desc("critical_snapshots"), "station_id")
    commune_window = Window.partitionBy("commune").orderBy(*sort_columns)
    ranked = problem_stations.withColumn(
        "priority_rank", F.row_number().over(commune_window)
    )
    metric_columns = (
        "snapshots",
        "critical_snapshots",
        "critical_days",
        "critical_pct",
    )
    top_stations = ranked.where(F.col("priority_rank") <= top_n)
    return top_stations.select(
        "commune", "priority_rank", "station_id", "name", *metric_columns
    )


def station_remedies(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Recommend a remedy for each station, based on the states it reaches on more than half of its observed days.

    A station that runs both empty and full within a day lacks capacity, and rebalancing only swaps one critical state
    for the other. A station that only runs empty needs regular deliveries, and one that only runs full needs pickups.
    """
    daily_extremes = (
        status.where(F.col(BIKES) >= 0)
        .groupBy("station_id", clock.date_of("snapshot_ts"))
        .agg(F.min(BIKES).alias("fewest"), F.max(BIKES).alias("most"))
    )
    ran_empty = exact_state("fewest") == NEARLY_EMPTY
    ran_full = exact_state("most") == NEARLY_FULL
    day_counts = (
        join_station_capacity(daily_extremes, stations)
        .groupBy("station_id", "capacity")
        .agg(
            F.count("*").alias("days"),
            F.count_if(ran_empty).alias("days_empty"),
            F.count_if(ran_full).alias("days_full"),
            F.count_if(ran_empty & ran_full).alias("days_both"),
        )
    )
    majority_threshold = F.col("days") / 2
    remedy = (
        F.when(F.col("days_both") > majority_threshold, "more_docks")
        .when(F.greatest("days_empty", "days_full") <= majority_threshold, "none")
        .when(F.col("days_empty") >= F.col("days_full"), "deliveries")
        .otherwise("pickups")
    )
    return day_counts.withColumn("remedy", remedy)


def week_over_week(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each station's weekly percentage of critical snapshots and its week-over-week change."""
    histogram = build_bike_histogram(
        status.dropna(subset=BIKES), clock.week_start("snapshot_ts").alias("week_start")
    )
    snapshot_count = F.sum("snapshots")
    weekly_metrics = (
        join_station_capacity(histogram, stations)
        .groupBy("station_id", "week_start", "capacity")
        .agg(
            snapshot_count.alias("snapshots"),
            percent(count_snapshots_where(is_critical()), snapshot_count).alias(
                "critical_pct"
            ),
            mean_occupancy_pct(
                F.sum(F.col(BIKES) * F.col("snapshots")), snapshot_count
            ).alias("avg_occupancy_pct"),
        )
    )
    previous_week_window = (
        Window.partitionBy("station_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    change = (
        to_tenths("critical_pct")
        - F.max(to_tenths("critical_pct")).over(previous_week_window)
    ) / 10
    return weekly_metrics.drop("capacity").withColumn("critical_change", change)


def state_transitions(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute state transition probabilities between consecutive hours, by hour of day."""
    states = join_station_capacity(get_last_hourly_readings(status), stations).select(
        "station_id", "hour", exact_state().alias("from_state")
    )
    station_window = Window.partitionBy("station_id").orderBy("hour")
    to_state = F.when(
        F.lead("hour").over(station_window) == F.col("hour") + 1,
        F.lead("from_state").over(station_window),
    )
    counts = (
        states.withColumn("to_state", to_state)
        .dropna(subset="to_state")
        .groupBy(
            F.pmod("hour", F.lit(24)).cast("int").alias("hour_of_day"),
            "from_state",
            "to_state",
        )
        .agg(F.count("*").alias("transitions"))
    )
    from_state_total = F.sum("transitions").over(
        Window.partitionBy("hour_of_day", "from_state")
    )
    return counts.withColumn("probability", F.col("transitions") / from_state_total)


def estimate_distinct_critical_stations(
    status: DataFrame, stations: DataFrame
) -> DataFrame:
    """Estimate the daily, trailing seven-day and cumulative counts of distinct critical stations.

    Each day is aggregated into one HyperLogLog sketch, and the sketches are merged for longer periods. As in the KPIs,
    a station without a positive capacity counts as nearly empty.
    """
    histogram = build_bike_histogram(
        status, clock.date_of("snapshot_ts").alias("service_date")
    )
    daily_sketches = (
        histogram.join(stations.select("station_id", "capacity"), "station_id")
        .where(is_critical())
        .groupBy("service_date")
        .agg(
            F.sum("snapshots").alias("critical_snapshots"),
            F.hll_sketch_agg("station_id", SKETCH_PRECISION).alias("seen"),
        )
    )

    def estimate_distinct_since(day_offset: int) -> Column:
        window = Window.orderBy(F.unix_date("service_date")).rangeBetween(day_offset, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("seen").over(window))

    return daily_sketches.select(
        "service_date",
        "critical_snapshots",
        estimate_distinct_since(0).alias("stations_day"),
        estimate_distinct_since(-6).alias("stations_7_days"),
        estimate_distinct_since(Window.unboundedPreceding).alias("stations_to_date"),
    )

"""Compute overnight bike stock targets for each station."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.operators.snapshots import join_station_capacity
from dockpulse.plans.history.movement import station_flows

# Days with fewer hours of flow data are too incomplete to be representative.
MIN_HOURS = 18


def overnight_stock_targets(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the initial stock that minimizes missed bikes on historical days, per station and day type.

    Each day's hourly net flows are replayed from an initial stock. Flow that would take the stock below 0 or above
    capacity counts as missed, and an hour that ends below 10 % or above 90 % is critical. Ties are broken by fewest
    critical hours, then closeness to half full, then lowest stock. Half-full metrics are included as a baseline.
    """
    capacity = F.col("capacity")
    initial_stock = F.col("start")
    flows = join_station_capacity(station_flows(status), stations).withColumn(
        "capacity", capacity.cast("bigint")
    )
    day_type = (
        F.when(clock.is_weekend("hour_start"), "weekend")
        .otherwise("weekday")
        .alias("day_type")
    )
    daily_flows = flows.groupBy(
        "station_id", "capacity", day_type, clock.date_of("hour_start").alias("day")
    )
    daily_flows = daily_flows.agg(
        F.sort_array(F.collect_list(F.struct("hour_start", "net_flow"))).net_flow.alias(
            "flows"
        )
    )
    daily_flows = daily_flows.where(F.size("flows") >= MIN_HOURS)

    breakpoints = F.collect_set(_stock_breakpoints()).over(
        Window.partitionBy("station_id", "day_type")
    )
    candidates = daily_flows.withColumn(
        "starts", F.array_distinct(F.flatten(breakpoints))
    ).withColumn("start", F.explode("starts"))
    simulations = candidates.select(
        "station_id",
        "day_type",
        "capacity",
        "start",
        F.inline(F.array(_simulate_daily_stock())),
    )
    totals = simulations.groupBy("station_id", "day_type", "capacity", "start").agg(
        F.count("*").alias("days"),
        F.sum("missed").alias("missed_bikes"),
        F.sum("critical").alias("critical_hours"),
    )

    distance_from_half = F.abs(initial_stock - F.floor(capacity / 2))
    sort_key = F.struct(
        "missed_bikes",
        "critical_hours",
        distance_from_half,
        initial_stock.cast("int").alias("target_bikes"),
    )
    best_candidate_columns = (
        F.min(sort_key)[name].alias(name)
        for name in ("target_bikes", "missed_bikes", "critical_hours")
    )
    return totals.groupBy("station_id", "day_type").agg(
        F.max("days").alias("days"),
        *best_candidate_columns,
        F.min_by("missed_bikes", distance_from_half).alias("missed_at_half"),
        F.min_by("critical_hours", distance_from_half).alias("critical_hours_at_half"),
    )


def _stock_breakpoints() -> Column:
    """Return candidate initial stocks: empty, half, full, and those that end an hour exactly at a limit or threshold.

    Between adjacent breakpoints, missed bikes change linearly and critical hours do not decrease, so no other stock can
    be optimal. This keeps the search space small regardless of capacity.
    """
    capacity = F.col("capacity")
    limits = F.array(
        F.lit(0), F.ceil(capacity / 10), F.floor(capacity * 9 / 10), capacity
    )

    def add_breakpoints(acc: Column, flow: Column) -> Column:
        return F.concat(
            F.transform(F.slice(acc, 1, 4), lambda stock: stock - flow), acc
        )

    breakpoints = F.array_append(
        F.aggregate("flows", limits, add_breakpoints), F.floor(capacity / 2)
    )
    return F.array_distinct(
        F.filter(breakpoints, lambda stock: stock.between(0, capacity))
    )


def _simulate_daily_stock() -> Column:
    """Replay a day's ``flows`` from ``start``; return the final ``stock``, ``missed`` bikes and ``critical`` hours."""
    capacity = F.col("capacity")

    def build_state(stock: Column, missed: Column, critical: Column) -> Column:
        return F.struct(
            stock.alias("stock"), missed.alias("missed"), critical.alias("critical")
        )

    def apply_hourly_flow(acc: Column, flow: Column) -> Column:
        unclamped_stock = acc.stock + flow
        stock = F.greatest(F.least(unclamped_stock, capacity), F.lit(0))
        is_critical = ~(10 * unclamped_stock).between(capacity, 9 * capacity)
        return build_state(
            stock,
            acc.missed + F.abs(unclamped_stock - stock),
            acc.critical + is_critical.cast("int"),
        )

    return F.aggregate(
        "flows",
        build_state(F.col("start"), F.lit(0).cast("bigint"), F.lit(0)),
        apply_hourly_flow,
    )

"""Rebalance bikes between the stations of each commune."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.occupancy import surplus
from dockpulse.operators.series import Series, max_before, sum_before, next_non_null
from dockpulse.schemas import BIKES
from dockpulse.session import materialize


def plan_rebalancing_moves(occupancy: DataFrame) -> DataFrame:
    """Plan station-to-station bike moves that bring each commune's stations towards half full.

    Surplus and deficit stations are each sorted by amount, descending, and the n-th surplus bike is assigned to the
    n-th unit of deficit. Each station covers a range ending at its cumulative sum. Merging both sides on these sums
    gives intervals with one source and one destination, so a sort replaces a join of surplus and deficit stations.
    """
    valid = occupancy.where(
        (F.col("capacity") > 0) & (F.col(BIKES) >= 0) & (F.col("commune") != "")
    )
    imbalanced = valid.where(surplus() != 0)
    amounts = imbalanced.select(
        "commune",
        "station_id",
        (surplus() > 0).alias("gives"),
        F.abs(surplus()).alias("amount"),
    )
    amounts = materialize(amounts.withColumn("priority", -F.col("amount")))
    cumulative = Series.of(
        amounts, ["commune", "gives"], ["priority", "station_id"]
    ).look_up(ahead=sum_before("amount"))

    sides = {"from_station_id": F.col("gives"), "to_station_id": ~F.col("gives")}
    boundaries = cumulative.rows.groupBy(
        "commune", (F.col("ahead") + F.col("amount")).alias("done_at")
    ).agg(
        *(
            F.max(F.when(condition, F.col("station_id"))).alias(name)
            for name, condition in sides.items()
        )
    )
    intervals = Series.of(materialize(boundaries), ["commune"], ["done_at"]).look_up(
        start=max_before("done_at"),
        **{f"next_{name}": next_non_null(name) for name in sides},
    )
    bikes = (F.col("done_at") - F.coalesce("start", F.lit(0))).alias("bikes")
    station_ids = (F.coalesce(name, f"next_{name}").alias(name) for name in sides)
    return intervals.rows.select(*station_ids, "commune", bikes).dropna(
        subset=list(sides)
    )

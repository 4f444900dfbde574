"""Plan truck tours that rebalance critical stations.

Tours are built greedily by merging them end to end, shortest edge first. Spark partitions the stops into spatially
compact districts of bounded size, and one task merges the tours within each. Tour endpoints are then matched across
districts iteratively, until no two tours can be merged within the truck's constraints. Districts therefore only
determine how work is distributed, not which tours can be merged.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions import geo
from dockpulse.functions.geo import AXES, EARTH_RADIUS_M
from dockpulse.functions.occupancy import percent, surplus
from dockpulse.operators.proximity import explode_neighbour_cells
from dockpulse.operators.series import Series, sum_before
from dockpulse.operators.skew import repartition_across_cores, salted_join
from dockpulse.plans.alerts.review import ACTIONABLE, triage_stations
from dockpulse.schemas import BIKES
from dockpulse.session import materialize, runs_on_executors

ROUTED = "routed"

_PLAN_COLUMNS = {
    "tour_id": "bigint",
    "stop_no": "int",
    "station_id": "bigint",
    "alert_type": "string",
    "bikes_loaded": "int",
    "load_after": "int",
    "occupancy_after_pct": "double",
    "leg_m": "int",
    "arrival_minutes": "double",
    "tour_m": "int",
    "tour_minutes": "double",
}
_PLAN_WITH_COORDS_SCHEMA = ", ".join(
    f"{name} {dtype}"
    for name, dtype in (_PLAN_COLUMNS | dict.fromkeys(AXES, "double")).items()
)


@dataclass(frozen=True)
class Truck:
    """Truck capacity and shift constraints. ``yard_minutes`` covers loading at the yard and travel to and from it."""

    capacity: int = 40
    shift_minutes: float = 420
    yard_minutes: float = 40
    stop_minutes: float = 4
    minutes_per_bike: float = 0.5
    metres_per_minute: float = 250

    def __post_init__(self) -> None:
        if (
            self.yard_minutes
            + self.stop_minutes
            + self.capacity * self.minutes_per_bike
            > self.shift_minutes
        ):
            raise ValueError("The shift is too short for a single stop")


def plan_truck_routes(
    status: DataFrame,
    stations: DataFrame,
    truck: Truck = Truck(),
    district_stops: int = 200,
) -> DataFrame:
    """Return one row per actionable critical station, with its tour stop or an ``outcome`` explaining why it has none.

    Each stop brings its station as close to half full as one truckload allows; ``bikes_loaded`` is negative for a
    delivery. A truck leaves the yard with the minimum load its tour needs, never exceeds its capacity, and returns
    within the shift. The tour ID is the ID of its first station, and distances are great-circle distances.
    """
    bikes_loaded = F.greatest(
        F.least(surplus(), F.lit(truck.capacity)), F.lit(-truck.capacity)
    )
    outcome = (
        F.when(bikes_loaded == 0, "nothing_to_move")
        .when(geo.has_valid_coordinates(), ROUTED)
        .otherwise("no_coordinates")
    )
    actionable = triage_stations(status, stations).where(F.col("verdict") == ACTIONABLE)
    actionable = materialize(
        actionable.select(
            "station_id",
            "alert_type",
            bikes_loaded.cast("int").alias("bikes_loaded"),
            percent(F.col(BIKES) - bikes_loaded, "capacity").alias(
                "occupancy_after_pct"
            ),
            outcome.alias("outcome"),
            F.when(geo.has_valid_coordinates(), geo.z_order()).alias("curve"),
            *(geo.place()[axis].alias(axis) for axis in AXES),
        )
    )
    stops = actionable.where(F.col("outcome") == ROUTED).drop("outcome")
    indexed_stops = (
        Series.of(stops, [], ["curve", "station_id"])
        .look_up(nth=sum_before(F.lit(1)))
        .rows
    )
    initial_tour_columns = {
        "tour_id": F.col("station_id"),
        "stop_no": F.lit(1),
        "group": F.floor(F.col("nth") / district_stops),
    }
    tours = _merge_tours_across_districts(
        _merge_tours_within_groups(
            indexed_stops.withColumns(initial_tour_columns).drop("curve", "nth"), truck
        ),
        truck,
    )

    unrouted = actionable.where(F.col("outcome") != ROUTED).select(
        "station_id", "alert_type", "outcome"
    )
    return tours.select(*_PLAN_COLUMNS, F.lit(ROUTED).alias("outcome")).unionByName(
        unrouted, allowMissingColumns=True
    )


def _merge_tours_within_groups(stops: DataFrame, truck: Truck) -> DataFrame:
    groups = repartition_across_cores(stops, "group").groupBy("group")
    return groups.applyInPandas(
        lambda pdf: join_tours(pdf.drop(columns="group"), truck),
        _PLAN_WITH_COORDS_SCHEMA,
    )


def _merge_tours_across_districts(stops: DataFrame, truck: Truck) -> DataFrame:
    """Merge mutual nearest feasible neighbours until convergence. The closest feasible pair is always mutual."""
    previous_tour_count = None
    while True:
        stops = materialize(stops)
        endpoints = materialize(_get_tour_endpoints(stops))
        pairs = materialize(_find_mutual_nearest_tours(endpoints, truck))
        tour_count = endpoints.count()
        if pairs.isEmpty() or tour_count == previous_tour_count:
            return stops
        merged = _merge_tours_within_groups(stops.join(pairs, "tour_id"), truck)
        stops = merged.unionByName(stops.join(pairs, "tour_id", "left_anti"))
        previous_tour_count = tour_count


def _get_tour_endpoints(stops: DataFrame) -> DataFrame:
    """Return both endpoints of each tour, with the ``load`` when the tour finishes there and its ``peak`` load."""
    load_before = F.col("load_after") - F.col("bikes_loaded")
    position = F.struct(*AXES)
    peak_load = F.max(F.greatest("load_after", load_before))
    forward_endpoint = F.struct(
        F.max_by(position, "stop_no").alias("place"),
        F.max_by("load_after", "stop_no").alias("load"),
    )
    initial_headroom = peak_load - F.min_by(load_before, "stop_no")
    reverse_endpoint = F.struct(
        F.min_by(position, "stop_no").alias("place"), initial_headroom.alias("load")
    )
    tours = stops.groupBy("tour_id", "tour_minutes").agg(
        peak_load.alias("peak"),
        F.array(forward_endpoint, reverse_endpoint).alias("ends"),
    )
    return tours.select("tour_id", "tour_minutes", "peak", F.inline("ends"))


def _find_mutual_nearest_tours(endpoints: DataFrame, truck: Truck) -> DataFrame:
    """Assign a shared ``group`` to each pair of tours that are mutual nearest feasible neighbours.

    If two tours fit in one shift, one of them takes at most half of it, so only these short tours probe for
    neighbours. The search is limited to the grid cells that the truck can reach in the remaining shift time.
    """
    working_minutes = truck.shift_minutes - truck.yard_minutes
    cell_size_m = working_minutes * truck.metres_per_minute
    search_radius_m = (
        truck.shift_minutes - F.col("tour_minutes")
    ) * truck.metres_per_minute
    short_tour_endpoints = endpoints.where(
        F.col("tour_minutes") <= truck.yard_minutes + working_minutes / 2
    )
    probes = explode_neighbour_cells(
        short_tour_endpoints, search_radius_m, cell_size_m
    ).select("cell", F.struct(*endpoints.columns).alias("seeker"))
    neighbours = salted_join(
        endpoints.withColumn("cell", geo.grid_cell("place", cell_size_m)),
        probes,
        "cell",
        spread_by="tour_id",
    )

    probe, load = F.col("seeker"), F.col("load")
    distance_m = geo.round_to_metre(geo.great_circle_distance_m("place", probe.place))
    merged_minutes = (
        F.col("tour_minutes")
        + probe.tour_minutes
        - truck.yard_minutes
        + distance_m / truck.metres_per_minute
    )
    peak_load = F.greatest(load, probe.peak - probe.load) + F.greatest(
        F.col("peak") - load, probe.load
    )
    is_feasible = (
        (F.col("tour_id") != probe.tour_id)
        & (merged_minutes <= truck.shift_minutes)
        & (peak_load <= truck.capacity)
    )
    pair = F.sort_array(F.array("tour_id", probe.tour_id))
    # Break distance ties by hash; otherwise all co-located tours would pick the same neighbour.
    candidate = F.struct(
        distance_m.alias("hop"), F.hash(pair).alias("lot"), pair.alias("pair")
    )
    best_candidates = (
        neighbours.where(is_feasible)
        .groupBy(probe.tour_id)
        .agg(F.min(candidate).alias("offer"))
    )
    candidates_by_tour = best_candidates.select(
        F.explode("offer.pair").alias("tour_id"), "offer"
    ).groupBy("tour_id")
    mutual_pairs = (
        candidates_by_tour.agg(F.min("offer").pair.alias("pair"))
        .groupBy("pair")
        .count()
        .where("count = 2")
    )
    return mutual_pairs.select(
        F.explode("pair").alias("tour_id"), F.col("pair")[0].alias("group")
    )


@runs_on_executors
def join_tours(stops: pd.DataFrame, truck: Truck) -> pd.DataFrame:
    """Greedily merge the tours in ``stops`` along the shortest feasible edges, then improve each with 2-opt."""
    stops = stops.sort_values(["tour_id", "stop_no"], ignore_index=True)
    district = _District(
        _compute_distance_matrix(stops), stops["bikes_loaded"].to_numpy(), truck
    )
    initial_tours = [
        tour.tolist() for tour in stops.groupby("tour_id").indices.values()
    ]
    tours = [district.untangled(tour) for tour in district.chained(initial_tours)]
    return pd.concat([district.timetable(tour, stops.iloc[tour]) for tour in tours])


def _compute_distance_matrix(stops: pd.DataFrame) -> np.ndarray:
    points = stops[list(AXES)].to_numpy() / EARTH_RADIUS_M
    chords = np.linalg.norm(points[:, None] - points[None], axis=2)
    return np.rint(2 * EARTH_RADIUS_M * np.arcsin(np.minimum(chords / 2, 1))).astype(
        int
    )


@dataclass(frozen=True)
class _District:
    """Distance matrix and bike quantities for a district's stops. A tour is a list of stop indices."""

    metres: np.ndarray
    loaded: np.ndarray
    truck: Truck

    def legs(self, tour: list[int]) -> np.ndarray:
        return self.metres[tour[:1] + tour[:-1], tour]

    def handling_minutes(self, tour: list[int]) -> np.ndarray:
        return self.truck.stop_minutes + self.truck.minutes_per_bike * np.abs(
            self.loaded[tour]
        )

    def minutes(self, tour: list[int]) -> float:
        driving_minutes = self.legs(tour).sum() / self.truck.metres_per_minute
        return (
            self.truck.yard_minutes
            + driving_minutes
            + self.handling_minutes(tour).sum()
        )

    def is_feasible(self, tour: list[int]) -> bool:
        cumulative_load = self.loaded[tour].cumsum()
        required_capacity = cumulative_load.max(initial=0) - cumulative_load.min(
            initial=0
        )
        return (
            required_capacity <= self.truck.capacity
            and self.minutes(tour) <= self.truck.shift_minutes
        )

    def chained(self, tours: list[list[int]]) -> list[list[int]]:
        """Greedily merge tours end to end where feasible, shortest edge first."""
        tour_by_endpoint = {
            endpoint: tour for tour in tours for endpoint in (tour[0], tour[-1])
        }
        for first, second in sorted(
            combinations(tour_by_endpoint, 2), key=lambda edge: self.metres[edge]
        ):
            head = tour_by_endpoint.get(first)
            tail = tour_by_endpoint.get(second)
            if head is None or tail is None or head is tail:
                continue
            merged = (head if head[-1] == first else head[::-1]) + (
                tail if tail[0] == second else tail[::-1]
            )
            if self.is_feasible(merged):
                del tour_by_endpoint[first], tour_by_endpoint[second]
                tour_by_endpoint[merged[0]] = tour_by_endpoint[merged[-1]] = merged
        return [tour for stop, tour in tour_by_endpoint.items() if tour[0] == stop]

    def untangled(self, tour: list[int]) -> list[int]:
        """Apply 2-opt: reverse segments of the tour until no feasible reversal shortens it."""
        improved = True
        while improved:
            improved = False
            for start, end in combinations(range(len(tour) + 1), 2):
                candidate = tour[:start] + tour[start:end][::-1] + tour[end:]
                if self.legs(candidate).sum() < self.legs(
                    tour
                ).sum() and self.is_feasible(candidate):
                    tour, improved = candidate, True
        return tour

    def timetable(self, tour: list[int], stops: pd.DataFrame) -> pd.DataFrame:
        cumulative_load = self.loaded[tour].cumsum()
        legs = self.legs(tour)
        handling_minutes = self.handling_minutes(tour)
        departure_minutes = (
            self.truck.yard_minutes / 2
            + (legs / self.truck.metres_per_minute + handling_minutes).cumsum()
        )
        return stops.assign(
            tour_id=stops["station_id"].iloc[0],
            stop_no=np.arange(1, len(tour) + 1),
            load_after=cumulative_load - cumulative_load.min(initial=0),
            leg_m=legs,
            arrival_minutes=departure_minutes - handling_minutes,
            tour_m=legs.sum(),
            tour_minutes=self.minutes(tour),
        )

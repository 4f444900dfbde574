"""Test rebalancing pairs against brute-force results and truck tours against their constraints."""

import random
from collections import defaultdict
from itertools import accumulate, combinations, groupby, pairwise, permutations, product

import pytest

from dockpulse.plans.rebalancing import queries
from dockpulse.plans.rebalancing.routes import Truck, plan_truck_routes
from dockpulse.schemas import BIKES
from dockpulse.sources.tables import read_status_and_stations
from tests.made_up import minutes_after_start, make_snapshot, make_station
from tests.plain_python import match_pairs_greedily, metres
from tests.support import run_reference_query, write_tables


def get_geolocated_critical_stations(data_dir: str) -> dict[int, dict]:
    geolocated_ids = {
        row["station_id"] for row in run_reference_query(data_dir, "placed_stations")
    }
    return {
        row["station_id"]: row
        | {
            "place": (row["lat"], row["lon"]),
            "surplus": row[BIKES] - row["capacity"] // 2,
        }
        for row in run_reference_query(data_dir, "critical_stations")
        if row["station_id"] in geolocated_ids and (row["capacity"] or 0) > 0
    }


def write_station_network(data_dir, num_stations: int, capacity: int) -> str:
    rng = random.Random(0)
    stations = [
        make_station(n, capacity, lat=48 + rng.random() / 30, lon=2 + rng.random() / 30)
        for n in range(num_stations)
    ]
    snapshots = [
        make_snapshot(n, n, minutes_after_start(0), rng.choice((0, capacity)))
        for n in range(num_stations)
    ]
    return write_tables(data_dir, stations=stations, station_status=snapshots)


def plan_and_validate_tours(
    spark, data_dir: str, truck: Truck, **options
) -> list[list]:
    stations = get_geolocated_critical_stations(data_dir)
    actionable_ids = {
        row["station_id"]
        for row in run_reference_query(data_dir, "alert_triage")
        if row["verdict"] == "actionable"
    }
    route_rows = plan_truck_routes(
        *read_status_and_stations(spark, data_dir), truck, **options
    ).collect()
    assert sorted(row.station_id for row in route_rows) == sorted(actionable_ids)
    stops = sorted(row for row in route_rows if row.outcome == "routed")
    expected_ids = [
        station_id
        for station_id, row in stations.items()
        if station_id in actionable_ids and row["surplus"]
    ]
    assert sorted(stop.station_id for stop in stops) == sorted(expected_ids)

    tours = [list(tour) for _, tour in groupby(stops, lambda stop: stop.tour_id)]
    for tour in tours:
        leg_distances = [
            0,
            *(
                metres(*(stations[stop.station_id]["place"] for stop in leg))
                for leg in pairwise(tour)
            ),
        ]
        loads = [
            tour[0].load_after - tour[0].bikes_loaded,
            *(stop.load_after for stop in tour),
        ]
        expected_deltas = [
            max(
                -truck.capacity,
                min(truck.capacity, stations[stop.station_id]["surplus"]),
            )
            for stop in tour
        ]
        handling_minutes = (
            len(tour) * truck.stop_minutes
            + sum(map(abs, expected_deltas)) * truck.minutes_per_bike
        )
        assert [(stop.stop_no, stop.leg_m) for stop in tour] == list(
            enumerate(leg_distances, 1)
        )
        assert [after - before for before, after in pairwise(loads)] == expected_deltas
        assert min(loads) == 0 and max(loads) <= truck.capacity
        driving_minutes = sum(leg_distances) / truck.metres_per_minute
        assert tour[0].tour_minutes == pytest.approx(
            truck.yard_minutes + handling_minutes + driving_minutes
        )
        assert tour[-1].arrival_minutes < tour[0].tour_minutes <= truck.shift_minutes

    for first, second in combinations(tours, 2):
        for head, tail in product((first, first[::-1]), (second, second[::-1])):
            link_distance = metres(
                stations[head[-1].station_id]["place"],
                stations[tail[0].station_id]["place"],
            )
            merged_minutes = (
                head[0].tour_minutes
                + tail[0].tour_minutes
                - truck.yard_minutes
                + link_distance / truck.metres_per_minute
            )
            loads = list(
                accumulate((stop.bikes_loaded for stop in head + tail), initial=0)
            )
            assert (
                merged_minutes > truck.shift_minutes
                or max(loads) - min(loads) > truck.capacity
            )
    return tours


def test_rebalancing_pairs_match_greedy_reference(spark, data_dir):
    stations = get_geolocated_critical_stations(data_dir)
    pairs = match_pairs_greedily(
        [
            (station_id, row["place"], row["occupancy_pct"] > 90)
            for station_id, row in stations.items()
        ],
        2000,
    )
    expected = [
        (*pair, min(stations[pair[0]]["surplus"], -stations[pair[1]]["surplus"]))
        for pair in pairs
    ]
    assert expected and sorted(
        queries.rebalancing_pairs(spark, data_dir).collect()
    ) == sorted(expected)


def test_tours_cover_all_actionable_stations_within_constraints(spark, data_dir):
    assert plan_and_validate_tours(spark, data_dir, Truck())


def test_large_network_produces_few_tours_with_short_legs(spark, tmp_path):
    tours = plan_and_validate_tours(
        spark,
        write_station_network(tmp_path, 500, 20),
        Truck(capacity=30, shift_minutes=240),
    )
    leg_distances = [stop.leg_m for tour in tours for stop in tour[1:]]
    min_tours = 500 * 9 / 200
    assert (
        len(tours) <= 1.6 * min_tours and sum(leg_distances) / len(leg_distances) < 250
    )


def test_small_tour_distance_is_near_optimal(spark, tmp_path):
    data_dir = write_station_network(tmp_path, 7, 4)
    (tour,) = plan_and_validate_tours(spark, data_dir, Truck())
    coordinates = [
        row["place"] for row in get_geolocated_critical_stations(data_dir).values()
    ]
    optimal_distance = min(
        sum(metres(*leg) for leg in pairwise(route))
        for route in permutations(coordinates)
    )
    assert tour[0].tour_m <= 1.05 * optimal_distance


def test_one_stop_over_district_limit_does_not_add_a_tour(spark, tmp_path):
    stations = [
        make_station(n, 2, lat=48 + n / 111_000, lon=2.0) for n in range(201)
    ] + [make_station(201, 2)]
    snapshots = [
        make_snapshot(n, n, minutes_after_start(0), n % 2 * 2) for n in range(202)
    ]
    assert (
        len(
            plan_and_validate_tours(
                spark,
                write_tables(tmp_path, stations=stations, station_status=snapshots),
                Truck(),
            )
        )
        == 3
    )


def test_tours_allow_long_cross_district_legs_within_shift_limit(spark, tmp_path):
    rng = random.Random(1)
    stations = [
        make_station(
            n, 30, lat=48 + n % 3 / 5 + rng.random() / 99, lon=2 + rng.random() / 99
        )
        for n in range(24)
    ]
    snapshots = [
        make_snapshot(n, n, minutes_after_start(0), rng.choice((0, 0, 30)))
        for n in range(24)
    ]
    data_dir = write_tables(tmp_path, stations=stations, station_status=snapshots)
    assert (
        max(
            stop.leg_m
            for tour in plan_and_validate_tours(
                spark, data_dir, Truck(), district_stops=4
            )
            for stop in tour
        )
        > 20_000
    )


def test_stock_targets_match_brute_force_simulation(spark, sample_dir):
    flows_by_key = defaultdict(list)
    for row in run_reference_query(sample_dir, "daily_flows"):
        flows_by_key[row["station_id"], row["day_type"], row["capacity"]].append(
            row["flows"]
        )

    def simulate_stock(
        initial_stock: int, capacity: int, flows: list[list[int]]
    ) -> tuple[int, int]:
        unmet_demand = critical_count = 0
        for day_flows in flows:
            stock = initial_stock
            for flow in day_flows:
                unclamped_stock = stock + flow
                stock = min(max(stock + flow, 0), capacity)
                unmet_demand += abs(unclamped_stock - stock)
                critical_count += not capacity <= 10 * stock <= 9 * capacity
        return unmet_demand, critical_count

    expected = []
    for (station_id, day_type, capacity), flows in flows_by_key.items():
        *totals, _, best_stock = min(
            (*simulate_stock(n, capacity, flows), abs(n - capacity // 2), n)
            for n in range(capacity + 1)
        )
        expected.append(
            (
                station_id,
                day_type,
                len(flows),
                best_stock,
                *totals,
                *simulate_stock(capacity // 2, capacity, flows),
            )
        )
    assert expected and sorted(
        queries.overnight_stock_targets(spark, sample_dir).collect()
    ) == sorted(expected)

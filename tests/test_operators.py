"""Test neighbour search, connected components, matching and substring search against brute-force results."""

import random

import pytest

from dockpulse.functions import geo
from dockpulse.operators import matching, proximity
from dockpulse.operators.components import connected_components
from dockpulse.operators.substrings import find_best_matches
from dockpulse.session import materialize
from tests.plain_python import components, match_pairs_greedily, metres
from tests.support import settings


def generate_random_points(
    rng: random.Random, count: int, lat: float, lon: float, spread_deg: float
) -> list[tuple[float, float]]:
    locations = [
        (
            lat + rng.uniform(-spread_deg, spread_deg),
            lon + rng.uniform(-spread_deg, spread_deg),
        )
        for _ in range(count)
    ]
    return [(lat, (lon + 180) % 360 - 180) for lat, lon in locations]


@pytest.fixture(scope="module")
def points() -> list[tuple[int, tuple[float, float], bool]]:
    """Generate a city with a dense centre and duplicate coordinates, plus points near the antimeridian and the pole."""
    rng = random.Random(0)
    locations = [
        *generate_random_points(rng, 250, 48.85, 2.35, 0.06),
        *generate_random_points(rng, 250, 48.85, 2.35, 0.0015),
        *[(48.86, 2.36)] * 120,
        *generate_random_points(rng, 6, 48.86, 2.36, 0.000002),
        *generate_random_points(rng, 20, 0, 180, 0.008),
        *((90 - rng.random() / 100, rng.uniform(-180, 180)) for _ in range(20)),
    ]
    rng.shuffle(locations)
    return [
        (n * 7 - 100, location, rng.random() < 0.45)
        for n, location in enumerate(locations)
    ]


def create_points_df(spark, points, flag_column: str):
    df = spark.createDataFrame(
        [(point_id, *location, flag) for point_id, location, flag in points],
        ["id", "lat", "lon", flag_column],
    )
    return materialize(df.select("id", geo.place(), flag_column))


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small shuffles span several tasks, as they would on a cluster."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_find_nearest_neighbours(spark, points):
    points_df = create_points_df(spark, points, "kind")
    expected = set()
    for query_id, location, kind in points:
        ranked = sorted(
            (metres(location, other_location), other_id)
            for other_id, other_location, other_kind in points[::2]
            if other_kind == kind
        )
        expected |= {
            (query_id, other_id, distance, rank)
            for rank, (distance, other_id) in enumerate(ranked[:3], 1)
            if distance <= 1000
        }
    neighbours_df = proximity.find_nearest_neighbours(
        points_df, create_points_df(spark, points[::2], "kind"), 3, 1000
    )
    assert sorted(
        points_df.join(neighbours_df, ["kind", "place"]).drop("kind", "place").collect()
    ) == sorted(expected)


def test_cluster_within_radius(spark, points, many_tasks):
    edges = [
        (a[0], b[0])
        for a in points
        for b in points
        if a[2] == b[2] and metres(a[1], b[1]) <= 500
    ]
    actual = (
        proximity.cluster_within_radius(create_points_df(spark, points, "kind"), 500)
        .select("id", "group")
        .collect()
    )
    assert len(actual) == len(points) and components(actual) == components(edges)


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_on_long_paths_and_star_graph(
    spark, many_tasks, monkeypatch, shuffled
):
    monkeypatch.setattr("dockpulse.operators.components.EDGES_AT_ONCE", 20)
    nodes = random.Random(0).sample(range(3000), 3000) if shuffled else range(3000)
    edges = [(nodes[n], nodes[n + 1]) for n in range(2000) if n % 700] + [
        (nodes[2001], node) for node in nodes[2002:]
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "node long, other_node long")
    ).collect()
    assert (
        components(actual) == components(edges)
        and len({label for _, label in actual}) == 4
    )


def test_small_graph_is_contracted_per_range_partition_before_single_task_merge(
    spark, monkeypatch
):
    if spark.sparkContext.defaultParallelism == 1:
        monkeypatch.setattr("dockpulse.operators.components.EDGES_AT_ONCE", 5000)
    edges_df = spark.range(5000).selectExpr("id AS node", "id + 1 AS other_node")
    original_coalesce = type(edges_df).coalesce
    coalesced_row_counts = []

    def counting_coalesce(df, num_partitions: int):
        coalesced_row_counts.append(df.count())
        return original_coalesce(df, num_partitions)

    monkeypatch.setattr(type(edges_df), "coalesce", counting_coalesce)
    actual = connected_components(edges_df).collect()
    assert (
        sorted(node for node, _ in actual) == list(range(5001))
        and len({label for _, label in actual}) == 1
    )
    assert 0 < sum(coalesced_row_counts) < 500


def test_match_nearest_first(spark, points, many_tasks):
    matches_df = matching.match_nearest_first(
        create_points_df(spark, points, "gives"), 2000
    )
    assert sorted(matches_df.collect()) == sorted(match_pairs_greedily(points, 2000))


def test_find_best_matches(spark):
    rng = random.Random(0)
    texts, terms = (
        [
            "".join(rng.choices("ab é🚲%", k=rng.randrange(length_limit)))
            for _ in range(300)
        ]
        for length_limit in (40, 8)
    )
    terms_df = spark.createDataFrame(zip([*terms, None]), "term string")
    matches_df = find_best_matches(
        terms_df,
        spark.createDataFrame(enumerate([*texts, None]), "rank long, text string"),
    )
    worst_first = reversed(list(enumerate(texts)))
    expected = {
        term: rank
        for rank, text in worst_first
        for term in terms
        if term and term in text
    }
    assert sorted(matches_df.collect()) == sorted(expected.items())

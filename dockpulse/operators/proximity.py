"""Exact geospatial neighbour searches, implemented as equi-joins on grid cells.

Joining points by cell alone is quadratic in a dense cell. To avoid this, co-located points are first reduced to the few
that can affect the result, and the grid is refined while any cell is dense. At each refinement level an actual point
represents its cell, giving distance bounds that prune most cells before their points are compared.

Points have the columns ``kind``, ``id`` and ``place``. Only points of the same kind are neighbours.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions import geo
from dockpulse.operators.components import connected_components
from dockpulse.operators.skew import repartition_across_cores, salted_join
from dockpulse.session import materialize

DENSE_CELL_THRESHOLD = 64
REFINEMENT_FACTOR = 4
MIN_CELL_SIDE_M = 1e-6


def find_nearest_neighbours(
    query_points: DataFrame, targets: DataFrame, k: int, radius_m: int
) -> DataFrame:
    """Find the ``k`` nearest targets within the radius for each ``kind`` and ``place`` in ``query_points``.

    Returns those two columns with ``neighbour_id``, ``distance_m`` and ``rank``; distance ties are broken by id. The
    targets are read several times, so they should be materialized. Salting distributes the query points of a dense
    cell across many tasks.
    """
    rank_in_place = F.row_number().over(
        Window.partitionBy("kind", "place").orderBy("id")
    )
    targets = targets.select("kind", "id", "place", rank_in_place.alias("nth")).where(
        F.col("nth") <= k
    )
    side_m = 2.0 * (radius_m + 1)
    query_places = repartition_across_cores(
        query_points.select("kind", "place").distinct(), "kind", "place"
    )
    candidates = explode_neighbour_cells(query_places, radius_m, side_m)

    distance_window = Window.partitionBy("kind", "place").orderBy(
        "distance_m", "neighbour_id"
    )
    cumulative_window = distance_window.rowsBetween(Window.unboundedPreceding, 0)

    def compute_distances(cells: DataFrame) -> DataFrame:
        pairs = salted_join(
            materialize(candidates), cells, ["kind", "cell"], spread_by="place"
        )
        pairs = pairs.withColumn(
            "arc", geo.great_circle_distance_m("place", "point.place")
        )
        return pairs.withColumns(
            {"distance_m": geo.round_to_metre("arc"), "neighbour_id": F.col("point.id")}
        )

    for side_m, cells in _refine_dense_cells(targets, side_m):
        lower_bound = geo.round_to_metre(
            F.greatest(F.col("arc") - geo.max_cell_distance_m(side_m), F.lit(0))
        )
        # Null for rows before the k-th, so those are never pruned.
        kth_nearest = F.nth_value(F.struct("distance_m", "neighbour_id"), k).over(
            cumulative_window
        )
        bounded = (
            compute_distances(cells)
            .where(lower_bound <= radius_m)
            .withColumn("kth", kth_nearest)
        )
        may_be_top_k = F.struct(
            lower_bound.alias("distance_m"), "neighbour_id"
        ) <= F.col("kth")
        remaining = bounded.where(F.col("kth").isNull() | may_be_top_k)
        candidates = remaining.select("kind", "place", F.col("subcell").alias("cell"))

    pairs = compute_distances(_assign_cells(targets, side_m)).where(
        F.col("distance_m") <= radius_m
    )
    rank = F.row_number().over(distance_window).alias("rank")
    ranked = pairs.select("kind", "place", "neighbour_id", "distance_m", rank)
    return ranked.where(F.col("rank") <= k)


def cluster_within_radius(points: DataFrame, radius_m: int) -> DataFrame:
    """Add a ``group`` label shared by points connected through a path whose hops are all within the radius.

    Cells are sized so that all points in a cell are within the radius of each other. The graph therefore has one node
    per cell and bounded degree, regardless of the number of points. The points should be materialized.
    """
    side_m = radius_m / geo.max_cell_distance_m(1)
    points_with_cell = points.withColumn("cell", geo.grid_cell("place", side_m))
    nodes = points_with_cell.groupBy("kind", "cell").agg(F.min("id").alias("node"))
    other_nodes = nodes.withColumnsRenamed({"cell": "other_cell", "node": "other_node"})
    links = _find_linked_cells(
        points.groupBy("kind", "place").agg(F.min("id").alias("id")), radius_m, side_m
    )
    edges = links.join(nodes, ["kind", "cell"]).join(
        other_nodes, ["kind", "other_cell"]
    )
    labels = nodes.join(connected_components(edges, locality="cell"), "node", "left")
    labels = labels.select(
        "kind", "cell", F.coalesce("component", "node").alias("group")
    )
    return salted_join(points_with_cell, labels, ["kind", "cell"], spread_by="id").drop(
        "cell"
    )


def _find_linked_cells(points: DataFrame, radius_m: int, side_m: float) -> DataFrame:
    """Return the ``cell`` and ``other_cell`` pairs linked by at least one pair of points within the radius.

    In dense cells, a subcell pair confirms the link if its representative points are within the radius, and is pruned
    if its distance lower bound exceeds it. Only unresolved pairs are refined further and finally compared point by point.
    """
    neighbour_cells = explode_neighbour_cells(
        points.withColumn("other_cell", geo.grid_cell("place", side_m)),
        radius_m,
        side_m,
    )
    pairs = (
        neighbour_cells.where(F.col("cell") < F.col("other_cell"))
        .select("kind", "cell", "other_cell")
        .distinct()
    )
    unresolved = repartition_across_cores(
        pairs.withColumn("link", F.struct(*pairs.columns)), "link"
    )

    def join_pairs(cells: DataFrame) -> DataFrame:
        other_cells = cells.withColumnsRenamed(
            {name: f"other_{name}" for name in ("cell", "subcell", "point")}
        )
        return unresolved.join(cells, ["kind", "cell"]).join(
            other_cells, ["kind", "other_cell"]
        )

    arc = geo.great_circle_distance_m("point.place", "other_point.place")
    confirmed = []
    for side_m, cells in _refine_dense_cells(points, side_m):
        feasible = materialize(
            join_pairs(cells).where(
                geo.round_to_metre(arc - 2 * geo.max_cell_distance_m(side_m))
                <= radius_m
            )
        )
        confirmed.append(
            feasible.where(geo.round_to_metre(arc) <= radius_m)
            .select("link")
            .distinct()
        )
        unresolved = feasible.join(confirmed[-1], "link", "left_anti").select(
            "kind",
            F.col("subcell").alias("cell"),
            F.col("other_subcell").alias("other_cell"),
            "link",
        )

    links = (
        join_pairs(_assign_cells(points, side_m))
        .where(geo.round_to_metre(arc) <= radius_m)
        .select("link")
        .distinct()
    )
    return reduce(DataFrame.union, confirmed, links).select("link.*")


def _assign_cells(points: DataFrame, side_m: float) -> DataFrame:
    return points.select(
        "kind",
        geo.grid_cell("place", side_m).alias("cell"),
        F.struct("id", "place").alias("point"),
    )


def _refine_dense_cells(
    points: DataFrame, side_m: float
) -> Iterator[tuple[float, DataFrame]]:
    """While any cell is dense, yield the next side length and each ``subcell`` with its ``cell`` and lowest-id ``point``."""
    while side_m > MIN_CELL_SIDE_M:
        cell = geo.grid_cell("place", side_m).alias("cell")
        if (
            points.groupBy("kind", cell)
            .count()
            .where(F.col("count") > DENSE_CELL_THRESHOLD)
            .isEmpty()
        ):
            return
        side_m /= REFINEMENT_FACTOR
        subcells = points.groupBy(
            "kind", cell, geo.grid_cell("place", side_m).alias("subcell")
        )
        yield side_m, subcells.agg(F.min(F.struct("id", "place")).alias("point"))


def explode_neighbour_cells(
    df: DataFrame, radius_m: int | Column, side_m: float
) -> DataFrame:
    """Explode each row into one row per ``cell`` that may contain a point within the radius of its place."""
    padded_radius_m = radius_m + 1
    for axis in geo.AXES:
        first, last = (
            F.floor((F.col("place")[axis] + offset) / side_m)
            for offset in (-padded_radius_m, padded_radius_m)
        )
        df = df.withColumn(axis, F.explode(F.sequence(first, last)))
    return df.withColumn("cell", F.struct(*geo.AXES)).drop(*geo.AXES)

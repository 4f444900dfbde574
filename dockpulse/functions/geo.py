"""Great-circle distances and a spatial grid index for proximity search.

A ``place`` is a struct of Earth-centred Cartesian coordinates (``x``, ``y``, ``z``) in metres, and grid cells are
cubes. This avoids special cases at the poles and the antimeridian, and converts coordinates once per station instead
of once per pair. A chord is never longer than its arc, so grid lookups have no false negatives.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockpulse.functions import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Return whether ``lat`` and ``lon`` are within their valid ranges."""
    return F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)


def place() -> Column:
    """Convert ``lat`` and ``lon`` to a ``place`` struct of Cartesian coordinates."""
    lat, lon = F.radians("lat"), F.radians("lon")
    unit_vec = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return F.struct(
        *((value * EARTH_RADIUS_M).alias(axis) for axis, value in zip(AXES, unit_vec))
    ).alias("place")


def great_circle_distance_m(point_a: ColumnOrName, point_b: ColumnOrName) -> Column:
    """Return the great-circle distance in metres between two ``place`` structs."""
    dx, dy, dz = (as_column(point_a)[axis] - as_column(point_b)[axis] for axis in AXES)
    diameter = 2 * EARTH_RADIUS_M
    return diameter * F.asin(
        F.least(F.sqrt(dx * dx + dy * dy + dz * dz) / diameter, F.lit(1.0))
    )


def round_to_metre(distance_m: ColumnOrName) -> Column:
    """Round to the nearest metre, the precision at which jobs compare and report distances."""
    return F.floor(as_column(distance_m) + 0.5).cast("int")


def grid_cell(point: ColumnOrName, cell_size_m: float) -> Column:
    """Return the cubic grid cell with edge length ``cell_size_m`` that contains ``point``."""
    return F.struct(
        *(F.floor(as_column(point)[axis] / cell_size_m).alias(axis) for axis in AXES)
    )


def max_cell_distance_m(cell_size_m: float) -> float:
    """Return an upper bound on the distance between two points in one cell. Valid for cell sizes up to 50 km."""
    return cell_size_m * 1.7321


def z_order(bits: int = 20) -> Column:
    """Return the Z-order (Morton) code of ``lat`` and ``lon``, which approximately preserves spatial locality."""
    row, column = (
        F.floor((F.col(col_name) + 180) / 361 * 2**bits) for col_name in ("lat", "lon")
    )
    # Parsing binary digits as base 4 spreads the bits out so that the two axes can be interleaved.
    return F.conv(F.bin(row), 4, 10).cast("bigint") * 2 + F.conv(
        F.bin(column), 4, 10
    ).cast("bigint")

"""Station occupancy metrics and alert thresholds.

Two conventions are used, and their results intentionally differ:

* *Current* metrics use the rounded display percentage (``alert_type``), so 20 bikes in 201 docks is 10.0 and normal.
* *Historical* metrics use the unrounded ratio (``exact_state``), so the same snapshot is nearly empty.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockpulse.functions import ColumnOrName, as_column
from dockpulse.schemas import BIKES

# State labels expected by dashboards and alert consumers.
NEARLY_EMPTY = "QUASI_VIDE"
NEARLY_FULL = "QUASI_PLEINE"
NORMAL = "NORMAL"


@dataclass(frozen=True)
class Thresholds:
    """Occupancy thresholds in percent. A station is critical strictly below ``low`` or strictly above ``high``."""

    low: float = 10
    high: float = 90

    def __post_init__(self) -> None:
        if self.low > self.high:
            raise ValueError(
                f"The low threshold {self.low} is above the high threshold {self.high}"
            )


DEFAULT_THRESHOLDS = Thresholds()


def round_half_up(value: Column) -> Column:
    """Round to the nearest integer, with ties away from zero."""
    return (value + F.signum(value) / 2).cast("bigint")


def to_tenths(pct: ColumnOrName) -> Column:
    """Convert a one-decimal percentage to integer tenths so that sums and differences are exact."""
    return F.rint(as_column(pct) * 10).cast("bigint")


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return an integer ratio as a one-decimal percentage (ties away from zero), or 0 unless ``total`` is positive.

    Scaling before dividing keeps ties exact: 23 of 80 rounds to 28.8, whereas ``23 / 80 * 100`` evaluates to just
    under 28.75. The result matches decimal arithmetic for ``part`` up to 2e12 and is much cheaper to compute.
    """
    total = as_column(total)
    return F.when(
        total > 0, round_half_up(F.try_divide(as_column(part) * 1000.0, total)) / 10
    ).otherwise(0.0)


def occupancy_pct() -> Column:
    """Return available bikes as a percentage of capacity, rounded for display."""
    return percent(BIKES, "capacity")


def mean_occupancy_pct(
    total_bikes: ColumnOrName, reading_count: ColumnOrName
) -> Column:
    """Compute a station's mean occupancy from its bike total and reading count, rounding only the result."""
    reading_count = as_column(reading_count)
    mean = F.when(
        reading_count > 0,
        percent(total_bikes, reading_count * F.col("capacity").cast("double")),
    )
    return F.when(F.col("capacity") > 0, mean).otherwise(0.0)


def curated_occupancy_pct() -> Column:
    """Return curated-zone occupancy: the double ``bikes / capacity * 100``, rounded half to even to one decimal.

    ``bround`` would round the double's shortest decimal representation. Multiplying a double by 8 or 2 is exact, so
    ``midpoint_diff`` has the same sign as the exact value of ``10 * pct - (lower + 0.5)``.
    """
    pct = F.try_divide(BIKES, "capacity") * 100
    lower = F.floor(pct * 10)
    midpoint_diff = (pct * 8 - (lower + 0.5)) + pct * 2
    increment = F.when(midpoint_diff == 0, F.pmod(lower, F.lit(2))).otherwise(
        (midpoint_diff > 0).cast("int")
    )
    return F.when(F.col("capacity") > 0, (lower + increment) / 10).otherwise(0.0)


def alert_type(
    pct: ColumnOrName, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Return the alert type for an occupancy percentage, or null if it is within the thresholds or null."""
    pct = as_column(pct)
    return F.when(pct < thresholds.low, NEARLY_EMPTY).when(
        pct > thresholds.high, NEARLY_FULL
    )


def exact_pct(
    bikes: ColumnOrName = BIKES, capacity: ColumnOrName = "capacity"
) -> Column:
    """Return the unrounded occupancy percentage, or 0 if capacity is null or not positive."""
    capacity = as_column(capacity)
    return F.when(
        capacity > 0, F.try_divide(as_column(bikes) * 100.0, capacity)
    ).otherwise(0.0)


def exact_state(
    bikes: ColumnOrName = BIKES, capacity: ColumnOrName = "capacity"
) -> Column:
    """Classify a snapshot by its unrounded occupancy. Null occupancy (unknown bike count) is treated as normal."""
    return F.coalesce(alert_type(exact_pct(bikes, capacity)), F.lit(NORMAL))


def is_critical(
    bikes: ColumnOrName = BIKES, capacity: ColumnOrName = "capacity"
) -> Column:
    """Return whether a snapshot is nearly empty or nearly full by unrounded occupancy. The result is never null."""
    return alert_type(exact_pct(bikes, capacity)).isNotNull()


def surplus() -> Column:
    """Return the number of bikes above half capacity. Negative values indicate a deficit."""
    return F.col(BIKES) - F.floor(F.col("capacity") / 2)

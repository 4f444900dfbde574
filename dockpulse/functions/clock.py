"""Date and time arithmetic on UTC ``TIMESTAMP_NTZ`` values.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the session time zone, which shifts
them around DST transitions. These helpers use microsecond arithmetic, so results are independent of that time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockpulse.functions import ColumnOrName, as_column

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Convert a Python datetime to a UTC ``TIMESTAMP_NTZ`` literal."""
    return F.lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr(_MICROSECOND)
    )


def add_micros(ts: ColumnOrName, microseconds: Column | int) -> Column:
    """Add microseconds to a timestamp."""
    return as_column(ts) + F.expr(_MICROSECOND) * microseconds


def epoch_micros(ts: ColumnOrName) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return elapsed_micros(F.expr(_EPOCH), ts)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_index(ts: ColumnOrName, period_micros: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period containing ``ts``."""
    return floor_div(epoch_micros(ts), period_micros)


def ceil_period_index(ts: ColumnOrName, period_micros: int) -> Column:
    """Return the index of the first period that starts at or after ``ts``."""
    return floor_div(epoch_micros(ts) + (period_micros - 1), period_micros)


def period_start(index: ColumnOrName, period_micros: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return add_micros(F.expr(_EPOCH), as_column(index) * period_micros)


def hour_start(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return period_start(period_index(ts, HOUR), HOUR)


def date_of(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return as_column(ts).cast("date")


def day_of_week(ts: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(date_of(ts)) - 1


def is_weekend(ts: ColumnOrName) -> Column:
    """Return whether the UTC date is a Saturday or Sunday."""
    return F.weekday(date_of(ts)) >= 5


def week_start(ts: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the week."""
    return F.trunc(date_of(ts), "week")


def day_and_hour_columns(ts: ColumnOrName) -> tuple[Column, Column]:
    """Return the ``day_of_week`` and ``hour_of_day`` grouping keys for trends."""
    return day_of_week(ts).alias("day_of_week"), F.hour(ts).alias("hour_of_day")


def format_iso_timestamp(ts: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 with a ``+00:00`` offset, omitting fractional seconds when zero."""
    return F.concat(
        F.translate(as_column(ts).cast("string"), " ", "T"), F.lit("+00:00")
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string as wall-clock time, ignoring any offset. Return null for invalid timestamps."""
    pattern = r"\A(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?\z"
    return F.regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")

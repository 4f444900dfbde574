"""Scheduled alerts for stations that currently need rebalancing."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.functions.occupancy import DEFAULT_THRESHOLDS, Thresholds
from dockpulse.functions.text import format_percent
from dockpulse.plans.kpis.current import critical_stations
from dockpulse.sources.store import Change, Store, Table

TICK_INTERVAL = 5 * clock.MINUTE
ALERT_LIMIT = 10
ALERT_SORT_COLUMNS = ("occupancy_pct", "station_id")
ALERTS = Table("alerts", ("tick_date",))

# The format that alert recipients expect: name, occupancy and alert type.
MESSAGE_FORMAT = "🚨 Station critique\n%s\nOccupation: %s\nAlerte: %s"


def floor_to_tick(timestamp: datetime) -> datetime:
    """Round a timestamp down to a five-minute boundary."""
    return timestamp - (timestamp - datetime.min) % timedelta(
        microseconds=TICK_INTERVAL
    )


def rank_critical_stations(
    occupancy: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    limit: int = ALERT_LIMIT,
) -> DataFrame:
    """Return the critical stations with the lowest occupancy, with their ``alert_rank``.

    Nearly full stations therefore appear only when few are nearly empty. The limit is applied first, so only the
    remaining rows are ranked.
    """
    top_stations = (
        critical_stations(occupancy, thresholds)
        .orderBy(*ALERT_SORT_COLUMNS)
        .limit(limit)
    )
    return top_stations.withColumn(
        "alert_rank", F.row_number().over(Window.orderBy(*ALERT_SORT_COLUMNS))
    )


def top_critical(
    occupancy: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    limit: int = ALERT_LIMIT,
) -> DataFrame:
    """Return the output of ``rank_critical_stations`` with only the columns that dispatchers need."""
    ranked = rank_critical_stations(occupancy, thresholds, limit)
    return ranked.select(
        "station_id", "alert_rank", "name", "commune", "occupancy_pct", "alert_type"
    )


def has_name() -> Column:
    """Check that the station name is neither null nor empty, so a message can identify the station."""
    return F.coalesce(F.col("name") != "", F.lit(False))


def build_alert_messages(top_stations: DataFrame) -> DataFrame:
    """Build a message for each ranked station that has a name. Unnamed stations leave gaps in the ranking."""
    message = F.format_string(
        MESSAGE_FORMAT, "name", format_percent("occupancy_pct"), "alert_type"
    )
    return top_stations.where(has_name()).withColumn("message", message)


def build_outbox_change(messages: DataFrame, tick_time: datetime) -> Change:
    """Build the change that appends messages to the outbox with their tick timestamp and date."""
    tick_ts = clock.timestamp_literal(tick_time)
    timestamped = messages.withColumns(
        {"tick_ts": tick_ts, "tick_date": clock.date_of(tick_ts)}
    )
    return ALERTS.append(timestamped, last_tick=tick_time.isoformat())


def read_tick_messages(outbox: Store, tick_time: datetime) -> DataFrame:
    """Read the messages for one tick from the outbox."""
    daily_alerts = outbox.read(ALERTS, [clock.as_utc(tick_time).date()])
    return daily_alerts.where(
        F.col("tick_ts") == clock.timestamp_literal(tick_time)
    ).drop("tick_ts", "tick_date")


def read_latest_messages(outbox: Store) -> DataFrame:
    """Read the messages for the most recently written tick. The result may be empty."""
    return read_tick_messages(outbox, datetime.fromisoformat(outbox.notes["last_tick"]))


def run_tick(
    occupancy: DataFrame,
    outbox_root: str,
    tick_time: datetime,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    limit: int = ALERT_LIMIT,
) -> DataFrame:
    """Write a tick's messages to the outbox if it has none for that tick yet, and return the stored messages.

    Alerts are not deduplicated across ticks: a station that stays among the most critical alerts on every tick.
    """
    outbox = Store(occupancy.sparkSession, outbox_root)
    if not outbox.has(ALERTS) or read_tick_messages(outbox, tick_time).isEmpty():
        outbox.commit(
            build_outbox_change(
                build_alert_messages(top_critical(occupancy, thresholds, limit)),
                tick_time,
            )
        )
    return read_tick_messages(outbox, tick_time)

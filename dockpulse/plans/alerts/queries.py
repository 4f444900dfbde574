"""Alert queries over the tables in a data directory. Outboxes are written to a new scratch directory on each call."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.functions import clock
from dockpulse.plans.alerts import bot, review, tick
from dockpulse.plans.kpis import current, trend
from dockpulse.plans.kpis.queries import station_occupancy
from dockpulse.session import scratch_folder
from dockpulse.sources.tables import (
    Tables,
    read_current_status_and_stations,
    read_status_and_stations,
)


def top_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten stations that most need rebalancing."""
    return tick.top_critical(station_occupancy(spark, data_dir))


def critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one alert tick at the current time and return its messages."""
    return tick.run_tick(
        station_occupancy(spark, data_dir),
        scratch_folder(spark, "outbox"),
        clock.utc_now(),
    )


def bot_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all chat commands and return the replies in the outbox."""
    messages = Tables(spark, data_dir).read("bot_messages")
    outbox = bot.answer_messages(
        messages, station_occupancy(spark, data_dir), scratch_folder(spark, "outbox")
    )
    return bot.read_sent_replies(outbox)


def alert_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each critical station by whether its alert is actionable."""
    triaged = review.triage_stations(*read_current_status_and_stations(spark, data_dir))
    return triaged.select(
        "station_id", "occupancy_pct", "alert_type", "age_seconds", "verdict"
    )


def anticipated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which stations will become critical within an hour, based on their hourly trend."""
    tables = Tables(spark, data_dir)
    occupancy = current.station_occupancy(tables.current_status, tables.stations)
    return review.predict_alerts(
        occupancy, trend.hourly_trend(tables.station_status, tables.stations)
    )


def alert_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each station would have triggered over the snapshot history."""
    return review.replay_alerts(*read_status_and_stations(spark, data_dir))

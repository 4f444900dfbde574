"""Build and publish the daily morning report."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.functions.text import figure, format_percent
from dockpulse.operators.snapshots import latest_snapshots, filter_snapshots_between
from dockpulse.plans.kpis.current import with_occupancy, summary_aggregates
from dockpulse.schemas import COUNTS
from dockpulse.session import materialize
from dockpulse.sources.store import Store, Table

REPORTS = Table("daily_reports", ("report_date",))


def daily_reports(status: DataFrame, stations: DataFrame, hour: int = 8) -> DataFrame:
    """Build the network summary as of ``hour`` UTC for every date that has snapshots.

    Each station's last snapshot is forward-filled until it reports again, so one snapshot may appear in several
    reports. Reports are numbered so that the fill covers only report dates, not every day of a gap in the history.
    The history is scanned once and reduced to each station's latest snapshots before and after each date's cutoff.
    """
    report_date = clock.date_of("snapshot_ts").alias("report_date")
    is_after_cutoff = (
        (
            F.pmod(clock.epoch_micros("snapshot_ts"), F.lit(clock.DAY))
            > hour * clock.HOUR
        )
        .cast("int")
        .alias("too_late")
    )
    daily_snapshots = materialize(
        latest_snapshots(
            status, "snapshot_ts", "id", *COUNTS, per=(report_date, is_after_cutoff)
        )
    )
    # The calendar has one row per date, so it is small enough to number in a single partition and to broadcast.
    calendar = daily_snapshots.select("report_date").distinct()
    calendar = calendar.withColumn(
        "report", F.row_number().over(Window.orderBy("report_date"))
    )
    last_report = calendar.agg(F.max("report")).scalar()

    first_report = (F.col("report") + F.col("too_late")).alias("first_report")
    snapshots = latest_snapshots(
        daily_snapshots.join(F.broadcast(calendar), "report_date"),
        *COUNTS,
        per=(first_report,),
    )

    next_first_report = F.lead("first_report").over(
        Window.partitionBy("station_id").orderBy("first_report")
    )
    snapshots = snapshots.withColumn(
        "until", F.coalesce(next_first_report - 1, last_report)
    ).where("first_report <= until")
    forward_filled = with_occupancy(snapshots, stations).withColumn(
        "report", F.explode(F.sequence("first_report", "until"))
    )
    summaries = calendar.join(
        forward_filled.groupBy("report").agg(*summary_aggregates()), "report", "left"
    )
    summaries = summaries.fillna(
        0, ["total_stations", "stations_quasi_vides", "stations_quasi_pleines"]
    )
    return _with_message(summaries.drop("report"), hour)


def build_morning_report(
    status: DataFrame,
    stations: DataFrame,
    day: date,
    hour: int = 8,
    latest: DataFrame | None = None,
) -> DataFrame:
    """Build the report for ``day`` from a 24-hour lookback window and, if provided, the ``latest`` snapshots.

    Older history is read only if a station has no snapshot in the window and ``latest`` does not confirm that it
    has not reported since.
    """
    cutoff = datetime.combine(day, time(hour))
    lookback_start = cutoff - timedelta(days=1)
    recent_snapshots = filter_snapshots_between(status, lookback_start, cutoff)
    expected_stations = stations.select("station_id")
    if latest is not None:
        recent_snapshots = recent_snapshots.unionByName(
            filter_snapshots_between(latest, datetime.min, cutoff)
        )
        expected_stations = expected_stations.join(latest, "station_id", "left_semi")
    snapshots = materialize(latest_snapshots(recent_snapshots, *COUNTS))
    missing_stations = expected_stations.join(snapshots, "station_id", "left_anti")
    if not missing_stations.isEmpty():
        older_snapshots = latest_snapshots(
            filter_snapshots_between(status, datetime.min, lookback_start), *COUNTS
        )
        snapshots = snapshots.unionByName(
            older_snapshots.join(missing_stations, "station_id", "left_semi")
        )
    return _with_message(
        with_occupancy(snapshots, stations).agg(
            F.lit(day).alias("report_date"), *summary_aggregates()
        ),
        hour,
    )


def publish_reports(
    status: DataFrame,
    stations: DataFrame,
    root: str,
    hour: int = 8,
    day: date | None = None,
    latest: DataFrame | None = None,
) -> Store:
    """Write the reports for all dates, or only for ``day`` if given, overwriting the affected date partitions."""
    reports = (
        build_morning_report(status, stations, day, hour, latest)
        if day
        else daily_reports(status, stations, hour)
    )
    store = Store(status.sparkSession, root)
    store.commit(REPORTS.replace_partitions(reports))
    return store


def _with_message(summaries: DataFrame, hour: int) -> DataFrame:
    heading = F.format_string(
        f"📅 Rapport du %s à {hour:02}:00 UTC\n", F.col("report_date").cast("string")
    )
    return summaries.withColumn("message", F.concat(heading, summary_text()))


def summary_text() -> Column:
    """Format the metrics of a summary row as message text."""
    return F.format_string(
        "Stations: %s (%s quasi vides, %s quasi pleines)\n"
        "Vélos: %s (%s mécaniques, %s électriques)\n"
        "Places libres: %s\n"
        "Occupation moyenne: %s",
        *map(
            figure, ("total_stations", "stations_quasi_vides", "stations_quasi_pleines")
        ),
        *map(figure, ("total_bikes", "total_mechanical", "total_ebike", "total_docks")),
        format_percent("avg_occupancy_pct"),
    )

"""Test views, outboxes, reports and stored trends across reruns and warehouse updates."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dockpulse import catalog
from dockpulse.functions.occupancy import Thresholds
from dockpulse.plans.alerts import review, tick
from dockpulse.plans.kpis import current, dashboard, report, trend, views
from dockpulse.plans.load import loader
from dockpulse.plans.quality import constraints
from dockpulse.schemas import BIKES
from dockpulse.sources.store import Store
from dockpulse.sources.tables import read_status_and_stations
from dockpulse.sources.warehouse import Warehouse
from tests.made_up import (
    minutes_after_start,
    make_curated_file,
    make_snapshot,
    make_station,
)
from tests.support import (
    assert_same_rows,
    create_df,
    run_reference_query,
    stop_before_commit,
    write_tables,
)


def tables(spark, stations: list[dict], snapshots: list[dict]):
    return create_df(spark, "station_status", snapshots), create_df(
        spark, "stations", stations
    )


def test_views_in_another_session_show_only_committed_loads(spark, tmp_path):
    def load_snapshot(minute: int, bikes: int) -> None:
        file = make_curated_file(
            minutes_after_start(minute),
            [{"station_id": 1, "capacity": 10, BIKES: bikes}],
        )
        loader.load_pending(create_df(spark, "curated_files", [file]), str(tmp_path))

    reader_session = spark.newSession()
    query = "SELECT total_bikes, (SELECT count(*) FROM bikes.station_status) FROM bikes.v_global_summary"
    views.publish_views(spark, str(tmp_path), "bikes")
    assert reader_session.sql(query).first() == (None, 0)
    load_snapshot(5, 3)
    with stop_before_commit():
        load_snapshot(10, 9)
    assert reader_session.sql(query).first() == (3, 1)
    load_snapshot(10, 9)
    load_snapshot(0, 1)
    assert reader_session.sql(query).first() == (9, 3)

    files_before = sorted(tmp_path.rglob("*"))
    views.publish_views(spark, str(tmp_path), "bikes")
    assert (
        sorted(tmp_path.rglob("*")) == files_before
        and reader_session.table("bikes.ingestion_runs").count() == 3
    )


def test_views_have_no_duplicates_after_loading_and_compacting_adopted_tables(
    spark, tmp_path
):
    source_dir = write_tables(
        tmp_path / "old",
        stations=[make_station(1)],
        station_status=[make_snapshot(7, 1, minutes_after_start(0), 0)],
    )
    views.publish_views(
        spark, Warehouse.create(spark, str(tmp_path), adopt_from=source_dir).url
    )
    for minutes in ((0, 1440), (1445,)):
        files = [
            make_curated_file(minutes_after_start(minute), [{"station_id": 1}])
            for minute in minutes
        ]
        warehouse = loader.load_pending(
            create_df(spark, "curated_files", files), str(tmp_path)
        )
    warehouse.compact()
    assert sorted(row.id for row in spark.table("station_status").collect()) == [
        7,
        8,
        9,
        10,
    ]
    assert spark.sql("SELECT station_id, name FROM stations").collect() == [(1, "")]


def test_unnamed_station_consumes_alert_rank_and_tick_is_idempotent(spark, tmp_path):
    stations = [
        make_station(1, 0, name=""),
        make_station(2, 16, name="Bravo"),
        make_station(3),
        make_station(4),
    ]
    snapshots = [
        make_snapshot(n, n, minutes_after_start(0), bikes)
        for n, bikes in enumerate((5, 1, 3, 19), 1)
    ]
    occupancy_df = current.station_occupancy(*tables(spark, stations, snapshots))
    for _ in range(2):
        alerts_df = tick.run_tick(
            occupancy_df, str(tmp_path), minutes_after_start(5), limit=2
        ).select("alert_rank", "message")
        assert alerts_df.collect() == [
            (2, "🚨 Station critique\nBravo\nOccupation: 6.3%\nAlerte: QUASI_VIDE")
        ]
    custom_threshold_alerts_df = tick.run_tick(
        occupancy_df, str(tmp_path), minutes_after_start(10), Thresholds(20, 80)
    )
    assert sorted(row.station_id for row in custom_threshold_alerts_df.collect()) == [
        2,
        3,
        4,
    ]
    assert Store(spark, str(tmp_path)).read(tick.ALERTS).count() == 4
    assert tick.floor_to_tick(datetime(2025, 4, 1, 8, 9, 59, 1)) == datetime(
        2025, 4, 1, 8, 5
    )


def test_replay_treats_zero_capacity_station_as_critical_even_with_null_bike_count(
    spark,
):
    snapshots = [
        make_snapshot(1, 1, minutes_after_start(0), None),
        make_snapshot(2, 1, minutes_after_start(10), 3),
    ]
    replay_df = review.replay_alerts(*tables(spark, [make_station(1, 0)], snapshots))
    assert replay_df.collect() == [(1, 3, 0, 3, minutes_after_start(0), 3)]


def test_rerun_overwrites_only_reports_for_requested_date(spark, tmp_path):
    snapshots = [
        make_snapshot(1, 1, minutes_after_start(480), 3),
        make_snapshot(2, 1, minutes_after_start(1440 + 481), 9),
    ]
    report.publish_reports(*tables(spark, [make_station(1)], snapshots), str(tmp_path))
    with_late_snapshot = [*snapshots, make_snapshot(3, 1, minutes_after_start(480), 5)]
    outbox = report.publish_reports(
        *tables(spark, [make_station(1)], with_late_snapshot),
        str(tmp_path),
        day=minutes_after_start(1440).date()
    )
    first_report, second_report = (
        outbox.read(report.REPORTS).orderBy("report_date").collect()
    )
    assert (first_report.total_bikes, second_report.total_bikes) == (3, 5)
    assert "2025-03-29" in second_report.message and "25.0%" in second_report.message


def test_dashboard_refresh_is_atomic(spark, tmp_path):
    def refresh(station_count: int) -> None:
        stations = [make_station(n, lat=1.0, lon=1.0) for n in range(station_count)]
        snapshots = [
            make_snapshot(n, n, minutes_after_start(0), 0) for n in range(station_count)
        ]
        dashboard.refresh_dashboard(*tables(spark, stations, snapshots), str(tmp_path))

    refresh(3)
    refresh(1)
    with stop_before_commit():
        refresh(2)
    store = Store(spark, str(tmp_path))
    assert {store.read(name).count() for name in store.tables} == {1}
    assert store.read(dashboard.SUMMARY).first().total_stations == 1


def test_stored_trend_counts_each_snapshot_once_and_reflects_capacity_changes(
    spark, awkward_dir, tmp_path
):
    status_df, stations_df = read_status_and_stations(spark, awkward_dir)
    trend.update_stored_trend(
        status_df.where("ingested_at < TIMESTAMP_NTZ '2025-03-30 12:00:00'"),
        str(tmp_path),
    )
    store = trend.update_stored_trend(
        status_df.where("ingested_at >= TIMESTAMP_NTZ '2025-03-29'"), str(tmp_path)
    )
    assert trend.update_stored_trend(status_df, str(tmp_path)).version == store.version

    resized_stations_df = stations_df.withColumn("capacity", F.lit(33))
    stored_trend_df = trend.trend_from_counts(
        store.read(trend.STORED_TREND), resized_stations_df
    )
    assert_same_rows(
        stored_trend_df, trend.hourly_trend(status_df, resized_stations_df)
    )


def test_constraint_violations_identify_offending_rows(spark):
    null_key_station = make_station(None) | {"first_seen_at": None}
    snapshots = [
        make_snapshot(1, 1, minutes_after_start(0), 0, run_id=8),
        make_snapshot(2, 7, minutes_after_start(0), 0),
        make_snapshot(2, 1, minutes_after_start(0), 0),
    ]
    status_df, stations_df = tables(
        spark,
        [make_station(1), make_station(1, code_insee="12345678901"), null_key_station],
        snapshots,
    )
    tables_by_name = {
        "stations": stations_df,
        "station_status": status_df,
        "ingestion_runs": create_df(spark, "ingestion_runs", []),
    }
    violations_df = constraints.find_constraint_violations(tables_by_name)
    assert set(violations_df.collect()) == {
        ("stations", "primary_key", 1, 2),
        ("stations", "primary_key", None, 1),
        ("stations", "not_null", None, 1),
        ("stations", "code_insee_length", 1, 1),
        ("station_status", "primary_key", 2, 2),
        ("station_status", "station_reference", 2, 1),
        ("station_status", "run_reference", 1, 1),
    }
    summary = constraints.summarize_constraints(tables_by_name, violations_df).collect()
    assert len(summary) == 13 and ("stations", "primary_key", 3, 3) in summary


def test_approximate_reach_is_within_tolerance_of_exact_counts(spark, data_dir):
    exact_by_date = {
        row["service_date"]: row
        for row in run_reference_query(data_dir, "exact_critical_reach")
    }
    estimates = catalog.QUERIES["critical_reach_approx"](spark, data_dir).collect()
    assert len(estimates) == len(exact_by_date)
    for service_date, snapshot_count, *approx_counts in estimates:
        _, exact_snapshot_count, *exact_counts = exact_by_date[service_date].values()
        assert (
            snapshot_count == exact_snapshot_count
            and approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)
        )

"""Test that recurring jobs stay correct on reruns and process data incrementally."""

import re
from collections.abc import Callable
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.plans.history import criticality, movement, patterns
from dockpulse.plans.ingest import zones
from dockpulse.plans.kpis import dashboard, report, trend, views
from dockpulse.plans.load import curated, loader
from dockpulse.plans.models import demand
from dockpulse.schemas import BIKES
from dockpulse.sources.parquet import stream_parquet
from dockpulse.sources.store import Store
from dockpulse.sources.tables import Tables, read_status_and_stations
from dockpulse.sources.warehouse import HISTORY, Warehouse
from dockpulse.streaming import files, history, runner
from dockpulse.streaming.runner import DRAIN
from tests.made_up import (
    minutes_after_start,
    make_curated_file,
    make_poll_files,
    make_snapshot,
    make_station,
)
from tests.support import (
    assert_same_rows,
    create_df,
    settings,
    run_reference_query,
    write_rows,
    write_tables,
)

ENTRIES = [{"station_id": 1, "capacity": 10, BIKES: 4}]


def track_evaluations(
    df: DataFrame, column: str
) -> tuple[DataFrame, Callable[[], int]]:
    """Return an instrumented DataFrame and a function that reports how many values of `column` have been evaluated."""
    eval_count = df.sparkSession.sparkContext.accumulator(0)

    def count_evaluation(value):
        eval_count.add(1)
        return value

    return (
        df.withColumn(
            column, F.udf(count_evaluation, df.schema[column].dataType)(column)
        ),
        lambda: eval_count.value,
    )


def load(spark, root, *minutes: int, load_minute: int = 0) -> Warehouse:
    curated_df = create_df(
        spark,
        "curated_files",
        [make_curated_file(minutes_after_start(minute), ENTRIES) for minute in minutes],
    )
    return loader.load_pending(curated_df, str(root), minutes_after_start(load_minute))


@pytest.mark.parametrize("streamed", [False, True], ids=["batch", "stream"])
def test_rejected_poll_stays_rejected_after_compaction(
    spark, tmp_path, monkeypatch, streamed
):
    monkeypatch.setattr(runner, "COMPACT_EVERY_BATCHES", 2)
    lake_path = str(tmp_path / "lake")
    warehouse_path = str(tmp_path / "warehouse")
    polls = (
        make_poll_files(minutes_after_start(0), ENTRIES, [{"station_id": 0}]),
        make_poll_files(minutes_after_start(5), "<", "<"),
        make_poll_files(minutes_after_start(1440), ENTRIES, ENTRIES),
    )
    for batch_id, feed_files in enumerate(polls):
        if streamed:
            write_rows(
                tmp_path / "input" / f"{batch_id}.parquet", "feed_files", feed_files
            )
            stream_df = stream_parquet(spark, str(tmp_path / "input"), "feed_files")
            files.start_cycle(
                stream_df, lake_path, warehouse_path, DRAIN
            ).awaitTermination()
        else:
            loader.run_cycle(
                create_df(spark, "feed_files", feed_files), lake_path, warehouse_path
            )
            Store(spark, lake_path).compact()
    assert [
        run.records_inserted
        for run in Warehouse(spark, warehouse_path).ingestion_runs.collect()
    ] == [1]


def test_reruns_read_only_new_payloads_and_poll_with_missing_rows_raises(
    spark, tmp_path
):
    old_feeds = make_poll_files(minutes_after_start(0), ENTRIES, ENTRIES)
    old_curated = [
        make_curated_file(minutes_after_start(0), ENTRIES),
        make_curated_file(minutes_after_start(9), "["),
    ]
    lake = zones.ingest(
        create_df(spark, "feed_files", old_feeds), str(tmp_path / "lake")
    )
    loader.load_pending(
        create_df(spark, "curated_files", old_curated), str(tmp_path / "warehouse")
    )

    def make_old_payloads_unreadable(
        old_files: list[dict], new_files: list[dict]
    ) -> DataFrame:
        data_dir = write_tables(
            tmp_path / str(len(new_files)), feed_files=old_files + new_files
        )
        is_old = F.col("object_key").isin([file["object_key"] for file in old_files])
        body = F.when(is_old, F.raise_error("an old body was read")).otherwise(
            F.col("body")
        )
        return Tables(spark, data_dir).read("feed_files").withColumn("body", body)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lake = zones.ingest(
            make_old_payloads_unreadable(
                old_feeds, make_poll_files(minutes_after_start(-30), ENTRIES, ENTRIES)
            ),
            lake.url,
        )
        curated_df = make_old_payloads_unreadable(
            old_curated, [make_curated_file(minutes_after_start(-30), ENTRIES)]
        )
        assert (
            loader.load_pending(curated_df, str(tmp_path / "warehouse")).notes[
                "last_run_id"
            ]
            == 2
        )
    assert lake.read(zones.CURATED).count() == 2
    with pytest.raises(Exception, match="lacks rows"):
        curated.deliveries_from_zone(
            lake.read(zones.POLLS), lake.read(zones.CURATED).limit(1)
        ).collect()


def test_trend_merges_out_of_order_and_overlapping_increments(
    spark, awkward_dir, tmp_path
):
    status_df, stations_df = read_status_and_stations(spark, awkward_dir)
    for predicate in (
        "ingested_at >= TIMESTAMP_NTZ '2025-03-30'",
        "id % 3 = 0",
        "id % 3 = 0",
        "id % 3 <> 0",
    ):
        store = trend.update_stored_trend(status_df.where(predicate), str(tmp_path))
    trend_df = trend.trend_from_counts(store.read(trend.STORED_TREND), stations_df)
    assert_same_rows(trend_df, run_reference_query(awkward_dir, "hourly_trend"))


def test_trend_and_views_reflect_warehouse_updates_without_reading_old_files(
    spark, tmp_path
):
    views.publish_views(spark, str(tmp_path / "warehouse"))
    stale_session = spark.newSession()
    views.publish_views(stale_session, str(tmp_path / "warehouse"))
    for minutes, load_minute in (((0, 1440), 5000), ((5,), 0)):
        warehouse = load(
            spark, tmp_path / "warehouse", *minutes, load_minute=load_minute
        )
        warehouse.compact()
        store = trend.sync_trend_from_warehouse(warehouse, str(tmp_path / "trend"))
    assert sorted(
        row.nb_snapshots for row in store.read(trend.STORED_TREND).collect()
    ) == [1, 2]

    input_versions = {
        re.search(r"part=v?([^-]+)", path)[1]
        for path in spark.table("stations").inputFiles()
    }
    assert input_versions == {"no", f"{3:010}"}
    assert stale_session.table("station_status").count() == 3
    for path in (tmp_path / "warehouse").glob(
        "station_status/*/*=2025-03-28/*.parquet"
    ):
        path.write_text("spoilt on purpose")
    assert (
        len(
            spark.table(views.DATED_HISTORY)
            .where("snapshot_date = '2025-03-29'")
            .collect()
        )
        == 1
    )


def test_morning_report_prunes_older_date_partitions(spark, tmp_path):
    load(spark, tmp_path, 0, 5 * 1440 + 480, 5 * 1440 + 481)
    loader.load_pending(
        create_df(
            spark,
            "curated_files",
            [make_curated_file(minutes_after_start(1), [{"station_id": 2}])],
        ),
        str(tmp_path),
    )
    for path in tmp_path.glob("station_status/*/*=2025-03-28/*.parquet"):
        path.write_text("spoilt on purpose")
    tables = Tables(spark, str(tmp_path))
    report_df = report.build_morning_report(
        tables.dated_status,
        tables.stations,
        date(2025, 4, 2),
        latest=tables.latest_status,
    )
    assert report_df.select("total_stations", "total_bikes").collect() == [(2, 4)]


def test_morning_report_matches_daily_report_for_same_date(spark, data_dir):
    expected = sorted(
        run_reference_query(data_dir, "daily_report_figures"),
        key=lambda row: row["report_date"],
    )
    for row in (expected[0], expected[-1]):
        report_df = report.build_morning_report(
            *read_status_and_stations(spark, data_dir), row["report_date"]
        )
        assert_same_rows(report_df.drop("message"), [row])


def test_streamed_hourly_occupancy_reflects_capacity_changes(spark, tmp_path):
    for batch_id in range(2):
        write_rows(
            tmp_path / "input" / f"{batch_id}.parquet",
            "station_status",
            [make_snapshot(batch_id, 1, minutes_after_start(batch_id), 5)],
        )
        stream_df = stream_parquet(spark, str(tmp_path / "input"), "station_status")
        history.start_hourly_occupancy(
            stream_df, str(tmp_path), DRAIN
        ).awaitTermination()
    for capacity, expected in ((10, (50.0, 0)), (100, (5.0, 2))):
        hourly_df = history.compute_hourly_occupancy(
            Store(spark, str(tmp_path)),
            create_df(spark, "stations", [make_station(1, capacity)]),
        )
        assert hourly_df.select(
            "avg_occupancy_pct", "critical_snapshots"
        ).collect() == [expected]


def test_date_filtered_read_includes_adopted_rows(spark, tmp_path):
    legacy_dir = write_tables(
        tmp_path / "old",
        station_status=[make_snapshot(7, 1, minutes_after_start(0), 0)],
    )
    assert (
        Warehouse.create(spark, str(tmp_path), adopt_from=legacy_dir)
        .read(HISTORY, [minutes_after_start(0).date()])
        .count()
        == 1
    )


@pytest.mark.parametrize("job", [dashboard.refresh_dashboard, report.publish_reports])
def test_publishing_scans_history_once(spark, awkward_dir, tmp_path, job):
    status_df, stations_df = read_status_and_stations(spark, awkward_dir)
    tracked_df, get_eval_count = track_evaluations(status_df, BIKES)
    job(tracked_df, stations_df, str(tmp_path))
    assert get_eval_count() == status_df.count()


@pytest.mark.parametrize(
    "job",
    [
        movement.truck_visits,
        movement.rolling_occupancy,
        criticality.critical_time_daily,
        demand.unmet_demand,
        lambda status_df, _: movement.station_flows(status_df),
        lambda status_df, _: patterns.occupancy_anomalies(status_df),
    ],
)
def test_series_jobs_scan_history_once_excluding_sampling_and_hot_keys(
    spark, sample_dir, job
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = (
            job(*read_status_and_stations(spark, sample_dir))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert plan.count("station_status.parquet") == 1

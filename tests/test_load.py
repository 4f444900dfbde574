"""Test the load jobs against a Python reference implementation, including rerun behaviour and crash recovery."""

from collections import Counter

import pytest

from dockpulse.plans.ingest import curate, feeds
from dockpulse.plans.load import loader, queries
from dockpulse.plans.load.queries import LOAD_TIME
from dockpulse.schemas import ATTRIBUTES, BIKES, COLUMNS
from dockpulse.sources.warehouse import VIOLATIONS, Warehouse
from dockpulse.streaming import queries as streaming
from tests import made_up, plain_python
from tests.made_up import minutes_after_start, make_curated_file
from tests.support import (
    assert_same_rows,
    create_df,
    select_columns,
    read_rows,
    run_reference_query,
    stop_before_commit,
    write_tables,
)


def loaded(data_dir: str, files: list[dict] | None = None) -> plain_python.Database:
    database = plain_python.Database(
        {row["station_id"]: row for row in read_rows(data_dir, "stations")},
        max(row["id"] for row in read_rows(data_dir, "station_status")),
        max(row["run_id"] for row in read_rows(data_dir, "ingestion_runs")),
    )
    return database.load(
        read_rows(data_dir, "curated_files") if files is None else files, LOAD_TIME
    )


def get_latest_files(files: list[dict]) -> list[dict]:
    valid_files = [
        file
        for file in files
        if plain_python.parse_object_key(file["object_key"], "curated")
    ]
    sorted_files = sorted(valid_files, key=lambda file: file["object_key"])
    return list(
        {file["object_key"].split("/")[0]: file for file in sorted_files}.values()
    )


def assert_warehouse_matches(
    warehouse: Warehouse, database: plain_python.Database
) -> None:
    assert_same_rows(warehouse.stations, list(database.stations.values()))
    assert_same_rows(warehouse.station_status, database.snapshots)
    assert_same_rows(
        warehouse.ingestion_runs,
        [select_columns(run, *COLUMNS["ingestion_runs"]) for run in database.runs],
    )


def test_curated_scan(spark, data_dir):
    files = read_rows(data_dir, "curated_files")
    latest_files = get_latest_files(files)
    expected = [
        {
            "object_key": file["object_key"],
            "pos": pos,
            "network": poll[0],
            "poll_ts": poll[1],
        }
        | dict.fromkeys(plain_python.DEFAULTS)
        | record
        | {
            "has_info": any(name in record for name in ATTRIBUTES),
            "is_latest": file in latest_files,
        }
        for file in files
        if (poll := plain_python.parse_object_key(file["object_key"], "curated"))
        for pos, record in enumerate(
            plain_python.parse_curated_records(file["body"]) or ()
        )
    ]
    assert_same_rows(queries.curated_scan(spark, data_dir), expected)


def test_curated_validation(spark, data_dir):
    expected = [
        row
        for file in read_rows(data_dir, "curated_files")
        for row in plain_python.find_violations(file)
    ]
    assert_same_rows(queries.curated_validation(spark, data_dir), expected)


def test_station_upsert(spark, data_dir):
    assert_same_rows(
        queries.station_upsert(spark, data_dir),
        list(loaded(data_dir).stations.values()),
    )


def test_status_append(spark, data_dir):
    assert_same_rows(queries.status_append(spark, data_dir), loaded(data_dir).snapshots)


def test_ingestion_run_log(spark, data_dir):
    assert_same_rows(
        queries.load_pending_curated(spark, data_dir), loaded(data_dir).runs
    )


def test_loads_latest_files_only(spark, data_dir):
    database = loaded(data_dir, get_latest_files(read_rows(data_dir, "curated_files")))
    added_counts = Counter(row["station_id"] for row in database.snapshots)
    total_counts = added_counts + Counter(
        row["station_id"] for row in read_rows(data_dir, "station_status")
    )
    expected = [
        select_columns(
            row,
            "station_id",
            "name",
            "capacity",
            "commune",
            "first_seen_at",
            "last_updated_at",
        )
        | {
            "snapshots_added": added_counts[station_id],
            "snapshots_total": total_counts[station_id],
        }
        for station_id, row in database.stations.items()
    ]
    assert_same_rows(queries.load_latest_curated(spark, data_dir), expected)


def test_streaming_load(spark, data_dir):
    database = loaded(data_dir)
    history = sorted(
        read_rows(data_dir, "station_status") + database.snapshots,
        key=lambda row: row["snapshot_ts"],
    )
    total_counts = Counter(row["station_id"] for row in history)
    latest_ts = {row["station_id"]: row["snapshot_ts"] for row in history}
    expected = [
        select_columns(row, "station_id", *ATTRIBUTES)
        | {
            "snapshots_total": total_counts[station_id],
            "last_snapshot_ts": latest_ts.get(station_id),
        }
        for station_id, row in database.stations.items()
    ]
    assert_same_rows(streaming.stream_load(spark, data_dir), expected)


@pytest.mark.parametrize("cycle", [queries.ingest_load_cycle, streaming.stream_cycle])
def test_end_to_end_cycle(spark, data_dir, tmp_path, cycle):
    database = loaded(
        data_dir, plain_python.curated_files(read_rows(data_dir, "feed_files"))
    )
    history = read_rows(data_dir, "station_status") + database.snapshots
    expected_dir = write_tables(
        tmp_path, stations=database.stations.values(), station_status=history
    )
    alerts = {
        row["station_id"]: row["alert_type"]
        for row in run_reference_query(expected_dir, "critical_stations")
    }
    added_counts = Counter(row["station_id"] for row in database.snapshots)
    expected = [
        select_columns(
            row,
            "station_id",
            "name",
            "commune",
            "capacity",
            "snapshot_ts",
            BIKES,
            "occupancy_pct",
        )
        | {
            "alert_type": alerts.get(row["station_id"]),
            "snapshots_added": added_counts[row["station_id"]],
        }
        for row in run_reference_query(expected_dir, "station_occupancy")
    ]
    assert_same_rows(cycle(spark, data_dir), expected)


def test_capacity_change_impact(spark, data_dir):
    def count_critical(bike_counts: list[int | None], capacity: int | None) -> int:
        if (capacity or 0) <= 0:
            return len(bike_counts)
        return sum(
            bikes is not None and not capacity <= 10 * bikes <= 9 * capacity
            for bikes in bike_counts
        )

    history = read_rows(data_dir, "station_status")
    updated_stations = loaded(data_dir).stations
    expected = []
    for station in read_rows(data_dir, "stations"):
        station_id, old_capacity, new_capacity = (
            station["station_id"],
            station["capacity"],
            updated_stations[station["station_id"]]["capacity"],
        )
        if old_capacity != new_capacity:
            bike_counts = [
                row[BIKES] for row in history if row["station_id"] == station_id
            ]
            expected.append(
                (
                    station_id,
                    old_capacity,
                    new_capacity,
                    len(bike_counts),
                    count_critical(bike_counts, old_capacity),
                    count_critical(bike_counts, new_capacity),
                )
            )
    assert expected and sorted(
        queries.capacity_change_impact(spark, data_dir).collect()
    ) == sorted(expected)


def test_interrupted_load_commits_nothing_and_retry_loads_each_file_once(
    spark, tmp_path
):
    files = made_up.curated_files()
    root = str(tmp_path)
    first_batch = files[:15]
    loader.load_pending(create_df(spark, "curated_files", first_batch), root, LOAD_TIME)
    with stop_before_commit():
        loader.load_pending(create_df(spark, "curated_files", files), root, LOAD_TIME)
    assert_warehouse_matches(
        Warehouse(spark, root), plain_python.Database().load(first_batch, LOAD_TIME)
    )

    warehouse = loader.load_pending(
        create_df(spark, "curated_files", files), root, LOAD_TIME
    )
    assert_warehouse_matches(warehouse, plain_python.Database().load(files, LOAD_TIME))
    assert_same_rows(
        warehouse.read(VIOLATIONS),
        [row for file in files for row in plain_python.find_violations(file)],
    )
    assert (
        loader.load_pending(create_df(spark, "curated_files", files), root).version
        == warehouse.version
    )


def test_reloading_latest_file_appends_duplicate_snapshots(spark, tmp_path):
    files = [
        make_curated_file(minutes_after_start(0), [{"station_id": 1}]),
        make_curated_file(
            minutes_after_start(5), [{"station_id": 2}, {"station_id": 2}]
        ),
    ]
    database = plain_python.Database()
    for load_time in (minutes_after_start(10), minutes_after_start(20)):
        warehouse = loader.load_latest(
            create_df(spark, "curated_files", files), str(tmp_path), load_time
        )
        database.load(files[1:], load_time)
    assert len(database.snapshots) == 4
    assert_warehouse_matches(warehouse, database)


def test_late_arriving_file_appends_snapshots_without_overwriting_newer_attributes(
    spark, tmp_path
):
    for minute, name in ((5, "new"), (0, "old")):
        files_df = create_df(
            spark,
            "curated_files",
            [
                make_curated_file(
                    minutes_after_start(minute), [{"station_id": 1, "name": name}]
                )
            ],
        )
        warehouse = loader.load_pending(files_df, str(tmp_path))
    assert (warehouse.stations.first()["name"], warehouse.station_status.count()) == (
        "new",
        2,
    )


@pytest.mark.parametrize("commits_before_stop", [0, 1])
def test_interrupted_cycle_can_be_retried(spark, tmp_path, commits_before_stop):
    files = made_up.feed_files()
    cycle_args = (
        create_df(spark, "feed_files", files),
        str(tmp_path / "zones"),
        str(tmp_path / "warehouse"),
        LOAD_TIME,
    )
    Warehouse.create(spark, cycle_args[2])
    with stop_before_commit(after=commits_before_stop):
        loader.run_cycle(*cycle_args)
    warehouse = loader.run_cycle(*cycle_args)
    assert_warehouse_matches(
        warehouse,
        plain_python.Database().load(plain_python.curated_files(files), LOAD_TIME),
    )
    assert loader.run_cycle(*cycle_args).version == warehouse.version


def test_loading_exported_documents_matches_loading_curated_zone(spark, tmp_path):
    files = made_up.feed_files()
    documents_df = curate.build_curated_documents(
        feeds.read_polls(create_df(spark, "feed_files", files))
    )
    warehouse = loader.load_pending(
        documents_df.select("object_key", "body"), str(tmp_path), LOAD_TIME
    )
    assert_warehouse_matches(
        warehouse,
        plain_python.Database().load(plain_python.curated_files(files), LOAD_TIME),
    )

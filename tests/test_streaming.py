"""Test that streaming jobs match batch results across multiple micro-batches, late data, restarts and replays."""

import random
from collections.abc import Callable
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from dockpulse.plans.alerts import tick
from dockpulse.plans.ingest import zones
from dockpulse.schemas import ATTRIBUTES
from dockpulse.sources.parquet import stream_parquet
from dockpulse.sources.store import Store
from dockpulse.sources.tables import Tables
from dockpulse.sources.warehouse import Warehouse
from dockpulse.streaming import current, files, history, runner
from dockpulse.streaming.runner import DRAIN
from tests import plain_python
from tests.made_up import START, minutes_after_start, make_snapshot
from tests.support import (
    assert_same_rows,
    select_columns,
    read_rows,
    run_reference_query,
    write_rows,
)


@contextmanager
def stop_after_commit():
    """Inject and expect a stream failure after the output is committed but before Spark checkpoints the batch as complete."""
    original_commit = Store.commit

    def commit_and_fail(*args, **kwargs) -> None:
        original_commit(*args, **kwargs)
        raise OSError("simulated stop")

    with patch.object(Store, "commit", commit_and_fail), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield


@pytest.fixture
def streamed(spark, awkward_dir, tmp_path: Path, monkeypatch) -> Callable[..., Store]:
    """Return a function that streams a table through a job in three micro-batches, in random row order by default.

    The second batch is replayed after a simulated failure and is followed by a compaction.
    """
    monkeypatch.setattr(runner, "COMPACT_EVERY_BATCHES", 2)

    def run_stream(
        start_query: Callable, table: str, *args, order: Callable | None = None
    ) -> Store:
        rng = random.Random(0)
        rows = sorted(
            read_rows(awkward_dir, table), key=order or (lambda _: rng.random())
        )
        output_dir = str(tmp_path / "output")
        batch_size = len(rows) // 3 + 1

        def run_batch(batch_id: int) -> None:
            write_rows(
                tmp_path / "input" / f"{batch_id}.parquet",
                table,
                rows[batch_id * batch_size : (batch_id + 1) * batch_size],
            )
            start_query(
                stream_parquet(spark, str(tmp_path / "input"), table),
                *args,
                output_dir,
                DRAIN,
            ).awaitTermination()

        run_batch(0)
        with stop_after_commit():
            run_batch(1)
        run_batch(2)
        return Store(spark, output_dir)

    return run_stream


def arrival(row: dict) -> tuple:
    return row["ingested_at"], row["id"]


def test_ingest(streamed, awkward_dir):
    store = streamed(files.start_ingest, "feed_files")
    feed_files = read_rows(awkward_dir, "feed_files")
    assert_same_rows(zones.curated_rows(store), plain_python.curated_rows(feed_files))
    assert_same_rows(
        zones.build_poll_report(store), plain_python.compute_poll_outcomes(feed_files)
    )


def test_load(spark, streamed, awkward_dir):
    warehouse = Warehouse(spark, streamed(files.start_load, "curated_files").url)
    expected = plain_python.Database().load(
        read_rows(awkward_dir, "curated_files"), START
    )
    columns = ("station_id", *ATTRIBUTES)
    assert_same_rows(
        warehouse.stations.select(*columns),
        [select_columns(row, *columns) for row in expected.stations.values()],
    )
    assert_same_rows(
        warehouse.station_status.select("id"),
        [select_columns(row, "id") for row in expected.snapshots],
    )
    assert_same_rows(
        warehouse.ingestion_runs.select("run_id"),
        [select_columns(row, "run_id") for row in expected.runs],
    )


def test_feed_pairing(streamed, awkward_dir):
    pairings_df = streamed(files.start_feed_pairing, "feed_files").read(files.PAIRINGS)
    assert_same_rows(
        pairings_df.drop("poll_date"),
        run_reference_query(awkward_dir, "stream_feed_pairing"),
    )


def test_station_state(streamed, awkward_dir):
    state_df = streamed(current.start_station_state, "station_status").read(
        current.STATION_STATE
    )
    assert_same_rows(state_df, run_reference_query(awkward_dir, "stream_station_state"))


def test_processing_time_stream_stays_active_and_processes_new_files(spark, tmp_path):
    write_rows(
        tmp_path / "input" / "0.parquet",
        "station_status",
        [make_snapshot(1, 1, minutes_after_start(5), 3)],
    )
    stream_df = stream_parquet(
        spark, str(tmp_path / "input"), "station_status", files_per_batch=1
    )
    query = current.start_station_state(
        stream_df, str(tmp_path / "output"), every="1 second"
    )
    try:
        query.processAllAvailable()
        write_rows(
            tmp_path / "next.parquet",
            "station_status",
            [make_snapshot(2, 1, minutes_after_start(10), 4)],
        )
        (tmp_path / "input" / "1.parquet").hardlink_to(tmp_path / "next.parquet")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert (
        Store(spark, str(tmp_path / "output")).read(current.STATION_STATE).first().id
        == 2
    )


def test_alerts(streamed, awkward_dir):
    outbox = streamed(current.start_alerts, "station_status", awkward_dir)
    assert_same_rows(
        tick.read_latest_messages(outbox),
        run_reference_query(awkward_dir, "critical_alerts"),
    )
    assert outbox.read(tick.ALERTS).select("tick_ts").distinct().count() == 3


def test_alert_changes(streamed, awkward_dir):
    outbox = streamed(
        current.start_alert_changes, "station_status", awkward_dir, order=arrival
    )
    assert_same_rows(
        outbox.read(current.ALERT_CHANGES),
        run_reference_query(awkward_dir, "stream_alert_changes"),
    )


@pytest.mark.parametrize("order", [None, arrival], ids=["any order", "mostly in time"])
def test_hourly_occupancy(spark, streamed, awkward_dir, order):
    store = streamed(history.start_hourly_occupancy, "station_status", order=order)
    hourly_df = history.compute_hourly_occupancy(
        store, Tables(spark, awkward_dir).stations
    )
    assert_same_rows(
        hourly_df, run_reference_query(awkward_dir, "stream_hourly_occupancy")
    )


@pytest.mark.parametrize("order", [None, arrival], ids=["any order", "mostly in time"])
def test_reporting_sessions(streamed, awkward_dir, order):
    sessions_df = streamed(
        history.start_reporting_sessions, "station_status", order=order
    ).read(history.SESSIONS)
    assert_same_rows(
        sessions_df.drop("last_date"),
        run_reference_query(awkward_dir, "stream_reporting_sessions"),
    )

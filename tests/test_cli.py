"""End-to-end CLI tests, from raw feed files to dispatcher-facing output."""

from datetime import datetime
from pathlib import Path

import pytest

from dockpulse import cli
from dockpulse.plans.ingest import zones
from dockpulse.schemas import BIKES, COUNTS, DOCKS, FLAGS
from dockpulse.sources.store import Store
from dockpulse.sources.warehouse import Warehouse
from dockpulse.streaming import runner
from tests.made_up import minutes_after_start, make_poll_files
from tests.support import write_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that captures stdout. In arguments, @ expands to the temp directory and ~ to a space."""

    def run_command(command: str) -> str:
        cli.main(
            [
                arg.replace("@", f"{tmp_path}/").replace("~", " ")
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out

    return run_command


def write_poll_files(
    folder: Path, minute: int, bikes_by_station: dict[int, int]
) -> None:
    information = [
        {"station_id": station_id, "name": f"Gare {station_id}", "capacity": 20}
        for station_id in bikes_by_station
    ]
    for file in make_poll_files(
        minutes_after_start(minute),
        information,
        [
            {"station_id": station_id, BIKES: count}
            for station_id, count in bikes_by_station.items()
        ],
    ):
        path = folder / "feeds" / file["object_key"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(file["body"])


def test_batch_commands(spark, run, tmp_path):
    write_poll_files(tmp_path, 0, {1: 10, 2: 10})
    write_poll_files(tmp_path, 5, {1: 1, 2: 10})
    # Synthetic chat message.
    message = {
        "update_id": 1,
        "chat_id": 1,
        "sent_at": minutes_after_start(6),
        "message_text": "/station gare 2",
    }
    write_rows(tmp_path / "chat.parquet", "bot_messages", [message])

    run("init --warehouse @warehouse")
    assert "accepted" in run("ingest --feeds @feeds --lake @lake")
    assert "the last snapshot 4" in run(
        "cycle --feeds @feeds --lake @lake --warehouse @warehouse"
    )
    run("export --feeds @feeds --curated @curated")
    assert "the last snapshot 4" in run(
        "load --curated @curated --warehouse @warehouse"
    )
    assert "the last snapshot 6" in run(
        "load --curated @curated --warehouse @warehouse --mode latest"
    )
    assert "station_status/part=" in run("compact --store @warehouse")

    assert "Gare 1" in run(
        "alert --tables @warehouse --to @outbox --tick-time 2025-03-28T00:10"
    )
    assert "Gare 2" in run("find --tables @warehouse --term e~2")
    assert "27.5" in run(
        "sql --warehouse @warehouse --statement SELECT~*~FROM~v_global_summary"
    )
    assert "QUASI_VIDE" in run("query --name critical_episodes --tables @warehouse")
    for command in (
        "bot --messages @chat.parquet",
        "report --hour 9",
        "dashboard",
        "trend",
    ):
        run(f"{command} --tables @warehouse --to @outbox")
    assert "Gare 2: 10 vélos" in run("show --store @outbox --table replies")
    assert {"daily_reports", "map", "hourly_trend_counts"} <= set(
        run("show --store @outbox").split()
    )


def test_ingests_and_loads_single_network_date_partitions(spark, run, tmp_path):
    commune_field = "nom_arrondissement_communes"
    bike_types_field = "num_bikes_available_types"
    information = [
        {"station_id": 1, "name": "Old", "capacity": 10},
        {
            "station_id": 1,
            "name": "\t Alpha\u00a0",
            "capacity": 16,
            commune_field: "Nord",
            "unused": "x",
        },
        {"station_id": 2, "name": "Écho", "capacity": 80, commune_field: None},
        {"station_id": 3},
        {"station_id": 5, "name": "No status", "capacity": 30},
    ]
    mixed_bike_types = [
        {"mechanical": 10},
        {"mechanical": 10, "ebike": 3},
        {"cargo": 4},
    ]
    status = [
        {
            "station_id": 1,
            BIKES: 1,
            DOCKS: 15,
            bike_types_field: [{"mechanical": 1}, {"ebike": 0}],
            **dict(zip(FLAGS, (1, 1, 0))),
        },
        {
            "station_id": 2,
            BIKES: 23,
            DOCKS: None,
            bike_types_field: mixed_bike_types,
            **dict(zip(FLAGS, (True, "0", None))),
        },
        {"station_id": 3},
        {"station_id": 19_000_000_004, BIKES: 5, "is_installed": "", "is_renting": []},
        {"station_id": 1, BIKES: 2, DOCKS: 14},
    ]
    for file in make_poll_files(
        datetime(2024, 1, 7, 8), information, status, network="raw"
    ):
        (tmp_path / file["object_key"]).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / file["object_key"]).write_text(file["body"], encoding="utf-8")

    run("cycle --feeds @raw --network ville --lake @lake --warehouse @warehouse")
    curated_df = zones.curated_rows(Store(spark, str(tmp_path / "lake"))).orderBy("pos")
    assert curated_df.select(
        "station_id", "name", "capacity", "commune", *COUNTS, *FLAGS, "occupancy_pct"
    ).collect() == [
        (1, "Alpha", 16, "Nord", 1, 15, 1, 0, True, True, False, 6.2),
        (2, "Écho", 80, None, 23, None, 20, 3, True, True, False, 28.7),
        (3, "", 0, "", 0, 0, 0, 0, False, False, False, 0.0),
        (19_000_000_004, None, None, None, 5, 0, 0, 0, False, False, False, 0.0),
        (1, "Alpha", 16, "Nord", 2, 14, 0, 0, False, False, False, 12.5),
    ]
    assert "loaded" in run(
        "migrate --folders @raw --network ville --lake @lake --warehouse @warehouse"
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    capacities = dict(warehouse.stations.select("station_id", "capacity").collect())
    assert capacities == {1: 16, 2: 80, 3: 0, 19_000_000_004: 0}
    assert warehouse.ingestion_runs.select("source", "records_inserted").collect() == [
        ("ville", 5)
    ]


def test_streaming_commands_consume_warehouse_snapshot_feed(
    spark, run, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACT_EVERY_BATCHES", 2)
    for minute, bikes_by_station in (
        (0, {1: 0}),
        (5, {1: 10, 2: 20}),
        (10, {1: 10, 2: 0}),
    ):
        write_poll_files(tmp_path, minute, bikes_by_station)
        run(
            "stream-cycle --feeds @feeds --lake @lake --warehouse @warehouse --snapshot-feed @new --every drain"
        )
        run(
            "stream-changes --snapshots @new --tables @warehouse --to @outbox --every drain"
        )
    changes_df = (
        Store(spark, str(tmp_path / "outbox")).read("alert_changes").orderBy("id")
    )
    expected = [
        (1, "QUASI_VIDE"),
        (1, "NORMAL"),
        (2, "QUASI_PLEINE"),
        (2, "QUASI_VIDE"),
    ]
    assert Store(spark, str(tmp_path / "warehouse")).read("station_status").count() == 5
    assert changes_df.select("station_id", "new_state").collect() == expected

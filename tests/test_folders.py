"""Tests for file sources: parity with table input, no maximum file age, and single-network lake migration."""

import os
import time
from pathlib import Path

from dockpulse.plans.ingest import queries as ingest
from dockpulse.plans.ingest import zones
from dockpulse.plans.load import loader, migration
from dockpulse.schemas import BIKES
from dockpulse.sources.landed import read_landed, stream_landed
from dockpulse.sources.parquet import stream_parquet
from dockpulse.sources.store import Store
from dockpulse.sources.warehouse import VIOLATIONS, Warehouse
from dockpulse.streaming import current, files
from dockpulse.streaming.runner import DRAIN
from tests import plain_python
from tests.made_up import (
    minutes_after_start,
    make_curated_file,
    make_poll_files,
    make_snapshot,
)
from tests.support import assert_same_rows, stop_before_commit, write_rows

ENTRIES = [{"station_id": 1, "capacity": 10, BIKES: 4}]


def write_landed_files(
    folder: Path, landed_files: list[dict], days_ago: int = 0
) -> str:
    for file in landed_files:
        path = folder / file["object_key"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(file["body"])
        backdate(path, days_ago)
    return str(folder)


def backdate(path: Path, days: int) -> None:
    os.utime(path, (time.time() - days * 86_400,) * 2)


def test_reports_empty_latest_file_and_loads_dot_or_underscore_prefixed_networks(
    spark, tmp_path
):
    landed_files = [
        make_curated_file(minutes_after_start(0), ENTRIES, network)
        for network in ("ville", "_nord", ".sud")
    ]
    landed_files.append(make_curated_file(minutes_after_start(5), ""))
    folder = write_landed_files(
        tmp_path / "curated",
        [*landed_files, {"object_key": "ville/_draft-1", "body": "["}],
    )
    warehouse = loader.load_latest(
        read_landed(spark, folder), str(tmp_path / "warehouse")
    )
    assert {run.source for run in warehouse.ingestion_runs.collect()} == {
        "_nord",
        ".sud",
    }
    assert warehouse.read(VIOLATIONS).collect() == [
        (landed_files[-1]["object_key"], -1, "ill_formed", None)
    ]


def test_poll_validation_on_folder_input_matches_reference(spark, tmp_path):
    landed_files = (
        make_poll_files(minutes_after_start(0), ENTRIES, "")
        + make_poll_files(minutes_after_start(0), ENTRIES, ENTRIES, "_nord")
        + make_poll_files(minutes_after_start(0), ENTRIES, "{", ".sud")
    )
    write_landed_files(tmp_path / "feed_files", landed_files)
    assert_same_rows(
        ingest.poll_validation(spark, str(tmp_path)),
        plain_python.compute_poll_outcomes(landed_files),
    )


def test_month_old_file_still_completes_its_poll(spark, tmp_path):
    first_file, second_file = make_poll_files(
        minutes_after_start(0), ENTRIES, ENTRIES, "_nord"
    )
    lake_root = str(tmp_path / "lake")
    pairing_root = str(tmp_path / "pairing")
    empty_information_poll = make_poll_files(minutes_after_start(5), "", ENTRIES)
    for landed_files, days_ago in (
        ([first_file], 0),
        ([second_file, *empty_information_poll], 30),
    ):
        folder = write_landed_files(tmp_path / "feeds", landed_files, days_ago)
        if days_ago:
            with stop_before_commit():
                files.start_ingest(
                    stream_landed(spark, folder), lake_root, DRAIN
                ).awaitTermination()
        files.start_ingest(
            stream_landed(spark, folder), lake_root, DRAIN
        ).awaitTermination()
        files.start_feed_pairing(
            stream_landed(spark, folder), pairing_root, DRAIN
        ).awaitTermination()
    assert_same_rows(
        zones.build_poll_report(Store(spark, lake_root)),
        plain_python.compute_poll_outcomes(
            [first_file, second_file, *empty_information_poll]
        ),
    )
    assert [
        row.outcome for row in Store(spark, pairing_root).read(files.PAIRINGS).collect()
    ] == ["late", "late"]

    files.start_ingest(
        stream_landed(spark, folder), lake_root, DRAIN
    ).awaitTermination()
    assert Store(spark, lake_root).version == 2


def test_month_old_parquet_file_is_streamed(spark, tmp_path):
    for station_id, days_ago in ((1, 0), (2, 30)):
        write_rows(
            tmp_path / "input" / f"{station_id}.parquet",
            "station_status",
            [make_snapshot(station_id, station_id, minutes_after_start(0), 0)],
        )
        backdate(tmp_path / "input" / f"{station_id}.parquet", days_ago)
        stream_df = stream_parquet(spark, str(tmp_path / "input"), "station_status")
        current.start_station_state(
            stream_df, str(tmp_path / "state"), DRAIN
        ).awaitTermination()
    store = Store(spark, str(tmp_path / "state"))
    assert {
        row.station_id for name in store.tables for row in store.read(name).collect()
    } == {1, 2}


def test_single_network_lake_migration_is_idempotent(spark, tmp_path):
    def create_lake(network: str, landed_files: list[dict]) -> migration.Lake:
        keys = [
            file["object_key"]
            .removeprefix("ville/")
            .replace("curated_", "city_curated_")
            for file in landed_files
        ]
        folder = write_landed_files(
            tmp_path / network,
            [file | {"object_key": key} for file, key in zip(landed_files, keys)],
        )
        return migration.Lake(network, [folder], "city_curated")

    raw_and_curated_files = [
        *make_poll_files(minutes_after_start(0), ENTRIES, ENTRIES),
        make_curated_file(minutes_after_start(0), ENTRIES * 2),
    ]
    invalid_files = [
        *make_poll_files(minutes_after_start(10), ENTRIES, ""),
        *make_poll_files(minutes_after_start(15), [], [{"station_id": 0}]),
        make_curated_file(minutes_after_start(20), ""),
    ]
    lakes = [
        create_lake(
            "b",
            raw_and_curated_files
            + invalid_files
            + make_poll_files(minutes_after_start(25), [], [])[:1],
        ),
        create_lake("a", make_poll_files(minutes_after_start(0), ENTRIES, ENTRIES)),
    ]
    invalid_key_file = make_curated_file(minutes_after_start(30), ENTRIES, "b")
    write_landed_files(tmp_path, [invalid_key_file])
    roots = str(tmp_path / "zones"), str(tmp_path / "warehouse")
    with stop_before_commit(after=2):
        migration.migrate(*migration.read_lakes(spark, lakes), *roots)
    for _ in range(2):
        assert sorted(
            migration.migrate(*migration.read_lakes(spark, lakes), *roots).collect()
        ) == [
            ("a", minutes_after_start(0), "raw", "loaded", 1, 1, 1),
            ("b", minutes_after_start(0), "curated", "loaded", 2, 2, 0),
            ("b", minutes_after_start(10), "raw", "rejected", None, 0, 0),
            ("b", minutes_after_start(15), "raw", "refused", None, 0, 0),
            ("b", minutes_after_start(20), "curated", "refused", None, 0, 0),
            ("b", minutes_after_start(25), "raw", "rejected", None, 0, 0),
        ]
    assert Warehouse(spark, roots[1]).station_status.count() == 3
    (rejected_row,) = (
        Store(spark, roots[0])
        .read(zones.REFUSED)
        .where("reason = 'stray_key'")
        .collect()
    )
    assert Path(rejected_row.object_key) == Path(invalid_key_file["object_key"])

"""Test the ingest jobs against a Python reference implementation, including idempotency and crash recovery."""

import json
from collections import Counter, defaultdict
from itertools import groupby
from pathlib import Path

import pytest

from dockpulse.plans.ingest import queries, zones
from dockpulse.schemas import ATTRIBUTES, BIKES, DOCKS, MECHANICAL
from dockpulse.sources.landed import write_landed
from dockpulse.sources.store import Store
from dockpulse.sources.tables import Tables
from dockpulse.streaming.queries import stream_ingest
from tests import made_up, plain_python
from tests.made_up import minutes_after_start
from tests.support import (
    assert_same_rows,
    create_df,
    read_rows,
    collect_rows,
    stop_before_commit,
)

JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
}


@pytest.fixture
def polls(data_dir) -> list[plain_python.Poll]:
    return plain_python.parse_polls(read_rows(data_dir, "feed_files"))


def extract_entries(document) -> list | None:
    for key in ("data", "stations"):
        document = document.get(key) if isinstance(document, dict) else None
    return document if isinstance(document, list) else None


def extract_entry_fields(document) -> list[tuple]:
    return [
        item
        for entry in extract_entries(document) or ()
        if isinstance(entry, dict)
        for item in entry.items()
    ]


def test_ingest_matches_hand_computed_example(spark, tmp_path):
    information = [
        {"station_id": 1, "name": "Old", "capacity": 10},
        {
            "station_id": 1,
            "name": "\t Alpha\u00a0",
            "capacity": 16,
            "nom_arrondissement_communes": "Nord",
        },
        {
            "station_id": 2,
            "name": "Écho",
            "capacity": 80,
            "nom_arrondissement_communes": None,
        },
        {"station_id": 3},
        {"station_id": 5, "name": "No status", "capacity": 30},
    ]
    bike_types = [{"mechanical": 10}, {"mechanical": 10, "ebike": 3}, {"cargo": 4}]
    status = [
        {"station_id": 1, BIKES: 1, DOCKS: 15, "is_renting": 1},
        {
            "station_id": 2,
            BIKES: 23,
            DOCKS: None,
            "num_bikes_available_types": bike_types,
            "is_renting": "0",
        },
        {"station_id": 3},
        {"station_id": 19000000004, BIKES: 5, "is_renting": []},
        {"station_id": 1, BIKES: 2, DOCKS: 14},
    ]
    store = zones.ingest(
        create_df(
            spark,
            "feed_files",
            made_up.make_poll_files(minutes_after_start(0), information, status),
        ),
        str(tmp_path),
    )
    columns = (
        "station_id",
        "name",
        "capacity",
        "commune",
        DOCKS,
        MECHANICAL,
        "is_renting",
        "occupancy_pct",
    )
    assert zones.curated_rows(store).orderBy("pos").select(*columns).collect() == [
        (1, "Alpha", 16, "Nord", 15, 0, True, 6.2),
        (2, "Écho", 80, None, None, 20, True, 28.7),
        (3, "", 0, "", 0, 0, False, 0.0),
        (19000000004, None, None, None, 0, 0, False, 0.0),
        (1, "Alpha", 16, "Nord", 14, 0, False, 12.5),
    ]
    staged_json = "".join(
        path.read_text()
        for path in tmp_path.glob("staging_stations/*/poll_date=2025-03-28/*.json")
    )
    assert '"name":"Écho"' in staged_json and '"commune":null' in staged_json


@pytest.mark.parametrize("query", [queries.ingest_polls, stream_ingest])
def test_curated_zone(spark, data_dir, query):
    expected = plain_python.curated_rows(read_rows(data_dir, "feed_files"))
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query, feed",
    [(queries.stage_stations, "information"), (queries.stage_statuses, "status")],
)
def test_staging(spark, data_dir, polls, query, feed):
    staged_polls = [poll for poll in polls if poll.is_staged]
    expected = [
        poll.key | {"pos": pos} | entry
        for poll in staged_polls
        for pos, entry in enumerate(poll.entries(feed))
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_poll_outcomes(spark, data_dir):
    assert_same_rows(
        queries.poll_validation(spark, data_dir),
        plain_python.compute_poll_outcomes(read_rows(data_dir, "feed_files")),
    )


def test_exported_documents(spark, data_dir):
    files = plain_python.curated_files(read_rows(data_dir, "feed_files"))
    expected = {file["object_key"]: file["body"] for file in files}
    exported = collect_rows(queries.curated_file_export(spark, data_dir))
    assert sorted(row["object_key"] for row in exported) == sorted(expected)
    for row in exported:
        records = json.loads(expected[row["object_key"]])
        assert json.loads(row["body"]) == records
        assert "\\u00e9" not in row["body"].lower()
        assert (
            row["snapshot_text"]
            == plain_python.parse_object_key(row["object_key"], "curated")[
                1
            ].isoformat()
            + "+00:00"
        )
        assert (row["records"], row["unmatched_records"]) == (
            len(records),
            sum("name" not in record for record in records),
        )


def test_archive_inventory(spark, data_dir, polls):
    expected = [
        poll.key
        | {
            "object_key": made_up.make_feed_file(feed, poll.poll_ts, "", poll.network)[
                "object_key"
            ],
            "feed": feed,
        }
        | {
            "poll_date": poll.poll_ts.date(),
            "entries": (
                None
                if extract_entries(document) is None
                else len(extract_entries(document))
            ),
        }
        | {
            "entry_fields": len(extract_entry_fields(document)),
            "null_fields": sum(v is None for _, v in extract_entry_fields(document)),
        }
        for poll in polls
        for feed, document in poll.documents.items()
        if document is not plain_python.INVALID_JSON
    ]
    assert_same_rows(queries.raw_zone_archive(spark, data_dir), expected)


def test_feed_field_profiling(spark, data_dir, polls):
    timestamps_by_field = defaultdict(list)
    for poll in polls:
        for feed, document in poll.documents.items():
            for name, value in extract_entry_fields(document):
                timestamps_by_field[
                    poll.network, feed, name, JSON_TYPES.get(type(value), "number")
                ].append(poll.poll_ts)
    profile_df = queries.feed_field_census(spark, data_dir)
    expected = [
        (*key, len(times), len(set(times)), min(times), max(times))
        for key, times in timestamps_by_field.items()
    ]
    assert sorted(profile_df.collect()) == sorted(expected)


def test_feed_coverage(spark, data_dir, polls):
    expected = []
    for poll in (poll for poll in polls if poll.is_staged):
        info_ids, status_ids = (
            [entry["station_id"] for entry in poll.entries(feed)]
            for feed in ("information", "status")
        )
        known_ids = set(info_ids)
        reporting_ids = set(status_ids)
        match_counts = (
            len(known_ids & reporting_ids),
            len(reporting_ids - known_ids),
            len(known_ids - reporting_ids),
        )
        duplicate_count = (
            len(info_ids + status_ids) - len(known_ids) - len(reporting_ids)
        )
        expected.append(
            (
                poll.network,
                poll.poll_ts,
                len(info_ids),
                len(status_ids),
                *match_counts,
                duplicate_count,
            )
        )
    assert sorted(queries.feed_coverage(spark, data_dir).collect()) == sorted(expected)


def test_attribute_history(spark, data_dir, polls):
    observations = defaultdict(dict)
    for poll in polls:
        for entry in poll.entries("information") or ():
            if entry["station_id"]:
                observations[poll.network, entry["station_id"]][poll.poll_ts] = {
                    name: entry[name] for name in ATTRIBUTES
                }
    expected = []
    for (network, station_id), attributes_by_ts in observations.items():
        versions = [
            list(times)
            for _, times in groupby(sorted(attributes_by_ts), attributes_by_ts.get)
        ]
        for times, next_times in zip(versions, [*versions[1:], [None]]):
            validity = {
                "valid_from": times[0],
                "valid_to": next_times[0],
                "polls": len(times),
            }
            expected.append(
                {"network": network, "station_id": station_id}
                | attributes_by_ts[times[0]]
                | validity
            )
    assert_same_rows(queries.station_attribute_history(spark, data_dir), expected)


def test_overlapping_and_interrupted_runs_process_each_file_exactly_once(
    spark, tmp_path
):
    files, root = made_up.feed_files(), str(tmp_path)
    committed_rows = collect_rows(
        zones.curated_rows(
            zones.ingest(
                create_df(spark, "feed_files", files[::3] + files[1::12]), root
            )
        )
    )
    with stop_before_commit():
        zones.ingest(create_df(spark, "feed_files", files), root)
    assert_same_rows(zones.curated_rows(Store(spark, root)), committed_rows)

    zones.ingest(create_df(spark, "feed_files", files[1::3] + files[2::3]), root)
    store = zones.ingest(create_df(spark, "feed_files", files), root)
    assert_same_rows(zones.curated_rows(store), plain_python.curated_rows(files))
    assert_same_rows(
        zones.build_poll_report(store), plain_python.compute_poll_outcomes(files)
    )

    archived = collect_rows(store.read(zones.RAW))
    rejected = collect_rows(store.read(zones.REFUSED))
    assert sorted(row["object_key"] for row in archived + rejected) == sorted(
        file["object_key"] for file in files
    )
    assert all({name: row[name] for name in files[0]} in files for row in archived)
    assert Counter(row["reason"] for row in rejected)["stray_key"] == len(
        made_up.copy_with_invalid_keys(files[0])
    )
    staged_count = sum(
        len(poll.entries("status"))
        for poll in plain_python.parse_polls(files)
        if poll.is_staged
    )
    assert store.read(zones.STAGING["status"]).count() == staged_count


def test_archive_deduplicates_redelivered_files(spark, tmp_path):
    files = made_up.feed_files()
    for batch in (files[::2], files):
        store = zones.archive(create_df(spark, "feed_files", batch), str(tmp_path))
    stored_rows = collect_rows(store.read(zones.RAW)) + collect_rows(
        store.read(zones.REFUSED)
    )
    assert sorted(row["object_key"] for row in stored_rows) == sorted(
        file["object_key"] for file in files
    )


def test_landing_zone_files_round_trip(spark, tmp_path: Path):
    files = [
        file for file in made_up.feed_files() if all(file["object_key"].split("/"))
    ]
    files += made_up.make_poll_files(
        minutes_after_start(0), "", "{}", "_nord"
    ) + made_up.make_poll_files(minutes_after_start(0), "{}", "", ".sud")
    landing_dir = str(tmp_path / "landing zone")
    for _ in range(2):
        write_landed(create_df(spark, "feed_files", files), f"{landing_dir}/feed_files")
    expected = [
        {"object_key": file["object_key"], "body": file["body"]} for file in files
    ]
    assert_same_rows(
        Tables(spark, landing_dir).read("feed_files").drop("landed_at"), expected
    )

"""Synthetic test data: builders for individual rows and a full set of edge-case input tables.

All stations, files and chat messages are fictional, and the malformed JSON is intentional.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

from dockpulse.schemas import BIKES, COUNTS, DOCKS, EBIKES, FLAGS, MECHANICAL
from tests.support import write_tables

# A Friday, two days before daylight saving time starts in Europe.
START = datetime(2025, 3, 28)
DEPOT_ID = 9999
INT_MAX = 2**31 - 1


def minutes_after_start(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_station(station_id: int, capacity: int | None = 20, **columns) -> dict:
    base_row = {
        "station_id": station_id,
        "capacity": capacity,
        "first_seen_at": START,
        "last_updated_at": START,
    }
    return {"name": f"Station {station_id}", "commune": "Nord"} | base_row | columns


def make_snapshot(
    row_id: int, station_id: int, timestamp: datetime, bikes: int | None, **columns
) -> dict:
    base_row = {
        "id": row_id,
        "station_id": station_id,
        "snapshot_ts": timestamp,
        BIKES: bikes,
        "ingested_at": timestamp,
    }
    return dict.fromkeys(FLAGS, True) | base_row | columns


def make_landed_file(
    dataset: str, timestamp: datetime, body, network: str = "ville"
) -> dict:
    text = body if isinstance(body, str) else json.dumps(body, ensure_ascii=False)
    key = f"{network}/{timestamp:%Y/%m/%d}/{dataset}_{timestamp:%Y%m%dT%H%M%S}.json"
    return {
        "object_key": key,
        "landed_at": timestamp + timedelta(seconds=100 * (len(text) % 5)),
        "body": text,
    }


def make_feed_file(
    feed: str, timestamp: datetime, entries, network: str = "ville"
) -> dict:
    body = {"data": {"stations": entries}} if isinstance(entries, list) else entries
    return make_landed_file(f"station_{feed}", timestamp, body, network)


def make_poll_files(
    timestamp: datetime, information, status, network: str = "ville"
) -> list[dict]:
    return [
        make_feed_file("information", timestamp, information, network),
        make_feed_file("status", timestamp, status, network),
    ]


def make_curated_file(timestamp: datetime, records, network: str = "ville") -> dict:
    if isinstance(records, list):
        defaults = {"snapshot_ts": timestamp.isoformat()}
        records = [
            defaults | record if isinstance(record, dict) else record
            for record in records
        ]
    return make_landed_file("curated", timestamp, records, network)


def copy_with_invalid_keys(file: dict) -> list[dict]:
    key = file["object_key"]
    invalid_keys = [
        key + ".tmp",
        key + "\n",
        "old/" + key,
        key.removeprefix("ville"),
        key.replace("/03/", "/04/"),
        key[:-11] + "240000.json",
        key[:-11] + "235960.json",
        key.replace("03/28", "02/30").replace("0328", "0230"),
        key.replace("2025", "0000"),
        key.upper(),
        "",
    ]
    return [file | {"object_key": invalid_key} for invalid_key in invalid_keys]


def feed_files() -> list[dict]:
    information = [
        {"station_id": 1, "name": "Un", "capacity": 16},
        {"station_id": DEPOT_ID, "capacity": 80},
    ]
    status = [{"station_id": 1, BIKES: 1}, {"station_id": DEPOT_ID, BIKES: 23}]
    bodies = [
        *(
            "",
            " ",
            "null",
            "[]",
            "7",
            '"text"',
            "{}",
            " {}\n",
            "<html></html>",
            '{"data":',
            "{} {}",
            "{}]",
            "{},1",
        ),
        *(
            '{"a":NaN}',
            "{'a':1}",
            '{"a":1,"a":2}',
            '{"x":[{"a":1,"a":1}]}',
            '{"a":01}',
            "\ufeff{}",
            '{"Data":null}',
        ),
        *(
            '{"data":null}',
            '{"data":[]}',
            '{"data":"{}"}',
            '{"data":{}}',
            '{"data":{"stations":null}}',
        ),
        *(
            '{"data":{"stations":{}}}',
            '{"data":{"stations":"[]"}}',
            [],
            [None],
            [3],
            [[]],
            ["{}"],
            [{}],
            [{}, {}],
        ),
    ]
    id_overrides = [
        {"station_id": value}
        for value in (None, 0, -4, "1", 1.5, 1.0, True, [1], 2**63 - 1, 2**63, 1e30)
    ]
    information_overrides = [
        *id_overrides,
        *(
            {"name": value}
            for value in (
                None,
                5,
                "",
                "\t\x1c Écho\u00a0 e\u0301 🚲\u3000\x85",
                "\u200b",
                "n" * 513,
            )
        ),
        *(
            {"capacity": value}
            for value in (
                None,
                0,
                -1,
                "9",
                2000,
                INT_MAX,
                INT_MAX + 1,
                16.0,
                0.5,
                False,
            )
        ),
        *({"lat": value} for value in (None, 48, 1e-7, 0.1 + 0.2, "48.8", True, {})),
        *(
            {"nom_arrondissement_communes": value, "Name": None}
            for value in (None, " Sud ", 75)
        ),
        {"code_insee_commune": "12345678901", "a.b": {"c": [1.5]}},
    ]
    bike_type_values = (
        None,
        [],
        {},
        [None],
        [3],
        [{}],
        [{"ebike": None}],
        [{"ebike": "1"}],
        [{"cargo": None}],
        "[]",
    )
    flag_values = (
        None,
        True,
        False,
        0,
        0.0,
        -0.0,
        1e-9,
        -1,
        "",
        " ",
        "0",
        "false",
        "null",
        [],
        [0],
        {},
        {"a": None},
    )
    status_overrides = [
        *id_overrides,
        *(
            {name: value}
            for name in (BIKES, DOCKS)
            for value in (None, -1, "n/a", INT_MAX, -INT_MAX - 2)
        ),
        *({"num_bikes_available_types": value} for value in bike_type_values),
        {
            "num_bikes_available_types": [
                {"mechanical": 10},
                {"mechanical": 10, "ebike": 3},
                {"cargo": 4},
            ]
        },
        *({"is_renting": value} for value in flag_values),
    ]
    feed_pairs = [
        (information, status),
        *((body, status) for body in bodies),
        *((information, body) for body in bodies),
        *(
            ([*information, information[0] | override], status)
            for override in information_overrides
        ),
        *(
            (information, [status[0] | override, *status])
            for override in status_overrides
        ),
        ([{"capacity": None}], [{"station_id": None}]),
        ([{"station_id": 1, "capacity": None}, *information], status),
        (
            [{"station_id": 1}],
            [{"station_id": 1, BIKES: None}, {"station_id": 2, BIKES: None}],
        ),
        ("<html>", [None]),
    ]
    networks = ("ville", "ville", "é ville_2%", "Zone=1")
    files = [
        file
        for n, pair in enumerate(feed_pairs)
        for file in make_poll_files(
            minutes_after_start(n // 2 * 61 + n % 2), *pair, networks[n % 4]
        )
    ]
    unpaired_files = [
        make_feed_file("information", minutes_after_start(7), information),
        make_feed_file("status", minutes_after_start(8), "cut o"),
    ]
    return [
        *files,
        *unpaired_files,
        *copy_with_invalid_keys(files[0]),
        *make_poll_files(datetime(2025, 3, 30, 2, 30), information, status),
    ]


def curated_files() -> list[dict]:
    record = {
        "station_id": 1,
        "name": " Un ",
        "capacity": 16,
        "lat": 48.5,
        "commune": "Nord",
        BIKES: 3,
    }
    timestamps = (
        "2025-03-30T02:30:00.5+02:00",
        "2025-03-30T02:30:00.000001Z",
        "2025-03-30T02:30:00.1234567",
        None,
        7,
    )
    extra_timestamps = (
        "2025-03-30 02:30:00",
        "2025-02-30T00:00:00",
        "2025-03-30T24:00:00",
        "2025-03-30",
        "inconnu",
    )
    overrides = [
        *({"station_id": value} for value in (None, 0, "1", 2**40, -3)),
        *(
            {"snapshot_ts": value}
            for value in (*timestamps, *extra_timestamps, "2025-03-30T02:30:00\n")
        ),
        *({"name": value} for value in (None, "🚲" * 512, "🚲" * 513, 1)),
        *({"capacity": value} for value in (None, 201, 2.5)),
        *({"is_renting": value} for value in (None, True, 1, "true")),
        {"commune": "c" * 256, "code_insee": "12345678901", "snapshot_ts": None},
        {"station_id": 0, "name": "n" * 600},
        {BIKES: None, DOCKS: -1, "unknown": [None]},
    ]
    bodies = [
        [record],
        *("", "[", "{}", "null", "[] []", [], [None], [{}], [[]]),
        *(
            [
                {"station_id": DEPOT_ID, "capacity": n},
                record | {"station_id": n % 9 + 1} | override,
            ]
            for n, override in enumerate(overrides)
        ),
        [record, record | {"name": "n" * 513, "capacity": 5}],
        [
            {"station_id": 2},
            {"station_id": 77, "lon": None},
            {"station_id": 77, "name": "second"},
        ],
    ]
    networks = ("ville", "Zone=1", "é ville_2%", "🚲", "\uff5e")
    files = [
        make_curated_file(minutes_after_start(n // 5 * 700), body, networks[n % 5])
        for n, body in enumerate(bodies)
    ]
    return [*files, *copy_with_invalid_keys(files[0])]


def stations() -> list[dict]:
    rng = random.Random(1)
    names = (
        None,
        "",
        " ",
        "Gare Écho",
        "GARE",
        "gare",
        "Gare e\u0301cho 🚲",
        "100%_sûr (.*)",
        "n" * 513,
    )
    capacities = (20, 16, 80, 10, 201, 30, 1, 20, None, 12, 0, 25, -1, INT_MAX)
    coordinates = [
        (48.85, 2.35),
        (0.0, 179.999),
        (0.0, -179.999),
        (89.998, 10.0),
        (89.998, -170.0),
        (95.0, 2.0),
    ]
    rows = [
        make_station(DEPOT_ID, 40, lat=48.85, lon=2.35),
        make_station(2**40, code_insee="12345678901", commune="c" * 256),
    ]
    for n in range(1, 43):
        lat, lon = (
            coordinates[n % 12]
            if n % 12 < len(coordinates)
            else (48.85 + rng.random() / 70, 2.35 + rng.random() / 50)
        )
        commune = rng.choice(("Nord", "Nord", "Nord", "NORD", "Sud", "", None))
        name = names[n % len(names)] if n < 30 else f"Place {n}"
        location = {"lat": lat, "lon": lon if n != 7 else None}
        rows.append(
            make_station(
                n,
                capacities[n % len(capacities)],
                name=name,
                commune=commune,
                **location,
            )
        )
    return rows


def snapshots() -> list[dict]:
    """Generate about two weeks of skewed snapshots.

    The depot accounts for over a third of the rows, and time gaps often fall exactly on a threshold.
    """
    rng = random.Random(2)
    capacities = {row["station_id"]: row["capacity"] for row in stations()[2:]} | {
        DEPOT_ID: 40,
        555: 20,
    }
    microsecond = timedelta(microseconds=1)
    gaps = [
        timedelta(minutes=minutes) for minutes in (0, 5, 5, 10, 15, 30, 60, 60, 120)
    ]
    rows = []
    for station_id, raw_capacity in capacities.items():
        capacity = min(max(raw_capacity or 20, 1), 201)
        timestamp = minutes_after_start(rng.choice((0, 0, 480, 3000)))
        bikes = rng.randint(0, capacity)
        for _ in range(
            4000 if station_id == DEPOT_ID else rng.choice((1, 40, 150, 330))
        ):
            timestamp += rng.choice(
                gaps[:4] if station_id == DEPOT_ID else gaps
            ) + microsecond * rng.choice((0,) * 18 + (1, -1))
            timestamp += timedelta(days=3) * (rng.random() < 0.001)
            if rng.random() < (0.1 if station_id % 5 == 0 else 0.7):
                bikes = rng.choice(
                    (
                        0,
                        capacity,
                        capacity // 10,
                        capacity - capacity // 10,
                        rng.randint(0, capacity),
                        abs(bikes - 1),
                    )
                )
            if station_id == DEPOT_ID and timestamp.hour == 3:
                bikes = 40 if rng.random() < 0.03 else 20
            counts = {
                DOCKS: capacity - bikes,
                MECHANICAL: bikes - bikes // 3,
                EBIKES: bikes // 3,
            }
            row = make_snapshot(0, station_id, timestamp, bikes, **counts)
            row |= {
                name: rng.choice((None, -1, 300, INT_MAX))
                for name in COUNTS
                if rng.random() < 0.01
            }
            row |= {
                name: rng.choice((None, False)) for name in FLAGS if rng.random() < 0.1
            }
            row["ingested_at"] += timedelta(
                seconds=rng.choice((-1, 0, 2.5, 2.5, 2.5, 300, 301, 200_000))
            )
            rows.append(row | {"run_id": rng.choice((None, 1, 1, rng.randint(1, 320)))})
    rng.shuffle(rows)
    return [row | {"id": row_id} for row, row_id in zip(rows, count(1, 3))]


def runs() -> list[dict]:
    rng = random.Random(3)
    rows = []
    for run_id in (*range(1, 300), *range(400, 420)):
        started_at = minutes_after_start(rng.randrange(0, 9000, 30)) + timedelta(
            microseconds=rng.choice((0, 0, 1))
        )
        rows.append(
            {
                "run_id": run_id,
                "source": rng.choice(("ville", "ville", "Ville", "", "s" * 256)),
                "started_at": started_at,
            }
            | {"finished_at": rng.choice((started_at,) * 9 + (None,))}
            | {
                "status": rng.choice(
                    ("success",) * 7 + ("running", "SUCCESS", "s" * 51)
                )
            }
            | {
                name: rng.choice((None, 0, 0, 6, 7, 8))
                for name in ("records_received", "records_inserted")
            }
        )
    return rows


def make_messages() -> list[dict]:
    search_terms = (
        "",
        "  ",
        "gare",
        "GARE É",
        "e\u0301",
        "e",
        "%_",
        "(.*)",
        ".+",
        "🚲",
        "ce 3",
        "ce  3",
        "n" * 513,
        "n" * 514,
    )
    texts = [
        None,
        "",
        "kpi",
        "/kpis",
        "/kpi",
        " /KPI\tnow",
        "/top_critiques\x0b",
        "/kpi\u00a0",
    ]
    texts += ["/STATION\n\fPlace 41\r"]
    texts += [f"/station {term}" for term in search_terms]
    rows = [
        {
            "update_id": n,
            "chat_id": n % 3,
            "sent_at": minutes_after_start(n * 200),
            "message_text": text,
        }
        for n, text in enumerate(texts * 2)
    ]
    return rows + rows[::3]


def make_trucks() -> list[dict]:
    defaults = {"network": "ville", "yard_lat": 48.8, "yard_lon": 2.3, "max_bikes": 20}
    defaults |= {"shift_minutes": 9, "metres_per_minute": 250, "stop_minutes": 4}
    overrides = [
        {},
        {"network": "VILLE"},
        {"network": None},
        {"network": "idle", "shift_minutes": INT_MAX},
    ]
    overrides += [
        {name: value} for name in list(defaults)[1:] for value in (None, 0, -200)
    ]
    return [
        defaults | {"truck_id": 2**32 + n} | override
        for n, override in enumerate(overrides)
    ]


def write_edge_case_tables(output_dir: Path) -> str:
    return write_tables(
        output_dir,
        feed_files=feed_files(),
        curated_files=curated_files(),
        stations=stations(),
        station_status=snapshots(),
        ingestion_runs=runs(),
        bot_messages=make_messages(),
        station_networks=[
            {"station_id": n, "network": ("ville", "VILLE", "bourg", None)[n % 4]}
            for n in range(9, 50)
        ],
        trucks=make_trucks(),
    )

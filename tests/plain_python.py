"""Brute-force Python reference implementations for logic that SQL cannot express. Spark output must match."""

import json
import math
import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import datetime

from dockpulse.schemas import (
    ATTRIBUTES,
    BIKES,
    COUNTS,
    DOCKS,
    EBIKES,
    FLAGS,
    MECHANICAL,
    STATION_TEXT_LIMITS,
)

INVALID_JSON = object()
ATTRIBUTE_DEFAULTS = dict(zip(ATTRIBUTES, ("", 0, None, None, "", "")))
DEFAULTS = {
    "station_id": None,
    **ATTRIBUTE_DEFAULTS,
    **dict.fromkeys(COUNTS, 0),
    **dict.fromkeys(FLAGS, False),
    "snapshot_ts": None,
}
FEED_FIELD_NAMES = {
    "commune": "nom_arrondissement_communes",
    "code_insee": "code_insee_commune",
}


class MalformedDataError(Exception):
    pass


def parse_object_key(
    key: str, dataset_pattern: str
) -> tuple[str, datetime, str] | None:
    match = re.fullmatch(
        rf"([^/]+)/(\d{{4}}/\d\d/\d\d)/({dataset_pattern})_(\d{{8}}T\d{{6}})\.json",
        key,
        re.ASCII,
    )
    if not match or match[2].replace("/", "") != match[4][:8]:
        return None
    try:
        return (
            match[1],
            datetime.fromisoformat(match[4]),
            match[3].removeprefix("station_"),
        )
    except ValueError:
        return None


def decode(body: str):
    def reject(_):
        raise ValueError

    def require_unique_keys(pairs):
        return dict(pairs) if len(dict(pairs)) == len(pairs) else reject(pairs)

    try:
        return json.loads(
            body, object_pairs_hook=require_unique_keys, parse_constant=reject
        )
    except ValueError:
        return INVALID_JSON


def require_type(value, *types):
    if type(value) not in types:
        raise MalformedDataError
    return value


def parse_integer(value, bits: int = 32) -> int:
    if not -(2 ** (bits - 1)) <= require_type(value, int, float) < 2 ** (
        bits - 1
    ) or value != int(value):
        raise MalformedDataError
    return int(value)


def parse_timestamp(value) -> datetime:
    pattern = r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?"
    match = re.fullmatch(pattern, require_type(value, str), re.ASCII)
    try:
        return datetime.fromisoformat(match[1] if match else "")
    except ValueError:
        raise MalformedDataError from None


def parse_column_value(column: str, value):
    if value is None:
        return None
    if column in ("station_id", "capacity", *COUNTS):
        return parse_integer(value, 64 if column == "station_id" else 32)
    if column in ("lat", "lon"):
        return float(require_type(value, int, float))
    return (
        parse_timestamp(value)
        if column == "snapshot_ts"
        else require_type(value, bool if column in FLAGS else str)
    )


def clean_entry(feed: str, entry: dict) -> dict:
    columns = (
        ("station_id", *ATTRIBUTES)
        if feed == "information"
        else ("station_id", BIKES, DOCKS)
    )
    row = {
        name: parse_column_value(
            name, entry.get(FEED_FIELD_NAMES.get(name, name), DEFAULTS[name])
        )
        for name in columns
    }
    if feed == "information":
        return row | {"name": require_type(row["name"], str).strip()}
    bike_type_counts = [
        require_type(counts, dict)
        for counts in require_type(entry.get("num_bikes_available_types", []), list)
    ]
    for column, key in ((MECHANICAL, "mechanical"), (EBIKES, "ebike")):
        row[column] = sum(
            parse_integer(counts[key]) for counts in bike_type_counts if key in counts
        )
    return row | {flag: bool(entry.get(flag)) for flag in FLAGS}


def entries(feed: str, document) -> list[dict] | None:
    try:
        raw_entries = require_type(
            require_type(require_type(document, dict).get("data", {}), dict).get(
                "stations", []
            ),
            list,
        )
        return [clean_entry(feed, require_type(entry, dict)) for entry in raw_entries]
    except MalformedDataError:
        return None


@dataclass
class Poll:
    network: str
    poll_ts: datetime
    documents: dict

    @property
    def key(self) -> dict:
        return {"network": self.network, "poll_ts": self.poll_ts}

    def entries(self, feed: str) -> list[dict] | None:
        return entries(feed, self.documents.get(feed))

    @property
    def is_staged(self) -> bool:
        return (
            self.entries("information") is not None
            and self.entries("status") is not None
        )

    def matches(self) -> list[tuple[dict, dict | None]]:
        reversed_information = self.entries("information")[::-1]
        return [
            (
                status,
                next(
                    (
                        entry
                        for entry in reversed_information
                        if entry["station_id"] == status["station_id"]
                    ),
                    None,
                ),
            )
            for status in self.entries("status")
        ]

    @property
    def outcome(self) -> str:
        if len(self.documents) < 2:
            return "missing_file"
        if not self.is_staged:
            return (
                "not_json" if INVALID_JSON in self.documents.values() else "ill_formed"
            )
        matched = [
            (status[BIKES], match["capacity"])
            for status, match in self.matches()
            if match
        ]
        if any(capacity is None for _, capacity in matched):
            return "null_capacity"
        return (
            "null_bikes"
            if any(bikes is None and capacity > 0 for bikes, capacity in matched)
            else "accepted"
        )

    def records(self) -> list[dict]:
        merged = [(match or {}) | status for status, match in self.matches()]
        occupancy_ratios = [
            row[BIKES] / row["capacity"] if row.get("capacity", 0) > 0 else 0.0
            for row in merged
        ]
        return [
            row | {"occupancy_pct": round(ratio * 100, 1)}
            for row, ratio in zip(merged, occupancy_ratios)
        ]


def parse_polls(files: list[dict]) -> list[Poll]:
    documents = defaultdict(dict)
    for file in files:
        if parsed_key := parse_object_key(
            file["object_key"], "station_information|station_status"
        ):
            documents[parsed_key[:2]][parsed_key[2]] = decode(file["body"])
    return [Poll(*key, feed_documents) for key, feed_documents in documents.items()]


def compute_poll_outcomes(files: list[dict]) -> list[dict]:
    return [
        poll.key
        | {
            "outcome": poll.outcome,
            "curated_rows": len(poll.records()) if poll.outcome == "accepted" else 0,
        }
        for poll in parse_polls(files)
    ]


def curated_rows(files: list[dict]) -> list[dict]:
    return [
        {"network": poll.network, "snapshot_ts": poll.poll_ts, "pos": pos}
        | dict.fromkeys(ATTRIBUTES)
        | record
        for poll in parse_polls(files)
        if poll.outcome == "accepted"
        for pos, record in enumerate(poll.records())
    ]


def curated_files(files: list[dict]) -> list[dict]:
    return [
        {
            "object_key": f"{poll.network}/{poll.poll_ts:%Y/%m/%d/curated_%Y%m%dT%H%M%S}.json",
            "body": json.dumps(
                [
                    row | {"snapshot_ts": f"{poll.poll_ts.isoformat()}+00:00"}
                    for row in poll.records()
                ]
            ),
        }
        for poll in parse_polls(files)
        if poll.outcome == "accepted"
    ]


def parse_curated_records(body: str) -> list[dict] | None:
    try:
        records = [
            require_type(record, dict) for record in require_type(decode(body), list)
        ]
        return [
            {
                name: parse_column_value(name, record[name])
                for name in DEFAULTS
                if name in record
            }
            for record in records
        ]
    except MalformedDataError:
        return None


def find_violations(file: dict) -> list[dict]:
    records = parse_curated_records(file["body"])
    violations = []
    if not parse_object_key(file["object_key"], "curated"):
        violations.append((-1, "stray_key", None))
    elif records is None:
        violations.append((-1, "ill_formed", None))
    else:
        station_ids = [record.get("station_id") for record in records]
        for pos, (station_id, record) in enumerate(zip(station_ids, records)):
            violation_flags = {
                "no_station_id": station_id is None,
                "zero_station_id": station_id == 0,
            }
            violation_flags["no_snapshot_ts"] = not record.get("snapshot_ts")
            for name, limit in STATION_TEXT_LIMITS.items():
                too_long = len(record.get(name) or "") > limit
                violation_flags[f"{name}_too_long"] = (
                    station_id and station_ids.index(station_id) == pos and too_long
                )
            violations += [
                (pos, rule, station_id)
                for rule, is_violated in violation_flags.items()
                if is_violated
            ]
    return [
        dict(
            zip(("object_key", "pos", "rule", "station_id"), (file["object_key"], *row))
        )
        for row in violations
    ]


@dataclass
class Database:
    """In-memory model of three warehouse tables. ``snapshots`` and ``runs`` hold only newly inserted rows."""

    stations: dict[int, dict] = field(default_factory=dict)
    last_id: int = 0
    last_run_id: int = 0
    snapshots: list[dict] = field(default_factory=list)
    runs: list[dict] = field(default_factory=list)

    def load(self, files: list[dict], now: datetime) -> "Database":
        valid_files = [
            (parse_object_key(file["object_key"], "curated"), file)
            for file in files
            if not find_violations(file)
        ]
        for (network, *_), file in sorted(valid_files, key=lambda item: item[0][1::-1]):
            records = [
                DEFAULTS | record for record in parse_curated_records(file["body"])
            ]
            station_ids = {record["station_id"] for record in records}
            self.last_run_id += 1
            self.runs.append(
                {
                    "object_key": file["object_key"],
                    "run_id": self.last_run_id,
                    "source": network,
                    "status": "success",
                }
                | dict.fromkeys(("started_at", "finished_at"), now)
                | dict.fromkeys(("records_received", "records_inserted"), len(records))
                | {"stations_inserted": len(station_ids - self.stations.keys())}
                | {"stations_updated": len(station_ids & self.stations.keys())}
            )
            for record in reversed(records):
                station = self.stations.setdefault(
                    record["station_id"], {"first_seen_at": now}
                )
                station |= {
                    name: record[name] for name in ("station_id", *ATTRIBUTES)
                } | {"last_updated_at": now}
            for record in records:
                self.last_id += 1
                status_fields = {
                    name: value
                    for name, value in record.items()
                    if name not in ATTRIBUTES
                }
                self.snapshots.append(
                    status_fields
                    | {
                        "id": self.last_id,
                        "run_id": self.last_run_id,
                        "ingested_at": now,
                    }
                )
        return self


def metres(origin: tuple[float, float], destination: tuple[float, float]) -> int:
    def to_unit_vector(lat: float, lon: float) -> tuple[float, ...]:
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chord = math.dist(
        *(to_unit_vector(*map(math.radians, point)) for point in (origin, destination))
    )
    return round(2 * 6_371_000 * math.asin(min(chord / 2, 1)))


def components(edges: list[tuple[int, int]]) -> set[frozenset[int]]:
    component_by_node = {}
    for edge in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node |= dict.fromkeys(smaller, larger)
    return {frozenset(component) for component in component_by_node.values()}


def match_pairs_greedily(
    points: list[tuple[int, tuple[float, float], bool]], radius_m: int
) -> list[tuple[int, int, int]]:
    candidates = [
        (metres(a[1], b[1]), a[0], b[0])
        for a in points
        if a[2]
        for b in points
        if not b[2]
    ]
    matched_ids, pairs = set(), []
    for distance, source_id, target_id in sorted(candidates):
        if distance <= radius_m and not {source_id, target_id} & matched_ids:
            matched_ids |= {source_id, target_id}
            pairs.append((source_id, target_id, distance))
    return pairs

"""Input table schemas and column groups shared across jobs."""

BIKES = "num_bikes_available"
DOCKS = "num_docks_available"
MECHANICAL = "mechanical_available"
EBIKES = "ebike_available"

COUNTS = (BIKES, DOCKS, MECHANICAL, EBIKES)
FLAGS = ("is_installed", "is_renting", "is_returning")
ATTRIBUTES = ("name", "capacity", "lat", "lon", "commune", "code_insee")
POLL = ("network", "poll_ts")

# Maximum length of each warehouse text column, in code points.
STATION_TEXT_LIMITS = {"name": 512, "commune": 255, "code_insee": 10}
RUN_TEXT_LIMITS = {"source": 255, "status": 50}

_LANDED_FILES = {"object_key": "string", "landed_at": "timestamp_ntz", "body": "string"}

COLUMNS = {
    "feed_files": _LANDED_FILES,
    "curated_files": _LANDED_FILES,
    "stations": {
        "station_id": "bigint",
        "name": "string",
        "capacity": "int",
        "lat": "double",
        "lon": "double",
        "commune": "string",
        "code_insee": "string",
        "first_seen_at": "timestamp_ntz",
        "last_updated_at": "timestamp_ntz",
    },
    "station_status": {
        "id": "bigint",
        "station_id": "bigint",
        "snapshot_ts": "timestamp_ntz",
        **dict.fromkeys(COUNTS, "int"),
        **dict.fromkeys(FLAGS, "boolean"),
        "run_id": "bigint",
        "ingested_at": "timestamp_ntz",
    },
    "ingestion_runs": {
        "run_id": "bigint",
        "source": "string",
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "status": "string",
        "records_received": "bigint",
        "records_inserted": "bigint",
    },
    "bot_messages": {
        "update_id": "bigint",
        "chat_id": "bigint",
        "sent_at": "timestamp_ntz",
        "message_text": "string",
    },
    "station_networks": {"station_id": "bigint", "network": "string"},
    "trucks": {
        "truck_id": "bigint",
        "network": "string",
        "yard_lat": "double",
        "yard_lon": "double",
        **dict.fromkeys(
            ("max_bikes", "shift_minutes", "metres_per_minute", "stop_minutes"), "int"
        ),
    },
}


def ddl(table: str, **extra_columns: str) -> str:
    """Return an input table's schema as a Spark DDL string, with any ``extra_columns`` appended."""
    return ", ".join(
        f"{name} {dtype}" for name, dtype in (COLUMNS[table] | extra_columns).items()
    )

"""Read and parse the two station feeds.

Each poll of a network lands an *information* file (names, locations, capacities) and a *status* file (bikes, docks,
flags). A document covers one network at one point in time, so it is small enough to parse and validate in a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions import ColumnOrName, clock, json_fields, object_keys, text
from dockpulse.functions.json_fields import Field
from dockpulse.schemas import BIKES, DOCKS, EBIKES, FLAGS, MECHANICAL, POLL
from dockpulse.sources.landed import estimate_parsing_tasks

FEEDS = ("information", "status")

# Map each output column to its source field in the feed.
INFORMATION_FIELDS = {
    "station_id": Field("station_id", "bigint"),
    "name": Field("name", "string", default="", nullable=False),
    "capacity": Field("capacity", "int", default=0),
    "lat": Field("lat", "double"),
    "lon": Field("lon", "double"),
    "commune": Field("nom_arrondissement_communes", "string", default=""),
    "code_insee": Field("code_insee_commune", "string", default=""),
}
STATUS_FIELDS = {
    "station_id": Field("station_id", "bigint"),
    BIKES: Field("num_bikes_available", "int", default=0),
    DOCKS: Field("num_docks_available", "int", default=0),
}
BIKE_TYPES = "num_bikes_available_types"
BIKE_TYPE_FIELDS = {
    MECHANICAL: Field("mechanical", "int", default=0, nullable=False),
    EBIKES: Field("ebike", "int", default=0, nullable=False),
}


def with_poll_columns(files: DataFrame) -> DataFrame:
    """Add ``network``, ``poll_ts``, ``poll_date`` and ``feed``; ``poll_ts`` is null for unrecognized object keys."""
    parsed_files = files.withColumns(
        object_keys.poll_columns(*object_keys.FEED_DATASETS)
    )
    return parsed_files.withColumns(
        {"poll_date": clock.date_of("poll_ts"), "feed": object_keys.feed_name()}
    )


def filter_poll_files(files: DataFrame) -> DataFrame:
    """Return the files that belong to a poll, with the columns added by ``with_poll_columns``."""
    return with_poll_columns(files).where(F.col("poll_ts").isNotNull())


def extract_entry_array(
    document: ColumnOrName, element_type: str = "variant"
) -> Column:
    """Extract ``data.stations`` from a parsed document, or return null if it is not an array."""
    return F.try_variant_get(document, "$.data.stations", f"array<{element_type}>")


def parse_information_entries(document: Column) -> Column:
    """Return the cleaned entries of a parsed information document; see ``is_well_formed``."""

    def clean_entry(entry: Column) -> Column:
        values = {
            column: field.value(entry) for column, field in INFORMATION_FIELDS.items()
        }
        values["name"] = text.strip(values["name"])
        return F.when(
            json_fields.is_valid_object(entry, INFORMATION_FIELDS.values()),
            _struct(values),
        )

    return F.transform(
        _extract_entries(
            document, *(field.name for field in INFORMATION_FIELDS.values())
        ),
        clean_entry,
    )


def parse_status_entries(document: Column) -> Column:
    """Return the cleaned entries of a parsed status document; see ``is_well_formed``."""
    type_fields = BIKE_TYPE_FIELDS.values()
    bike_types_schema = f"array<{json_fields.variant_struct_type(*(field.name for field in type_fields))}>"

    def sum_field(bike_types: Column, field: Field) -> Column:
        return F.aggregate(
            bike_types,
            F.lit(0).cast("bigint"),
            lambda acc, bike_type: acc + field.value(bike_type),
        ).try_cast("int")

    def clean_entry(entry: Column) -> Column:
        bike_types = F.when(entry[BIKE_TYPES].isNull(), F.array()).otherwise(
            json_fields.cast(entry[BIKE_TYPES], bike_types_schema)
        )
        values = {column: field.value(entry) for column, field in STATUS_FIELDS.items()}
        values |= {
            column: sum_field(bike_types, field)
            for column, field in BIKE_TYPE_FIELDS.items()
        }
        values |= {flag: json_fields.is_truthy(entry[flag]) for flag in FLAGS}
        has_valid_types = F.forall(
            bike_types,
            lambda bike_type: json_fields.is_valid_object(bike_type, type_fields),
        )
        return F.when(
            json_fields.is_valid_object(entry, STATUS_FIELDS.values())
            & has_valid_types,
            _struct(values),
        )

    return F.transform(
        _extract_entries(
            document,
            *(field.name for field in STATUS_FIELDS.values()),
            BIKE_TYPES,
            *FLAGS,
        ),
        clean_entry,
    )


def is_well_formed(entries: ColumnOrName) -> Column:
    """Check that cleaning succeeded. A malformed document yields a null array, and an invalid entry a null element."""
    return F.coalesce(F.forall(entries, lambda entry: entry.isNotNull()), F.lit(False))


def pair_files(files: DataFrame) -> DataFrame:
    """Pivot the output of ``filter_poll_files`` to one row per poll, with a file struct per feed (null if missing).

    This is the only shuffle that ingestion needs: all later steps work within a poll and reuse this partitioning.
    """
    file_struct = F.struct("object_key", "landed_at", "body")
    file_columns = [
        F.first(F.when(F.col("feed") == feed, file_struct), ignorenulls=True).alias(
            f"{feed}_file"
        )
        for feed in FEEDS
    ]
    return (
        files.repartition(estimate_parsing_tasks(files), *POLL)
        .groupBy(*POLL, "poll_date")
        .agg(*file_columns)
    )


def parse_polls(paired_files: DataFrame) -> DataFrame:
    """Add each poll's cleaned ``information`` and ``status`` entries, and a ``fault`` reason if they are unusable."""
    information, status = (F.col(f"{feed}_document") for feed in FEEDS)
    parsed = paired_files.withColumns(
        {
            f"{feed}_document": json_fields.parse_document(f"{feed}_file.body")
            for feed in FEEDS
        }
    )
    cleaned = parsed.select(
        *paired_files.columns,
        json_fields.select_without_inlining(
            information.isNotNull().alias("information_is_json"),
            status.isNotNull().alias("status_is_json"),
            parse_information_entries(information).alias("information"),
            parse_status_entries(status).alias("status"),
        ),
    )
    rejection_reason = (
        F.when(
            F.col("information_file").isNull() | F.col("status_file").isNull(),
            "missing_file",
        )
        .when(~(F.col("information_is_json") & F.col("status_is_json")), "not_json")
        .when(~(is_well_formed("information") & is_well_formed("status")), "ill_formed")
    )
    return cleaned.withColumn("fault", rejection_reason)


def read_polls(files: DataFrame) -> DataFrame:
    """Pair and parse landed feed files, ignoring those with unrecognized object keys."""
    return parse_polls(pair_files(filter_poll_files(files)))


def _extract_entries(document: Column, *field_names: str) -> Column:
    """Extract ``data.stations`` as an array of structs with the given fields.

    Return an empty array if a level of the path is missing, or null if a level has the wrong type.
    """
    root = json_fields.cast(document, json_fields.variant_struct_type("data"))
    data = json_fields.cast(root["data"], json_fields.variant_struct_type("stations"))
    is_path_missing = (root.isNotNull() & root["data"].isNull()) | (
        data.isNotNull() & data["stations"].isNull()
    )
    return F.coalesce(
        extract_entry_array(document, json_fields.variant_struct_type(*field_names)),
        F.when(is_path_missing, F.array()),
    )


def _struct(values: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in values.items()))

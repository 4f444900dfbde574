"""Read and validate curated polls.

The loader works on *deliveries*: one row per file, with its ``object_key``, ``network`` and ``poll_ts`` and an array
of its ``records``, which is null if the file is malformed. A file holds one poll of one network, so it is validated
within its own row, without a shuffle. Deliveries come from landed curated files or from the curated zone.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions import json_fields, object_keys
from dockpulse.functions.json_fields import Field
from dockpulse.operators.sizing import task_count
from dockpulse.plans.ingest.curate import ACCEPTED
from dockpulse.schemas import ATTRIBUTES, COUNTS, FLAGS, POLL, STATION_TEXT_LIMITS

RECORD_FIELDS = (
    Field("station_id", "bigint"),
    Field("name", "string", default=""),
    Field("capacity", "int", default=0),
    Field("lat", "double"),
    Field("lon", "double"),
    Field("commune", "string", default=""),
    Field("code_insee", "string", default=""),
    *(Field(name, "int", default=0) for name in COUNTS),
    *(Field(name, "boolean", default=False) for name in FLAGS),
    Field("snapshot_ts", "timestamp_ntz"),
)
FILE_LEVEL_POS = -1
# Records include the station's string attributes, so a task handles fewer records than it would snapshots.
RECORDS_PER_TASK = 100_000


def require_files(files: DataFrame) -> DataFrame:
    """Return ``files``, or raise ``FileNotFoundError`` if there are none, which means that ingest is not running."""
    if files.isEmpty():
        raise FileNotFoundError("The curated zone holds no files")
    return files


def with_poll_columns(files: DataFrame) -> DataFrame:
    """Add each curated file's ``network`` and ``poll_ts``; the latter is null for an unrecognized object key."""
    return files.withColumns(object_keys.poll_columns(object_keys.CURATED_DATASET))


def get_latest_keys(files: DataFrame) -> DataFrame:
    """Return each network's greatest valid ``object_key`` and its ``landed_at``, regardless of file contents."""
    valid_files = with_poll_columns(files).where(F.col("poll_ts").isNotNull())
    return (
        valid_files.groupBy("network")
        .agg(F.max(F.struct("object_key", "landed_at")).alias("file"))
        .select("file.*")
    )


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the files selected by ``get_latest_keys``. The ``landed_at`` filter lets a table scan skip old bodies."""
    latest_keys = get_latest_keys(files)
    recent_files = files.where(
        F.col("landed_at") >= latest_keys.agg(F.min("landed_at")).scalar()
    )
    return recent_files.join(latest_keys, "object_key", "left_semi")


def deliveries_from_files(files: DataFrame) -> DataFrame:
    """Parse landed curated files. Missing fields get their defaults; explicit nulls are preserved."""
    return _parse(
        files,
        lambda record: [
            field.value(record).alias(field.name) for field in RECORD_FIELDS
        ],
    )


def deliveries_from_zone(
    polls: DataFrame, rows: DataFrame, size: int | None = None
) -> DataFrame:
    """Group the curated zone's ``rows`` into one delivery per accepted poll. Rows without station info get defaults.

    The job fails if a poll is missing rows, since it would otherwise be mistaken for a shorter or empty file. Pass an
    approximate row count as ``size`` to avoid counting the rows.
    """
    num_partitions = estimate_record_tasks(
        rows.sparkSession, rows.count() if size is None else size
    )
    defaults = {
        field.name: F.when(F.col("has_info"), F.col(field.name)).otherwise(
            field.default
        )
        for field in RECORD_FIELDS
        if field.name in ATTRIBUTES
    }
    indexed_record = F.struct(
        "pos", F.struct(*(field.name for field in RECORD_FIELDS)).alias("record")
    )
    records_by_poll = (
        rows.withColumns(defaults)
        .repartition(num_partitions, "network", "snapshot_ts")
        .groupBy("network", F.col("snapshot_ts").alias("poll_ts"))
        .agg(F.sort_array(F.collect_list(indexed_record))["record"].alias("records"))
    )
    accepted_polls = polls.where(F.col("outcome") == ACCEPTED).join(
        records_by_poll, list(POLL), "left"
    )
    key = object_keys.object_key(object_keys.CURATED_DATASET)
    poll_records = F.coalesce("records", F.array())
    missing_rows_error = F.raise_error(
        F.concat(F.lit("The curated zone lacks rows of "), key)
    )
    complete_records = F.when(
        F.size(poll_records) == F.col("curated_rows"), poll_records
    ).otherwise(missing_rows_error)
    return accepted_polls.select(
        key.alias("object_key"), *POLL, complete_records.alias("records")
    )


def scan_files(files: DataFrame) -> DataFrame:
    """Parse landed curated files without applying defaults, flagging each network's latest file as ``is_latest``."""

    def extract_raw_fields(record: Column) -> list[Column]:
        has_info = F.greatest(
            *(
                field.is_present(record)
                for field in RECORD_FIELDS
                if field.name in ATTRIBUTES
            )
        )
        *values, snapshot_ts = (
            field.stated(record).alias(field.name) for field in RECORD_FIELDS
        )
        return [*values, has_info.alias("has_info"), snapshot_ts]

    latest_keys = get_latest_keys(files).select(
        "object_key", F.lit(True).alias("is_latest")
    )
    return (
        _parse(files, extract_raw_fields)
        .join(latest_keys, "object_key", "left")
        .fillna(False, "is_latest")
    )


def records(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Explode deliveries into one row per record, with its ``pos`` in the file and the given delivery columns."""
    exploded = deliveries.select(
        *columns, F.posexplode("records").alias("pos", "record")
    )
    return exploded.select(*columns, "pos", "record.*")


def estimate_record_tasks(spark: SparkSession, count: int) -> int:
    """Estimate the number of tasks needed to process ``count`` records."""
    return task_count(spark, count, RECORDS_PER_TASK)


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add each delivery's ``size``, ``distinct_stations`` and any ``violations`` that prevent it from loading."""
    station_ids = F.col("records.station_id")

    def validate_record(record: Column, pos: Column) -> Column:
        rules = {
            "no_station_id": record.station_id.isNull(),
            "zero_station_id": record.station_id == 0,
            "no_snapshot_ts": record.snapshot_ts.isNull(),
        }
        # Only a station's first record is upserted into the stations table, so length limits apply only to that one.
        is_first_for_station = (record.station_id != 0) & (
            F.array_position(station_ids, record.station_id) == pos + 1
        )
        for name, limit in STATION_TEXT_LIMITS.items():
            rules[f"{name}_too_long"] = F.when(
                F.length(record[name]) > limit, is_first_for_station
            )
        record_violations = (
            F.when(is_violated, _violation(pos, rule, record.station_id))
            for rule, is_violated in rules.items()
        )
        return F.array_compact(F.array(*record_violations))

    def build_file_violation(rule: str) -> Column:
        return F.array(
            _violation(F.lit(FILE_LEVEL_POS), rule, F.lit(None).cast("bigint"))
        )

    delivery_violations = (
        F.when(F.col("poll_ts").isNull(), build_file_violation("stray_key"))
        .when(F.col("records").isNull(), build_file_violation("ill_formed"))
        .otherwise(F.flatten(F.transform("records", validate_record)))
    )
    counts = {
        "size": F.size("records"),
        "distinct_stations": F.size(F.array_distinct(station_ids)),
    }
    return deliveries.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
        | {"violations": delivery_violations}
    )


def violations(validated: DataFrame) -> DataFrame:
    """Return one row per violation in the validated deliveries; ``pos`` is -1 for file-level violations."""
    return validated.select("object_key", F.inline("violations"))


def filter_valid_deliveries(validated: DataFrame) -> DataFrame:
    """Return the validated deliveries that have no violations. Loading a file is all-or-nothing."""
    return validated.where(F.size("violations") == 0).drop("violations")


def _parse(
    files: DataFrame, extract_fields: Callable[[Column], list[Column]]
) -> DataFrame:
    def parse_record(record: Column) -> Column:
        return F.when(
            json_fields.is_valid_object(record, RECORD_FIELDS),
            F.struct(*extract_fields(record)),
        )

    record_schema = json_fields.variant_struct_type(
        *(field.name for field in RECORD_FIELDS)
    )
    parsed = F.transform(
        json_fields.cast(json_fields.parse_document("body"), f"array<{record_schema}>"),
        parse_record,
    )
    parsed = F.when(F.col("poll_ts").isNotNull(), parsed)
    deliveries = with_poll_columns(files).select(
        "object_key",
        *POLL,
        json_fields.select_without_inlining(parsed.alias("records")),
    )
    return deliveries.withColumn(
        "records",
        F.when(
            F.forall("records", lambda record: record.isNotNull()), F.col("records")
        ),
    )


def _violation(pos: Column, rule: str, station_id: Column) -> Column:
    return F.struct(
        pos.alias("pos"), F.lit(rule).alias("rule"), station_id.alias("station_id")
    )

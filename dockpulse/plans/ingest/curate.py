"""Build the rows of the raw, staging and curated zones from the output of ``feeds.parse_polls``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions import clock, object_keys
from dockpulse.functions.occupancy import curated_occupancy_pct
from dockpulse.plans.ingest.feeds import FEEDS
from dockpulse.schemas import ATTRIBUTES, BIKES, COUNTS, FLAGS, POLL

ACCEPTED = "accepted"


def explode_poll_files(polls: DataFrame) -> DataFrame:
    """Explode polls into one row per file, with its ``feed`` and ``is_json`` flag."""
    feed_structs = [
        F.struct(
            F.lit(feed).alias("feed"),
            F.col(f"{feed}_file").alias("file"),
            F.col(f"{feed}_is_json").alias("is_json"),
        )
        for feed in FEEDS
    ]
    files = polls.select(*POLL, "poll_date", F.inline(F.array(*feed_structs))).where(
        F.col("file").isNotNull()
    )
    return files.select("file.*", *POLL, "poll_date", "feed", "is_json")


def stage_feed_entries(polls: DataFrame, feed: str) -> DataFrame:
    """Return one row per feed entry, with its position, for polls where both files are well-formed."""
    entries = polls.where(F.col("fault").isNull()).select(
        *POLL, "poll_date", F.posexplode(feed).alias("pos", "entry")
    )
    return entries.select(*POLL, "pos", "entry.*", "poll_date")


def explode_feed_entries(polls: DataFrame) -> DataFrame:
    """Explode both feeds into one row per entry, with its ``station_id`` and an ``information`` or ``status`` struct.

    A poll without usable entries yields one row with both structs null. Exploding both arrays from the same row,
    instead of joining two tables, preserves the partitioning by poll, so matching entries needs a sort but no shuffle.
    """

    def tag_entries(feed: str) -> Column:
        def tag_entry(entry: Column, pos: Column) -> Column:
            feed_columns = (
                (entry if feed_name == feed else F.lit(None)).alias(feed_name)
                for feed_name in FEEDS
            )
            return F.struct(
                entry.station_id.alias("station_id"), pos.alias("pos"), *feed_columns
            )

        return F.transform(feed, tag_entry)

    entries = F.when(F.col("fault").isNull(), F.concat(*map(tag_entries, FEEDS)))
    return polls.select(*POLL, "poll_date", "fault", F.inline_outer(entries))


def get_poll_outcomes(entries: DataFrame) -> DataFrame:
    """Return each poll's outcome and curated row count from the output of ``validate_entries``.

    The outcome is either accepted or the first rejection reason. A poll is rejected if a file is missing or invalid,
    or if a station's occupancy cannot be computed: its capacity is null, or its bike count is null while its capacity
    is positive.
    """
    curated_row_count = F.count_if(F.col("is_status") & (F.col("outcome") == ACCEPTED))
    return entries.groupBy(*POLL, "poll_date", "outcome").agg(
        curated_row_count.alias("curated_rows")
    )


def curated(entries: DataFrame) -> DataFrame:
    """Return one flat row per status entry of each accepted poll in the output of ``validate_entries``.

    Attributes come from the poll's last information entry with the same id, using null-safe matching.
    If there is no match, they are null and ``has_info`` is false.
    """
    entries = entries.where(F.col("is_status") & (F.col("outcome") == ACCEPTED))
    value_columns = (
        "station_id",
        *ATTRIBUTES,
        *COUNTS,
        *FLAGS,
        "occupancy_pct",
        "has_info",
    )
    return entries.select(
        "network",
        F.col("poll_ts").alias("snapshot_ts"),
        "pos",
        *value_columns,
        "poll_date",
    )


def build_curated_documents(polls: DataFrame) -> DataFrame:
    """Serialize each accepted poll in the landed curated file format: one JSON array under a dated object key.

    Records without a matching information entry omit the attribute fields, so the loader applies its defaults.
    """
    snapshot_text = clock.format_iso_timestamp("poll_ts")

    def serialize_record(*attributes: str) -> Column:
        fields = (
            "station_id",
            *attributes,
            *COUNTS,
            *FLAGS,
            snapshot_text.alias("snapshot_ts"),
            "occupancy_pct",
        )
        return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})

    record = F.struct(
        "pos",
        F.when(F.col("has_info"), serialize_record(*ATTRIBUTES))
        .otherwise(serialize_record())
        .alias("json"),
    )
    entries = validate_entries(polls).where(F.col("outcome") == ACCEPTED)
    documents = entries.groupBy(*POLL).agg(
        F.sort_array(F.collect_list(F.when(F.col("is_status"), record))).alias(
            "in_order"
        ),
        F.count_if(F.col("is_status") & ~F.col("has_info")).alias("unmatched_records"),
    )
    return documents.select(
        object_keys.object_key(object_keys.CURATED_DATASET).alias("object_key"),
        snapshot_text.alias("snapshot_text"),
        F.size("in_order").cast("bigint").alias("records"),
        "unmatched_records",
        F.concat(F.lit("["), F.array_join("in_order.json", ","), F.lit("]")).alias(
            "body"
        ),
    )


def validate_entries(polls: DataFrame) -> DataFrame:
    """Flatten the output of ``explode_feed_entries``, adding each entry's matched attributes and poll ``outcome``."""
    last_information = F.max_by(
        "information", F.when(F.col("information").isNotNull(), F.col("pos"))
    )
    matched = explode_feed_entries(polls).withColumn(
        "match", last_information.over(Window.partitionBy(*POLL, "station_id"))
    )
    flattened = matched.select(
        *POLL,
        "poll_date",
        "fault",
        "pos",
        "station_id",
        *(f"match.{name}" for name in ATTRIBUTES),
        *(f"status.{name}" for name in (*COUNTS, *FLAGS)),
        F.col("match").isNotNull().alias("has_info"),
        F.col("status").isNotNull().alias("is_status"),
    )

    def any_status_matches(condition: Column) -> Column:
        return F.max(F.col("is_status") & condition).over(Window.partitionBy(*POLL))

    outcome = (
        F.when(F.col("fault").isNotNull(), F.col("fault"))
        .when(
            any_status_matches(F.col("has_info") & F.col("capacity").isNull()),
            "null_capacity",
        )
        .when(
            any_status_matches(F.col(BIKES).isNull() & (F.col("capacity") > 0)),
            "null_bikes",
        )
        .otherwise(ACCEPTED)
    )
    return flattened.withColumns(
        {"outcome": outcome, "occupancy_pct": curated_occupancy_pct()}
    )

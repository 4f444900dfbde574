"""Feed audits: station coverage, field profiling and station attribute history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions import json_fields
from dockpulse.operators.series import Series
from dockpulse.plans.ingest import curate, feeds
from dockpulse.schemas import ATTRIBUTES, POLL
from dockpulse.session import materialize


def build_archive_inventory(raw: DataFrame) -> DataFrame:
    """Count the entries, fields and explicit nulls in each document of the raw zone."""

    def sum_over_entries(count_fn) -> Column:
        objects = F.coalesce(F.array_compact("objects"), F.array())
        return F.aggregate(
            objects, F.lit(0).cast("bigint"), lambda acc, entry: acc + count_fn(entry)
        )

    return raw.withColumn("objects", _entries_as_maps()).select(
        "object_key",
        "network",
        "feed",
        "poll_ts",
        "poll_date",
        F.array_size("objects").cast("bigint").alias("entries"),
        sum_over_entries(F.size).alias("entry_fields"),
        sum_over_entries(
            lambda entry: F.size(F.filter(F.map_values(entry), F.is_variant_null))
        ).alias("null_fields"),
    )


def profile_feed_fields(files: DataFrame) -> DataFrame:
    """Profile the fields in each network's feeds, with their JSON types and when they were first and last seen.

    Added fields, removed fields and type changes reveal schema drift before it breaks a load.
    """
    entries = feeds.filter_poll_files(files).select(
        *POLL, "feed", F.explode(_entries_as_maps()).alias("entry")
    )
    fields = entries.select(*POLL, "feed", F.explode("entry").alias("field", "value"))
    counts_per_file = fields.groupBy(
        *POLL, "feed", "field", json_fields.json_type("value").alias("json_type")
    ).count()
    return counts_per_file.groupBy("network", "feed", "field", "json_type").agg(
        F.sum("count").alias("entries"),
        F.count("*").alias("files"),
        F.min("poll_ts").alias("first_poll_ts"),
        F.max("poll_ts").alias("last_poll_ts"),
    )


def compute_feed_coverage(polls: DataFrame) -> DataFrame:
    """Reconcile station IDs between the information and status feeds of each well-formed poll.

    A load clears the attributes of stations listed only in the status feed, and ignores those listed only in the
    information feed.
    """
    entries = curate.explode_feed_entries(polls.where(F.col("fault").isNull()))
    counts_per_station = entries.groupBy(*POLL, "station_id").agg(
        *(F.count(feed).alias(feed) for feed in feeds.FEEDS)
    )
    info_count = F.col("information")
    status_count = F.col("status")
    return counts_per_station.groupBy(*POLL).agg(
        F.sum(info_count).alias("information_entries"),
        F.sum(status_count).alias("status_entries"),
        F.count_if((info_count > 0) & (status_count > 0)).alias("matched_ids"),
        F.count_if((info_count == 0) & (status_count > 0)).alias("status_only_ids"),
        F.count_if((info_count > 0) & (status_count == 0)).alias(
            "information_only_ids"
        ),
        F.sum(
            F.greatest(info_count - 1, F.lit(0))
            + F.greatest(status_count - 1, F.lit(0))
        ).alias("repeated_entries"),
    )


def build_attribute_history(files: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station attributes from each network's information feed.

    The regular load overwrites earlier versions. Here, a version is valid from the first poll that contains it until
    the next poll with different attributes.
    """
    information_files = feeds.filter_poll_files(files).where(
        F.col("feed") == "information"
    )
    parsed = information_files.select(
        *POLL, json_fields.parse_document("body").alias("document")
    ).select(
        *POLL,
        json_fields.select_without_inlining(
            feeds.parse_information_entries(F.col("document")).alias("entries")
        ),
    )
    entries = parsed.where(feeds.is_well_formed("entries")).select(
        *POLL, F.posexplode("entries").alias("pos", "entry")
    )
    station_records = materialize(
        entries.select(*POLL, "pos", "entry.*").where(F.col("station_id") != 0)
    )

    versions = Series.of_last_copies(
        station_records, ["network", "station_id"], ["poll_ts"], version="pos"
    ).runs(ATTRIBUTES)
    return versions.select(
        "network",
        "station_id",
        F.col("start_ts").alias("valid_from"),
        F.col("next_ts").alias("valid_to"),
        *ATTRIBUTES,
        F.col("length").alias("polls"),
    )


def _entries_as_maps() -> Column:
    """Parse the entries in ``body`` as maps from field name to value. Non-object entries become null."""
    return feeds.extract_entry_array(
        json_fields.parse_document("body"), "map<string,variant>"
    )

"""Ingestion jobs over a directory's ``feed_files``. Each run writes zones and reports to a new scratch location."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.plans.ingest import audit, curate, feeds, zones
from dockpulse.session import scratch_folder
from dockpulse.sources.landed import spread, write_landed
from dockpulse.sources.store import Table, save
from dockpulse.sources.tables import Tables


def ingest_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all polls into the raw, staging and curated zones, and return the curated rows."""
    return zones.curated_rows(
        zones.ingest(_read_feed_files(spark, data_dir), scratch_folder(spark, "zones"))
    )


def raw_zone_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed documents and return the archive inventory."""
    store = zones.archive(
        spread(_read_feed_files(spark, data_dir)), scratch_folder(spark, "zones")
    )
    return audit.build_archive_inventory(store.read(zones.RAW))


def stage_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleaned entries of the information feed."""
    return _stage(spark, data_dir, "information")


def stage_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleaned entries of the status feed."""
    return _stage(spark, data_dir, "status")


def poll_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the validation outcome of every poll."""
    outcomes = curate.get_poll_outcomes(
        curate.validate_entries(feeds.read_polls(_read_feed_files(spark, data_dir)))
    )
    return save(outcomes, scratch_folder(spark, "reports"), zones.POLLS).drop(
        "poll_date"
    )


def curated_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one curated JSON document per accepted poll, as a file table that the loader can read."""
    documents = curate.build_curated_documents(
        feeds.read_polls(_read_feed_files(spark, data_dir))
    )
    path = f"{scratch_folder(spark, 'export')}/curated_files.parquet"
    write_landed(documents, path)
    return spark.read.schema(documents.schema).parquet(path)


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations in each poll that are duplicated or appear in only one feed."""
    return audit.compute_feed_coverage(
        feeds.read_polls(_read_feed_files(spark, data_dir))
    )


def feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of each network's feeds."""
    return audit.profile_feed_fields(spread(_read_feed_files(spark, data_dir)))


def station_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of each station's attributes."""
    versions = audit.build_attribute_history(spread(_read_feed_files(spark, data_dir)))
    return save(versions, scratch_folder(spark, "reports"), Table("station_versions"))


def _read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("feed_files")


def _stage(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    entries = curate.stage_feed_entries(
        feeds.read_polls(_read_feed_files(spark, data_dir)), feed
    )
    return save(entries, scratch_folder(spark, "zones"), zones.STAGING[feed]).drop(
        "poll_date"
    )

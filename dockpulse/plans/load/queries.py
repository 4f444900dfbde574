"""Dry runs of the load jobs against the tables in a data directory.

The directory is never modified: each job loads into a new scratch warehouse initialized from its tables.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.plans.load import curated, loader, steps
from dockpulse.plans.load.trial import (
    get_post_load_alerts,
    create_scratch_warehouse,
    with_snapshot_counts,
)
from dockpulse.schemas import POLL
from dockpulse.session import materialize, scratch_folder
from dockpulse.sources.landed import estimate_parsing_tasks, spread
from dockpulse.sources.store import save
from dockpulse.sources.tables import Tables, read_status_and_stations
from dockpulse.sources.warehouse import LEDGER, STATIONS, VIOLATIONS

# A fixed load time keeps these dry runs reproducible. The jobs in ``loader`` default to the current time.
LOAD_TIME = datetime(2025, 4, 11)


def load_latest_curated(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load each network's latest curated file and return the stations with their snapshot counts."""
    before = create_scratch_warehouse(spark, data_dir)
    after = loader.load_latest(
        Tables(spark, data_dir).read("curated_files"), before.url, load_time
    )
    stations = after.stations.select(
        "station_id", "name", "capacity", "commune", "first_seen_at", "last_updated_at"
    )
    return with_snapshot_counts(stations, before, after).drop("last_snapshot_ts")


def load_pending_curated(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load every curated file once and return the new ledger rows."""
    before = create_scratch_warehouse(spark, data_dir)
    after = loader.load_pending(
        Tables(spark, data_dir).read("curated_files"), before.url, load_time
    )
    new_runs = after.read(LEDGER).where(F.col("run_id") > before.notes["last_run_id"])
    count_columns = (
        "records_received",
        "records_inserted",
        "stations_inserted",
        "stations_updated",
    )
    return new_runs.select(
        "object_key",
        "run_id",
        "source",
        "status",
        "started_at",
        "finished_at",
        *count_columns
    )


def ingest_load_cycle(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Ingest and load every landed poll, and return each station's updated occupancy and alert."""
    before = create_scratch_warehouse(spark, data_dir)
    files = Tables(spark, data_dir).read("feed_files")
    after = loader.run_cycle(
        files, scratch_folder(spark, "zones"), before.url, load_time
    )
    return get_post_load_alerts(before, after)


def curated_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of the parseable curated files as typed rows, and report the files that fail to parse."""
    files = Tables(spark, data_dir).read("curated_files")
    scanned = materialize(curated.scan_files(spread(curated.require_files(files))))
    parse_violations = curated.violations(
        curated.validate_deliveries(scanned.where(F.col("records").isNull()))
    )
    save(parse_violations, scratch_folder(spark, "reports"), VIOLATIONS)
    records = curated.records(scanned, "object_key", *POLL, "is_latest")
    lineage_columns = ("object_key", "pos", *POLL)
    return records.select(
        *lineage_columns,
        *records.drop(*lineage_columns, "is_latest").columns,
        "is_latest"
    )


def curated_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every violation that would prevent a curated file from loading."""
    files = Tables(spark, data_dir).read("curated_files")
    return save(
        curated.violations(_parse_and_validate(files)),
        scratch_folder(spark, "reports"),
        VIOLATIONS,
    )


def station_upsert(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert all valid files into the stations table only, and return that table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    files = Tables(spark, data_dir).read("curated_files")
    changes = steps.compute_station_changes(
        curated.filter_valid_deliveries(_parse_and_validate(files)),
        estimate_parsing_tasks(files),
    )
    warehouse.commit(
        STATIONS.replace(
            steps.upsert_stations(warehouse.read(STATIONS), changes, load_time)
        )
    )
    return warehouse.stations


def status_append(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load all valid files and return the snapshots appended to the history."""
    before = create_scratch_warehouse(spark, data_dir)
    after = loader.load_pending(
        Tables(spark, data_dir).read("curated_files"), before.url, load_time
    )
    return after.station_status.where(F.col("id") > before.notes["last_id"])


def capacity_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the capacities in the pending files would change historical critical snapshot counts."""
    files = Tables(spark, data_dir).read("curated_files")
    deliveries = curated.filter_valid_deliveries(_parse_and_validate(files))
    return steps.compute_capacity_change_impact(
        deliveries,
        *read_status_and_stations(spark, data_dir),
        estimate_parsing_tasks(files)
    )


def _parse_and_validate(files: DataFrame) -> DataFrame:
    return curated.validate_deliveries(curated.deliveries_from_files(spread(files)))
